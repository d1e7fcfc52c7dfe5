"""Forecasting models on MLlib: boosted trees, sequence and panel regressors.

Training data stays distributed: MLlib fits on partitions and scoring is a
``transform``.  Sequence samples are windowed over overlapping blocks of positions,
so no station's history is ever collected into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators import features as ft
from tideline.sources.tables import MODEL_FEATURES, TARGET


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def gbt_pipeline(features: Sequence[str] = tuple(MODEL_FEATURES), max_iter: int = 40, max_depth: int = 5,
                 step_size: float = 0.1, subsample: float = 1.0, max_bins: int = 64, seed: int = 42) -> Pipeline:
    """Vector assembly plus a squared-error boosted-tree regressor; entity codes are
    used as numbers."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    gbt = GBTRegressor(featuresCol="features", labelCol=TARGET, lossType="squared", maxIter=max_iter,
                       maxDepth=max_depth, stepSize=step_size, subsamplingRate=subsample, maxBins=max_bins, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def model_rows(features_df: DataFrame, min_rows: int = 50, frac: float = 0.8, indexed: bool = False) -> DataFrame:
    """Rows of long series, split chronologically, without missing inputs or target."""
    d = ft.keep_long_series(features_df, min_rows, indexed=indexed)
    d = ft.chrono_split(d, frac, indexed=indexed)
    return complete_rows(d, list(MODEL_FEATURES) + [TARGET])


# Training targets outside these bounds are sentinels or misreadings (-9999, 999.9),
# not levels; squared error would let a few of them pull whole leaves.
PLAUSIBLE_LEVEL = (-100.0, 100.0)


def training_rows(rows: DataFrame, target_bounds=PLAUSIBLE_LEVEL) -> DataFrame:
    """Training rows whose target is a plausible level.

    Test rows are never filtered: every one of them is scored and counted in the
    error, so sentinel readings still cost the model what they cost any baseline.
    """
    d = rows.filter(F.col("split") == "train")
    if target_bounds is not None:
        d = d.filter(F.col(TARGET).between(*target_bounds))
    return d


#: Training rows that are worth a partition of their own, and most of one.
SMALL_PARTITION, PARTITION_ROWS = 20_000, 1_000_000


def spread(df: DataFrame, fits: int = 1) -> DataFrame:
    """Deal training rows evenly over the cores that one of ``fits`` concurrent fits can have.

    Each level of each tree is a job over all partitions, so more of them than cores only
    add waiting; large tables get as many as keep a partition's size in bounds.  A large
    table has rows for every core where they lie, so its partitions are only merged: samples
    with their history are many times the readings, and are not shuffled for a fit.
    """
    rows, cores = df.count(), math.ceil(df.sparkSession.sparkContext.defaultParallelism / fits)
    parts = max(1, min(cores, math.ceil(rows / SMALL_PARTITION)), math.ceil(rows / PARTITION_ROWS))
    return df.coalesce(parts) if rows > cores * PARTITION_ROWS else df.repartition(parts)


def train_gbt(rows: DataFrame, target_bounds=PLAUSIBLE_LEVEL, **params) -> PipelineModel:
    inputs = training_rows(rows, target_bounds).select(*params.get("features", MODEL_FEATURES), TARGET)
    return gbt_pipeline(**params).fit(spread(inputs))


def station_mean_baseline(rows: DataFrame) -> DataFrame:
    """Test rows predicted by their station's mean training level."""
    means = rows.filter(F.col("split") == "train").groupBy("station_id").agg(F.avg(TARGET).alias("prediction"))
    return rows.filter(F.col("split") == "test").join(means, "station_id").select(
        "seq", "station_id", F.col(TARGET).alias("actual"), "prediction")


def feature_importance(spark, model: PipelineModel, features: Sequence[str] = tuple(MODEL_FEATURES), k: int = 10) -> DataFrame:
    """Features ranked by the trees' impurity-based importance (sums to 1); ties by name."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank INT, feature STRING, importance DOUBLE")


def station_folds(rows: DataFrame, folds: int = 3, seed: int = 42, by: str = "station_id") -> DataFrame:
    """Adds ``fold`` from a hash of the station, so a station lies in exactly one fold."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col(by)), F.lit(folds)).cast("int"))


def tune_gbt(rows: DataFrame, n_trees=(100, 200), depths=(3, 5), rates=(0.05, 0.1), subsamples=(0.8, 1.0),
             folds: int = 3, parallelism: int = 16, seed: int = 42, target_bounds=PLAUSIBLE_LEVEL):
    """Exhaustive grid by cross-validated MAE with station-wise folds, then a refit.

    Boosting adds trees one after another, so the first 100 trees of a 200-tree fit
    are the 100-tree model with the same settings.  Each (depth, rate, sampling)
    setting is therefore fitted once per fold with the most trees, and
    ``evaluateEachIteration(..., "absolute")`` gives the held-out MAE after every
    tree count in the grid.  Fits run concurrently on a thread pool, as
    ``CrossValidator(parallelism=...)`` does.  Held-out folds keep every row.

    Returns (grid table in listed order, refitted best model).
    """
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features", handleInvalid="skip")
    data = assembler.transform(station_folds(rows.filter(F.col("split") == "train"), folds, seed))
    data = spread(data.select("features", TARGET, "fold"), parallelism).cache()
    lo, hi = target_bounds if target_bounds is not None else (None, None)
    longest = max(n_trees)
    settings = [(d, r, s) for d in depths for r in rates for s in subsamples]
    tasks = [(k, st) for k in range(folds) for st in settings]

    def run(task):
        k, (depth, rate, sub) = task
        train = data.filter(F.col("fold") != k)
        if lo is not None:
            train = train.filter(F.col(TARGET).between(lo, hi))
        gbt = GBTRegressor(featuresCol="features", labelCol=TARGET, lossType="squared", maxIter=longest,
                           maxDepth=depth, stepSize=rate, subsamplingRate=sub, maxBins=64, seed=seed)
        errors = gbt.fit(train).evaluateEachIteration(data.filter(F.col("fold") == k), "absolute")
        return task, {n: errors[n - 1] for n in n_trees}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    data.unpersist()
    per_fold: dict[tuple, list[float]] = {}
    for (k, st), errs in results:
        for n, e in errs.items():
            per_fold.setdefault((n,) + st, []).append(e)
    grid = [(n, d, r, s) for n in n_trees for d in depths for r in rates for s in subsamples]
    scores = [sum(per_fold[p]) / len(per_fold[p]) for p in grid]
    best_i = min(range(len(grid)), key=lambda i: (scores[i], i))
    n, d, r, s = grid[best_i]
    best = train_gbt(rows, target_bounds, max_iter=n, max_depth=d, step_size=r, subsample=s, seed=seed)
    table = [(int(n), int(d), float(r), float(s), float(scores[i]), i == best_i) for i, (n, d, r, s) in enumerate(grid)]
    return table, best


# ---------------------------------------------------------------- scaling and sequences

SCALED = list(MODEL_FEATURES) + [TARGET]


def fit_minmax(rows: DataFrame, cols: Sequence[str] = tuple(SCALED)) -> DataFrame:
    """One-row table of per-column min and max over training rows."""
    train = rows.filter(F.col("split") == "train")
    return train.agg(*[F.min(c).cast("double").alias(f"{c}__min") for c in cols],
                     *[F.max(c).cast("double").alias(f"{c}__max") for c in cols])


def apply_minmax(rows: DataFrame, scaler: DataFrame, cols: Sequence[str] = tuple(SCALED), suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min), or x - min for a constant column; no clipping.

    ``scaler`` is the one-row table of :func:`fit_minmax`; its values become literals.
    """
    fitted = scaler.first()
    out = {}
    for c in cols:
        lo, hi = fitted[f"{c}__min"], fitted[f"{c}__max"]
        if lo is None or hi is None:
            out[f"{c}{suffix}"] = F.lit(None).cast("double")
            continue
        rng = 1.0 if hi == lo else hi - lo
        out[f"{c}{suffix}"] = (F.col(c) - F.lit(lo)) / F.lit(rng)
    return rows.withColumns(out)


def invert_minmax(scaled: F.Column, scaler_row, col: str = TARGET) -> F.Column:
    lo, hi = scaler_row[f"{col}__min"], scaler_row[f"{col}__max"]
    rng = 1.0 if hi == lo else hi - lo
    return scaled * F.lit(rng) + F.lit(lo)


#: Positions of a series that are windowed together.
BLOCK = 512


def with_history(df: DataFrame, size: int, value: F.Column, name: str, by: str = "station_id") -> DataFrame:
    """Add ``name``: ``value`` of the up to ``size`` rows before each row, oldest first.

    ``df`` has the rows' positions in ``time_idx``.  They are windowed in blocks of
    ``BLOCK`` positions, and a block also gets the last ``size`` rows of the one before
    it: little more than the table itself is shuffled, and a long series lies in many blocks.
    """
    block = F.floor(F.col("time_idx") / BLOCK)
    follows = F.pmod("time_idx", F.lit(BLOCK)) >= BLOCK - size
    placed = df.withColumn("_v", value).withColumn("_block", F.explode(F.when(follows, F.array(block, block + 1)).otherwise(F.array(block))))
    before = Window.partitionBy(by, "_block").orderBy("time_idx").rowsBetween(-size, -1)
    return placed.withColumn(name, F.collect_list("_v").over(before)).filter(F.col("_block") == block).drop("_v", "_block")


def make_sequences(rows: DataFrame, size: int = 12, cols: Sequence[str] = tuple(MODEL_FEATURES), by: str = "station_id",
                   frac: float = 0.8, indexed: bool = False) -> DataFrame:
    """For row i >= ``size`` of each station: x = scaled features of rows
    i-size .. i-1 (oldest first), y = scaled target of row i; then a
    chronological split of the samples."""
    vec = F.array(*[F.col(f"{c}_scaled").cast("double") for c in cols])
    slim = ft.time_index(rows, by, indexed).select(by, "seq", "ts", "time_idx", "series_len", vec.alias("v"), F.col(f"{TARGET}_scaled").alias("y"))
    samples = with_history(slim, size, F.col("v"), "x", by).filter(F.col("time_idx") >= size)
    # Sample i is row i + size, so its place among the samples is known.
    train = F.col("time_idx") - size < F.floor(F.lit(frac) * (F.col("series_len") - size))
    return samples.select(by, "seq", "ts", "x", "y", F.when(train, "train").otherwise("test").alias("split"))


def history_rows(rows: DataFrame, scaler: DataFrame, size: int = 12, cols: Sequence[str] = tuple(MODEL_FEATURES),
                 by: str = "station_id") -> DataFrame:
    """``rows`` with ``xv``, the scaled features of the ``size`` rows before each in its series,
    oldest first, and their number ``n_past``; where there are fewer, zeros come first."""
    scaled = apply_minmax(ft.time_index(rows, by), scaler, cols)
    step = F.array(*[F.coalesce(F.col(f"{c}_scaled"), F.lit(0.0)) for c in cols])
    past = with_history(scaled.select(*rows.columns, *[c for c in ("time_idx",) if c not in rows.columns], step.alias("_step")), size, F.col("_step"), "_past", by)
    none = F.array_repeat(F.lit(0.0), (size - F.size("_past")) * len(cols))
    return (past.withColumn("n_past", F.size("_past")).withColumn("xv", array_to_vector(F.concat(none, F.flatten("_past"))))
            .drop("_step", "_past"))


def sequence_regressor(max_iter: int = 30, max_depth: int = 5, seed: int = 42) -> GBTRegressor:
    """Boosted trees over the flattened history.  Trees split around sentinel inputs
    (a -9999 level in the history) instead of weighting them, as a linear model would."""
    return GBTRegressor(featuresCol="xv", labelCol="y", lossType="squared", maxIter=max_iter, maxDepth=max_depth,
                        maxBins=64, seed=seed)


def flatten_samples(samples: DataFrame) -> DataFrame:
    """``xv``: the history as one vector, oldest step first; a missing input is 0, so
    every sample is scored."""
    flat = F.transform(F.flatten("x"), lambda v: F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(0.0)))
    return samples.withColumn("xv", array_to_vector(flat))
