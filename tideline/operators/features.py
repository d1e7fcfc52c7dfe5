"""Forecasting features per station series: calendar, codes, lags, rolling means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators import series


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """``hour`` 0-23, ``month`` 1-12 and ``day_of_week`` with Monday = 0."""
    return df.withColumns({
        "hour": F.hour(ts).cast("long"),
        "month": F.month(ts).cast("long"),
        "day_of_week": F.weekday(ts).cast("long"),
    })


def threshold_distances(df: DataFrame) -> DataFrame:
    """Threshold minus current level; negative means the threshold is exceeded."""
    return df.withColumns({
        "dist_to_minor": F.col("minor_flood") - F.col("water_level_now"),
        "dist_to_major": F.col("major_flood") - F.col("water_level_now"),
    })


def lags_and_rolling(df: DataFrame, by: str = "station", roll_col: str = "rainfall", n: int = 3) -> DataFrame:
    """Level and rainfall one and two rows earlier, and the mean of ``roll_col`` over
    the current and ``n - 1`` previous rows (NULL unless all ``n`` rows exist with values).

    All computed by one bucketed pass ordered by (ts, seq) within ``by``.
    """
    d = series.with_buckets(df, [by], series.time_bucket("ts"))
    return _lags(d, by, roll_col, n).drop(series._BK)


def _lags(df: DataFrame, by: str = "station", roll_col: str = "rainfall", n: int = 3) -> DataFrame:
    """:func:`lags_and_rolling` of rows that lie in their buckets already, and stay there."""
    depth = max(2, n - 1)
    values = {"wl": F.col("water_level_now"), "rf": F.col("rainfall")}
    if roll_col not in ("rainfall",):
        values["rc"] = F.col(roll_col)
    d = series.with_neighbors(df, [by], ["ts", "seq"], None, values, depth=depth, position=True)
    rc = "rf" if roll_col == "rainfall" else "rc"
    terms = [F.col(roll_col)] + [F.col(f"{rc}_lag{k}") for k in range(1, n)]
    total = terms[0]
    complete = terms[0].isNotNull()
    for t in terms[1:]:
        total = total + t
        complete = complete & t.isNotNull()
    rolled = F.when(complete & (F.col("_pos") >= n - 1), total / F.lit(float(n)))
    out = d.withColumns({
        "water_level_lag1": F.col("wl_lag1"), "water_level_lag2": F.col("wl_lag2"),
        "rainfall_lag1": F.col("rf_lag1"), "rainfall_lag2": F.col("rf_lag2"),
        f"{roll_col}_roll{n}": rolled,
    })
    drop = [c for c in out.columns if c.startswith(("wl_lag", "rf_lag", "rc_lag"))] + ["_pos", "_n"]
    return out.drop(*drop)


def encode_entities(df: DataFrame, cols: Sequence[tuple[str, str]] = (("river", "river_id"), ("station", "station_id")),
                    names: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Zero-based codes in code-point order of the distinct names, those of the table ``names`` if given.

    Returns the coded rows and the code tables (one small dimension per column),
    which are saved beside models so that later runs reuse the same codes.
    """
    out = df
    tables = {}
    for name, code in cols:
        found = (df if names is None else names).select(name).filter(F.col(name).isNotNull()).distinct()
        table = series.sent(found.select(name, (F.row_number().over(Window.orderBy(name)) - 1).cast("long").alias(code)))
        tables[name] = table
        out = out.join(table, name, "left")
    return out, tables


def apply_codes(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    out = df
    for name, table in tables.items():
        out = out.join(table, name, "left")
    return out


def build_features(refined: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Calendar parts, entity codes, lags, rolling rainfall and threshold distances.

    Codes are fitted on all refined rows; the warm-up rows without
    ``water_level_lag1`` or ``rainfall_roll3`` are dropped.  The positions of the rows that
    stay come along as ``time_idx`` and ``series_len`` (see :func:`time_index`), so that
    splits and samples of the written features need not move and sort them again.
    """
    # The lags move the rows, so columns that a row gives by itself come after them.
    d = _lags(series.with_buckets(refined, ["station"], series.time_bucket("ts")))
    d = d.filter(F.col("water_level_lag1").isNotNull() & F.col("rainfall_roll3").isNotNull())
    d = series.with_neighbors(d, ["station"], ["ts", "seq"], None, position=True).drop(series._BK)
    d = d.withColumnsRenamed({"_pos": "time_idx", "_n": "series_len"})
    d, tables = encode_entities(d, names=refined)
    return threshold_distances(calendar_features(d)), tables


def entity_mapping(features: DataFrame) -> DataFrame:
    """Distinct (river, river_id, station, station_id) combinations present in the features."""
    return features.select("river", "river_id", "station", "station_id").distinct()


def jitter_target(df: DataFrame, width: float = 1e-4, seed: int = 42, col: str = "water_level_now") -> DataFrame:
    """Add noise u in [0, width) derived from ``seq`` alone, so reruns and
    repartitioning give the same values."""
    h = F.xxhash64(F.lit(seed), F.col("seq"))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)) * width
    return df.withColumn("water_level_jitter", F.col(col) + u)


def time_index(df: DataFrame, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """Zero-based position of each row within its series by (ts, seq), as ``time_idx``;
    also ``series_len``.

    ``indexed`` says that ``df`` has both already and still holds its series whole, as the
    rows of :func:`build_features` do: they stay as they are."""
    if indexed:
        return df
    base = df.drop(*[c for c in ("time_idx", "series_len") if c in df.columns])
    d = series.with_neighbors(base, [by], ["ts", "seq"], series.time_bucket("ts"), position=True)
    return d.withColumnRenamed("_pos", "time_idx").withColumnRenamed("_n", "series_len")


def chrono_split(df: DataFrame, frac: float = 0.8, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """First floor(frac * n) rows of each series are 'train', the rest 'test'."""
    d = time_index(df, by, indexed)
    train = F.col("time_idx") < F.floor(F.lit(frac) * F.col("series_len"))
    return d.withColumn("split", F.when(train, "train").otherwise("test"))


def index_cutoff_split(df: DataFrame, frac: float = 0.8, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """'train' where time_idx <= frac * (the series' highest time_idx)."""
    d = time_index(df, by, indexed)
    train = F.col("time_idx") <= F.lit(frac) * (F.col("series_len") - 1)
    return d.withColumn("split", F.when(train, "train").otherwise("test"))


def keep_long_series(df: DataFrame, min_rows: int = 50, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """Rows of series with at least ``min_rows`` rows (counts are a partial aggregate, unless ``indexed``)."""
    if indexed:
        return df.filter(F.col("series_len") >= min_rows)
    long_keys = df.groupBy(by).count().filter(F.col("count") >= min_rows).select(by)
    return df.join(series.sent(long_keys), by, "left_semi")


def stride_sample(df: DataFrame, over: int = 200, target: int = 100, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """Keep all rows of series up to ``over`` rows, else every (n div target)-th row from the first."""
    d = time_index(df, by, indexed)
    step = F.floor(F.col("series_len") / target)
    keep = (F.col("series_len") <= over) | (F.pmod(F.col("time_idx"), step) == 0)
    return d.filter(keep)


def pad_short_series(df: DataFrame, min_rows: int = 13, by: str = "station_id", indexed: bool = False) -> DataFrame:
    """Copies of each short series' first row at 1, 2, ... hours before it, flagged ``padded``."""
    d = time_index(df, by, indexed)
    firsts = d.filter((F.col("time_idx") == 0) & (F.col("series_len") < min_rows))
    copies = (firsts.withColumn("_k", F.explode(F.sequence(F.lit(1), (F.lit(min_rows) - F.col("series_len")).cast("int"))))
              .withColumn("ts", F.col("ts") - F.make_dt_interval(hours=F.col("_k")))
              .drop("_k").withColumn("padded", F.lit(True)))
    return d.withColumn("padded", F.lit(False)).unionByName(copies).drop("time_idx", "series_len")


def latest_window(df: DataFrame, size: int = 12, by: str = "station_id", value: str = "water_level_now", indexed: bool = False) -> DataFrame:
    """The newest ``size`` rows per series, oldest first, the oldest repeated at the
    start when the series is shorter; positions 1..size."""
    d = time_index(df, by, indexed).filter(F.col("time_idx") >= F.col("series_len") - size)
    start = F.greatest(F.col("series_len") - size, F.lit(0))
    offset = F.col("time_idx") - start
    pad = F.greatest(F.lit(size) - F.col("series_len"), F.lit(0))
    # the oldest kept row fills positions 1..pad+1, every other row one position
    reps = F.when(offset == 0, F.sequence(F.lit(1), (pad + 1).cast("int"))).otherwise(F.array((offset + pad + 1).cast("int")))
    return d.select(by, F.explode(reps).alias("pos"), "seq", value)
