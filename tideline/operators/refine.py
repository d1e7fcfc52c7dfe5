"""Refinement filters over clean readings and the audits that explain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import text as tx


def incomplete_predicate(cols: Sequence[str]):
    """True for rows where any of ``cols`` is NULL, NaN or infinite."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | tx.is_missing_number(F.col(c))
    return bad


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("water_level_now",)) -> DataFrame:
    """Drop rows with a missing or infinite value in any of ``cols``."""
    return df.filter(~incomplete_predicate(cols))


def physical_bounds_predicate(max_level: float = 100.0, max_rain: float = 500.0):
    """Inclusive upper bounds on level and rainfall; a NULL fails."""
    return F.coalesce((F.col("water_level_now") <= max_level) & (F.col("rainfall") <= max_rain), F.lit(False))


def filter_physical_bounds(df: DataFrame, max_level: float = 100.0, max_rain: float = 500.0) -> DataFrame:
    """Keep rows with level <= max_level and rainfall <= max_rain; no lower bound."""
    return df.filter(physical_bounds_predicate(max_level, max_rain))


def known_entity_predicate():
    """Station present, not blank, not 'nan' in any case and not exactly 'Unknown'; river present."""
    st = F.col("station")
    ok_station = ~tx.is_blank(st) & (F.lower(tx.strip(st)) != "nan") & (tx.strip(st) != "Unknown")
    return F.coalesce(ok_station & ~tx.is_blank("river"), F.lit(False))


def drop_unknown_entities(df: DataFrame) -> DataFrame:
    """Drop rows whose station or river is missing or a placeholder."""
    return df.filter(known_entity_predicate())


REFINEMENT_STAGES = [
    ("missing_target", lambda: ~incomplete_predicate(["water_level_now"])),
    ("physical_bounds", lambda: physical_bounds_predicate()),
    ("unknown_entities", lambda: known_entity_predicate()),
]


def refine_readings(readings: DataFrame) -> DataFrame:
    """Apply the three refinement filters in order."""
    keep = F.lit(True)
    for _, pred in REFINEMENT_STAGES:
        keep = keep & pred()
    return readings.filter(keep)


def filter_funnel(readings: DataFrame) -> DataFrame:
    """Rows entering, kept and dropped by each successive refinement filter.

    One pass: each stage's kept count is a ``count_if`` of the cumulative
    predicate, then the counts are unpivoted into one row per stage.
    """
    cumulative = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("k0")]
    for i, (_, pred) in enumerate(REFINEMENT_STAGES, start=1):
        cumulative = cumulative & pred()
        aggs.append(F.count_if(cumulative).alias(f"k{i}"))
    counts = readings.agg(*aggs)
    stages = F.array(*[
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"),
                 F.col(f"k{i - 1}").alias("rows_in"), F.col(f"k{i}").alias("rows_kept"))
        for i, (name, _) in enumerate(REFINEMENT_STAGES, start=1)
    ])
    return (counts.select(F.inline(stages))
            .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))
            .select(F.col("stage_no").cast("int"), "stage", F.col("rows_in").cast("long"),
                    F.col("rows_kept").cast("long"), F.col("rows_dropped").cast("long")))


def stations_per_river(df: DataFrame) -> DataFrame:
    """Exact distinct station texts and rows per river text."""
    return df.groupBy("river").agg(F.count_distinct("station").alias("n_stations"), F.count(F.lit(1)).alias("n_rows"))


def approx_stations_per_river(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct stations per river: exact up to ten, above that a HyperLogLog++ estimate
    with ``rsd`` relative error."""
    pairs = df.filter(F.col("station").isNotNull()).groupBy("river", "station").count()
    counts = pairs.groupBy("river").agg(F.count(F.lit(1)).alias("_exact"), F.approx_count_distinct("station", rsd=rsd).alias("_sketch"))
    found = df.select("river").distinct().join(counts.withColumnRenamed("river", "_river"), F.col("river").eqNullSafe(F.col("_river")), "left")
    n = F.when(F.col("_exact") > 10, F.col("_sketch")).otherwise(F.coalesce("_exact", F.lit(0)))
    return found.select("river", n.cast("long").alias("n_stations_approx"))


def lost_entities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations and rivers present before refinement and absent after it."""
    st_before = (before.filter(F.col("station").isNotNull()).groupBy("station")
                 .agg(F.count(F.lit(1)).alias("rows_before"),
                      F.count_if(F.col("water_level_now").isNull()).alias("missing_target")))
    st_after = after.select("station").filter(F.col("station").isNotNull()).distinct()
    lost_st = st_before.join(st_after, "station", "left_anti").select(
        F.lit("station").alias("kind"), F.col("station").alias("name"), "rows_before", "missing_target",
        F.lit(None).cast("long").alias("stations_before"), F.lit(None).cast("long").alias("stations_after"))
    rv_before = (before.filter(F.col("river").isNotNull()).groupBy("river")
                 .agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("station").alias("stations_before")))
    rv_after = after.select("river").filter(F.col("river").isNotNull()).distinct()
    lost_rv = rv_before.join(rv_after, "river", "left_anti").select(
        F.lit("river").alias("kind"), F.col("river").alias("name"), "rows_before",
        F.lit(None).cast("long").alias("missing_target"), "stations_before", F.lit(0).cast("long").alias("stations_after"))
    return lost_st.unionByName(lost_rv)


def null_inf_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing) and infinities per DOUBLE column."""
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        is_double = field.dataType.typeName() in ("double", "float")
        null_cond = (c.isNull() | F.isnan(c)) if is_double else c.isNull()
        aggs.append(F.count_if(null_cond).alias(f"_null_{i}"))
        if is_double:
            aggs.append(F.count_if(F.abs(c) == float("inf")).alias(f"_inf_{i}"))
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col(f"_null_{i}").cast("long").alias("n_null"),
            (F.col(f"_inf_{i}") if is_double else F.lit(None)).cast("long").alias("n_inf"),
            F.col("_n_rows").cast("long").alias("n_rows")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
