"""Reports over readings and features: rain response, summaries, episodes, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators import series


def with_level_delta(features: DataFrame) -> DataFrame:
    """``wl_delta``: level minus the previous reading's level."""
    return features.withColumn("wl_delta", F.col("water_level_now") - F.col("water_level_lag1"))


def rainfall_response(features: DataFrame, heavy_mm: float = 50.0) -> DataFrame:
    """Mean level change, share of rising readings and count of deltas, by heavy rain."""
    d = with_level_delta(features).withColumn(
        "is_heavy_rain", F.coalesce(F.col("rainfall") > heavy_mm, F.lit(False)))
    return d.groupBy("is_heavy_rain").agg(
        F.avg("wl_delta").alias("avg_increase"),
        (F.lit(100.0) * F.count_if(F.col("flow_trend") == "rising") / F.count(F.lit(1))).alias("rising_probability"),
        F.count("wl_delta").alias("count"),
    )


def rain_level_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of rainfall with ``wl_delta`` over complete pairs.

    Written with population moments so a constant column gives NULL, not an error.
    """
    d = with_level_delta(features).filter(F.col("rainfall").isNotNull() & F.col("wl_delta").isNotNull())
    agg = d.agg(F.covar_pop("rainfall", "wl_delta").alias("cov"), F.stddev_pop("rainfall").alias("sx"),
                F.stddev_pop("wl_delta").alias("sy"), F.count(F.lit(1)).alias("n"))
    corr = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("cov") / (F.col("sx") * F.col("sy")))
    return agg.select(corr.alias("correlation"), F.col("n").cast("long").alias("n"))


def top_rises(features: DataFrame, k: int = 5, heavy_mm: float = 50.0) -> DataFrame:
    """The ``k`` largest level rises during heavy rain; ties by smaller ``seq``."""
    d = with_level_delta(features).filter((F.col("rainfall") > heavy_mm) & F.col("wl_delta").isNotNull())
    top = d.orderBy(F.desc("wl_delta"), F.asc("seq")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("wl_delta"), F.asc("seq"))).cast("int").alias("rank"),
                      "seq", "station_id", "rainfall", "wl_delta")


def coverage_summary(features: DataFrame, min_rows: int = 50, by: str = "station_id") -> DataFrame:
    """Rows, first and last timestamp per series, flagging series shorter than ``min_rows``."""
    return features.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).withColumn("too_short", F.col("n_rows") < min_rows)


def daily_station_summary(readings: DataFrame) -> DataFrame:
    """Per station and calendar day: count, level range and mean, largest rainfall."""
    return readings.groupBy("station", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("water_level_now").alias("min_level"),
        F.max("water_level_now").alias("max_level"), F.avg("water_level_now").alias("mean_level"),
        F.max("rainfall").alias("max_rain"))


FLOOD_STATES = ["minor flood", "major flood"]


def flood_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flood-status readings per station.

    Gaps-and-islands: a row's position in the station minus its position among the
    station's flood rows is constant along a run, so each run is one group of an
    ordinary (partially aggregated) ``groupBy``.
    """
    dealt = series.with_buckets(readings, ["station"], series.time_bucket("ts"))
    pos = series.with_neighbors(dealt, ["station"], ["ts", "seq"], None, position=True)
    flood = pos.filter(F.col("remarks").isin(FLOOD_STATES)).withColumnRenamed("_pos", "_all_pos").drop("_n")
    flood = series.with_neighbors(flood, ["station"], ["ts", "seq"], None, position=True)
    runs = flood.withColumn("_run", F.col("_all_pos") - F.col("_pos"))
    return runs.groupBy("station", "_run").agg(
        F.min_by("seq", F.struct("ts", "seq")).alias("first_seq"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_readings"), F.max("water_level_now").alias("peak_level"),
        F.max(F.col("remarks") == "major flood").alias("reached_major"),
    ).drop("_run")


def approx_level_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the level per station (Greenwald-Khanna sketch,
    rank error about 1/accuracy of the station's rows)."""
    q = F.percentile_approx("water_level_now", [0.5, 0.9, 0.99], accuracy)
    return readings.filter(F.col("water_level_now").isNotNull()).groupBy("station").agg(q.alias("_q")).select(
        "station", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def station_quality(typed: DataFrame, bounds=(-100.0, 100.0), by: str = "station") -> DataFrame:
    """Per station: rows, rows without a readable timestamp, rows the layout shifted,
    missing levels, levels outside ``bounds`` (sentinels such as -9999) and the share
    of rows with any of these problems.

    ``typed`` is cleaning up to timestamps (every raw row kept, with ``shifted``).
    One grouped aggregate, combined map-side, so a station with a third of all rows
    costs partial counts, not one task.
    """
    level = F.col("water_level_now")
    no_ts = F.col("ts").isNull()
    missing = level.isNull()
    outside = ~missing & ~level.between(*bounds)
    any_bad = no_ts | F.col("shifted") | missing | outside
    out = typed.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(no_ts).alias("n_no_timestamp"),
        F.count_if(F.col("shifted")).alias("n_shifted"), F.count_if(missing).alias("n_missing_level"),
        F.count_if(outside).alias("n_outside_bounds"), F.count_if(any_bad).alias("_bad"))
    return out.select(by, F.col("n_rows").cast("long"), F.col("n_no_timestamp").cast("long"),
                      F.col("n_shifted").cast("long"), F.col("n_missing_level").cast("long"),
                      F.col("n_outside_bounds").cast("long"), (F.col("_bad") / F.col("n_rows")).alias("problem_share"))
