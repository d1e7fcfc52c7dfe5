"""Jobs over the bulletin readings: cleaning, refinement, features and their reports.

Each public function takes ``(spark, root)`` where ``root`` is the folder holding
the input tables, and returns a DataFrame.  Shared stages (clean readings, refined
readings, features) are written once per run into the session's workspace and
read back, which cuts lineage and lets several reports reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import text as tx
from tideline.operators import cleaning, features as ft, refine, reports, series
from tideline.session import workspace
from tideline.sources.tables import MEASURE_FIELDS, THRESHOLD_FIELDS, read_raw_readings, read_table


# ---------------------------------------------------------------- shared stages

def typed(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of ``root``, typed and repaired within its file, written once per run."""
    ws = workspace(spark)
    return ws.materialize(("typed", root), lambda: cleaning.clean_files(read_raw_readings(spark, root)), "typed_readings")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings of ``root``, written once per run."""
    ws = workspace(spark)
    return ws.materialize(("readings", root), lambda: cleaning.clean_stations(typed(spark, root)), "readings")


def refined(spark: SparkSession, root: str) -> DataFrame:
    """Refined readings of ``root``: a filter of the written readings, so not written again."""
    return refine.refine_readings(readings(spark, root))


def features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of ``root`` (all reading columns plus derived ones), written once per run."""
    ws = workspace(spark)
    return ws.materialize(("features", root), lambda: ft.build_features(refined(spark, root))[0], "features")


FEATURE_COLUMNS = [
    "seq", "station_id", "river_id", "hour", "month", "day_of_week", "water_level_lag1", "water_level_lag2",
    "rainfall_lag1", "rainfall_lag2", "rainfall_roll3", "dist_to_minor", "dist_to_major", "water_level_now",
]


# ---------------------------------------------------------------- whole jobs

def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job: raw rows (declared all-text schema) to the readings table.

    Also writes a one-row report with the number of rows dropped for an
    unreadable timestamp.
    """
    ws = workspace(spark)
    table = readings(spark, root)
    report = typed(spark, root).agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("ts").isNull()).alias("dropped_null_ts"))
    report.write.json(ws.fresh("reports", "readings_dropped"))
    return table.select(*cleaning.READING_COLUMNS)


def refine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Whole refinement job: writes the refined table, the funnel and stations per river."""
    ws = workspace(spark)
    table = ws.materialize(("refined", root), lambda: refined(spark, root), "refined")
    refine.filter_funnel(readings(spark, root)).write.json(ws.fresh("reports", "filter_funnel"))
    refine.stations_per_river(table).write.parquet(ws.fresh("reports", "stations_per_river"))
    return table.select("seq", "ts", "river", "station", "water_level_now", "rainfall", "remarks", "flow_trend")


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Whole feature job: writes the features table and the entity mapping beside it."""
    ws = workspace(spark)
    feats = features(spark, root)
    ft.entity_mapping(feats).write.parquet(ws.fresh("tables", "entity_mapping"))
    return feats.select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- cleaning steps

def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_readings(spark, root)
    return cleaning.coerce_numeric(raw).select("seq", *MEASURE_FIELDS)


def build_timestamps(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_readings(spark, root)
    return cleaning.build_timestamps(raw).select("seq", "ts")


def fill_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_dates(read_raw_readings(spark, root)).select("seq", "date")


def fill_basin(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_basin(read_raw_readings(spark, root)).select("seq", "river")


def recover_station_names(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.recover_station_names(read_raw_readings(spark, root)).select("seq", "station")


def repair_shifted_columns(spark: SparkSession, root: str) -> DataFrame:
    cols = ["alert_level", "minor_flood", "major_flood", "water_level_prev", "water_level_now", "remarks", "flow_trend"]
    return cleaning.repair_shifted_columns(read_raw_readings(spark, root)).select("seq", *cols, "shifted")


def _typed_before_thresholds(spark: SparkSession, root: str) -> DataFrame:
    d = cleaning.typed_readings(read_raw_readings(spark, root))
    d = cleaning.fill_basin(d)
    return d.withColumn("station", tx.strip("station"))


def impute_thresholds_mode(spark: SparkSession, root: str) -> DataFrame:
    d = cleaning.impute_thresholds_mode(_typed_before_thresholds(spark, root))
    return d.select("seq", *THRESHOLD_FIELDS)


def zero_fill_rainfall(spark: SparkSession, root: str) -> DataFrame:
    d = cleaning.coerce_numeric(read_raw_readings(spark, root), ["rainfall"])
    return cleaning.zero_fill(d).select("seq", "rainfall")


def classify_flood_status(spark: SparkSession, root: str) -> DataFrame:
    d = cleaning.impute_thresholds_mode(_typed_before_thresholds(spark, root))
    return cleaning.classify_flood_status(d).select("seq", "remarks")


def flow_trend(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).select("seq", "flow_trend")


def impute_rainfall_from_peers(spark: SparkSession, root: str) -> DataFrame:
    from tideline.operators import panel
    d = cleaning.clean_stations(typed(spark, root), fill_rain=False)
    return panel.impute_rainfall_from_peers(d).select("seq", "rainfall", "imputed")


def impute_threshold_from_max(spark: SparkSession, root: str) -> DataFrame:
    from tideline.operators import panel
    return panel.impute_threshold_from_max(readings(spark, root)).select("seq", "minor_flood", "major_flood")


# ---------------------------------------------------------------- filters and audits

def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return refine.drop_incomplete(readings(spark, root), ["water_level_now"]).select("seq")


def filter_physical_bounds(spark: SparkSession, root: str) -> DataFrame:
    return refine.filter_physical_bounds(readings(spark, root)).select("seq")


def drop_unknown_entities(spark: SparkSession, root: str) -> DataFrame:
    return refine.drop_unknown_entities(readings(spark, root)).select("seq")


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    return refine.filter_funnel(readings(spark, root))


def stations_per_river(spark: SparkSession, root: str) -> DataFrame:
    return refine.stations_per_river(refined(spark, root))


def approx_stations_per_river(spark: SparkSession, root: str) -> DataFrame:
    return refine.approx_stations_per_river(refined(spark, root))


def lost_entities(spark: SparkSession, root: str) -> DataFrame:
    return refine.lost_entities(readings(spark, root), refined(spark, root))


def null_inf_profile(spark: SparkSession, root: str) -> DataFrame:
    return refine.null_inf_profile(readings(spark, root).select(*cleaning.READING_COLUMNS))


def sort_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings in river, station, ts, seq order (NULLs last), numbered by ``pos`` and
    written as one ordered export.

    ``pos`` comes from a range-partitioned global sort plus per-partition offsets
    (:func:`tideline.operators.series.with_global_rank`), so no single task sorts
    the whole table.  The numbered rows still lie in that order, one range a file, so
    they are written as they are.
    """
    ws = workspace(spark)
    d = readings(spark, root).select("seq", "river", "station", "ts")
    keys = [F.col("river").asc_nulls_last(), F.col("station").asc_nulls_last(),
            F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last()]
    numbered = series.with_global_rank(d, keys, "pos").select("pos", "seq", "river", "station", "ts")
    target = ws.fresh("exports", "sorted_readings")
    numbered.write.parquet(target)
    return spark.read.parquet(target)


def daily_station_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_station_summary(refined(spark, root))


def flood_episodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.flood_episodes(readings(spark, root))


def approx_level_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_level_quantiles(refined(spark, root))


# ---------------------------------------------------------------- features and their reports

def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.calendar_features(readings(spark, root)).select("seq", "hour", "month", "day_of_week")


def threshold_distances(spark: SparkSession, root: str) -> DataFrame:
    return ft.threshold_distances(readings(spark, root)).select("seq", "dist_to_minor", "dist_to_major")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    d = ft.lags_and_rolling(refined(spark, root))
    return d.select("seq", "water_level_lag1", "water_level_lag2", "rainfall_lag1", "rainfall_lag2")


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return ft.lags_and_rolling(refined(spark, root)).select("seq", "rainfall_roll3")


def encode_entities(spark: SparkSession, root: str) -> DataFrame:
    coded, _ = ft.encode_entities(refined(spark, root))
    return coded.select("seq", "river_id", "station_id")


def entity_mapping(spark: SparkSession, root: str) -> DataFrame:
    return ft.entity_mapping(features(spark, root))


def rainfall_response(spark: SparkSession, root: str) -> DataFrame:
    """Does heavy rain raise the river?  Mean level change and share of rising
    readings for readings with more than 50 mm of rain against the rest."""
    return reports.rainfall_response(features(spark, root))


def rain_level_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.rain_level_correlation(features(spark, root))


def top_rises(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_rises(features(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_summary(features(spark, root))


def time_index(spark: SparkSession, root: str) -> DataFrame:
    return ft.time_index(features(spark, root), indexed=True).select("seq", "time_idx")


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    return ft.chrono_split(features(spark, root), indexed=True).select("seq", "split")


def index_cutoff_split(spark: SparkSession, root: str) -> DataFrame:
    return ft.index_cutoff_split(features(spark, root), indexed=True).select("seq", "split")


def keep_long_series(spark: SparkSession, root: str) -> DataFrame:
    return ft.keep_long_series(features(spark, root), indexed=True).select("seq")


def stride_sample(spark: SparkSession, root: str) -> DataFrame:
    return ft.stride_sample(features(spark, root), indexed=True).select("station_id", "seq", "ts", "water_level_now")


def pad_short_series(spark: SparkSession, root: str) -> DataFrame:
    return ft.pad_short_series(features(spark, root), indexed=True).select("station_id", "ts", "seq", "water_level_now", "padded")


def latest_window(spark: SparkSession, root: str) -> DataFrame:
    return ft.latest_window(features(spark, root), indexed=True).select(
        "station_id", F.col("pos").cast("int").alias("pos"), "seq", "water_level_now")


def jitter_target(spark: SparkSession, root: str) -> DataFrame:
    return ft.jitter_target(features(spark, root)).select("seq", "water_level_jitter")


# ---------------------------------------------------------------- panels

def hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Complete hourly grid per station with interpolated gaps; written as a table."""
    from tideline.operators import panel
    ws = workspace(spark)
    return ws.materialize(("hourly", root), lambda: panel.hourly_panel(refined(spark, root), stage=workspace(spark).stage), "hourly_panel")


def upsert_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the clean readings into a lasting readings table by (station, ts), the highest
    ``seq`` winning, and return its current rows.

    ``table`` is the table's folder, one of this run's own by default; a later session merges
    into what it finds there.  A merge appends only rows that are new or newer, so loading a
    bulletin again writes nothing, and a merge that is stopped can simply run again.
    """
    table = table or workspace(spark).path("tables", "readings_by_station_and_time")
    merge_readings(spark, table, readings(spark, root).select("station", "ts", "seq", "water_level_now", "rainfall"))
    return current_readings(spark, table)


def merge_readings(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Append to ``table`` what ``updates`` change, by month, so that a merge reads only their months."""
    from tideline.operators import panel
    month = F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("none"))
    updates = updates.withColumn("month", month)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        stored = spark.read.schema(updates.schema).parquet(table).join(F.broadcast(updates.select("month").distinct()), "month", "left_semi")
        updates = panel.changes(stored, updates)
    else:
        updates = panel.upsert_readings(None, updates)
    updates.repartition("month", F.pmod(F.xxhash64("station"), F.lit(8))).write.mode("append").partitionBy("month").parquet(table)


def current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each station and time in a table written by :func:`merge_readings`."""
    from tideline.operators import panel
    return panel.upsert_readings(None, spark.read.parquet(table).drop("month"))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reasons per reading; valid rows and the quarantine are written to separate tables."""
    from tideline.operators import panel
    ws = workspace(spark)
    checked = ws.stage(panel.validate_readings(readings(spark, root), read_table(spark, root, "gauge_stations")),
                       "validated")
    checked.filter("valid").drop("reasons", "valid").write.parquet(ws.fresh("tables", "valid_readings"))
    checked.filter("NOT valid").write.parquet(ws.fresh("tables", "quarantine"))
    return checked.select("seq", "valid", "reasons")


# ---------------------------------------------------------------- DuckDB statements of the cleaning steps
# Each states one step's result over the raw table view ``bulletin_rows`` on its
# own terms (no shared code with the Spark job); tests compare the two.

def _measure_sql(c: str) -> str:
    stripped = f"regexp_replace(trim({c}), '[^0-9.\\-]', '', 'g')"
    return (f"CASE WHEN lower(trim({c})) IN ('', 'na', 'n.a', 'n.a.', '-', 'nan') THEN NULL "
            f"ELSE TRY_CAST({stripped} AS DOUBLE) END")


def _numeric_sql(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)"


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '[\\s\\pZ\\x{{85}}]*'))"


COERCE_NUMERIC_SQL = "SELECT seq, " + ", ".join(
    f"{_measure_sql(c)} AS {c}" for c in MEASURE_FIELDS) + " FROM bulletin_rows"

_SHIFTED = (f"({_numeric_sql('remarks')} OR ({_blank_sql('alert_level')} AND {_numeric_sql('minor_flood')} "
            f"AND {_numeric_sql('major_flood')} AND {_numeric_sql('water_level_prev')}))")

REPAIR_SHIFTED_COLUMNS_SQL = f"""
SELECT seq,
       CASE WHEN s THEN minor_flood ELSE alert_level END AS alert_level,
       CASE WHEN s THEN major_flood ELSE minor_flood END AS minor_flood,
       CASE WHEN s THEN water_level_prev ELSE major_flood END AS major_flood,
       CASE WHEN s THEN water_level_now ELSE water_level_prev END AS water_level_prev,
       CASE WHEN s THEN remarks ELSE water_level_now END AS water_level_now,
       CASE WHEN s THEN flow_trend ELSE remarks END AS remarks,
       CASE WHEN s THEN NULL ELSE flow_trend END AS flow_trend,
       s AS shifted
FROM (SELECT *, {_SHIFTED} AS s FROM bulletin_rows)
"""

ZERO_FILL_RAINFALL_SQL = f"""
SELECT seq, CASE WHEN r IS NULL OR isinf(r) OR isnan(r) THEN 0.0 ELSE r END AS rainfall
FROM (SELECT seq, {_measure_sql('rainfall')} AS r FROM bulletin_rows)
"""

FILL_BASIN_SQL = f"""
SELECT seq,
       last_value(CASE WHEN NOT {_blank_sql('river_basin')} THEN river_basin END IGNORE NULLS)
         OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS river
FROM bulletin_rows
"""

_DEG = "'°'"

RECOVER_STATION_NAMES_SQL = f"""
WITH r AS (
  SELECT seq, station, unit, river,
         coalesce(contains(unit, {_DEG}), false) AS uh, coalesce(contains(station, {_DEG}), false) AS sh,
         coalesce(contains(river, {_DEG}), false) AS rh
  FROM bulletin_rows),
p AS (
  SELECT seq,
    CASE WHEN uh AND NOT sh AND NOT {_numeric_sql('station')} AND NOT {_blank_sql('station')} THEN trim(unit)
         WHEN sh AND NOT rh AND NOT {_numeric_sql('river')} AND NOT {_blank_sql('river')} THEN trim(station) END AS coord,
    CASE WHEN uh AND NOT sh AND NOT {_numeric_sql('station')} AND NOT {_blank_sql('station')} THEN trim(station)
         WHEN sh AND NOT rh AND NOT {_numeric_sql('river')} AND NOT {_blank_sql('river')} THEN trim(river) END AS name
  FROM r),
learned AS (SELECT coord, arg_max(name, seq) AS name FROM p WHERE coord IS NOT NULL GROUP BY coord),
s2 AS (
  SELECT seq,
    CASE WHEN {_numeric_sql('station')} AND NOT {_numeric_sql('river')}
         THEN CASE WHEN {_blank_sql('river')} THEN NULL ELSE river END
         ELSE station END AS st
  FROM r)
SELECT s2.seq, CASE WHEN coalesce(contains(s2.st, {_DEG}), false) AND learned.name IS NOT NULL
                    THEN learned.name ELSE s2.st END AS station
FROM s2 LEFT JOIN learned ON trim(s2.st) = learned.coord
"""


def station_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data quality per (trimmed) station name over every raw row: unreadable
    timestamps, shifted layout, missing and out-of-bounds levels."""
    typed = cleaning.typed_readings(read_raw_readings(spark, root)).withColumn("station", tx.strip("station"))
    return reports.station_quality(typed)
