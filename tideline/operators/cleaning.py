"""Cleaning of raw bulletin readings: repair, typing, imputation and labels.

Each function takes and returns a DataFrame and keeps every input row unless its
docstring says otherwise.  ``seq`` is the stable row key; order within a bulletin
file is ``seq`` order and order within a station is ``(ts, seq)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import text as tx
from tideline.operators import series
from tideline.sources.tables import MEASURE_FIELDS, THRESHOLD_FIELDS

DEGREE = "°"


def recover_station_names(raw: DataFrame) -> DataFrame:
    """Repair rows whose ``station`` holds a coordinate or a number.

    1. Learn coordinate -> name pairs: a coordinate in ``unit`` names the station
       text, else a coordinate in ``station`` names the river text (names must be
       neither numeric nor blank).  The pair of the highest ``seq`` wins.
    2. A numeric station takes the river text when that is not numeric (NULL when
       the river is blank).
    3. A station holding a learned coordinate takes the learned name.
    """
    unit_has = F.coalesce(F.col("unit").contains(DEGREE), F.lit(False))
    station_has = F.coalesce(F.col("station").contains(DEGREE), F.lit(False))
    river_has = F.coalesce(F.col("river").contains(DEGREE), F.lit(False))
    good_station = ~tx.is_numeric_text("station") & ~tx.is_blank("station")
    good_river = ~tx.is_numeric_text("river") & ~tx.is_blank("river")
    pairs = raw.select(
        "seq",
        F.when(unit_has & ~station_has & good_station, F.trim("unit"))
        .when(station_has & ~river_has & good_river, F.trim("station")).alias("coord"),
        F.when(unit_has & ~station_has & good_station, F.trim("station"))
        .when(station_has & ~river_has & good_river, F.trim("river")).alias("name"),
    ).filter(F.col("coord").isNotNull())
    learned = pairs.groupBy("coord").agg(F.max_by("name", "seq").alias("learned_name"))

    stage2 = F.when(tx.is_numeric_text("station") & ~tx.is_numeric_text("river"),
                    tx.blank_to_null("river")).otherwise(F.col("station"))
    staged = raw.withColumn("station", stage2)
    learned = series.sent(learned)
    joined = staged.join(learned, F.trim(staged["station"]) == learned["coord"], "left")
    fixed = F.when(F.coalesce(F.col("station").contains(DEGREE), F.lit(False)) & F.col("learned_name").isNotNull(),
                   F.col("learned_name")).otherwise(F.col("station"))
    return joined.withColumn("station", fixed).drop("coord", "learned_name")


_SHIFT_CHAIN = ["alert_level", "minor_flood", "major_flood", "water_level_prev", "water_level_now", "remarks", "flow_trend"]


def repair_shifted_columns(raw: DataFrame) -> DataFrame:
    """Move values one column left where the bulletin layout shifted them right.

    A row is shifted when ``remarks`` is numeric, or ``alert_level`` is blank while
    minor, major and previous levels are numeric.  All reads use original values.
    Adds ``shifted``.
    """
    shifted = tx.is_numeric_text("remarks") | (
        tx.is_blank("alert_level") & tx.is_numeric_text("minor_flood")
        & tx.is_numeric_text("major_flood") & tx.is_numeric_text("water_level_prev"))
    out = raw.withColumn("shifted", shifted)
    moved = {}
    for i, c in enumerate(_SHIFT_CHAIN):
        nxt = F.col(_SHIFT_CHAIN[i + 1]) if i + 1 < len(_SHIFT_CHAIN) else F.lit(None).cast("string")
        moved[c] = F.when(F.col("shifted"), nxt).otherwise(F.col(c))
    return out.withColumns(moved)


def _file_fills(raw: DataFrame, dates: bool, basin: bool) -> DataFrame:
    """Date and basin fills within each source file in ``seq`` order, in one pass."""
    d, values = raw, {}
    if dates:
        values["rd"] = F.when(tx.parse_date_text("date").isNotNull(), F.col("date"))
    if basin:
        values["basin"] = tx.blank_to_null("river_basin")
    filled = series.with_fills(d, ["source"], ["seq"], series.seq_bucket("seq"), values, forward=True, backward=dates)
    if dates:
        # The latest readable date at or before a row is its own, if that is readable.
        new_date = F.coalesce(F.col("rd_prev"), tx.epoch_date_from_source("source"), F.col("rd_next"))
        filled = filled.withColumn("date", new_date).drop("rd_prev", "rd_next")
    if basin:
        filled = filled.withColumn("river", F.col("basin_prev")).drop("basin_prev")
    if "basin_next" in filled.columns:
        filled = filled.drop("basin_next")
    return filled


def fill_dates(raw: DataFrame) -> DataFrame:
    """Recover missing bulletin dates within each source file.

    A date is missing when blank or unreadable.  It takes the nearest preceding
    readable date of the same source (``seq`` order), else the UTC date of the
    epoch in the file name, else the nearest following readable date.
    """
    return _file_fills(raw, dates=True, basin=False)


def coerce_numeric(df: DataFrame, cols: Sequence[str] = tuple(MEASURE_FIELDS)) -> DataFrame:
    """Type measure texts as DOUBLE; sentinels and unreadable values become NULL."""
    return df.withColumns({c: tx.parse_measure(c) for c in cols})


def build_timestamps(df: DataFrame, date_col: str = "date", time_col: str = "time") -> DataFrame:
    """Add ``ts`` (TIMESTAMP_NTZ) from date and time texts; NULL when unreadable."""
    return df.withColumn("ts", tx.build_timestamp(date_col, time_col))


def fill_basin(raw: DataFrame) -> DataFrame:
    """Carry ``river_basin`` down to later rows of the same source; result in ``river``."""
    return _file_fills(raw, dates=False, basin=True)


def impute_thresholds_mode(df: DataFrame, cols: Sequence[str] = tuple(THRESHOLD_FIELDS), by: str = "station",
                           known: DataFrame | None = None) -> DataFrame:
    """Fill each NULL threshold with its station's most frequent value (ties: smallest),
    among the rows of ``known`` if given.

    All columns are counted in one map-side-combined aggregate on (station,
    column, value), so a hot station costs partial aggregates, never a group in one
    task, and the modes come back in a single join.
    """
    stacked = (df if known is None else known).select(by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).alias("_x")) for i, c in enumerate(cols)])))
    counts = stacked.filter(F.col("_x").isNotNull()).groupBy(by, "_c", "_x").count()
    modes = counts.groupBy(by).agg(*[
        F.max_by(F.col("_x"), F.when(F.col("_c") == i, F.struct(F.col("count"), -F.col("_x")))).alias(f"_mode_{c}")
        for i, c in enumerate(cols)])
    out = series._null_safe_join(df, series.sent(modes), [by])
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}")) for c in cols}).drop(
        *[f"_mode_{c}" for c in cols])


def zero_fill(df: DataFrame, cols: Sequence[str] = ("rainfall",)) -> DataFrame:
    """Infinite values become missing, then missing values become 0.0."""
    return df.withColumns({c: F.coalesce(tx.finite_or_null(F.col(c)), F.lit(0.0)) for c in cols})


def classify_flood_status(df: DataFrame) -> DataFrame:
    """``remarks`` becomes 'major flood', 'minor flood' or 'normal'.

    A comparison with a NULL is false, so a NULL level or thresholds give
    'normal'; ``alert_level`` plays no part.
    """
    level = F.col("water_level_now")
    status = (F.when(F.coalesce(level >= F.col("major_flood"), F.lit(False)), "major flood")
              .when(F.coalesce(level >= F.col("minor_flood"), F.lit(False)), "minor flood")
              .otherwise("normal"))
    return df.withColumn("remarks", status)


def flow_trend(df: DataFrame, by: str = "station", level: str = "water_level_now") -> DataFrame:
    """'rising' / 'falling' against the station's previous row by (ts, seq), else 'normal'."""
    d = series.with_neighbors(df, [by], ["ts", "seq"], series.time_bucket("ts"), {"lv": F.col(level)}, depth=1)
    prev = F.col("lv_lag1")
    trend = (F.when(F.col(level) > prev, "rising").when(F.col(level) < prev, "falling").otherwise("normal"))
    return d.withColumn("flow_trend", trend).drop("lv_lag1")


READING_COLUMNS = [
    "seq", "ts", "river", "station", "unit", "alert_level", "minor_flood", "major_flood",
    "water_level_prev", "water_level_now", "remarks", "flow_trend", "rainfall", "source",
]


def clean_readings(raw: DataFrame, fill_rain: bool = True, stage=None) -> DataFrame:
    """The whole cleaning chain from raw text rows to typed, labelled readings.

    First :func:`clean_files`, then :func:`clean_stations`.  ``stage(df, name)`` may write
    the per-file stage to a table and return it read back, so that the per-station stage
    starts from a short lineage.
    """
    d = clean_files(raw)
    return clean_stations(d if stage is None else stage(d, "typed_readings"), fill_rain)


def clean_files(raw: DataFrame) -> DataFrame:
    """Steps within a bulletin file: station recovery, shift repair, date and basin fill,
    numeric typing and timestamps.  Every row stays; ``ts`` is NULL where unreadable.

    ``river`` is the filled basin label and ``station`` is trimmed.  The bulletin's own remarks
    and trend are left out: :func:`clean_stations` works both out from the levels.
    """
    d = recover_station_names(raw)
    d = repair_shifted_columns(d)
    d = coerce_numeric(d)
    d = _file_fills(d, dates=True, basin=True)
    d = build_timestamps(d)
    return d.withColumn("station", tx.strip("station")).drop("shifted", "river_basin", "date", "time", "remarks", "flow_trend")


def clean_stations(typed: DataFrame, fill_rain: bool = True) -> DataFrame:
    """Steps within a station for rows with a timestamp: flow trend, threshold modes,
    rainfall zero fill and flood status.  Rows without one count for the modes only.

    ``fill_rain=False`` leaves missing rainfall NULL for peer imputation.
    """
    d = flow_trend(typed.filter(F.col("ts").isNotNull()))
    d = impute_thresholds_mode(d, known=typed)
    if fill_rain:
        d = zero_fill(d)
    return classify_flood_status(d).select(*READING_COLUMNS)


def typed_readings(raw: DataFrame) -> DataFrame:
    """Cleaning up to (and including) timestamps, keeping every row; for audits."""
    d = recover_station_names(raw)
    d = repair_shifted_columns(d)
    d = fill_dates(d)
    d = coerce_numeric(d)
    return build_timestamps(d)
