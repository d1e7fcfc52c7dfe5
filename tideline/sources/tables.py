"""Readers for the bulletin tables and the declared layouts they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fifteen text fields of a raw bulletin reading, in file order.
RAW_READING_FIELDS = [
    "date", "time", "river_basin", "river", "station", "unit",
    "alert_level", "minor_flood", "major_flood", "water_level_prev", "water_level_now",
    "remarks", "flow_trend", "rainfall", "source",
]

# Measure fields that are typed as numbers by cleaning.
MEASURE_FIELDS = ["alert_level", "minor_flood", "major_flood", "water_level_prev", "water_level_now", "rainfall"]
THRESHOLD_FIELDS = ["alert_level", "minor_flood", "major_flood"]

RAW_READING_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_READING_FIELDS]
)

# Inputs of the one-step forecasters and their target.
MODEL_FEATURES = [
    "station_id", "river_id", "hour", "month", "alert_level", "minor_flood", "major_flood",
    "water_level_lag1", "water_level_lag2", "rainfall_roll3",
]
TARGET = "water_level_now"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw bulletin readings with the declared all-text schema plus ``seq``."""
    return spark.read.schema(RAW_READING_SCHEMA).parquet(table_path(root, "bulletin_rows"))
