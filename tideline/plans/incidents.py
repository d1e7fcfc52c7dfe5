"""Jobs over public incident reports, reporter profiles and flooding gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import incidents as inc
from tideline.operators.reports import FLOOD_STATES
from tideline.plans import readings as rd
from tideline.session import workspace
from tideline.sources.tables import read_table


def fill_incident_location(spark: SparkSession, root: str) -> DataFrame:
    return inc.fill_incident_location(read_table(spark, root, "flood_incidents"), read_table(spark, root, "reporter_profiles"))


def incident_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return inc.incident_daily_counts(read_table(spark, root, "flood_incidents"))


def flooding_station_days(spark: SparkSession, root: str) -> DataFrame:
    """(station_id, latitude, longitude, day) of dictionary stations whose readings
    that day include a flood status."""
    days = (rd.readings(spark, root).filter(F.col("remarks").isin(FLOOD_STATES))
            .select("station", F.to_date("ts").alias("day")).distinct())
    stations = (read_table(spark, root, "gauge_stations")
                .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .select("station_id", "station", "latitude", "longitude").distinct())
    return days.join(stations, "station").select("station_id", "latitude", "longitude", "day").distinct()


def incidents_near_flooding_stations(spark: SparkSession, root: str) -> DataFrame:
    return inc.incidents_near_flooding_stations(read_table(spark, root, "flood_incidents"),
                                                flooding_station_days(spark, root))


def nearest_hazards(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    users = (read_table(spark, root, "reporter_profiles")
             .filter(F.col("last_location_lat").isNotNull() & F.col("last_location_lng").isNotNull())
             .select(F.col("id").alias("user_id"), F.col("last_location_lat").alias("latitude"),
                     F.col("last_location_lng").alias("longitude")))
    hazards = inc.active_hazards(read_table(spark, root, "flood_incidents"))
    return inc.nearest_hazards(users, hazards, k=k, stage=workspace(spark).stage)


# DuckDB SQL stating the same results over the table views, used as test oracles.
INCIDENT_DAILY_COUNTS_SQL = """
SELECT CAST(reported_at AS DATE) AS report_date, lower(trim(itype)) AS itype, lower(trim(status)) AS status,
       count(*)::BIGINT AS n
FROM flood_incidents GROUP BY ALL
"""

FILL_INCIDENT_LOCATION_SQL = """
SELECT i.incident_id,
       CASE WHEN (i.latitude IS NULL OR i.longitude IS NULL OR (i.latitude = 0.0 AND i.longitude = 0.0))
                 AND p.last_location_lat IS NOT NULL AND p.last_location_lng IS NOT NULL
            THEN p.last_location_lat ELSE i.latitude END AS latitude,
       CASE WHEN (i.latitude IS NULL OR i.longitude IS NULL OR (i.latitude = 0.0 AND i.longitude = 0.0))
                 AND p.last_location_lat IS NOT NULL AND p.last_location_lng IS NOT NULL
            THEN p.last_location_lng ELSE i.longitude END AS longitude,
       coalesce((i.latitude IS NULL OR i.longitude IS NULL OR (i.latitude = 0.0 AND i.longitude = 0.0))
                 AND p.last_location_lat IS NOT NULL AND p.last_location_lng IS NOT NULL, false) AS filled
FROM flood_incidents i LEFT JOIN reporter_profiles p ON p.id = i.reporter_id
"""

# Brute force over every (user, active hazard) pair: a test statement only, small inputs.
NEAREST_HAZARDS_SQL = """
WITH u AS (
  SELECT id AS user_id, last_location_lat AS lat, last_location_lng AS lng FROM reporter_profiles
  WHERE last_location_lat IS NOT NULL AND last_location_lng IS NOT NULL),
h AS (
  SELECT incident_id, latitude AS lat, longitude AS lng FROM flood_incidents
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
    AND lower(trim(status)) IN ('open', 'verified')),
d AS (
  SELECT u.user_id, h.incident_id,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(h.lat - u.lat) / 2), 2)
           + cos(radians(u.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lng - u.lng) / 2), 2))) AS distance_km
  FROM u JOIN h ON true)
SELECT user_id, rank::INTEGER AS rank, incident_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, incident_id) AS rank FROM d)
WHERE rank <= 3
"""
