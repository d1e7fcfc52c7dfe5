"""Public flood-incident reports: location repair, daily counts and proximity queries.

Proximity never pairs every incident with every station or user: points are
keyed by a latitude-banded grid (:mod:`tideline.functions.geo`) and only points
in neighbouring cells are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import geo

ACTIVE_STATUSES = ["open", "verified"]


def has_real_location(lat: str = "latitude", lon: str = "longitude"):
    """Both coordinates present and not the (0.0, 0.0) placeholder."""
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & ~((F.col(lat) == 0.0) & (F.col(lon) == 0.0)))


def fill_incident_location(incidents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Incidents with missing or placeholder coordinates take the reporter's last
    known location when the profile has both parts; ``filled`` marks replacements."""
    prof = profiles.select(F.col("id").alias("reporter_id"), "last_location_lat", "last_location_lng")
    j = incidents.join(prof, "reporter_id", "left")
    needs = (F.col("latitude").isNull() | F.col("longitude").isNull()
             | ((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    can = F.col("last_location_lat").isNotNull() & F.col("last_location_lng").isNotNull()
    filled = needs & can
    return j.select(
        "incident_id",
        F.when(filled, F.col("last_location_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(filled, F.col("last_location_lng")).otherwise(F.col("longitude")).alias("longitude"),
        filled.alias("filled"))


def incident_daily_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per report date, trimmed lower-case type and status."""
    return incidents.groupBy(
        F.to_date("reported_at").alias("report_date"),
        F.lower(F.trim("itype")).alias("itype"), F.lower(F.trim("status")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("n"))


def incidents_near_flooding_stations(incidents: DataFrame, flooding: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """For each located incident: is a station flooding on its report date within
    ``radius_km``, and how many distinct such stations.

    ``flooding`` is (station_id, latitude, longitude, day).  Stations probe the
    grid cells around them; incidents sit in their own cell; the equi-join is on
    (day, band, cell) and the exact haversine test follows.
    """
    inc = incidents.filter(has_real_location()).select(
        "incident_id", "latitude", "longitude", F.to_date("reported_at").alias("day"),
        geo.grid_cell(F.col("latitude"), F.col("longitude"), radius_km).alias("_key"))
    st = flooding.select(
        "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"), "day",
        F.explode(geo.neighbor_cells(F.col("latitude"), F.col("longitude"), radius_km)).alias("_key"))
    pairs = inc.join(st, ["day", "_key"]).filter(
        geo.haversine_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon")) <= radius_km)
    counts = pairs.groupBy("incident_id").agg(F.count_distinct("station_id").alias("n_stations"))
    return inc.select("incident_id").join(counts, "incident_id", "left").select(
        "incident_id", F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations")
    ).withColumn("near_flood", F.col("n_stations") > 0).select("incident_id", "near_flood", "n_stations")


def active_hazards(incidents: DataFrame) -> DataFrame:
    return incidents.filter(has_real_location() & F.lower(F.trim("status")).isin(ACTIVE_STATUSES)).select(
        "incident_id", "latitude", "longitude")


def nearest_hazards(users: DataFrame, hazards: DataFrame, k: int = 3, start_km: float = 0.05,
                    stage=None) -> DataFrame:
    """The ``k`` nearest hazards of each user by haversine distance (ties: smaller id).

    Hazards are counted in the cells of a pyramid of grids, each twice as coarse as the
    one below, from ``start_km`` to the whole globe.  The smallest cell around a user
    that holds ``k`` hazards tells how far to search: the next grid's cell size reaches
    all of it, except in wide cells near a pole.  Hazards in the cells around the user
    are then ranked by distance.  Who has fewer than ``k`` within the radius searches
    twice as far in another round.  ``stage(df, name)`` writes tables to cut lineage.
    Of hazards at one spot only the ``k`` smallest ids can be among the nearest, so the
    others are left out first.

    ``users`` is (user_id, latitude, longitude); ``hazards`` (incident_id, latitude, longitude).
    """
    keep = stage or (lambda df, name: df)
    top = math.ceil(math.log2(math.pi * geo.EARTH_RADIUS_KM / start_km))
    radius = F.lit(start_km) * F.pow(F.lit(2.0), F.col("_level"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("_level")
    own_cell = geo.grid_cell(F.col("latitude"), F.col("longitude"), radius)

    spot = Window.partitionBy("latitude", "longitude").orderBy("incident_id")
    apart = hazards.withColumn("_at_spot", F.row_number().over(spot)).filter(F.col("_at_spot") <= k)
    placed = keep(apart.select("incident_id", "latitude", "longitude", levels).withColumn("_key", own_cell), "hazard_cells")
    enough = placed.groupBy("_level", "_key").count().filter(F.col("count") >= k).select("_level", "_key")
    around = users.select("user_id", "latitude", "longitude", levels).withColumn("_key", own_cell)
    least = around.join(enough, ["_level", "_key"]).groupBy("user_id").agg(F.min("_level").alias("_level"))
    level = F.least(F.coalesce(F.col("_level") + 1, F.lit(top)), F.lit(top))
    searching = keep(users.join(least, "user_id", "left").withColumn("_level", level), "hazard_searches")

    settled = []
    while True:
        probe = searching.select("user_id", F.col("latitude").alias("u_lat"), F.col("longitude").alias("u_lon"), "_level",
                                 F.explode(geo.neighbor_cells(F.col("latitude"), F.col("longitude"), radius)).alias("_key"))
        dist = geo.haversine_km(F.col("u_lat"), F.col("u_lon"), F.col("latitude"), F.col("longitude"))
        pairs = probe.join(placed, ["_level", "_key"]).select("user_id", "_level", "incident_id", dist.alias("distance_km")).filter(
            (F.col("distance_km") <= radius) | (F.col("_level") == top))
        w = Window.partitionBy("user_id").orderBy("distance_km", "incident_id")
        ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        found = keep(ranked.withColumn("_found", F.count(F.lit(1)).over(Window.partitionBy("user_id"))), "hazard_ranks")
        done = found.filter((F.col("_found") == k) | (F.col("_level") == top))
        settled.append(done.select("user_id", F.col("rank").cast("int"), "incident_id", "distance_km"))
        left = searching.filter(F.col("_level") < top).join(done.select("user_id").distinct(), "user_id", "left_anti")
        searching = keep(left.withColumn("_level", F.col("_level") + 1), "hazard_searches")
        if searching.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
