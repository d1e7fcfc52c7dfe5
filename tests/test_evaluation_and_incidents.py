"""Forecast metrics and incident queries; DuckDB states the same results as SQL."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tideline.operators import incidents as inc
from tideline.plans import forecasts, incidents
from tideline.sources.tables import table_path


def _duck(root, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def _compare(spark_df, con, sql, key):
    a = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_df.collect())
    b = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in con.execute(sql).fetchall())
    assert a == b


@pytest.mark.parametrize("fn,sql", [
    (forecasts.regression_metrics, forecasts.REGRESSION_METRICS_SQL),
    (forecasts.overfit_gap, forecasts.OVERFIT_GAP_SQL),
    (forecasts.persistence_baseline, forecasts.PERSISTENCE_BASELINE_SQL),
    (forecasts.model_leaderboard, forecasts.MODEL_LEADERBOARD_SQL),
])
def test_forecast_queries_match_sql(spark, data_dir, fn, sql):
    for sf in ("sf0.01", "sf0.1"):
        root = f"{data_dir}/{sf}"
        _compare(fn(spark, root), _duck(root, ["model_forecasts"]), sql, None)


@pytest.mark.parametrize("fn,sql", [
    (incidents.incident_daily_counts, incidents.INCIDENT_DAILY_COUNTS_SQL),
    (incidents.fill_incident_location, incidents.FILL_INCIDENT_LOCATION_SQL),
])
def test_incident_queries_match_sql(spark, sf001, fn, sql):
    _compare(fn(spark, sf001), _duck(sf001, ["flood_incidents", "reporter_profiles"]), sql, None)


def test_nearest_hazards_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    users = spark.createDataFrame([(i, rnd.uniform(6, 10), rnd.uniform(79, 82)) for i in range(40)],
                                  "user_id long, latitude double, longitude double")
    # a dense cluster at one point plus scattered hazards
    hz_rows = [(i, 7.0, 80.0) for i in range(30)] + [(100 + i, rnd.uniform(6, 10), rnd.uniform(79, 82)) for i in range(25)]
    hazards = spark.createDataFrame(hz_rows, "incident_id long, latitude double, longitude double")
    got = {(r.user_id, r.rank): r.incident_id for r in inc.nearest_hazards(users, hazards, k=3, start_km=1.0).collect()}
    from tideline.functions.geo import haversine_km
    pairs = users.alias("u").join(hazards.alias("h"), how="cross").select(
        "user_id", "incident_id", haversine_km(F.col("u.latitude"), F.col("u.longitude"), F.col("h.latitude"), F.col("h.longitude")).alias("d"))
    brute = {}
    for r in pairs.collect():
        brute.setdefault(r.user_id, []).append((r.d, r.incident_id))
    exp = {(u, i + 1): iid for u, lst in brute.items() for i, (_, iid) in enumerate(sorted(lst)[:3])}
    assert got == exp


def test_incidents_near_flooding_matches_brute_force(spark):
    import datetime as dt
    import random
    rnd = random.Random(5)
    day = dt.date(2024, 5, 1)
    inc_rows = [(i, "flood", rnd.uniform(7, 7.5), rnd.uniform(80, 80.5), None, "open",
                 dt.datetime(2024, 5, 1 + rnd.randrange(2), 10)) for i in range(80)]
    inc_rows.append((999, "flood", 0.0, 0.0, None, "open", dt.datetime(2024, 5, 1)))
    incidents_df = spark.createDataFrame(inc_rows, "incident_id long, itype string, latitude double, longitude double, "
                                                   "reporter_id long, status string, reported_at timestamp_ntz")
    st_rows = [(j, rnd.uniform(7, 7.5), rnd.uniform(80, 80.5), day) for j in range(12)]
    flooding = spark.createDataFrame(st_rows, "station_id long, latitude double, longitude double, day date")
    got = {r.incident_id: (r.near_flood, r.n_stations) for r in inc.incidents_near_flooding_stations(incidents_df, flooding).collect()}
    from tideline.functions.geo import haversine_km
    pairs = incidents_df.alias("i").join(flooding.alias("s"), F.to_date("i.reported_at") == F.col("s.day")).filter(
        haversine_km(F.col("i.latitude"), F.col("i.longitude"), F.col("s.latitude"), F.col("s.longitude")) <= 10)
    counts = {r.incident_id: r["n"] for r in pairs.groupBy("incident_id").agg(F.count_distinct("station_id").alias("n")).collect()}
    exp = {i: (counts.get(i, 0) > 0, counts.get(i, 0)) for i in range(80)}
    assert got == exp
