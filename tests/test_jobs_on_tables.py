"""Whole jobs over the small tables: shapes, invariants and DuckDB checks of ordered features."""

import duckdb
from pyspark.sql import functions as F

from tideline.plans import bulletins, models, readings


def test_clean_readings_invariants(spark, sf0001):
    df = readings.clean_readings(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/bulletin_rows.parquet")
    assert df.count() <= raw.count()
    assert df.select("seq").distinct().count() == df.count()
    assert df.filter(F.col("ts").isNull()).count() == 0
    assert set(r[0] for r in df.select("remarks").distinct().collect()) <= {"normal", "minor flood", "major flood"}
    assert df.filter(F.col("rainfall").isNull()).count() == 0


def test_lag_features_match_sql(spark, sf0001):
    ref = readings.refined(spark, sf0001).select("seq", "station", "ts", "water_level_now", "rainfall").toPandas()
    con = duckdb.connect()
    con.register("refined", ref)
    exp = con.execute("""
        SELECT seq, lag(water_level_now) OVER w, lag(water_level_now, 2) OVER w,
               CASE WHEN count(rainfall) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                    THEN avg(rainfall) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END
        FROM refined WINDOW w AS (PARTITION BY station ORDER BY ts, seq)""").fetchall()
    got = readings.lag_features(spark, sf0001).join(readings.rolling_mean(spark, sf0001), "seq").select(
        "seq", "water_level_lag1", "water_level_lag2", "rainfall_roll3").collect()
    norm = lambda rows: sorted(tuple(None if v is None else round(float(v), 6) for v in r) for r in rows)
    assert norm(got) == norm(exp)


def test_rainfall_response_matches_sql(spark, sf0001):
    feats = readings.features(spark, sf0001).select("rainfall", "water_level_now", "water_level_lag1", "flow_trend").toPandas()
    con = duckdb.connect()
    con.register("features", feats)
    exp = con.execute("""
        SELECT coalesce(rainfall > 50, false) AS h, avg(water_level_now - water_level_lag1),
               100.0 * count(*) FILTER (WHERE flow_trend = 'rising') / count(*),
               count(water_level_now - water_level_lag1)
        FROM features GROUP BY 1""").fetchall()
    got = readings.rainfall_response(spark, sf0001).collect()
    norm = lambda rows: sorted(tuple(round(float(v), 6) if isinstance(v, float) else v for v in r) for r in rows)
    assert norm(got) == norm(exp)


def test_hourly_panel_keeps_anchors_and_fills_gaps(spark, sf0001):
    panel = readings.hourly_panel(spark, sf0001)
    assert panel.groupBy("station", "hour_ts").count().filter("count > 1").count() == 0
    spans = panel.groupBy("station").agg(F.count(F.lit(1)).alias("n"), F.min("hour_ts").alias("a"), F.max("hour_ts").alias("b"))
    bad = spans.filter(F.col("n") != F.timestamp_diff("HOUR", F.col("a"), F.col("b")) + 1)
    assert bad.count() == 0
    observed = panel.filter(~F.col("is_interpolated")).count()
    assert observed == readings.refined(spark, sf0001).select(
        "station", F.date_trunc("hour", "ts")).distinct().count()


def test_each_unread_report_gives_one_error_record(spark, sf0001):
    log = bulletins.extraction_log(spark, sf0001)
    rows = {r["source"]: r for r in log.collect()}
    assert len(rows) == log.count()
    words = {r[0] for r in spark.read.parquet(f"{sf0001}/word_boxes.parquet").select("source").distinct().collect()}
    failed = {s for s, r in rows.items() if r["outcome"] == "error"}
    assert failed and failed == set(rows) - words
    errors = bulletins.extract_text_bulletins(spark, sf0001).filter("record_type = 'error'").collect()
    assert sorted(r["source"] for r in errors) == sorted(failed) and all(r["raw_text"] for r in errors)
    levels = bulletins.extract_level_records(spark, sf0001).filter("record_type = 'water_level'").count()
    assert sum(r["n_level"] for r in rows.values()) == levels


def test_gbt_beats_station_mean(spark, sf001):
    from tideline.operators.models import station_mean_baseline
    pred = models.train_gbt_forecast(spark, sf001)
    base = station_mean_baseline(models.model_rows(spark, sf001))
    mae = lambda d: d.agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
    assert mae(pred) < mae(base)
    seq = models.train_sequence_forecast(spark, sf001)
    assert mae(seq) < mae(base)


def test_sorted_export_files_follow_the_order(spark, sf0001):
    export = readings.sort_readings(spark, sf0001)
    rows = [r for file in sorted(export.inputFiles()) for r in spark.read.parquet(file).coalesce(1).collect()]
    last = lambda v: (v is None, v or "")
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == readings.readings(spark, sf0001).count()
    keys = [(last(r["river"]), last(r["station"]), r["ts"], r["seq"]) for r in rows]
    assert keys == sorted(keys)
