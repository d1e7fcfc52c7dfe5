"""Rows at the edges of the rules: wide lines, odd spacing, empty results, the date line, hot series.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tideline.operators import bulletins, incidents, models, refine, series
from tideline.session import workspace
from tideline.sources.ragged import read_ragged_csv


def test_a_line_of_any_width_keeps_its_source(spark, tmp_path):
    wide = ",".join(f"v{i}" for i in range(74))
    (tmp_path / "rows.csv").write_text(f'date,time,source\n{wide},src.pdf\n{wide},"a, b.pdf"\n1,2,short.pdf\n{wide},last.pdf,,\n')
    got = [r["source"] for r in read_ragged_csv(spark, str(tmp_path / "rows.csv")).collect()]
    assert sorted(got) == ["a, b.pdf", "last.pdf", "short.pdf", "src.pdf"]


def test_inner_spaces_of_a_prefix_stay(spark):
    prefixes = spark.createDataFrame([(" Old  Mill (RB 3) ",)], "prefix string")
    none = spark.createDataFrame([], "station string"), spark.createDataFrame([], "basin string")
    assert bulletins.match_station_suffix(prefixes, *none).first()["station"] == "Old  Mill"


def test_table_cells_lose_every_kind_of_outer_white_space(spark):
    cells = [[" Basin\t", "River\n", " Weir", "m", "1", "2", "3", "4", "5", "ok"]]
    rows = spark.createDataFrame([("a.pdf", 1, 1, 3, c) for c in cells], "source string, page int, table_no int, row_no int, cells array<string>")
    meta = spark.createDataFrame([("a.pdf", "d", "t")], "source string, date_text string, time_text string")
    got = bulletins.extract_table_records(rows, meta).first()
    assert (got["river_basin"], got["river"], got["station"]) == ("Basin", "River", "Weir")


def test_few_stations_are_counted_exactly(spark):
    rows = [("a", f"s{i % 10}") for i in range(300)] + [("b", None), (None, "x"), (None, "y")]
    got = dict(refine.approx_stations_per_river(spark.createDataFrame(rows, "river string, station string")).collect())
    assert got == {"a": 10, "b": 0, None: 2}


def test_hazards_across_the_date_line_are_near(spark):
    users = spark.createDataFrame([(1, 0.0, 179.99), (2, 0.0, -179.99)], "user_id long, latitude double, longitude double")
    hazards = spark.createDataFrame([(10, 0.0, -179.99), (11, 0.0, 179.9), (12, 0.0, -179.9)], "incident_id long, latitude double, longitude double")
    got = {(r["user_id"], r["rank"]): r["incident_id"] for r in incidents.nearest_hazards(users, hazards, k=2).collect()}
    assert got == {(1, 1): 10, (1, 2): 11, (2, 1): 10, (2, 2): 12}


def test_a_long_series_is_split_with_few_edge_rows(spark, monkeypatch):
    monkeypatch.setattr(series, "BUCKET_ROWS", 400)
    start = dt.datetime(2022, 1, 1)
    rows = [("hot", start + dt.timedelta(hours=12 * i), i) for i in range(2000)] + [("small", start, -1), (None, start, -2)]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, seq long")
    buckets = series.with_buckets(df, ["station"], series.time_bucket("ts")).groupBy("station", series._BK).count().collect()
    hot = [r["count"] for r in buckets if r["station"] == "hot"]
    assert len(hot) == 5 and 2 * len(hot) < 0.01 * 2000 and len(buckets) == 7
    got = series.with_neighbors(df, ["station"], ["ts", "seq"], series.time_bucket("ts"), {"s": F.col("seq")}, depth=2, position=True)
    assert all((r["s_lag1"], r["s_lag2"], r["_pos"], r["_n"]) == (r["seq"] - 1 if r["seq"] else None, r["seq"] - 2 if r["seq"] > 1 else None, r["seq"], 2000)
               for r in got.filter("station = 'hot'").collect())


def test_a_burst_of_readings_is_split_by_rows(spark, monkeypatch):
    monkeypatch.setattr(series, "BUCKET_ROWS", 400)
    start = dt.datetime(2022, 1, 1)
    # Years of half-daily readings, and most rows within a few days.
    times = [start + dt.timedelta(hours=12 * i) for i in range(600)] + [start + dt.timedelta(days=100, minutes=3 * i) for i in range(3400)]
    df = spark.createDataFrame([("hot", t, i) for i, t in enumerate(times)], "station string, ts timestamp_ntz, seq long").repartition(4)
    dealt = series.with_buckets(df, ["station"], series.time_bucket("ts")).groupBy(series._BK).agg(F.count("*").alias("n"), F.min("ts").alias("a"), F.max("ts").alias("z"))
    buckets = dealt.orderBy("a").collect()
    assert len(buckets) == 10 and max(b["n"] for b in buckets) <= 2 * 400
    assert all(b["z"] < c["a"] and b[series._BK] < c[series._BK] for b, c in zip(buckets, buckets[1:]))
    got = series.with_neighbors(df, ["station"], ["ts", "seq"], series.time_bucket("ts"), {"s": F.col("seq")}, depth=1, position=True).collect()
    order = [i for _, i in sorted(zip(times, range(len(times))))]
    assert {r["seq"]: (r["_pos"], r["s_lag1"]) for r in got} == {i: (p, order[p - 1] if p else None) for p, i in enumerate(order)}


def test_history_crosses_blocks(spark):
    df = spark.createDataFrame([(s, i, i) for s, n in ((1, 1100), (2, 3)) for i in range(n)], "station_id long, time_idx long, v long")
    got = models.with_history(df, 12, F.col("v"), "past").collect()
    assert len(got) == 1103 and all(r["past"] == list(range(max(0, r["v"] - 12), r["v"])) for r in got)


def test_kept_results_follow_the_folder(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.range(3).write.parquet(folder + "/a.parquet")
    count = lambda: workspace(spark).remember(("rows", folder), lambda: spark.read.parquet(folder + "/*.parquet").count())
    assert count() == 3
    spark.range(4).write.parquet(folder + "/b.parquet")
    assert count() == 7
