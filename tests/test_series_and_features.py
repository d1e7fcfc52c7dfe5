"""Ordered per-station features; the bucketed helpers must equal a plain window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.operators import features as ft, series


def random_series(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(n):
        st = rnd.choice(["A", "A", "A", "B", "C", None])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        v = None if rnd.random() < 0.1 else round(rnd.uniform(0, 10), 2)
        rows.append((seq, st, ts, v, v))
    return spark.createDataFrame(rows, "seq long, station string, ts timestamp_ntz, water_level_now double, rainfall double")


def test_bucketed_lags_match_plain_window(spark):
    df = random_series(spark)
    got = series.with_neighbors(df, ["station"], ["ts", "seq"], series.time_bucket("ts", 3600),
                                {"v": F.col("water_level_now")}, depth=2, position=True)
    w = Window.partitionBy("station").orderBy("ts", "seq")
    exp = df.select("seq", F.lag("water_level_now", 1).over(w).alias("l1"), F.lag("water_level_now", 2).over(w).alias("l2"),
                    (F.row_number().over(w) - 1).alias("p"), F.count(F.lit(1)).over(Window.partitionBy("station")).alias("n"))
    a = {r.seq: (r.v_lag1, r.v_lag2, r._pos, r._n) for r in got.collect()}
    b = {r.seq: (r.l1, r.l2, r.p, r.n) for r in exp.collect()}
    assert a == b


def test_bucketed_fills_match_plain_window(spark):
    df = random_series(spark)
    got = series.with_fills(df, ["station"], ["seq"], series.seq_bucket("seq", 16), {"v": F.col("water_level_now")},
                            forward=True, backward=True)
    w = Window.partitionBy("station").orderBy("seq")
    exp = df.select("seq", F.last("water_level_now", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"),
                    F.first("water_level_now", True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("b"))
    assert {r.seq: (r.v_prev, r.v_next) for r in got.collect()} == {r.seq: (r.f, r.b) for r in exp.collect()}


def test_results_do_not_depend_on_partitioning(spark):
    df = random_series(spark)
    one = ft.lags_and_rolling(df.repartition(1)).select("seq", "water_level_lag1", "rainfall_roll3")
    many = ft.lags_and_rolling(df.repartition(7, "seq")).select("seq", "water_level_lag1", "rainfall_roll3")
    assert sorted(one.collect()) == sorted(many.collect())


def test_rolling_mean_needs_all_rows(spark):
    base = dt.datetime(2024, 1, 1)
    vals = [3.0, 6.0, 9.0, None, 3.0]
    df = spark.createDataFrame([(i, "A", base + dt.timedelta(hours=i), 1.0, v) for i, v in enumerate(vals)],
                               "seq long, station string, ts timestamp_ntz, water_level_now double, rainfall double")
    got = {r.seq: r.rainfall_roll3 for r in ft.lags_and_rolling(df).collect()}
    assert [got[i] for i in range(5)] == [None, None, 6.0, None, None]


def _rows(spark, counts):
    base = dt.datetime(2024, 1, 1)
    rows, seq = [], 0
    for sid, n in counts.items():
        for i in range(n):
            rows.append((seq, sid, base + dt.timedelta(hours=i), float(i)))
            seq += 1
    return spark.createDataFrame(rows, "seq long, station_id long, ts timestamp_ntz, water_level_now double")


def test_chrono_and_index_cutoff_split(spark):
    df = _rows(spark, {1: 11})
    assert ft.chrono_split(df).filter("split = 'train'").count() == 8
    assert ft.index_cutoff_split(df).filter("split = 'train'").count() == 9


def test_stride_sample_counts(spark):
    df = _rows(spark, {1: 200, 2: 201, 3: 350})
    got = {r.station_id: r["count"] for r in ft.stride_sample(df).groupBy("station_id").count().collect()}
    assert got == {1: 200, 2: 101, 3: 117}


def test_pad_short_series(spark):
    df = _rows(spark, {1: 1, 2: 20})
    out = ft.pad_short_series(df)
    one = out.filter("station_id = 1").orderBy("ts").collect()
    assert len(one) == 13 and sum(r.padded for r in one) == 12
    assert one[0].ts == dt.datetime(2023, 12, 31, 12, 0) and one[-1].ts == dt.datetime(2024, 1, 1)
    assert out.filter("station_id = 2").count() == 20


def test_latest_window_pads_oldest(spark):
    df = _rows(spark, {1: 3, 2: 15})
    got = ft.latest_window(df).filter("station_id = 1").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 13))
    assert [r.water_level_now for r in got] == [0.0] * 10 + [1.0, 2.0]
    two = ft.latest_window(df).filter("station_id = 2").orderBy("pos").collect()
    assert [r.water_level_now for r in two] == [float(i) for i in range(3, 15)]


def test_keep_long_series_and_codes(spark):
    df = _rows(spark, {1: 5, 2: 60})
    assert ft.keep_long_series(df).select("station_id").distinct().collect()[0][0] == 2
    names = spark.createDataFrame([(1, "b", "Y"), (2, "a", "X"), (3, "B", "X")], "seq long, station string, river string")
    coded, _ = ft.encode_entities(names)
    got = {r.station: r.station_id for r in coded.collect()}
    assert got == {"B": 0, "a": 1, "b": 2}


def test_jitter_is_reproducible_and_small(spark):
    df = _rows(spark, {1: 50})
    a = {r.seq: r.water_level_jitter for r in ft.jitter_target(df).collect()}
    b = {r.seq: r.water_level_jitter for r in ft.jitter_target(df.repartition(5)).collect()}
    assert a == b
    lv = {r.seq: r.water_level_now for r in df.collect()}
    assert all(0 <= a[k] - lv[k] < 1e-4 for k in a)


def test_global_rank_is_the_sorted_position(spark):
    df = spark.range(997).withColumn("k", F.pmod(F.col("id") * 7919, F.lit(997))).repartition(5)
    ranked = series.with_global_rank(df, [F.col("k").desc()], "pos")
    got = sorted((r.k, r.pos) for r in ranked.collect())
    assert got == [(k, 997 - k) for k in range(997)]


def test_flood_episodes_equal_plain_runs(spark):
    from tideline.operators import reports
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(600):  # made-up readings; ties in ts are broken by seq
        st = rnd.choice(["A", "A", "A", "B", None])
        ts = base + dt.timedelta(minutes=30 * rnd.randrange(0, 200))
        remark = rnd.choice(["normal", "normal", "minor flood", "major flood"])
        rows.append((seq, st, ts, round(rnd.uniform(0, 9), 2), remark))
    df = spark.createDataFrame(rows, "seq long, station string, ts timestamp_ntz, water_level_now double, remarks string")
    got = {r.first_seq: (r.station, r.start_ts, r.end_ts, r.n_readings, r.peak_level, r.reached_major)
           for r in reports.flood_episodes(df).collect()}
    expected = {}
    for st in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == st), key=lambda r: (r[2], r[0]))
        run = []
        for r in ordered + [None]:
            if r is not None and r[4] in ("minor flood", "major flood"):
                run.append(r)
                continue
            if run:
                expected[run[0][0]] = (st, run[0][2], run[-1][2], len(run), max(x[3] for x in run),
                                       any(x[4] == "major flood" for x in run))
                run = []
    assert got == expected
