"""Upserts, scaling, metric reports and peer imputation: properties and brute force."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from tideline.operators import models as md

BASE = dt.datetime(2024, 5, 1)


def readings(spark, n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):  # made-up readings with repeated (station, ts) keys and missing rain
        st = rnd.choice(["A", "B", "C", None])
        ts = BASE + dt.timedelta(minutes=20 * rnd.randrange(0, 40))
        rain = None if rnd.random() < 0.3 else round(rnd.uniform(0, 60), 1)
        rows.append((seq, st, ts, round(rnd.uniform(0, 5), 2), rain))
    return rows, spark.createDataFrame(rows, "seq long, station string, ts timestamp_ntz, water_level_now double, "
                                             "rainfall double")


def test_minmax_fits_on_training_rows_and_inverts(spark):
    df = spark.createDataFrame([(1, "train", 2.0), (2, "train", 6.0), (3, "test", 10.0), (4, "test", None),
                                (5, "train", 4.0)], "seq long, split string, v double")
    scaler = md.fit_minmax(df, ["v"])
    scaled = md.apply_minmax(df, scaler, ["v"])
    got = {r.seq: r.v_scaled for r in scaled.collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: None, 5: 0.5}
    back = scaled.select("seq", md.invert_minmax(F.col("v_scaled"), scaler.first(), "v").alias("v")).collect()
    assert {r.seq: r.v for r in back} == {1: 2.0, 2: 6.0, 3: 10.0, 4: None, 5: 4.0}


def test_daily_summary_equals_plain_grouping(spark):
    from tideline.operators import reports
    rows, df = readings(spark)
    got = {(r.station, r.day): (r.n, r.min_level, r.max_level, round(r.mean_level, 9), r.max_rain)
           for r in reports.daily_station_summary(df).collect()}
    groups = {}
    for seq, st, ts, lv, rain in rows:
        groups.setdefault((st, ts.date()), []).append((lv, rain))
    want = {}
    for key, vals in groups.items():
        levels = [v for v, _ in vals]
        rains = [r for _, r in vals if r is not None]
        want[key] = (len(vals), min(levels), max(levels), round(sum(levels) / len(levels), 9),
                     max(rains) if rains else None)
    assert got == want


def test_approx_quantiles_are_levels_near_the_exact_rank(spark):
    from tideline.operators import reports
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["A", "B"]), round(rnd.gauss(3, 1), 3)) for i in range(4000)]
    rows += [(5000, "A", None)]  # a missing level is ignored
    df = spark.createDataFrame(rows, "seq long, station string, water_level_now double")
    got = {r.station: r for r in reports.approx_level_quantiles(df, accuracy=1000).collect()}
    for st, r in got.items():
        levels = sorted(x[2] for x in rows if x[1] == st and x[2] is not None)
        n = len(levels)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in levels
            lo, hi = levels.index(v), n - 1 - levels[::-1].index(v)
            target = q * n
            assert lo - n / 1000 - 1 <= target <= hi + n / 1000 + 1


def test_stations_per_river_counts_exact_texts(spark):
    from tideline.operators import refine
    rows = [(1, "Kelbar", "Alder"), (2, "Kelbar", "alder"), (3, "Kelbar", "Alder"), (4, "Kelbar", None),
            (5, "Mira", "Birch"), (6, None, "Cedar")]  # made-up refined rows
    df = spark.createDataFrame(rows, "seq long, river string, station string")
    got = {r.river: (r.n_stations, r.n_rows) for r in refine.stations_per_river(df).collect()}
    assert got == {"Kelbar": (2, 4), "Mira": (1, 1), None: (1, 1)}


def test_lost_entities_lists_what_refinement_removed(spark):
    from tideline.operators import refine
    before = spark.createDataFrame(  # made-up readings before and after refinement
        [(1, "R1", "Alder", 1.0), (2, "R1", "Alder", None), (3, "R1", "Birch", 2.0), (4, "R2", "Cedar", None),
         (5, "R2", "Cedar", 999.0), (6, None, "Elm", 3.0), (7, "R3", None, 1.0)],
        "seq long, river string, station string, water_level_now double")
    after = before.filter("seq in (1, 6)")
    got = {(r.kind, r.name): (r.rows_before, r.missing_target, r.stations_before, r.stations_after)
           for r in refine.lost_entities(before, after).collect()}
    assert got == {("station", "Birch"): (1, 0, None, None), ("station", "Cedar"): (2, 1, None, None),
                   ("river", "R2"): (2, None, 1, 0), ("river", "R3"): (1, None, 0, 0)}


def test_null_inf_profile_counts_nan_as_null(spark):
    from tideline.operators import refine
    df = spark.createDataFrame([(1, "A", float("nan")), (2, None, float("inf")), (3, "C", None), (4, "D", -float("inf"))],
                               "seq long, station string, rainfall double")
    got = {r.column_name: (r.n_null, r.n_inf, r.n_rows) for r in refine.null_inf_profile(df).collect()}
    assert got == {"seq": (0, None, 4), "station": (1, None, 4), "rainfall": (2, 2, 4)}


def test_rain_level_correlation_and_constant_rain(spark):
    import statistics
    from tideline.operators import reports
    rnd = random.Random(4)
    rows = [(i, round(rnd.uniform(0, 80), 1), round(rnd.uniform(1, 5), 2), round(rnd.uniform(1, 5), 2))
            for i in range(200)] + [(900, None, 2.0, 1.0), (901, 3.0, 2.0, None)]  # incomplete pairs are skipped
    schema = "seq long, rainfall double, water_level_now double, water_level_lag1 double"
    got = reports.rain_level_correlation(spark.createDataFrame(rows, schema)).first()
    pairs = [(r, lv - lag) for _, r, lv, lag in rows if r is not None and lag is not None]
    assert got.n == len(pairs) == 200
    assert abs(got.correlation - statistics.correlation(*zip(*pairs))) < 1e-9
    constant = [(i, 10.0, float(i), 0.0) for i in range(5)]
    got = reports.rain_level_correlation(spark.createDataFrame(constant, schema)).first()
    assert got.correlation is None and got.n == 5


def test_top_rises_ties_by_seq(spark):
    from tideline.operators import reports
    rows = [(1, 0, 60.0, 3.0, 1.0), (2, 0, 70.0, 4.0, 2.0), (3, 1, 55.0, 5.0, 3.0), (4, 1, 90.0, 9.0, 1.0),
            (5, 2, 40.0, 9.0, 0.0), (6, 2, 51.0, 2.0, None), (7, 2, 80.0, 4.0, 2.0), (8, 0, 50.0, 9.0, 0.0)]
    schema = "seq long, station_id long, rainfall double, water_level_now double, water_level_lag1 double"
    got = [(r.rank, r.seq) for r in reports.top_rises(spark.createDataFrame(rows, schema), k=3).collect()]
    # heavy rain (> 50) with a delta: seq 1 (2), 2 (2), 3 (2), 4 (8), 7 (2); rain 50 and 40 do not count
    assert sorted(got) == [(1, 4), (2, 1), (3, 2)]


def test_coverage_summary_flags_short_series(spark):
    from tideline.operators import reports
    rows = [(i, 0, BASE + dt.timedelta(hours=i)) for i in range(5)] + [(10, 1, BASE), (11, 1, None)]
    df = spark.createDataFrame(rows, "seq long, station_id long, ts timestamp_ntz")
    got = {r.station_id: (r.n_rows, r.first_ts, r.last_ts, r.too_short)
           for r in reports.coverage_summary(df, min_rows=3).collect()}
    assert got == {0: (5, BASE, BASE + dt.timedelta(hours=4), False), 1: (2, BASE, BASE, True)}
