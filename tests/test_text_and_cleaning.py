"""Cleaning steps on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tideline.functions import text as tx
from tideline.operators import cleaning, refine
from tideline.sources.tables import RAW_READING_FIELDS, RAW_READING_SCHEMA


def raw_rows(spark, rows):
    """rows: list of dicts with some raw fields; the rest are NULL."""
    full = [tuple([r.get("seq")] + [r.get(c) for c in RAW_READING_FIELDS]) for r in rows]
    return spark.createDataFrame(full, RAW_READING_SCHEMA)


def test_parse_measure(spark):
    vals = ["2.5m ", "N.A.", "-", "1.2.3", "1,204", "Trace", "-9999", "nan", "", None, " NA ", "3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(tx.parse_measure("v")).collect()]
    assert got == [2.5, None, None, None, 1204.0, None, -9999.0, None, None, None, None, 3.0]


def test_texts_are_cleaned_once(spark):
    """Repeated in every place that looks at them, they make code that is too long to compile."""
    assert str(tx.parse_measure("level")).count("regexp_replace") == 1
    assert str(tx.time_of_day_seconds("time")).count("regexp_replace") == 4


def test_build_timestamp_formats(spark):
    cases = [("3-Jun-2024", "9.30 A.M.", dt.datetime(2024, 6, 3, 9, 30)),
             ("2024-06-03", "13:05", dt.datetime(2024, 6, 3, 13, 5)),
             ("03/06/2024", "12:15 am", dt.datetime(2024, 6, 3, 0, 15)),
             ("03/06/2024", "9:30\nPM", dt.datetime(2024, 6, 3, 21, 30)),
             ("3-Jun-2024", "", dt.datetime(2024, 6, 3, 0, 0)),
             ("3-Jun-2024", "9:30", None),
             ("NA", "9:30 AM", None),
             ("31-Feb-2024", "9:30 AM", None)]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(tx.build_timestamp("d", "t")).collect()]
    assert got == [c[2] for c in cases]


def test_repair_shifted_columns(spark):
    df = raw_rows(spark, [
        {"seq": 1, "alert_level": " ", "minor_flood": "3", "major_flood": "4", "water_level_prev": "5",
         "water_level_now": "1.2", "remarks": "1.4", "flow_trend": "Normal"},
        {"seq": 2, "alert_level": "1", "minor_flood": "2", "major_flood": "3", "water_level_prev": "4",
         "water_level_now": "5", "remarks": "Normal", "flow_trend": "Rising"},
    ])
    rows = {r.seq: r for r in cleaning.repair_shifted_columns(df).collect()}
    r = rows[1]
    assert (r.alert_level, r.minor_flood, r.major_flood, r.water_level_prev, r.water_level_now, r.remarks, r.flow_trend) \
        == ("3", "4", "5", "1.2", "1.4", "Normal", None)
    assert rows[1].shifted and not rows[2].shifted
    assert rows[2].remarks == "Normal"


def test_fill_dates_within_source(spark):
    df = raw_rows(spark, [
        {"seq": 1, "date": "", "source": "r__1704067200.pdf"},
        {"seq": 2, "date": "2-Jan-2024", "source": "r__1704067200.pdf"},
        {"seq": 3, "date": "junk", "source": "r__1704067200.pdf"},
        {"seq": 4, "date": None, "source": "plain.pdf"},
        {"seq": 5, "date": "05/01/2024", "source": "plain.pdf"},
        {"seq": 6, "date": None, "source": "other.pdf"},
    ])
    got = {r.seq: r.date for r in cleaning.fill_dates(df).collect()}
    assert got == {1: "2024-01-01", 2: "2-Jan-2024", 3: "2-Jan-2024", 4: "05/01/2024", 5: "05/01/2024", 6: None}


def test_fill_basin_carries_within_source(spark):
    df = raw_rows(spark, [
        {"seq": 1, "river_basin": None, "source": "a"},
        {"seq": 2, "river_basin": "Kel Basin", "source": "a"},
        {"seq": 3, "river_basin": " ", "source": "a"},
        {"seq": 4, "river_basin": None, "source": "b"},
    ])
    got = {r.seq: r.river for r in cleaning.fill_basin(df).collect()}
    assert got == {1: None, 2: "Kel Basin", 3: "Kel Basin", 4: None}


def test_recover_station_names(spark):
    coord = "8°07'N 81°45'E"
    df = raw_rows(spark, [
        {"seq": 1, "station": "Alder Weir", "unit": coord, "river": "R"},
        {"seq": 2, "station": coord, "unit": "m", "river": " "},
        {"seq": 3, "station": "12", "river": "Birch Falls"},
        {"seq": 4, "station": "12", "river": " "},
        {"seq": 5, "station": "9°20'N 80°29'E", "river": "7"},
    ])
    got = {r.seq: r.station for r in cleaning.recover_station_names(df).collect()}
    assert got == {1: "Alder Weir", 2: "Alder Weir", 3: "Birch Falls", 4: None, 5: "9°20'N 80°29'E"}


def test_impute_mode_ties_smallest(spark):
    df = spark.createDataFrame([(i, "A", v, None, 1.0) for i, v in enumerate([3.0, 1.0, 3.0, 1.0, None])] +
                               [(9, "B", None, None, None)],
                               "seq long, station string, alert_level double, minor_flood double, major_flood double")
    got = {r.seq: r.alert_level for r in cleaning.impute_thresholds_mode(df).collect()}
    assert got[4] == 1.0 and got[0] == 3.0 and got[9] is None


def test_classify_flood_status(spark):
    df = spark.createDataFrame([(5.0, 4.0, 5.0), (4.0, 4.0, 5.0), (3.9, 4.0, 5.0), (None, 4.0, 5.0), (9.0, 4.0, None)],
                               "water_level_now double, minor_flood double, major_flood double")
    got = [r.remarks for r in cleaning.classify_flood_status(df).collect()]
    assert got == ["major flood", "minor flood", "normal", "normal", "minor flood"]


def test_flow_trend_per_station(spark):
    base = dt.datetime(2024, 1, 1)
    levels = [1.0, 2.0, 2.0, None, 1.0, 0.0]
    rows = [(i, base + dt.timedelta(hours=3 * i), "A", v) for i, v in enumerate(levels)]
    rows.append((100, base, "B", 5.0))
    df = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, station string, water_level_now double")
    got = {r.seq: r.flow_trend for r in cleaning.flow_trend(df).collect()}
    assert [got[i] for i in range(6)] == ["normal", "rising", "normal", "normal", "normal", "falling"]
    assert got[100] == "normal"


def test_refinement_filters(spark):
    df = spark.createDataFrame([
        (1, 100.0, 500.0, "A", "R"), (2, -1.0, 0.0, "A", "R"), (3, 100.01, 0.0, "A", "R"), (4, 1.0, None, "A", "R"),
        (5, 1.0, 1.0, " ", "R"), (6, 1.0, 1.0, "NaN", "R"), (7, 1.0, 1.0, "Unknown", "R"), (8, 1.0, 1.0, "unknown", "R"),
        (9, float("nan"), 1.0, "A", "R"), (10, 1.0, 1.0, "A", None)],
        "seq long, water_level_now double, rainfall double, station string, river string")
    kept = sorted(r.seq for r in refine.refine_readings(df).collect())
    assert kept == [1, 2, 8]
    funnel = [tuple(r) for r in refine.filter_funnel(df).orderBy("stage_no").collect()]
    assert funnel == [(1, "missing_target", 10, 9, 1), (2, "physical_bounds", 9, 7, 2), (3, "unknown_entities", 7, 3, 4)]


def test_station_quality_counts_each_problem(spark):
    from tideline.operators import reports
    rows = [  # made-up typed readings: station, ts present, shifted, level
        ("A", True, False, 2.0), ("A", False, False, 2.5), ("A", True, True, 3.0),
        ("A", True, False, None), ("A", True, False, -9999.0), ("B", True, False, 1.0),
        (None, False, True, None),
    ]
    import datetime as dt
    df = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 1) if has_ts else None, sh, lv) for s, has_ts, sh, lv in rows],
        "station string, ts timestamp_ntz, shifted boolean, water_level_now double")
    got = {r.station: r for r in reports.station_quality(df).collect()}
    a = got["A"]
    assert (a.n_rows, a.n_no_timestamp, a.n_shifted, a.n_missing_level, a.n_outside_bounds) == (5, 1, 1, 1, 1)
    assert a.problem_share == 4 / 5
    assert got["B"].problem_share == 0.0
    assert got[None].n_rows == 1 and got[None].problem_share == 1.0
