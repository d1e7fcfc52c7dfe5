"""Calendar parts, threshold distances, report metadata and provenance on made-up rows."""

import datetime as dt

import pytest

from tideline.operators import bulletins, features as ft, layout


def test_calendar_parts_follow_the_wall_clock(spark):
    times = [dt.datetime(2024, 2, 29, 23, 59), dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2, 12)]
    got = ft.calendar_features(spark.createDataFrame([(t,) for t in times] + [(None,)], "ts timestamp_ntz")).collect()
    assert {(r["ts"], r["hour"], r["month"], r["day_of_week"]) for r in got} == {(t, t.hour, t.month, t.weekday()) for t in times} | {(None,) * 4}


def test_threshold_distances_are_negative_in_flood(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0), (4.0, 3.0, None), (None, 3.0, 5.0)], "water_level_now double, minor_flood double, major_flood double")
    got = [(r["dist_to_minor"], r["dist_to_major"]) for r in ft.threshold_distances(df).collect()]
    assert got == [(1.0, 3.0), (-1.0, None), (None, None)]


def test_report_meta_prefers_the_second_page(spark):
    lines = [("a.pdf", 1, 1, "Hydrology DATE : 3-Jun-2024 TIME : 9:30 AM"), ("a.pdf", 1, 2, "DATE : 4-Jun-2024"),
             ("a.pdf", 2, 1, "Rainfall ending at 9.30 A.M. on 2-Jun-2024"), ("a.pdf", 2, 2, "TIME: 10.00 A.M."), ("a.pdf", 3, 1, "DATE : 9-Jun-2024"),
             ("b.pdf", 1, 1, "no stamps")]
    got = {r["source"]: r for r in layout.report_meta(spark.createDataFrame(lines, "source string, page int, line_no int, text string")).collect()}
    a = got["a.pdf"]
    assert (a["date_text"], a["time_text"], a["rain_end_date"], a["rain_end_time"]) == ("3-Jun-2024", "10.00 A.M.", "2-Jun-2024", "9.30 A.M.")
    assert got["b.pdf"]["date_text"] is None


def test_ocr_records_stand_in_only_for_failed_texts(spark):
    text = spark.createDataFrame([("a.pdf", "water_level", "Weir", "2.5"), ("b.pdf", "raw", None, None)], "source string, record_type string, station string, water_level_now string")
    ocr = spark.createDataFrame([("a.jpg", "Weir", 9.0), ("b.jpg", "Mill", 1.5), ("b.jpg", "Mill", 1.5), ("c.png", "Ford", 3.0)], "source string, station string, water_level_now double")
    got = sorted(map(tuple, bulletins.prefer_text_records(text, ocr).collect()), key=str)
    assert got == sorted([("a.pdf", "text", "Weir", "2.5"), ("b.pdf", "text", None, None), ("b.jpg", "ocr", "Mill", "1.5"),
                          ("b.jpg", "ocr", "Mill", "1.5"), ("c.png", "ocr", "Ford", "3.0")], key=str)
