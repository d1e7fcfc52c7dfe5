"""Timestamps from bulletin date and time texts against a plain-Python parse of the
same layouts, over every distinct (date, time) pair of the odd tables."""

import datetime as dt
import os
import re

import pytest

from tideline.functions import text as tx
from tideline.sources.tables import read_raw_readings

DATE_LAYOUTS = [("%d-%b-%Y", r"\d{1,2}-[A-Za-z]{3}-\d{4}"), ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
                ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")]


def clean_time(t):
    t = re.sub(r"[\r\n]", " ", t)
    t = re.sub(r" +", " ", t)
    t = re.sub(r"([0-9])\.([0-9])", r"\1:\2", t)
    return t.replace(".", "").strip(" ")


def parse_date(d):
    if d is None:
        return None
    d = d.strip(" ")
    for layout, shape in DATE_LAYOUTS:
        if re.fullmatch(shape, d):
            try:
                return dt.datetime.strptime(d, layout)
            except ValueError:
                pass
    return None


def seconds_of_day(t):
    if t is None or re.fullmatch(r"[\s ]*", t):
        return 0
    c = clean_time(t)
    m = re.fullmatch(r"(\d{1,2}):(\d{2}) ([AaPp][Mm])", c)
    if m and 1 <= int(m.group(1)) <= 12 and int(m.group(2)) < 60:
        return (int(m.group(1)) % 12 + (12 if m.group(3).lower() == "pm" else 0)) * 3600 + int(m.group(2)) * 60
    m = re.fullmatch(r"(\d{2}):(\d{2})", c)
    if m and int(m.group(1)) < 24 and int(m.group(2)) < 60:
        return int(m.group(1)) * 3600 + int(m.group(2)) * 60
    return None


def test_timestamps_equal_plain_parse(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    pairs = read_raw_readings(spark, odd).select("date", "time").distinct()
    rows = pairs.select("date", "time", tx.build_timestamp("date", "time").alias("ts")).collect()
    bad = []
    for r in rows:
        day, secs = parse_date(r.date), seconds_of_day(r.time)
        expected = None if day is None or secs is None else day + dt.timedelta(seconds=secs)
        if expected != r.ts:
            bad.append((r.date, r.time, r.ts, expected))
    assert rows and not bad


def test_date_fill_equals_plain_fill_per_file(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    from tideline.operators import cleaning

    raw = read_raw_readings(spark, odd)
    got = {r.seq: r.date for r in cleaning.fill_dates(raw).select("seq", "date").collect()}
    by_source = {}
    for r in raw.select("seq", "source", "date").collect():
        by_source.setdefault(r.source, []).append((r.seq, r.date))
    expected = {}
    for source, rows in by_source.items():
        rows.sort()
        readable = [d if parse_date(d) is not None else None for _, d in rows]
        m = re.search(r"__(\d{10})\.", source or "")
        epoch = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(m.group(1)))).strftime("%Y-%m-%d") if m else None
        for i, (seq, d) in enumerate(rows):
            if readable[i] is not None:
                expected[seq] = d
                continue
            before = next((x for x in reversed(readable[:i]) if x is not None), None)
            after = next((x for x in readable[i + 1:] if x is not None), None)
            expected[seq] = before or epoch or after
    assert got == expected
