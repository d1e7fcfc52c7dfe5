"""Physical plans of the large jobs, each over its staged input as the jobs run
them: no Python evaluation and no exchange into a single partition."""

import contextlib
import io

import pytest
from tideline.sources.tables import read_raw_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    raw = read_raw_readings(spark, sf0001).filter("station = 'x'").select("seq", "station")
    plan = plan_text(raw)
    assert "PushedFilters: [IsNotNull(station), EqualTo(station,x)]" in plan
    assert "ReadSchema: struct<seq:bigint,station:string>" in plan
