"""Diagnosis of stored forecasts, histories for sequence models, and flood alerts on made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tideline.operators import models as md
from tideline.plans import models

START = dt.datetime(2024, 1, 1)
FORECASTS = "forecast_id long, model string, split string, station_id long, ts timestamp_ntz, seq long, actual double, prediction double"


def test_histories_hold_the_rows_before(spark):
    rows = [(s, START + dt.timedelta(hours=i), 10 * s + i, float(i), "train") for s in (1, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, seq long, v double, split string")
    got = {r["seq"]: r for r in md.history_rows(df, md.fit_minmax(df, ["v"]), size=3, cols=["v"]).collect()}
    assert len(got) == 10
    for s in (1, 2):
        for i in range(5):
            past = [k / 4 for k in range(max(0, i - 3), i)]
            row = got[10 * s + i]
            assert row["n_past"] == len(past) and row["xv"].toArray().tolist() == [0.0] * (3 - len(past)) + past


def test_retrained_models_beat_the_station_mean(spark, sf0001):
    got = {r["model"]: r for r in models.retrain_models(spark, sf0001).collect()}
    rows = models.model_rows(spark, sf0001)
    means = rows.filter("split = 'train' and water_level_now between -100 and 100").groupBy("station_id").agg(F.avg("water_level_now").alias("mean"))
    test = rows.filter("split = 'test' and water_level_now between -100 and 100 and water_level_lag1 between -100 and 100")
    plain = test.join(means, "station_id").agg(F.count("*").alias("n"), F.avg(F.abs(F.col("water_level_now") - F.col("mean"))).alias("mae"),
                                               F.avg(F.abs(F.col("water_level_now") - F.col("water_level_lag1"))).alias("persistence")).first()
    assert set(got) == {"trees", "sequence", "persistence"} and {r["n"] for r in got.values()} == {plain["n"]}
    assert got["trees"]["mae"] < plain["mae"] and got["sequence"]["mae"] < plain["mae"]
    assert got["persistence"]["mae"] == pytest.approx(plain["persistence"])


class _LevelForecast:
    """Forecasts the level itself, and nothing for a row without one, as a fitted pipeline does."""

    def transform(self, df):
        return df.filter("level is not null").withColumn("prediction", F.col("level"))
