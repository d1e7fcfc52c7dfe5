"""Jobs over stored model forecasts: metrics, leaderboard, baselines and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import evaluation as ev
from tideline.plans import readings as rd
from tideline.session import workspace
from tideline.sources.tables import read_table


def _forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_forecasts")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_metrics(_forecasts(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics per model ranked by MAE; also written as a JSON report."""
    board = ev.model_leaderboard(_forecasts(spark, root))
    target = workspace(spark).fresh("reports", "leaderboard")
    board.write.json(target)
    return spark.read.schema(board.schema).json(target)


def overfit_gap(spark: SparkSession, root: str) -> DataFrame:
    return ev.overfit_gap(_forecasts(spark, root))


def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ev.persistence_baseline(_forecasts(spark, root))


def surge_skill(spark: SparkSession, root: str) -> DataFrame:
    """Whether each model beats repeating the last level when the river rises fast, and when not."""
    return ev.surge_skill(read_table(spark, root, "holdout_forecasts"))


def align_predictions(spark: SparkSession, root: str, station_id: int = 0) -> DataFrame:
    return ev.align_predictions(_forecasts(spark, root), station_id=station_id)


def station_major_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent non-null major threshold (ties smallest) of each dictionary
    station id, over the clean readings of stations with that name."""
    stations = read_table(spark, root, "gauge_stations").select("station_id", "station").distinct()
    readings = rd.readings(spark, root).filter(F.col("major_flood").isNotNull())
    counts = readings.join(stations, "station").groupBy("station_id", "major_flood").count()
    return counts.groupBy("station_id").agg(
        F.max_by("major_flood", F.struct(F.col("count"), -F.col("major_flood"))).alias("major_flood"))


def extreme_event_recall(spark: SparkSession, root: str) -> DataFrame:
    return ev.extreme_event_recall(_forecasts(spark, root), station_major_thresholds(spark, root))


def prediction_bands(spark: SparkSession, root: str) -> DataFrame:
    return ev.prediction_bands(_forecasts(spark, root))


def diagnose_models(spark: SparkSession, root: str) -> DataFrame:
    """Whole diagnostic run over all stored forecasts; writes the report and the test rows' bands."""
    ws = workspace(spark)
    forecasts = _forecasts(spark, root).unionByName(read_table(spark, root, "holdout_forecasts"))
    bands = ws.stage(ev.prediction_bands(forecasts), "prediction_bands")
    return ws.stage(ev.diagnose(forecasts, station_major_thresholds(spark, root), bands), "model_diagnosis")


def write_metric_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the metrics as nested JSON and read them back as rows."""
    target = workspace(spark).fresh("reports", "metric_report")
    ev.write_metric_report(ev.regression_metrics(_forecasts(spark, root)), target)
    return ev.read_metric_report(spark, target)


# DuckDB SQL stating the same results over the table views, used as test oracles.
REGRESSION_METRICS_SQL = """
SELECT model, split, count(*)::BIGINT AS n,
       avg(abs(actual - prediction)) AS mae,
       avg((actual - prediction) * (actual - prediction)) AS mse,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
       CASE WHEN var_pop(actual) * count(*) = 0
            THEN CASE WHEN sum((actual - prediction) * (actual - prediction)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2
FROM model_forecasts
WHERE actual IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split
"""

MODEL_LEADERBOARD_SQL = """
WITH m AS (
  SELECT model, count(*)::BIGINT AS n, avg(abs(actual - prediction)) AS mae,
         sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
         CASE WHEN var_pop(actual) * count(*) = 0
              THEN CASE WHEN sum((actual - prediction) * (actual - prediction)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2
  FROM model_forecasts
  WHERE split = 'test' AND actual IS NOT NULL AND prediction IS NOT NULL
  GROUP BY model)
SELECT (row_number() OVER (ORDER BY mae, model))::INTEGER AS rank, model, n, mae, rmse, r2 FROM m
"""

OVERFIT_GAP_SQL = """
WITH m AS (
  SELECT model, split, avg(abs(actual - prediction)) AS mae
  FROM model_forecasts WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY model, split),
models AS (SELECT DISTINCT model FROM m)
SELECT models.model, tr.mae AS train_mae, te.mae AS test_mae, te.mae - tr.mae AS gap,
       CASE WHEN tr.mae <> 0 THEN te.mae / tr.mae END AS ratio
FROM models
LEFT JOIN m tr ON tr.model = models.model AND tr.split = 'train'
LEFT JOIN m te ON te.model = models.model AND te.split = 'test'
"""

PERSISTENCE_BASELINE_SQL = """
WITH d AS (SELECT DISTINCT station_id, ts, actual FROM model_forecasts WHERE split = 'test'),
l AS (SELECT actual, lag(actual) OVER (PARTITION BY station_id ORDER BY ts, actual) AS prev FROM d)
SELECT count(*)::BIGINT AS n, avg(abs(actual - prev)) AS mae FROM l WHERE prev IS NOT NULL
"""

ALIGN_PREDICTIONS_SQL = """
WITH d AS (SELECT * FROM model_forecasts WHERE station_id = 0 AND split = 'test')
SELECT ts, any_value(actual) AS actual,
       max(prediction) FILTER (WHERE model = 'gbt') AS gbt,
       max(prediction) FILTER (WHERE model = 'lstm') AS lstm,
       max(prediction) FILTER (WHERE model = 'tft') AS tft
FROM d GROUP BY ts
HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM model_forecasts)
"""

SURGE_SKILL_SQL = """
WITH ranked AS (
  SELECT station_id, ts, actual, row_number() OVER (PARTITION BY station_id, ts ORDER BY seq DESC, actual DESC) AS place
  FROM holdout_forecasts),
pairs AS (
  SELECT f.model, f.actual, f.prediction, r.actual AS previous,
         CASE WHEN round(f.actual - r.actual, 4) >= 0.1 THEN 'surge' ELSE 'calm' END AS regime
  FROM holdout_forecasts f JOIN ranked r
    ON r.place = 1 AND r.station_id = f.station_id AND r.ts = f.ts - INTERVAL 1 HOUR
  WHERE f.prediction IS NOT NULL)
SELECT model, regime, count(*)::BIGINT AS n, avg(abs(actual - prediction)) AS model_mae,
       avg(abs(actual - previous)) AS persistence_mae,
       CASE WHEN avg(abs(actual - previous)) <> 0
            THEN 1 - avg(abs(actual - prediction)) / avg(abs(actual - previous)) END AS skill
FROM pairs GROUP BY model, regime
"""
