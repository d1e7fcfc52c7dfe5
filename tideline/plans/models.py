"""Model jobs: train, tune, save, reload and score forecasters over the features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import evaluation as ev, features as ft, forecasting as fc, models as md
from tideline.plans import readings as rd
from tideline.session import workspace
from tideline.sources.tables import MODEL_FEATURES, TARGET


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of long series with a chronological split and no missing input."""
    ws = workspace(spark)
    return ws.materialize(("model_rows", root), lambda: md.model_rows(rd.features(spark, root), indexed=True), "model_rows")


def fitted_gbt(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """Train (once per run) and save the boosted-tree model with its code table.

    Returns the model reloaded from where it was saved, and that folder.
    """
    ws = workspace(spark)

    def build():
        path = ws.fresh("models", "gbt")
        md.train_gbt(model_rows(spark, root)).write().save(path + "/model")
        rd.entity_mapping(spark, root).write.parquet(path + "/codes")
        return path

    path = ws.remember(("gbt_model", root), build)
    return PipelineModel.load(path + "/model"), path


def train_gbt_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One boosted-tree regressor over all stations; test predictions written beside the model."""
    model, path = fitted_gbt(spark, root)
    ws = workspace(spark)

    def build():
        test = model_rows(spark, root).filter(F.col("split") == "test")
        pred = model.transform(test).select("seq", "station_id", F.col(TARGET).alias("actual"), "prediction")
        pred.write.parquet(path + "/test_predictions")
        return path + "/test_predictions"

    return spark.read.parquet(ws.remember(("gbt_test_predictions", root), build))


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved model and predict every feature row without a missing input."""
    _, path = fitted_gbt(spark, root)
    model = PipelineModel.load(path + "/model")
    rows = md.complete_rows(rd.features(spark, root), MODEL_FEATURES)
    return model.transform(rows).select("seq", "prediction")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fitted_gbt(spark, root)
    return md.feature_importance(spark, model)


def tune_gbt_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Grid search by station-fold cross-validated MAE; the refitted best model is saved."""
    table, best = md.tune_gbt(model_rows(spark, root))
    best.write().save(workspace(spark).fresh("models", "gbt_tuned"))
    return spark.createDataFrame(table, "n_trees INT, max_depth INT, learning_rate DOUBLE, subsample DOUBLE, "
                                        "cv_mae DOUBLE, best BOOLEAN")


def _split_features(spark, root):
    return ft.chrono_split(rd.features(spark, root), indexed=True)


def scaler(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark)
    return ws.materialize(("scaler", root), lambda: md.fit_minmax(_split_features(spark, root)), "scaler")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    scaled = md.apply_minmax(_split_features(spark, root), scaler(spark, root))
    return scaled.select("seq", F.col(f"{TARGET}_scaled").alias("water_level_scaled"),
                         "water_level_lag1_scaled", "rainfall_roll3_scaled")


def sequences(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark)

    def build():
        scaled = md.apply_minmax(_split_features(spark, root), scaler(spark, root))
        return md.make_sequences(scaled, indexed=True)

    return ws.materialize(("sequences", root), build, "sequences")


def make_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequences(spark, root).select("station_id", "seq", "x", "y", "split")


def _samples(samples: DataFrame) -> DataFrame:
    return md.flatten_samples(samples)


def fitted_sequence_model(spark: SparkSession, root: str):
    """Train (once per run) and save the sequence regressor with its scaler."""
    ws = workspace(spark)

    def build():
        path = ws.fresh("models", "sequence")
        sc = scaler(spark, root).first()
        actual = md.invert_minmax(F.col("y"), sc)
        train = _samples(sequences(spark, root).filter((F.col("split") == "train") & actual.between(*md.PLAUSIBLE_LEVEL)))
        md.sequence_regressor().fit(md.spread(train)).write().save(path + "/model")
        scaler(spark, root).write.parquet(path + "/scaler")
        return path

    path = ws.remember(("sequence_model", root), build)
    return GBTRegressionModel.load(path + "/model"), spark.read.parquet(path + "/scaler").first()


def train_sequence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next level from a scaled twelve-step history; test predictions in original units."""
    model, sc = fitted_sequence_model(spark, root)
    test = _samples(sequences(spark, root).filter(F.col("split") == "test"))
    out = model.transform(test)
    return out.select("seq", "station_id", md.invert_minmax(F.col("y"), sc).alias("actual"),
                      md.invert_minmax(F.col("prediction"), sc).alias("prediction"))


def score_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved sequence model and scaler and score every sample."""
    model, sc = fitted_sequence_model(spark, root)
    out = model.transform(_samples(sequences(spark, root)))
    return out.select("seq", md.invert_minmax(F.col("prediction"), sc).alias("prediction"))


def retrain_models(spark: SparkSession, root: str) -> DataFrame:
    """Whole retraining run: a tree model on each row's own features and one on the twelve rows
    before it, both scored on the same test rows and compared with repeating the last level.

    Saves both models, the scaler and all test predictions.  The comparison, one row per model
    by ascending MAE, covers test rows whose level and last level are plausible.
    """
    ws = workspace(spark)
    path = ws.fresh("models", "retrained")
    rows = model_rows(spark, root)
    trees, _ = fitted_gbt(spark, root)
    trees.write().save(path + "/trees")
    md.fit_minmax(rows, MODEL_FEATURES).write.parquet(path + "/scaler")
    past = ws.stage(md.history_rows(rows, spark.read.parquet(path + "/scaler")).withColumn("y", F.col(TARGET).cast("double")), "history_rows")
    sequence = md.sequence_regressor().fit(md.spread(md.training_rows(past.filter("n_past = 12")).select("xv", "y")))
    sequence.write().save(path + "/sequence")

    def scored(model: str, df: DataFrame, prediction: str) -> DataFrame:
        return df.select(F.lit(model).alias("model"), "seq", "station_id", F.col(TARGET).alias("actual"), F.col(prediction).alias("prediction"),
                         F.col("water_level_lag1").alias("last_level"))

    test = past.filter(F.col("split") == "test")
    results = (scored("trees", trees.transform(test), "prediction").unionByName(scored("sequence", sequence.transform(test), "prediction"))
               .unionByName(scored("persistence", test, "water_level_lag1")))
    results.write.parquet(path + "/test_predictions")
    compared = spark.read.parquet(path + "/test_predictions").filter(
        F.col("actual").between(*md.PLAUSIBLE_LEVEL) & F.col("last_level").between(*md.PLAUSIBLE_LEVEL))
    return ws.stage(ev.model_leaderboard(compared.withColumn("split", F.lit("test"))), "model_comparison")


# ---------------------------------------------------------------- panel and multi-horizon forecasters

def _panel_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of series with at least 13 rows, split at 80 % of each series' index."""
    return ft.index_cutoff_split(ft.keep_long_series(rd.features(spark, root), 13, indexed=True), indexed=True)


def scale_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's target divided by its station's training standard deviation."""
    scaled = fc.scale_by_series(_panel_rows(spark, root))
    return scaled.select("seq", "station_id", "split", "series_scale",
                         F.col(f"{TARGET}_scaled").alias("water_level_scaled"))


def panel_samples(spark: SparkSession, root: str) -> DataFrame:
    """Role-split samples of six to twelve history rows with the series scale, written once per run."""
    ws = workspace(spark)

    def build():
        rows = ft.keep_long_series(rd.features(spark, root), 13, indexed=True)
        samples = fc.encoder_decoder_samples(rows, indexed=True)
        return fc.scale_by_series(samples, target="target")

    return ws.materialize(("panel_samples", root), build, "panel_samples")


def encoder_decoder_samples(spark: SparkSession, root: str) -> DataFrame:
    return panel_samples(spark, root).select("station_id", "river_id", "seq", "ts", "split", "hist_len",
                                             "encoder", "decoder", "target")


def fitted_panel_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """Train (once per run) and save the panel regressor beside its series scales."""
    ws = workspace(spark)

    def build():
        path = ws.fresh("models", "panel")
        fc.train_panel(fc.panel_inputs(panel_samples(spark, root))).write().save(path + "/model")
        panel_samples(spark, root).select("station_id", "series_scale").distinct().write.parquet(path + "/scales")
        return path

    path = ws.remember(("panel_model", root), build)
    return PipelineModel.load(path + "/model"), path


def train_panel_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Panel model over static, known-ahead and history inputs; test forecasts in original units."""
    model, _ = fitted_panel_model(spark, root)
    test = fc.panel_inputs(panel_samples(spark, root)).filter(F.col("split") == "test")
    return fc.panel_predictions(model, test).select("seq", "station_id", F.col("target").alias("actual"), "prediction")


def variable_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of the panel model's test error owed to each input variable."""
    model, _ = fitted_panel_model(spark, root)
    return fc.variable_importance(model, fc.panel_inputs(panel_samples(spark, root)))


def multi_horizon_forecast(spark: SparkSession, root: str, horizons=(1, 6, 24)) -> DataFrame:
    """Forecasts 1, 6 and 24 hours ahead from the hourly panel, one regressor per horizon,
    for test origins whose target hour holds a real reading; persistence beside them."""
    rows = workspace(spark).stage(fc.horizon_rows(rd.hourly_panel(spark, root), horizons), "horizon_rows")
    fitted = fc.train_horizon_models(rows, horizons)
    return fc.horizon_forecasts(fitted, rows)
