"""Score stored traffic with the deployed models."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.functions.records import is_flagged
from flowguard.models.examples import BINARY_TARGET
from flowguard.models.forest import read_latest_forest, read_oldest_and_latest_forests
from flowguard.models.linear import read_linear_model
from flowguard.operators.parsing import valid_records
from flowguard.plans.calibrate import calibrate
from flowguard.plans.detect import detect, score_records, preview_predictions
from flowguard.plans.rescore import AlertHistory
from flowguard.schema import CATEGORICAL
from flowguard.sources.dataset import Dataset
from flowguard.sources.workspace import new_scratch_path


def detect_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each raw test line that the latest forest flags."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "detect")
    alerts_df = detect(
        spark, data.path("forest_nodes"), data.path("test_lines"), output_dir
    )
    return alerts_df.select("line_id", *CATEGORICAL, "score", "message")


def detect_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest-forest predictions and actual labels for the first 1,000 valid test lines."""
    data = Dataset(spark, data_dir)
    return preview_predictions(
        data.table("test_lines"), read_latest_forest(spark, data.path("forest_nodes"))
    )


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest forest's test predictions, and return the predicted class and family."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    predictions_df = score_records(
        data.table("test_records"), forest, new_scratch_path(spark, "score")
    )
    return predictions_df.select(
        "record_id", "model_version", "score", "predicted", "predicted_family"
    )


def score_with_saved_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear model's test predictions, and return the margin and predicted class."""
    data = Dataset(spark, data_dir)
    model = read_linear_model(spark, data.path("svm_terms"))
    predictions_df = score_records(
        data.table("test_records"), model, new_scratch_path(spark, "score")
    )
    return predictions_df.selectExpr("record_id", "score AS margin", "predicted")


def calibrate_saved_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record's margin and attack probability, calibrated on the training set."""
    data = Dataset(spark, data_dir)
    calibration_path = new_scratch_path(spark, "calibration")
    model = read_linear_model(spark, data.path("svm_terms"))
    calibration = calibrate(data.table("train_records"), model, calibration_path)
    scored_df = model.transform(
        BINARY_TARGET.with_actual(data.complete("test_records"))
    )
    output_cols = "record_id", "actual", "score AS margin", "probability"
    return calibration.transform(scored_df).selectExpr(*output_cols)


def rescore_alerts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed alerts that the latest forest confirms, adds or withdraws vs. the oldest."""
    data = Dataset(spark, data_dir)
    old_model, new_model = read_oldest_and_latest_forests(
        spark, data.path("forest_nodes")
    )
    feed_df = data.table("feed_lines")
    history = AlertHistory(spark, new_scratch_path(spark, "alerts"))
    history.record_and_rescore(feed_df, old_model, new_model)
    return history.read()


def explain_forest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's positive and negative feature contributions per feed alert."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    messages_df = valid_records(data.table("feed_lines"), labelled=False)
    explained_df = forest.explain(forest.transform(messages_df).filter(is_flagged()))
    result_df = explained_df.select(
        "message_id", "sensor_id", "attack_votes", "base_votes", "reasons"
    )
    return result_df.distinct()
