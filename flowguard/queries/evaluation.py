"""Evaluate the deployed forests and linear model on labelled records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.models import reports
from flowguard.models.examples import BINARY_TARGET
from flowguard.models.forest import (
    read_latest_forest,
    read_oldest_and_latest_forests,
    read_forests,
)
from flowguard.models.linear import read_linear_model
from flowguard.operators import metrics
from flowguard.sources.dataset import Dataset


def heldout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, weighted F1 and AUC for every forest version."""
    data = Dataset(spark, data_dir)
    forests = read_forests(spark, data.path("forest_nodes"))
    return reports.version_metrics(data.complete("test_records"), forests)


def family_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per family, so common families do not mask rare ones."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    return reports.family_scores(data.complete("test_records"), forest, data.taxonomy())


def family_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's confusion matrix by attack family."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    return reports.family_confusion(
        data.complete("test_records"), forest, data.taxonomy()
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's ROC curve, with one point per attack vote threshold."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    scored_df = forest.transform(
        BINARY_TARGET.with_actual(data.complete("test_records"))
    )
    counts_df = metrics.score_counts(scored_df.withColumn("score", col("attack_votes")))
    return metrics.roc_points(counts_df, few_scores=True).withColumnRenamed(
        "score", "min_votes"
    )


def detection_rate_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's detection rate per attack, marking those unseen in training."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    return reports.detection_rates(
        data.complete("test_records"),
        forest,
        data.table("train_records"),
        data.taxonomy(),
    )


def alert_precision_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protocol, service and flag combinations most prone to false positive alerts."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    return reports.noisy_signatures(data.complete("test_records"), forest)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction fixes and regressions per family between the oldest and latest forests."""
    data = Dataset(spark, data_dir)
    old_model, new_model = read_oldest_and_latest_forests(
        spark, data.path("forest_nodes")
    )
    return reports.version_changes(
        data.complete("test_records"), old_model, new_model, data.taxonomy()
    )


def saved_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's split-based feature importances on the training records."""
    data = Dataset(spark, data_dir)
    forest = read_latest_forest(spark, data.path("forest_nodes"))
    return reports.feature_importance(data.complete("train_records"), forest)


def _linear_margins(data: Dataset) -> DataFrame:
    model = read_linear_model(data.spark, data.path("svm_terms"))
    return model.transform(BINARY_TARGET.with_actual(data.complete("test_records")))


def approx_svm_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the linear model's AUC without sorting its high-cardinality margins."""
    return metrics.approximate_auc(_linear_margins(Dataset(spark, data_dir)))


def threshold_for_false_alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's thresholds for false positive rates of 0.1%, 1% and 5%."""
    counts_df = metrics.score_counts(_linear_margins(Dataset(spark, data_dir)))
    return metrics.budget_thresholds(counts_df, budgets_per_mille=(1, 10, 50))
