"""Queries for the two target labels: binary (normal or attack) and attack family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.functions.records import finite_or_null
from flowguard.models.store import load_pipeline, save_model
from flowguard.operators.labels import (
    Stage,
    class_indexer,
    class_sizes,
    build_label_pipeline,
    label_coverage,
    with_labels,
)
from flowguard.schema import LABEL
from flowguard.sources.dataset import Dataset
from flowguard.sources.workspace import new_scratch_path

_TARGETS = ("label_binary", "label_family")


def derive_attack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the binary and family labels for every training and test record."""
    dataset = Dataset(spark, data_dir)
    labelled = with_labels(dataset.both("records"), dataset.taxonomy())
    return labelled.select("data_set", "record_id", LABEL, *_TARGETS)


def index_label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each target's classes by descending training frequency, to show class imbalance."""
    dataset = Dataset(spark, data_dir)
    return class_sizes(dataset.table("train_records"), dataset.taxonomy())


def apply_label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the label indexer on the training records and apply it to the test records."""
    dataset = Dataset(spark, data_dir)
    model = build_label_pipeline(dataset.taxonomy(), [class_indexer()]).fit(
        dataset.table("train_records")
    )
    index_cols = (col(name).cast("int") for name in ("binary_index", "family_index"))
    return model.transform(dataset.table("test_records")).select(
        "record_id", *_TARGETS, *index_cols
    )


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage, flagging labels missing from the taxonomy or the training set."""
    dataset = Dataset(spark, data_dir)
    return label_coverage(
        dataset.table("train_records"),
        dataset.table("test_records"),
        dataset.taxonomy(),
    )


class TotalBytes(Stage):
    """Example custom transformer that sums source and destination bytes if both are finite."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        total_bytes = finite_or_null("src_bytes") + finite_or_null("dst_bytes")
        return dataset.withColumn("total_bytes", total_bytes)


def custom_stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a label pipeline with ``TotalBytes``, then apply it to the test records."""
    dataset = Dataset(spark, data_dir)
    records = dataset.table("test_records")
    path = new_scratch_path(spark, "label-chain")
    save_model(
        spark,
        build_label_pipeline(dataset.taxonomy(), [TotalBytes()]).fit(records),
        path,
    )
    transformed = load_pipeline(spark, path).transform(records)
    return transformed.select("record_id", LABEL, *_TARGETS, "total_bytes")
