"""Ingestion queries: parse raw lines into typed connection records and audit data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.operators.audits import audit_files, audit_sensors
from flowguard.operators.parsing import rejected_lines
from flowguard.plans.load import load_connections, quarantine
from flowguard.sources.dataset import Dataset, union_datasets
from flowguard.sources.workspace import new_scratch_path


def load_connection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training and test lines into a typed table and return its contents."""
    dataset = Dataset(spark, data_dir)
    source_paths = {
        "train": dataset.path("train_lines"),
        "test": dataset.path("test_lines"),
    }
    return load_connections(spark, source_paths, new_scratch_path(spark, "load")).drop(
        "file_name"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines with a rejection reason, so they can be fixed upstream.

    The label is optional for feed lines. With ``strict``, any invalid line fails the run.
    """
    dataset = Dataset(spark, data_dir)
    lines = union_datasets(
        train=dataset.table("train_lines").selectExpr("line_id AS row_id", "line"),
        test=dataset.table("test_lines").selectExpr("line_id AS row_id", "line"),
        feed=dataset.table("feed_lines").selectExpr("message_id AS row_id", "line"),
    )
    rejected = rejected_lines(lines, labelled=col("data_set") != "feed")
    return quarantine(rejected, new_scratch_path(spark, "quarantine"), strict)


def audit_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line validity and label counts for each capture file."""
    dataset = Dataset(spark, data_dir)
    return audit_files(
        dataset.both("lines"), ["data_set", "file_name"], dataset.taxonomy()
    )


def audit_feed_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, invalid, undated and late (over one hour) messages per sensor."""
    return audit_sensors(Dataset(spark, data_dir).table("feed_lines"))
