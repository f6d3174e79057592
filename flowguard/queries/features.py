"""Feature profiling and encoding queries."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.operators import profiling, vocabulary
from flowguard.operators.correlation import pairwise_correlations
from flowguard.operators.encoding import indicator_totals
from flowguard.operators.parsing import valid_records
from flowguard.plans.encode import (
    write_examples,
    write_indicator_table,
    write_vocabulary,
)
from flowguard.sources.dataset import Dataset
from flowguard.sources.workspace import new_scratch_path


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's role, missing value counts and summary statistics on training data."""
    return profiling.profile_features(Dataset(spark, data_dir).table("train_records"))


def feature_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find binary values other than 0 or 1, rates outside [0, 1], and negative values."""
    records = Dataset(spark, data_dir).both("records")
    return profiling.range_violations(records, ["data_set", "record_id"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature for attack and normal traffic."""
    records = Dataset(spark, data_dir).complete("train_records")
    return profiling.class_quantiles(records, percents=(1, 25, 50, 75, 99))


def approx_distinct_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feature, to size an encoding before building it."""
    dataset = Dataset(spark, data_dir)
    return profiling.distinct_estimates(
        train=dataset.table("train_records"), test=dataset.table("test_records")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations to find redundant numeric features."""
    return pairwise_correlations(
        Dataset(spark, data_dir).complete("train_records"), "record_id"
    )


def attack_rate_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training attack rate and top attack family per (protocol, service, flag)."""
    dataset = Dataset(spark, data_dir)
    return profiling.signature_attack_rates(
        dataset.table("train_records"), dataset.taxonomy()
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the feed, to decide when to retrain."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.table("feed_lines").select("message_id", "line").distinct()
    return profiling.feature_drift(
        dataset.complete("train_records"), valid_records(messages, labelled=False)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each protocol, service and flag value to the vector index shared by all encodings."""
    records = Dataset(spark, data_dir).table("train_records")
    return write_vocabulary(records, new_scratch_path(spark, "encode"))


def one_hot_encode_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indices of each test record, using the training vocabulary."""
    records = Dataset(spark, data_dir).complete("test_records")
    encoded = vocabulary.with_active_slots(
        records, category_vocabulary(spark, data_dir)
    )
    return encoded.select("record_id", "width", "active_slots", "unseen_values")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that appear only in the training set or only in the test set."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.find_exclusive_categories(
        dataset.complete("train_records"), dataset.complete("test_records")
    )


def one_hot_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-hot encoded training records and count the ones and zeros per indicator column."""
    records = Dataset(spark, data_dir).table("train_records")
    return indicator_totals(
        write_indicator_table(records, new_scratch_path(spark, "encode"))
    )


def assemble_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training feature vectors and binary labels, and return them with vectors as arrays."""
    records = Dataset(spark, data_dir).table("train_records")
    examples, _ = write_examples(
        records, "record_id", new_scratch_path(spark, "encode")
    )
    return examples.withColumn("features", vector_to_array(col("features")))


def assemble_ordinal_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 40-element vectors with ordinal-encoded categoricals, labelled by attack family."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.ordinal_examples(
        dataset.complete("train_records"), "record_id", dataset.taxonomy()
    )
