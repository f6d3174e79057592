"""Feature screening queries: find features and values that separate attacks from normal traffic."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.functions.records import lookup_attack_family
from flowguard.operators import screening
from flowguard.plans.screen import screen_features
from flowguard.sources.dataset import Dataset
from flowguard.sources.workspace import new_scratch_path


def chi_square_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw training lines and run a chi-square test of each feature vs. the binary label."""
    source_path = Dataset(spark, data_dir).path("train_lines")
    return screen_features(spark, source_path, new_scratch_path(spark, "screen"))


def chi_square_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each feature against the attack family.

    Duration and byte counts are bucketed by order of magnitude.
    """
    dataset = Dataset(spark, data_dir)
    taxonomy = dataset.taxonomy()
    records = screening.with_size_buckets(dataset.complete("train_records"))
    return screening.chi_square(
        records, lookup_attack_family(taxonomy), sorted(set(taxonomy.values()))
    )


def chi_square_top_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 protocol, service and flag values by chi-square vs. the binary label."""
    return screening.select_top_indicators(
        Dataset(spark, data_dir).complete("train_records"), 20
    )


def feature_auc_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature for attack vs. normal traffic."""
    return screening.feature_aucs(Dataset(spark, data_dir).complete("train_records"))


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split, as a decision stump baseline for tuned models."""
    return screening.best_splits(Dataset(spark, data_dir).complete("train_records"))
