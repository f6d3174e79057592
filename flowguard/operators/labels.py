"""Derive and index a connection's binary (normal or attack) and attack family labels."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from flowguard.functions.records import class_name, lookup_attack_family, is_attack
from flowguard.functions.statistics import safe_divide
from flowguard.operators.counting import category_counts
from flowguard.schema import DEFAULT_TAXONOMY, LABEL
from flowguard.sources.workspace import create_local_dataframe


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that can be saved and loaded.

    Subclasses must be defined in an importable module, implement ``_transform``, store any
    settings as params and have a constructor that can be called without arguments.
    """


class BinaryLabeler(Stage):
    """Adds ``label_binary``: 'normal' if the label is exactly 'normal', otherwise 'attack'."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("label_binary", class_name(is_attack()))


class FamilyLabeler(Stage):
    """Adds ``label_family``, which is null for labels not in the taxonomy."""

    taxonomy = Param(Params._dummy(), "taxonomy", "the family of each known label")

    def __init__(self, taxonomy: Mapping[str, str] = DEFAULT_TAXONOMY) -> None:
        super().__init__()
        self._set(taxonomy=dict(taxonomy))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "label_family", lookup_attack_family(self.getOrDefault(self.taxonomy))
        )


def build_label_pipeline(
    taxonomy: Mapping[str, str], extra_stages: Sequence = ()
) -> Pipeline:
    """Build a pipeline of the binary and family labelers, followed by ``extra_stages``."""
    return Pipeline(stages=[BinaryLabeler(), FamilyLabeler(taxonomy), *extra_stages])


def class_indexer() -> StringIndexer:
    """Build an indexer for both targets that orders classes by descending frequency.

    Null and unseen classes get the next available index.
    """
    return StringIndexer(
        inputCols=["label_binary", "label_family"],
        outputCols=["binary_index", "family_index"],
        handleInvalid="keep",
    )


def with_labels(records: DataFrame, taxonomy: Mapping[str, str]) -> DataFrame:
    """Add ``label_binary`` and ``label_family``."""
    return FamilyLabeler(taxonomy).transform(BinaryLabeler().transform(records))


def class_sizes(records: DataFrame, taxonomy: Mapping[str, str]) -> DataFrame:
    """Return each target's class distribution: record count, share and descending-count index."""
    targets_df = with_labels(records, taxonomy).selectExpr(
        "label_binary AS `binary`", "label_family AS family"
    )
    counts_df = category_counts(targets_df, targets_df.columns).filter(
        col("value").isNotNull()
    )
    # Window partitions are small: a target has no more classes than the taxonomy has labels.
    target_window = Window.partitionBy("column_name")
    rank = row_number().over(target_window.orderBy(desc("records"), "value"))
    return counts_df.select(
        col("column_name").alias("target"),
        col("value").alias("class_name"),
        (rank - 1).alias("class_index"),
        "records",
        safe_divide("records", F.sum("records").over(target_window)).alias("share"),
    )


def label_coverage(
    train_df: DataFrame, test_df: DataFrame, taxonomy: Mapping[str, str]
) -> DataFrame:
    """Report train and test counts and coverage status for each label in the data or taxonomy."""
    taxonomy_df = create_local_dataframe(
        train_df.sparkSession, [(label,) for label in taxonomy], f"{LABEL} string"
    )
    labels_df = (
        train_df.selectExpr(LABEL, "1L AS train_count", "0L AS test_count")
        .union(test_df.selectExpr(LABEL, "0L", "1L"))
        .union(taxonomy_df.selectExpr(LABEL, "0L", "0L"))
        .filter(col(LABEL).isNotNull())
    )
    counts_df = labels_df.groupBy(col(LABEL).alias("label")).agg(
        F.sum("train_count").alias("train_count"),
        F.sum("test_count").alias("test_count"),
    )
    family = lookup_attack_family(taxonomy, "label")
    status = (
        when(family.isNull(), "unlisted")
        .when(col("train_count") > 0, "trained")
        .when(col("test_count") > 0, "test_only")
        .otherwise("absent")
    )
    return counts_df.select(
        "label",
        family.alias("family"),
        "train_count",
        "test_count",
        status.alias("status"),
    )
