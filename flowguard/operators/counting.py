"""Value counts and running totals, which the other statistics are built on.

Counts are partially aggregated before the shuffle, so even a heavily skewed value, such as one
found in a third of all records, shuffles only one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, spark_partition_id

from flowguard.functions.literals import string_array_literal
from flowguard.schema import CATEGORICAL
from flowguard.sources.workspace import create_local_dataframe, materialize

ROWS_PER_RANGE = 1_000_000


def unpivot_features(
    records: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot to one row per record and feature, with ``position`` and ``number`` or ``category``.

    ``position`` is the index into ``features`` and is a cheaper grouping key than the name. Use
    ``feature_name`` to restore the name afterwards.
    """
    numbers = ", ".join(
        "double(NULL)" if name in CATEGORICAL else f"`{name}`" for name in features
    )
    cases = [
        f"WHEN {i} THEN `{name}`"
        for i, name in enumerate(features)
        if name in CATEGORICAL
    ]
    category = f"CASE position {' '.join(cases)} END" if cases else "string(NULL)"
    exploded_df = records.selectExpr(
        "*", f"posexplode(array({numbers})) AS (position, number)"
    )
    return exploded_df.selectExpr(
        *keep_cols, "position", "number", f"{category} AS category"
    )


def feature_name(features: Sequence[str]) -> Column:
    """Return the name of the feature at ``position``."""
    return string_array_literal(features)[col("position")].alias("feature")


def fill_missing_features(results_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a null-filled row for each missing feature. Expects at most one row per ``feature``."""
    features_df = build_feature_table(results_df.sparkSession, features)
    return features_df.join(broadcast(results_df), "feature", "left")


def build_feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return create_local_dataframe(
        spark, [(name,) for name in features], "feature string"
    )


def value_counts(
    records: DataFrame, features: Sequence[str], /, **conditions: Column
) -> DataFrame:
    """Count records matching each condition, per ``feature`` and ``number`` or ``category``."""
    long_df = unpivot_features(records.withColumns(conditions), features, *conditions)
    counts_df = long_df.groupBy("position", "number", "category").agg(
        *(count_if(name).alias(name) for name in conditions)
    )
    return counts_df.select(feature_name(features), "number", "category", *conditions)


def category_counts(
    records: DataFrame, columns: Sequence[str] = CATEGORICAL, **conditions: Column
) -> DataFrame:
    """Count all records and those matching each condition, per ``column_name`` and ``value``."""
    long_df = records.withColumns(conditions).unpivot(
        list(conditions), list(columns), "column_name", "value"
    )
    return long_df.groupBy("column_name", "value").agg(
        count("*").alias("records"),
        *(count_if(name).alias(name) for name in conditions),
    )


def bounded_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` for groups known to be small. Each group runs in a single task."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in amounts),
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group's ``total_<amount>``.

    ``by`` must not be null and ``order`` must be unique within a group. Groups can be any size:
    inputs above ``ROWS_PER_RANGE`` rows are range-partitioned, each range is summed independently,
    and the group-level window only processes one subtotal per range.
    """
    rows = materialize(rows, "counts")
    num_ranges = math.ceil(rows.count() / ROWS_PER_RANGE)
    if num_ranges <= 1:
        return bounded_running_totals(rows, by, order, amounts)

    # Range boundaries are sampled, so materialize the result to keep them the same for both reads.
    ranged_df = rows.repartitionByRange(num_ranges, *by, *order)
    ranged_df = materialize(
        ranged_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    keys = [*by, "_range"]
    subtotals_df = ranged_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets_df = bounded_running_totals(subtotals_df, by, ["_range"], amounts).select(
        *keys,
        *(
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in amounts
        ),
        *(f"total_{name}" for name in amounts),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.join(offsets_df, keys).select(
        *rows.columns,
        *(
            (col(f"_before_{name}") + F.sum(name).over(window)).alias(f"running_{name}")
            for name in amounts
        ),
        *(f"total_{name}" for name in amounts),
    )
