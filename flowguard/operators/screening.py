"""Measure how well each feature predicts a connection's class. All results are exact."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from flowguard.functions.records import class_name, is_attack, size_bucket
from flowguard.functions.statistics import (
    chi_square_p_value,
    gini_decrease,
    safe_divide,
    real,
)
from flowguard.operators.counting import (
    category_counts,
    fill_missing_features,
    running_totals,
    value_counts,
)
from flowguard.operators.metrics import area_under_roc
from flowguard.schema import (
    ATTACK,
    FEATURES,
    NORMAL,
    NUMBER_FEATURES,
    SCREENED_FEATURES,
)
from flowguard.sources.workspace import materialize

# These features have very high cardinality, so they are bucketed by order of magnitude for testing.
SIZE_FEATURES = ("duration", "src_bytes", "dst_bytes")
GAIN_TOLERANCE = 1e-12


def with_size_buckets(records: DataFrame) -> DataFrame:
    """Replace durations and byte counts with their order of magnitude."""
    return records.withColumns({name: size_bucket(name) for name in SIZE_FEATURES})


def _sum_columns(terms) -> Column:
    return functools.reduce(operator.add, terms, lit(0))


def chi_square(
    records: DataFrame,
    target: Column,
    classes: Sequence[str],
    features: Sequence[str] = SCREENED_FEATURES,
) -> DataFrame:
    """Run Pearson's chi-square test of independence between each feature and ``target``.

    Every distinct value is a category, with no limit on cardinality: the statistic is computed as
    ``n * (sum(cell ** 2 / (row * column)) - 1)``, which needs only the non-empty contingency table
    cells and two aggregations. Records whose target is not in ``classes`` are excluded.
    """
    class_filters = {
        f"class_{i}": F.col("_target") == name for i, name in enumerate(classes)
    }
    labelled_df = records.withColumn("_target", target).filter(
        F.col("_target").isin(*classes)
    )
    contingency_df = value_counts(
        labelled_df, features, all_classes=lit(True), **class_filters
    )
    sums_df = contingency_df.groupBy("feature").agg(
        count("*").alias("categories"),
        F.sum("all_classes").alias("records"),
        *(F.sum(col).alias(col) for col in class_filters),
        *(
            F.sum(real(col) * safe_divide(col, "all_classes")).alias(f"{col}_sq")
            for col in class_filters
        ),
    )
    association = _sum_columns(
        coalesce(safe_divide(f"{col}_sq", col), lit(0.0)) for col in class_filters
    )
    num_observed_classes = _sum_columns(
        (F.col(col) > 0).cast("bigint") for col in class_filters
    )
    dof = (F.col("categories") - 1) * (num_observed_classes - 1)
    statistic = when(dof > 0, greatest(real("records") * (association - 1), lit(0.0)))
    results_df = sums_df.select(
        "feature", statistic.otherwise(0.0).alias("statistic"), dof.alias("dof")
    )
    return results_df.withColumn("p_value", chi_square_p_value("statistic", "dof"))


def attack_chi_square(records: DataFrame) -> DataFrame:
    """Run ``chi_square`` against the binary label (normal or attack)."""
    return chi_square(records, class_name(is_attack()), (NORMAL, ATTACK))


def select_top_features(records: DataFrame, top_k: int) -> list[str]:
    """Return the ``top_k`` features by chi-square against the binary label, in schema order."""
    results_df = attack_chi_square(with_size_buckets(records))
    statistics = dict(results_df.select("feature", "statistic").collect())
    # Round so that ties are broken by schema order, not by floating-point summation order.
    ranked = sorted(
        SCREENED_FEATURES, key=lambda name: -float(f"{statistics.get(name, 0.0):.10e}")
    )
    return [name for name in SCREENED_FEATURES if name in ranked[:top_k]]


def select_top_indicators(records: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` protocol, service and flag values by 2x2 chi-square statistic."""
    counts_df = materialize(category_counts(records, attacks=is_attack()), "indicators")
    # One row per categorical column, so it is small enough to broadcast.
    totals_df = counts_df.groupBy("column_name").agg(
        real(F.sum("records")).alias("n"), real(F.sum("attacks")).alias("all_attacks")
    )
    determinant = expr("attacks * n - records * all_attacks")
    marginal_product = expr("records * (n - records) * all_attacks * (n - all_attacks)")
    statistic = coalesce(
        safe_divide(F.col("n") * determinant * determinant, marginal_product), lit(0.0)
    )
    sort_cols = [F.round("statistic", 6).desc(), "column_name", "value"]
    top_df = (
        counts_df.join(broadcast(totals_df), "column_name")
        .select(
            "column_name", "value", statistic.alias("statistic"), "records", "attacks"
        )
        .orderBy(*sort_cols)
        .limit(top_k)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def feature_aucs(records: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each numeric feature, using its value as the score."""
    counts_df = value_counts(
        records, NUMBER_FEATURES, attacks=is_attack(), normals=~is_attack()
    )
    counts_df = counts_df.selectExpr("feature", "number AS score", "attacks", "normals")
    auc_df = fill_missing_features(
        area_under_roc(counts_df, by=["feature"]), NUMBER_FEATURES
    )
    return auc_df.fillna(0, ["attacks", "normals"]).select(
        "feature", "auc", "attacks", "normals"
    )


def best_splits(records: DataFrame) -> DataFrame:
    """Return each feature's split with the highest Gini gain, over all observed values."""
    counts_df = value_counts(records, FEATURES, records=lit(True), attacks=is_attack())
    cumulative_df = running_totals(
        counts_df, ["feature"], ["number", "category"], ["records", "attacks"]
    )

    def true_branch_count(count_col: str) -> Column:
        is_numeric = F.col("category").isNull()
        return when(is_numeric, F.col(f"running_{count_col}")).otherwise(
            F.col(count_col)
        )

    records_true = true_branch_count("records")
    attacks_true = true_branch_count("attacks")
    records_false = F.col("total_records") - records_true
    attacks_false = F.col("total_attacks") - attacks_true
    impurity_decrease = gini_decrease(
        records_true, attacks_true, records_false, attacks_false
    )
    splits_df = cumulative_df.filter(records_false > 0).select(
        "feature",
        F.col("number").alias("threshold"),
        "category",
        (impurity_decrease / F.col("total_records")).alias("gain"),
        records_true.alias("records_true"),
        attacks_true.alias("attacks_true"),
    )
    splits_df = materialize(splits_df, "splits")
    # One row per feature, so it is small enough to broadcast.
    max_gain_df = splits_df.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    return (
        splits_df.join(broadcast(max_gain_df), "feature")
        .filter(F.col("best_gain") - F.col("gain") <= GAIN_TOLERANCE)
        .groupBy("feature")
        .agg(F.min(struct(*splits_df.columns[1:])).alias("test"))
        .select("feature", "test.*")
    )
