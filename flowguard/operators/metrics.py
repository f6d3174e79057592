"""Evaluate scores and predictions against ground truth labels.

Binary metrics expect ``actual`` and ``predicted`` to be 'normal' or 'attack', and a ``score``
that is higher for attacks. ``by`` lists the grouping columns, e.g. to evaluate models separately.
Set ``few_scores`` when each group has a bounded number of distinct scores, as with forest votes,
to skip materializing and range-partitioning the score counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from flowguard.functions.statistics import f1_score, safe_divide, real, total
from flowguard.operators.counting import bounded_running_totals, running_totals
from flowguard.operators.sketches import (
    merge_group,
    merged_quantile_sketch,
    quantile_sketch,
    sketch_values,
)
from flowguard.schema import ATTACK, NORMAL

# Number of quantiles per class used by ``approximate_auc``.
AUC_QUANTILES = 2_000


def score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``attacks`` and ``normals`` at each distinct ``score``."""
    is_attack = col("actual") != NORMAL
    return scored_df.groupBy(*by, "score").agg(
        count_if(is_attack).alias("attacks"), count_if(~is_attack).alias("normals")
    )


def _auc() -> Column:
    """Build the AUC aggregate over score counts with ``running_normals``. Ties count as half."""
    u_statistic = F.sum(real("attacks") * (col("running_normals") - col("normals") / 2))
    return safe_divide(u_statistic, real(F.sum("attacks")) * F.sum("normals")).alias(
        "auc"
    )


def area_under_roc(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and exact ``auc`` (null if a class is absent) from ``score_counts``."""
    cumulative_df = running_totals(counts_df, by, ["score"], ["normals"])
    return cumulative_df.groupBy(*by).agg(
        total("attacks").alias("attacks"), total("normals").alias("normals"), _auc()
    )


def binary_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), few_scores: bool = False
) -> DataFrame:
    """Compute confusion counts, ``accuracy``, ``weighted_f1`` and exact ``auc``.

    ``predicted`` must be determined by ``score``.
    """
    counts_df = score_counts(scored_df, [*by, "predicted"])
    totals_fn = bounded_running_totals if few_scores else running_totals
    predicted_attack = col("predicted") == ATTACK
    confusion_df = (
        totals_fn(counts_df, by, ["score"], ["normals"])
        .groupBy(*by)
        .agg(
            total(when(predicted_attack, col("attacks"))).alias("tp"),
            total(when(predicted_attack, col("normals"))).alias("fp"),
            total(when(~predicted_attack, col("normals"))).alias("tn"),
            total(when(~predicted_attack, col("attacks"))).alias("fn"),
            _auc(),
        )
    )
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    attacks, normals = tp + fn, tn + fp
    f1_sum = attacks * f1_score(tp, attacks, tp + fp) + normals * f1_score(
        tn, normals, tn + fn
    )
    return confusion_df.select(
        *by,
        *(tp, fp, tn, fn),
        safe_divide(tp + tn, attacks + normals).alias("accuracy"),
        safe_divide(f1_sum, attacks + normals).alias("weighted_f1"),
        "auc",
    )


def approximate_auc(scored_df: DataFrame) -> DataFrame:
    """Compute class sizes and ``auc`` to within 0.002, in one pass and without shuffling scores.

    Each class's score distribution is approximated by evenly spaced quantiles.
    """
    ranks = [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)]
    sketches_df = (
        scored_df.groupBy("actual", merge_group())
        .agg(count("*").alias("size"), quantile_sketch("score").alias("sketch"))
        .groupBy("actual")
        .agg(
            F.sum("size").alias("size"),
            merged_quantile_sketch("sketch").alias("sketch"),
        )
    )
    is_attack = col("actual") != NORMAL
    counts_df = (
        sketches_df.select(
            "actual", "size", explode(sketch_values("sketch", ranks)).alias("score")
        )
        .groupBy("score")
        .agg(
            count_if(is_attack).alias("attacks"),
            count_if(~is_attack).alias("normals"),
            F.max(when(is_attack, col("size"))).alias("all_attacks"),
            F.max(when(~is_attack, col("size"))).alias("all_normals"),
        )
    )
    return bounded_running_totals(counts_df, [], ["score"], ["normals"]).agg(
        coalesce(F.max("all_attacks"), lit(0)).alias("attacks"),
        coalesce(F.max("all_normals"), lit(0)).alias("normals"),
        _auc(),
    )


def roc_points(counts_df: DataFrame, few_scores: bool = False) -> DataFrame:
    """Compute ROC points from ``score_counts``, using each ``score`` as an inclusive threshold."""
    totals_fn = bounded_running_totals if few_scores else running_totals
    cumulative_df = totals_fn(counts_df, [], [desc("score")], ["attacks", "normals"])
    tp = col("running_attacks")
    fp = col("running_normals")
    return cumulative_df.select(
        "score",
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, "total_attacks").alias("true_positive_rate"),
        safe_divide(fp, "total_normals").alias("false_positive_rate"),
        safe_divide(tp, tp + fp).alias("precision_rate"),
    )


def budget_thresholds(
    counts_df: DataFrame, budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find the lowest threshold that meets each false positive budget, from ``score_counts``."""
    cumulative_df = running_totals(
        counts_df, [], [desc("score")], ["attacks", "normals"]
    )
    budgets = explode(array(*map(lit, budgets_per_mille))).alias("budget_per_mille")
    max_false_alarms = expr("total_normals * budget_per_mille DIV 1000")
    false_alarms = col("running_normals") - col("normals")
    detected = col("running_attacks") - col("attacks")
    return (
        cumulative_df.select("*", budgets)
        .filter(
            (false_alarms <= max_false_alarms)
            & (max_false_alarms < col("running_normals"))
        )
        .select(
            "budget_per_mille",
            col("score").alias("threshold"),
            false_alarms.alias("false_alarms"),
            detected.alias("detected"),
            safe_divide(detected, "total_attacks").alias("detection_rate"),
        )
    )


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``records`` for each observed pair of ``actual`` and ``predicted``."""
    return predictions_df.groupBy(*by, "actual", "predicted").agg(
        count("*").alias("records")
    )


def class_report(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per ``class_name``, plus the group's ``weighted_f1``."""
    stacked_counts = expr(
        "stack(2, actual, records, 0L, if(actual = predicted, records, 0L), "
        "predicted, 0L, records, 0L) AS (class_name, support, predicted_count, hits)"
    )
    class_counts_df = (
        confusion_matrix(predictions_df, by)
        .select(*by, stacked_counts)
        .groupBy(*by, "class_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "predicted_count", "hits")
            )
        )
    )
    f1 = f1_score("hits", "support", "predicted_count")
    window = Window.partitionBy(*by)
    weighted_f1 = safe_divide(
        F.sum(f1 * col("support")).over(window), F.sum("support").over(window)
    )
    return class_counts_df.withColumns(
        {
            "precision_rate": coalesce(
                safe_divide("hits", "predicted_count"), lit(0.0)
            ),
            "recall_rate": coalesce(safe_divide("hits", "support"), lit(0.0)),
            "f1": f1,
            "weighted_f1": weighted_f1,
        }
    )


def multiclass_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy`` and ``weighted_f1`` for any number of classes."""
    return (
        class_report(predictions_df, by)
        .groupBy(*by)
        .agg(
            safe_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
            F.max("weighted_f1").alias("weighted_f1"),
        )
    )
