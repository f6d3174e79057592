"""Pearson and Spearman correlations between numeric features."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from flowguard.functions.literals import number_literal
from flowguard.operators.counting import unpivot_features, running_totals
from flowguard.schema import NUMBER_FEATURES
from flowguard.sources.workspace import create_local_dataframe, materialize

# A value is common if it occurs in at least 1 in N records, so a feature has at most N of them.
_COMMON_VALUES = 1_000
_KEY = ["position", "number"]
_SCHEMA = "feature_a string, feature_b string, pearson double, spearman double, records bigint"


def _by_position(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(map(number_literal, values))})[position]")


def _center_values(counts_df: DataFrame, num_features: int) -> tuple[DataFrame, int]:
    """Return each feature's mean-centered values (``linear``) and ``rank``, plus the record count.

    Both are scaled to magnitudes below 1, so large values neither overflow nor dominate small ones.
    """
    stats_df = counts_df.groupBy("position").agg(
        F.min("number"), F.max("number"), F.sum("records")
    )
    rows = sorted(stats_df.collect()) or [(i, 0.0, 0.0, 0) for i in range(num_features)]
    factors = [1.0 if math.isfinite(high - low) else 0.5 for _, low, high, _ in rows]
    lows = [low * factor for (_, low, _, _), factor in zip(rows, factors)]
    ranges = [
        (row[2] * factor - low) or 1.0 for row, factor, low in zip(rows, factors, lows)
    ]
    num_records = rows[0][3]
    scaled = (
        col("number") * _by_position(factors) - _by_position(lows)
    ) / _by_position(ranges)
    weighted_df = counts_df.withColumns(
        {"unit": scaled, "mass": scaled * col("records")}
    )
    cumulative_df = running_totals(
        weighted_df, ["position"], ["number"], ["records", "mass"]
    )
    midrank = col("running_records") - col("records") / 2
    centered_df = cumulative_df.select(
        *_KEY,
        (col("records") * _COMMON_VALUES >= num_records).alias("is_common"),
        (col("unit") - col("total_mass") / col("total_records")).alias("linear"),
        (midrank / col("total_records") - 0.5).alias("rank"),
    )
    return materialize(centered_df, "centred-values"), num_records


def _join_centered_values(long_df: DataFrame, centered_df: DataFrame) -> DataFrame:
    """Join the centered values, broadcasting common ones to avoid skew in the shuffle join."""
    hot_df = broadcast(centered_df.filter("is_common"))
    rare_df = long_df.join(hot_df, _KEY, "left_anti").join(
        centered_df.filter("NOT is_common"), _KEY
    )
    return long_df.join(hot_df, _KEY).unionByName(rare_df)


def _correlation(
    gram_matrix: Sequence[Sequence[float]], a: int, b: int
) -> float | None:
    if not gram_matrix or not gram_matrix[a][a] or not gram_matrix[b][b]:
        return None
    coefficient = (
        gram_matrix[a][b] / math.sqrt(gram_matrix[a][a]) / math.sqrt(gram_matrix[b][b])
    )
    return max(-1.0, min(1.0, coefficient))


def pairwise_correlations(
    records: DataFrame, key: str, features: Sequence[str] = NUMBER_FEATURES
) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` coefficients for each pair of features.

    ``key`` must be unique per record and all values must be finite. Ties get their average rank.
    Both coefficients are null if either feature is constant.
    """
    long_df = unpivot_features(records, features, key).drop("category")
    counts_df = materialize(
        long_df.groupBy(*_KEY).agg(F.count("*").alias("records")), "value-counts"
    )
    centered_df, count = _center_values(counts_df, len(features))
    sorted_values = sort_array(
        collect_list(struct("position", "linear", "rank"))
    ).alias("cells")
    vectors_df = (
        _join_centered_values(long_df, centered_df).groupBy(key).agg(sorted_values)
    )
    gram_df = (
        vectors_df.selectExpr(
            "posexplode(array(cells.linear, cells.rank)) AS (kind, vector)"
        )
        .selectExpr("*", "posexplode(vector) AS (position, value)")
        .groupBy("kind", "position")
        .agg(*(expr(f"sum(value * vector[{i}])") for i in range(len(features))))
    )
    gram_rows = [row[2:] for row in sorted(gram_df.collect())]
    linear = gram_rows[: len(features)]
    rank = gram_rows[len(features) :]
    pairs = [
        (
            features[a],
            features[b],
            _correlation(linear, a, b),
            _correlation(rank, a, b),
            count,
        )
        for a, b in itertools.combinations(range(len(features)), 2)
    ]
    return create_local_dataframe(records.sparkSession, pairs, _SCHEMA)
