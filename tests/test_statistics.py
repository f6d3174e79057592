"""Tests for running totals, statistical tests and metrics against their definitions and MLlib."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, desc

from flowguard.functions.records import is_attack
from flowguard.functions.statistics import chi_square_p_value
from flowguard.operators import counting, metrics, screening
from flowguard.operators.correlation import pairwise_correlations
from flowguard.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    screening_sql,
    sql_parts,
)
from flowguard.queries import screening as screening_queries
from flowguard.schema import NUMBER_FEATURES
from flowguard.sources.workspace import create_local_dataframe
from tests import brute_force, building
from tests.comparing import assert_matches_sql, run_sql


@pytest.mark.parametrize("rows_per_range", [7, 1_000])
def test_running_totals_are_independent_of_range_partitioning(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(counting, "ROWS_PER_RANGE", rows_per_range)
    rng = random.Random(0)
    group_sizes = {"hot": 150, "a": 20, "b": 1}
    groups = {
        name: [rng.randint(0, 9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    rows = [
        (name, -i, n) for name, amounts in groups.items() for i, n in enumerate(amounts)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "name string, place int, n bigint"
    )

    totals_df = counting.running_totals(df, ["name"], [desc("place")], ["n"])

    assert sorted(
        totals_df.select("name", "place", "running_n", "total_n").collect()
    ) == sorted(
        (name, -i, running_total, sum(amounts))
        for name, amounts in groups.items()
        for i, running_total in enumerate(itertools.accumulate(amounts))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (screening_queries.feature_auc_screening, screening_sql.FEATURE_AUCS),
        (screening_queries.best_split_per_feature, screening_sql.BEST_SPLITS),
        (features.feature_drift_report, features_sql.FEATURE_DRIFT),
        (features.category_vocabulary, features_sql.VOCABULARY),
        (features.assemble_ordinal_examples, features_sql.ORDINAL_EXAMPLES),
        (evaluation.threshold_for_false_alarm_budget, evaluation_sql.BUDGET_THRESHOLDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_when_range_partitioned(
    spark, monkeypatch, odd_data, query, statement
):
    monkeypatch.setattr(counting, "ROWS_PER_RANGE", 15)
    assert_matches_sql(query(spark, odd_data), statement, odd_data)


def test_chi_square_matches_mllib(spark):
    records_df = building.make_records_df(spark, building.traffic(300, seed=1))
    feature_cols = ["duration", "hot", "count", "urgent"]
    vectors_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(records_df)
    labelled_df = vectors_df.withColumn("label", is_attack().cast("double"))
    expected = ChiSquareTest.test(labelled_df, "features", "label").first()

    results = {
        row.feature: row for row in screening.attack_chi_square(records_df).collect()
    }

    assert [results[name].dof for name in feature_cols] == expected.degreesOfFreedom
    assert [results[name].statistic for name in feature_cols] == pytest.approx(
        list(expected.statistics)
    )
    assert [results[name].p_value for name in feature_cols] == pytest.approx(
        list(expected.pValues)
    )


def test_chi_square_supports_high_cardinality_features(spark):
    records_df = spark.range(30_000).selectExpr(
        "double(id) AS src_bytes", "string(id % 2) AS side"
    )
    (result,) = screening.chi_square(
        records_df, col("side"), ["0", "1"], ["src_bytes"]
    ).collect()
    assert (result.statistic, result.dof) == (pytest.approx(30_000), 29_999)


def test_chi_square_p_value_matches_closed_forms(spark):
    cases_df = create_local_dataframe(
        spark, [(3.0, 1), (3.0, 2), (0.0, 0), (0.0, 4)], "x double, dof bigint"
    )
    p_values = [
        row[0] for row in cases_df.select(chi_square_p_value("x", "dof")).collect()
    ]
    assert p_values == pytest.approx([math.erfc(math.sqrt(1.5)), math.exp(-1.5), 1, 1])


def test_binary_metrics_match_brute_force_and_mllib(spark):
    rng = random.Random(2)
    scores = [
        (label, round(10 * rng.gauss(label, 1)) / 10) for label in [0, 0, 1] * 100
    ]
    class_names = ("normal", "attack")
    rows = [
        (class_names[a], s, class_names[s > 0.5], float(a), float(s > 0.5))
        for a, s in scores
    ]
    schema = (
        "actual string, score double, predicted string, label double, prediction double"
    )
    scored_df = create_local_dataframe(spark, rows, schema)

    result = metrics.binary_metrics(scored_df).first()

    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert (
        result.auc == pytest.approx(mllib_auc) == brute_force.auc(scored_df.collect())
    )
    mllib_f1 = MulticlassClassificationEvaluator().evaluate(scored_df)
    assert (
        result.weighted_f1
        == pytest.approx(mllib_f1)
        == brute_force.weighted_f1(scored_df.collect())
    )
    assert metrics.multiclass_metrics(scored_df).first().weighted_f1 == pytest.approx(
        mllib_f1
    )


def test_auc_treats_negative_zero_and_zero_as_tied(spark):
    scored_df = create_local_dataframe(
        spark, [("normal", -0.0), ("attack", 0.0)], "actual string, score double"
    )
    assert metrics.area_under_roc(metrics.score_counts(scored_df)).first().auc == 0.5


def test_auc_is_null_when_one_class_is_missing(spark):
    schema = "actual string, score double, predicted string"
    scored_df = create_local_dataframe(
        spark, [("normal", 0.1, "normal"), ("normal", 0.9, "attack")], schema
    )
    assert metrics.binary_metrics(scored_df).first() == (
        0,
        1,
        1,
        0,
        0.5,
        pytest.approx(2 / 3),
        None,
    )
    assert metrics.approximate_auc(scored_df).collect() == [(0, 2, None)]


def test_auc_avoids_long_overflow_on_large_counts(spark):
    large_count = 10**12
    rows = [(0.0, large_count, 3 * large_count), (1.0, 3 * large_count, large_count)]
    counts_df = create_local_dataframe(
        spark, rows, "score double, attacks bigint, normals bigint"
    )
    assert metrics.area_under_roc(counts_df).first().auc == pytest.approx(0.75)


def compute_mean_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return (np.cumsum(counts) - counts / 2)[inverse_indices]


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_correlations_match_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = run_sql(f"SELECT * FROM {sql_parts.complete('train_records')}", data_dir)
    columns = {name: records[name].to_numpy() for name in NUMBER_FEATURES}
    result = features.feature_correlations(spark, data_dir).collect()
    assert [row[:2] for row in result] == list(
        itertools.combinations(NUMBER_FEATURES, 2)
    )
    for a, b, pearson, spearman, count in result:
        assert count == records.num_rows
        if min(len(np.unique(columns[name])) for name in (a, b)) < 2:
            assert pearson is spearman is None
            continue
        scaled = [columns[name] / np.abs(columns[name]).max() for name in (a, b)]
        ranked = [compute_mean_ranks(columns[name]) for name in (a, b)]
        expected = [np.corrcoef(*pair)[0, 1] for pair in (scaled, ranked)]
        assert [pearson, spearman] == pytest.approx(expected, abs=1e-9)


def test_correlations_are_numerically_stable(spark):
    rows = [
        (n, 1.7e308 * (n - 1), 1e15 + n, 1e-300 * n**3, -0.0 if n else 0.0)
        for n in range(3)
    ]
    schema = "id int, hot double, count double, land double, urgent double"
    records_df = create_local_dataframe(spark, rows, schema)
    result = pairwise_correlations(
        records_df, "id", ["hot", "count", "land", "urgent"]
    ).collect()
    assert result[0][2:4] == pytest.approx((1, 1))
    assert result[1][2:4] == pytest.approx((np.corrcoef([0, 1, 2], [0, 1, 8])[0, 1], 1))
    assert result[2][2:4] == (None, None)
