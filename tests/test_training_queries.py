"""Validate the training queries by checking held-out accuracy and recomputing their metrics."""

import dataclasses
import math
import operator
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from flowguard.models import kinds
from flowguard.models.examples import training_set
from flowguard.queries import evaluation_sql, sql_parts
from flowguard.queries import training as queries
from flowguard.schema import (
    CATEGORICAL,
    DEFAULT_TAXONOMY,
    FEATURES,
    NUMBER_FEATURES,
    SCREENED_FEATURES,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, run_sql


def query_rows(source_sql: str, data_dir: str) -> list[Row]:
    labelled_sql = f"SELECT *, {sql_parts.BINARY_CLASS} AS actual FROM {source_sql}"
    return [Row(**row) for row in run_sql(labelled_sql, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def train_records(sample_data):
    return query_rows(sql_parts.complete("train_records"), sample_data)


@pytest.fixture(scope="module")
def test_records(sample_data):
    return query_rows(sql_parts.complete("test_records"), sample_data)


@pytest.fixture(scope="module")
def test_lines(sample_data):
    return query_rows(sql_parts.valid_lines_sql("test_lines", 42), sample_data)


def assert_predictions_consistent(
    result, expected, key_col, score_col="score", threshold=0.5
):
    """Assert one row per expected record, with its true label and thresholded prediction."""
    get_key_and_label = operator.itemgetter(key_col, "actual")
    assert sorted(map(get_key_and_label, result)) == sorted(
        map(get_key_and_label, expected)
    )
    assert all(
        row.predicted == ("attack" if row[score_col] > threshold else "normal")
        for row in result
    )


def test_tuned_forest(spark, sample_data, test_lines):
    result = queries.train_random_forest_job(spark, sample_data).collect()
    assert_predictions_consistent(result, test_lines, "line_id")
    assert brute_force.auc(result) >= 0.90
    (best_num_trees,) = {row.num_trees for row in result}
    assert best_num_trees in kinds.RANDOM_FOREST.grid["num_trees"]


def test_tuned_family_forest(spark, sample_data, test_lines):
    result = queries.train_family_model_job(spark, sample_data).collect()
    assert len(result) == len(test_lines)
    assert brute_force.weighted_f1(result) >= 0.72


@pytest.fixture
def short_grids(monkeypatch):
    """Search only each hyperparameter's first and last value, with at most 3 boosting rounds."""
    for name in ("DECISION_TREE", "LINEAR_SVM", "BOOSTED_TREES", "LOGISTIC_REGRESSION"):
        spec = getattr(kinds, name)
        grid = {param: (values[0], values[-1]) for param, values in spec.grid.items()}
        grid |= {"rounds": (2, 3), "max_depth": (1, 5)} if "rounds" in grid else {}
        reduced_spec = dataclasses.replace(spec, grid=grid, folds=2)
        monkeypatch.setattr(kinds, name, reduced_spec)
        monkeypatch.setitem(kinds.CLASSIFIER_SPECS, spec.name, reduced_spec)


@pytest.mark.parametrize(
    ("query", "name", "score", "cut", "least_auc"),
    [
        (queries.train_decision_tree_job, "dt", "score", 0.5, 0.85),
        (queries.train_linear_svm_job, "svm", "margin", 0.0, 0.90),
        (queries.train_boosted_trees_job, "gbt", "score", 0.5, 0.90),
    ],
    ids=["dt", "svm", "gbt"],
)
def test_tuning_jobs(
    spark, sample_data, test_lines, short_grids, query, name, score, cut, least_auc
):
    grid = kinds.CLASSIFIER_SPECS[name].grid
    predictions_df = query(spark, sample_data)
    assert predictions_df.columns == ["line_id", "actual", score, "predicted", *grid]
    result = predictions_df.collect()
    assert_predictions_consistent(result, test_lines, "line_id", score, cut)
    assert brute_force.auc(result, score) >= least_auc
    assert brute_force.weighted_f1(result) >= 0.84

    (best_params,) = {row[4:] for row in result}
    output_dir = predictions_df.inputFiles()[0].rpartition("/predictions/")[0]
    candidates = spark.read.parquet(f"{output_dir}/candidates").collect()
    assert len(candidates) == len(kinds.expand_grid(grid))
    assert [row[: len(grid)] for row in candidates if row.is_best] == [best_params]


def test_tuned_logistic_regression(spark, sample_data, test_records, tmp_path):
    result = queries.tune_logistic_regression(
        spark, sample_data, str(tmp_path)
    ).collect()
    assert_predictions_consistent(result, test_records, "record_id")
    assert brute_force.auc(result) >= 0.90
    candidates = spark.read.parquet(f"{tmp_path}/candidates").collect()
    assert len({row[:3] for row in candidates}) == 45 and all(
        0 < row.mean_score < 1 for row in candidates
    )
    assert {row[:3] for row in candidates if row.is_best} == {row[4:] for row in result}


def test_recorded_run_is_reproducible_from_reordered_lines(
    spark, sample_data, test_lines
):
    result = queries.reproduce_training_run(spark, sample_data).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (r.line_id, r.actual) for r in test_lines
    )
    assert all(row.score == row.replay_score for row in result)
    train_count = len(
        query_rows(sql_parts.valid_lines_sql("train_lines", 42), sample_data)
    )
    assert {row[4:] for row in result} == {(42, 16, train_count)}
    assert brute_force.auc(result) >= 0.90


def test_daily_retraining_uses_only_earlier_dates(spark, sample_data, tmp_path):
    result = queries.backtest_daily_retraining(
        spark, sample_data, str(tmp_path)
    ).collect()
    feed_sql = f"(SELECT DISTINCT message_id, received_at, line FROM {sql_parts.FEED})"
    messages = query_rows(sql_parts.valid_lines_sql(feed_sql, 42), sample_data)
    assert sorted(row[:3] for row in result) == sorted(
        (row.message_id, row.received_at.date(), row.actual) for row in messages
    )
    base_train_count = len(
        query_rows(sql_parts.valid_lines_sql("train_lines", 42), sample_data)
    )
    counts_by_date = Counter(row.received_date for row in result)
    for row in result:
        prior_feed_count = sum(
            count for day, count in counts_by_date.items() if day < row.received_date
        )
        assert row.training_rows == base_train_count + prior_feed_count
        assert prior_feed_count or row.frozen_score == row.retrained_score
    assert brute_force.auc(result, "frozen_score") >= 0.90
    assert brute_force.auc(result, "retrained_score") >= 0.90

    reported_aucs = {
        row[:2]: row.auc for row in spark.read.parquet(f"{tmp_path}/auc").collect()
    }
    busiest_date = counts_by_date.most_common(1)[0][0]
    expected_auc = brute_force.auc(
        [r for r in result if r.received_date == busiest_date], "retrained_score"
    )
    assert len(reported_aucs) == 2 * len(counts_by_date)
    assert reported_aucs[busiest_date, "retrained_score"] == pytest.approx(expected_auc)


def test_leave_one_family_out(
    spark, sample_data, train_records, test_records, tmp_path
):
    result = queries.leave_one_family_out(spark, sample_data, str(tmp_path)).collect()
    reported_aucs = {
        row[:2]: row.auc for row in spark.read.parquet(f"{tmp_path}/auc").collect()
    }
    assert {row.left_out_family for row in result} == {"DoS", "Probe", "R2L", "U2R"}
    for family in ("DoS", "Probe", "R2L", "U2R"):
        family_rows = [row for row in result if row.left_out_family == family]
        expected = [
            r
            for r in test_records
            if DEFAULT_TAXONOMY.get(r.labels) in (family, "normal")
        ]
        assert sorted(row[1:3] for row in family_rows) == sorted(
            (r.record_id, r.actual) for r in expected
        )
        train_count = sum(
            DEFAULT_TAXONOMY.get(row.labels) != family for row in train_records
        )
        assert {row.training_rows for row in family_rows} == {train_count}
        assert (
            min(
                brute_force.auc(family_rows), brute_force.auc(family_rows, "full_score")
            )
            >= 0.70
        )
        assert reported_aucs[family, "left_out_score"] == pytest.approx(
            brute_force.auc(family_rows)
        )
    dos_attacks = [
        row for row in result if (row.left_out_family, row.actual) == ("DoS", "attack")
    ]
    assert np.mean([row.full_score - row.score for row in dos_attacks]) >= 0.15


def test_retraining_on_labelled_feed(spark, sample_data, test_lines):
    result = queries.retrain_on_labelled_feed(spark, sample_data).collect()
    assert_predictions_consistent(result, test_lines, "line_id")
    assert brute_force.auc(result) >= 0.90
    sources = ("train_lines", "(SELECT DISTINCT message_id, line FROM feed_lines)")
    train_count = sum(
        len(query_rows(sql_parts.valid_lines_sql(source, 42), sample_data))
        for source in sources
    )
    assert {row.training_rows for row in result} == {train_count}


def assert_alert_quality(alerts, ground_truth, key_col):
    attack_ids = {row[key_col] for row in ground_truth if row.actual == "attack"}
    flagged_ids = {alert[key_col] for alert in alerts} & {
        row[key_col] for row in ground_truth
    }
    assert len({alert[key_col] for alert in alerts}) == len(alerts)
    assert len(flagged_ids & attack_ids) >= max(
        0.65 * len(attack_ids), 0.85 * len(flagged_ids)
    )
    assert all(
        alert.score > 0.5 and alert.message.endswith(alert.flag) for alert in alerts
    )


def test_training_then_streaming_detection(spark, sample_data, test_lines):
    alerts = queries.train_then_detect_job(spark, sample_data).collect()
    assert_alert_quality(alerts, test_lines, "line_id")


def test_alerts_on_held_out_records(spark, sample_data, test_records):
    alerts = queries.held_out_alerts(spark, sample_data).collect()
    assert_alert_quality(alerts, test_records, "record_id")


def test_forest_grid_search_reports_per_fold_metrics(spark, sample_data, train_records):
    result = queries.forest_grid_search(spark, sample_data).collect()
    assert [row[:2] for row in result] == [
        (n, fold) for n in (10, 20, 30, 40) for fold in range(5)
    ]
    for start in range(0, 20, 5):
        folds = result[start : start + 5]
        assert sum(row.fold_records for row in folds) == len(train_records)
        assert folds[0].mean_auc == pytest.approx(np.mean([row.auc for row in folds]))
        assert folds[0].mean_auc >= 0.92
    best_mean_aucs = [row.mean_auc for row in result if row.is_best]
    assert best_mean_aucs == [max(row.mean_auc for row in result)] * 5


def test_out_of_fold_scores(spark, sample_data, train_records):
    result = queries.out_of_fold_scores(spark, sample_data).collect()
    assert_predictions_consistent(result, train_records, "record_id")
    assert brute_force.auc(result) >= 0.92
    fold_sizes = Counter(row.fold for row in result)
    assert all(0.15 <= fold_sizes[fold] / len(result) <= 0.25 for fold in range(5))


def test_comparison_metrics_match_reloaded_models(spark, sample_data, test_records):
    labels_by_id = {row.record_id: row.actual for row in test_records}
    reloaded_rows = queries.model_save_reload(spark, sample_data).collect()
    assert all(
        row.score_before == pytest.approx(row.score_after, abs=1e-9)
        for row in reloaded_rows
    )

    comparison = queries.compare_classifiers(spark, sample_data).collect()

    assert sorted(row.model for row in comparison) == ["dt", "gbt", "rf", "svm"]
    for summary in comparison:
        model_rows = (row for row in reloaded_rows if row.model == summary.model)
        rows = [
            Row(actual=labels_by_id[row.record_id], **row.asDict())
            for row in model_rows
        ]
        threshold = 0.0 if summary.model == "svm" else 0.5
        assert_predictions_consistent(
            rows, test_records, "record_id", "score_after", threshold
        )
        flagged_counts = Counter(
            row.actual for row in rows if row.predicted == "attack"
        )
        assert (summary.tp, summary.fp) == (
            flagged_counts["attack"],
            flagged_counts["normal"],
        )
        assert summary.weighted_f1 == pytest.approx(brute_force.weighted_f1(rows))
        assert summary.auc == pytest.approx(brute_force.auc(rows, "score_after"))
        assert summary.auc >= (0.75 if summary.model == "dt" else 0.90)


def compute_chi_square(pairs: list[tuple]) -> float:
    observed, row_totals, column_totals = Counter(pairs), *(
        Counter(values) for values in zip(*pairs)
    )
    expected = {
        (r, c): row_totals[r] * column_totals[c] / len(pairs)
        for r in row_totals
        for c in column_totals
    }
    return sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )


def test_training_on_screened_features(spark, sample_data, train_records, test_records):
    def get_category(row, name):
        use_log_bins = name in ("duration", "src_bytes", "dst_bytes")
        return (
            sum(row[name] >= 10**power for power in range(7))
            if use_log_bins
            else row[name]
        )

    def score_feature(name):
        return compute_chi_square(
            [(get_category(row, name), row.actual) for row in train_records]
        )

    top_features = sorted(SCREENED_FEATURES, key=score_feature, reverse=True)[:20]

    result = queries.train_on_screened_features(spark, sample_data).collect()

    expected_features = ",".join(name for name in FEATURES if name in top_features)
    assert {row.kept_features for row in result} == {expected_features}
    assert_predictions_consistent(result, test_records, "record_id")
    assert brute_force.auc(result) >= 0.88


@pytest.mark.parametrize(
    ("query", "least_f1"),
    [
        (queries.family_linear_svm, 0.80),
        (queries.family_boosted_trees, 0.85),
        (queries.family_decision_tree, 0.80),
        (queries.family_logistic_regression, 0.80),
    ],
    ids=["svm", "gbt", "dt", "lr"],
)
def test_family_classification(spark, sample_data, test_records, query, least_f1):
    result = query(spark, sample_data).collect()
    assert len(result) == len(test_records)
    assert brute_force.weighted_f1(result) >= least_f1
    for row in result:
        assert row.families == ["DoS", "Probe", "R2L", "U2R", "normal"]
        assert row.scores[row.families.index(row.predicted)] == max(row.scores)


def test_challenger_forest_is_evaluated_alongside_deployed_forests(spark, sample_data):
    result_df = queries.challenge_deployed_forests(spark, sample_data)
    deployed_df = result_df.filter("is_deployed").drop("is_deployed")
    assert_matches_sql(deployed_df, evaluation_sql.VERSION_METRICS, sample_data)
    (challenger,) = result_df.filter("NOT is_deployed").collect()
    assert challenger.model_version == 3 and challenger.auc >= 0.85


@dataclasses.dataclass
class DesignMatrix:
    """Training feature matrix with one column per term and class labels encoded as -1 and 1."""

    terms: list[str]
    values: np.ndarray
    classes: np.ndarray

    @property
    def standardised(self) -> np.ndarray:
        non_constant = self.values[:, self.values.std(axis=0) > 0]
        return (non_constant - non_constant.mean(axis=0)) / non_constant.std(
            axis=0, ddof=1
        )

    def judge(self, coefficient_rows) -> tuple[np.ndarray, np.ndarray]:
        """Validate exported coefficients and return signed margins and standardised weights."""
        weights_by_term = {row.term: row.weight for row in coefficient_rows}
        assert sorted(row.term for row in coefficient_rows) == sorted(
            ["intercept", *self.terms]
        )
        weights = np.array([weights_by_term[term] for term in self.terms])
        assert not weights[self.values.std(axis=0) == 0].any()
        signed_margins = self.classes * (
            self.values @ weights + weights_by_term["intercept"]
        )
        return signed_margins, weights * self.values.std(axis=0, ddof=1)


def build_design_matrix(train_records: list[Row]) -> DesignMatrix:
    columns = {name: [row[name] for row in train_records] for name in NUMBER_FEATURES}
    for name in CATEGORICAL:
        categories = [row[name] for row in train_records]
        columns |= {
            f"{name}_{value}": [category == value for category in categories]
            for value in set(categories)
        }
    labels = np.array([1 if row.actual == "attack" else -1 for row in train_records])
    return DesignMatrix(
        list(columns), np.array(list(columns.values()), dtype=float).T, labels
    )


def run_proximal_gradient_descent(
    design: DesignMatrix, loss_gradient, max_curvature: float, l1: float, l2: float
) -> tuple:
    """Run accelerated proximal gradient descent on a smooth loss with the given gradient."""
    x = (
        np.c_[design.standardised, np.ones(len(design.classes))]
        * design.classes[:, None]
    )
    penalty_mask = np.r_[np.ones(x.shape[1] - 1), 0]
    step_size = 1 / (max_curvature * np.linalg.norm(x, 2) ** 2 / len(x) + l2)
    weights = lookahead = np.zeros(x.shape[1])
    for iteration in range(5_000):
        gradient_step = lookahead - step_size * (
            x.T @ loss_gradient(x @ lookahead) / len(x) + l2 * penalty_mask * lookahead
        )
        thresholded = np.sign(gradient_step) * np.maximum(
            abs(gradient_step) - step_size * l1 * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return x @ weights, weights[:-1]


@pytest.mark.parametrize(
    ("scale", "rows"), [("sf0.001", 60), ("sf0.001", 124), ("sf0.01", None)]
)
def test_svm_weights_are_optimal(spark, tmp_path, scale, rows):
    def objective(signed_margins, weights):
        return np.maximum(0, 1 - signed_margins).mean() + 0.05 * (weights**2).sum()

    records = pq.read_table(
        f"{os.environ['TEST_DATA_DIR']}/{scale}/train_records.parquet"
    )
    pq.write_table(records[:rows], tmp_path / "train_records.parquet")
    design = build_design_matrix(
        query_rows(sql_parts.complete("train_records"), str(tmp_path))
    )

    result = queries.svm_coefficients(spark, str(tmp_path)).collect()

    assert result[0].objective == pytest.approx(objective(*design.judge(result)))
    # Use a smoothed hinge loss with a smoothing width of 0.01.
    optimum = run_proximal_gradient_descent(
        design, lambda m: -np.clip((1 - m) / 0.01, 0, 1), 100, l1=0, l2=0.1
    )
    assert (
        0.98 * objective(*optimum) <= result[0].objective <= 1.005 * objective(*optimum)
    )


def test_logistic_weights_are_optimal_and_sparse(spark, sample_data, train_records):
    design = build_design_matrix(train_records)

    def objective(signed_margins, weights):
        penalty = 0.005 * abs(weights).sum() + 0.0025 * (weights**2).sum()
        return np.logaddexp(0, -signed_margins).mean() + penalty

    result = queries.logistic_coefficients(spark, sample_data).collect()

    assert result[0].objective == pytest.approx(objective(*design.judge(result)))
    optimum = run_proximal_gradient_descent(
        design, lambda m: -np.exp(-np.logaddexp(0, m)), 0.25, l1=0.005, l2=0.005
    )
    assert result[0].objective == pytest.approx(objective(*optimum), rel=0.001)
    assert sum(row.weight == 0 for row in result) > 20


def test_boosting_curve(spark, sample_data, train_records, test_records):
    curve = (
        queries.boosting_round_curve(spark, sample_data).orderBy("round_no").collect()
    )
    assert [row.round_no for row in curve] == list(range(1, 16))
    assert {row[4:] for row in curve} == {(len(train_records), len(test_records))}
    assert curve[-1].train_loss < curve[0].train_loss < math.log(2)
    assert curve[-1].test_auc >= 0.90


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_every_record_matches_exactly_one_rule(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = query_rows(sql_parts.complete("train_records"), data_dir)
    comparison_ops = {
        "<=": operator.le,
        ">": operator.gt,
        "=": operator.eq,
        "!=": operator.ne,
    }

    def matches_condition(row, condition):
        operand = (
            condition.threshold if condition.category is None else condition.category
        )
        return comparison_ops[condition.op](row[condition.feature], operand)

    rules = queries.decision_tree_rules(spark, data_dir).collect()

    match_counts, correct_count = Counter(), 0
    for rule in rules:
        matched_rows = [
            row
            for row in records
            if all(matches_condition(row, c) for c in rule.conditions)
        ]
        assert len(rule.conditions) <= 5 and rule.records == len(matched_rows) > 0
        assert rule.attacks == sum(row.actual == "attack" for row in matched_rows)
        match_counts.update(row.record_id for row in matched_rows)
        correct_count += sum(row.actual == rule.predicted for row in matched_rows)
    assert match_counts == Counter(row.record_id for row in records)
    assert correct_count >= 0.92 * len(records)
