"""Train, tune and inspect classifiers. Test data is used only for scoring."""

import functools
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowguard.concurrency import map_concurrently
from flowguard.functions.literals import string_array_literal
from flowguard.functions.records import format_alert_message, is_flagged
from flowguard.layout import CONNECTION_LAYOUT, Field, Layout
from flowguard.models import inspection, kinds, tuning
from flowguard.models.examples import BINARY_TARGET, Target, TrainingSet, training_set
from flowguard.models.fitting import (
    fit_classifier,
    fit_classifiers,
    score_with_classifiers,
)
from flowguard.models.forest import read_forests
from flowguard.models.reports import version_metrics
from flowguard.models.store import load_model, save_model
from flowguard.models.trees import publish_trees
from flowguard.operators.metrics import binary_metrics
from flowguard.operators.parsing import valid_records
from flowguard.operators.screening import select_top_features
from flowguard.plans import experiments, publish, reproduce
from flowguard.plans.detect import score_lines
from flowguard.plans.selection import select_classifier
from flowguard.plans.train import TrainingRun, train, with_settings
from flowguard.schema import CATEGORICAL, FEATURES, LABEL
from flowguard.sources.dataset import Dataset
from flowguard.sources.lines import LineSource
from flowguard.sources.workspace import (
    create_local_dataframe,
    new_scratch_path,
    write_table,
)
from flowguard.streaming.detectors import Detector
from flowguard.streaming.job import Stream

_log = logging.getLogger(__name__)

_BASELINE_CLASSIFIERS = (
    kinds.DECISION_TREE,
    kinds.LINEAR_SVM,
    kinds.RANDOM_FOREST,
    kinds.BOOSTED_TREES,
)
_PREDICTION_COLUMNS = ("actual", "score", "predicted")

# Fields available from packet headers alone: the signature, sizes and recent traffic statistics.
HEADER_LAYOUT = Layout(
    [
        Field(2, "proto", "categorical"),
        Field(3, "app", "categorical"),
        Field(4, "state", "categorical"),
        Field(8, "fragments", "categorical"),
        *(
            field
            for field in CONNECTION_LAYOUT.fields
            if field.position in (1, 5, 6, *range(23, 32))
        ),
        Field(42, "verdict", "label"),
    ]
)


def _train_on_lines(
    data: Dataset, model_name: str, target_name: str, **options
) -> TrainingRun:
    scratch_dir = new_scratch_path(data.spark, f"train-{model_name}")
    input_paths = data.path("train_lines"), data.path("test_lines")
    output_paths = f"{scratch_dir}/model", f"{scratch_dir}/output"
    return train(
        data.spark, model_name, target_name, *input_paths, *output_paths, **options
    )


def _tuned_predictions(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    run = _train_on_lines(Dataset(spark, data_dir), model_name, "binary")
    return run.predictions.select(
        "line_id", *_PREDICTION_COLUMNS, *run.search.best.settings
    )


def _training_records(
    data: Dataset, target: Target = BINARY_TARGET, features: Sequence[str] = FEATURES
) -> AbstractContextManager[TrainingSet]:
    return training_set(data.complete("train_records"), ["record_id"], target, features)


def train_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a random forest on raw text, and score the held-out lines."""
    return _tuned_predictions(spark, data_dir, "rf")


def train_decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a decision tree on raw text, and score the held-out lines."""
    return _tuned_predictions(spark, data_dir, "dt")


def train_linear_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a linear support vector machine on raw text, and score the held-out lines."""
    return _tuned_predictions(spark, data_dir, "svm").withColumnRenamed(
        "score", "margin"
    )


def train_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save gradient-boosted trees on raw text, and score the held-out lines."""
    return _tuned_predictions(spark, data_dir, "gbt")


def select_tuned_classifier_job(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Tune all four classifiers, save the best for detection, and report runtimes and metrics.

    Pass the ``journal`` directory of an interrupted run to resume it.
    """
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "selection")
    input_paths = data.path("train_lines"), data.path("test_lines")
    return select_classifier(
        spark, *input_paths, f"{scratch_dir}/model", journal or f"{scratch_dir}/output"
    )


def custom_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on header fields only, and score the test lines with the saved model."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "header-model")
    paths = (
        data.path("train_lines"),
        None,
        f"{scratch_dir}/model",
        f"{scratch_dir}/training",
    )
    run = train(spark, "rf", "binary", *paths, tune=False, layout=HEADER_LAYOUT)
    scored_df = score_lines(
        spark,
        f"{scratch_dir}/model",
        data.path("test_lines"),
        f"{scratch_dir}/detection",
    )
    row_count = lit(run.metrics["training_rows"]).cast("bigint")
    return scored_df.drop("file_name").withColumn("training_rows", row_count)


def publish_deep_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deep attack-family forest to a copy of the node table; count records per node."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "publication")
    publish.copy_node_table(spark, data.path("forest_nodes"), f"{scratch_dir}/nodes")
    paths = (
        data.path("train_records"),
        data.path("test_records"),
        f"{scratch_dir}/nodes",
        scratch_dir,
    )
    forest_params = {"num_trees": 40, "max_depth": 30}
    return publish.publish_forest(
        spark, *paths, **forest_params, taxonomy=data.taxonomy()
    ).traffic


def train_family_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a random forest that predicts attack families, and score the held-out lines."""
    data = Dataset(spark, data_dir)
    run = _train_on_lines(data, "rf", "family", taxonomy=data.taxonomy())
    return run.predictions.select("line_id", "actual", "predicted", "num_trees")


def retrain_on_labelled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on the training lines plus labelled feed; score the test lines."""
    data = Dataset(spark, data_dir)
    run = _train_on_lines(
        data, "rf", "binary", tune=False, labelled_feed=data.path("feed_lines")
    )
    row_count = lit(run.metrics["training_rows"]).cast("bigint").alias("training_rows")
    return run.predictions.select("line_id", *_PREDICTION_COLUMNS, row_count)


def reproduce_training_run(
    spark: SparkSession, data_dir: str, seed: int = 42, partitions: int = 16
) -> DataFrame:
    """Return test scores from a recorded training run and its replay on repartitioned input."""
    data = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "recorded-model")
    model = reproduce.train_with_run_record(
        spark, data.path("train_lines"), model_path, seed, partitions
    )
    run_record = reproduce.RunRecord.load(spark, model_path)
    repartitioned_df = (
        data.table("train_lines").repartition("file_name").sortWithinPartitions("line")
    )
    test_df = BINARY_TARGET.with_actual(
        valid_records(data.table("test_lines"), labelled=True)
    )
    replayed_df = reproduce.replay_training_run(run_record, repartitioned_df).transform(
        test_df
    )
    return model.transform(
        replayed_df.withColumnRenamed("score", "replay_score")
    ).selectExpr(
        "line_id",
        "actual",
        "score",
        "replay_score",
        f"{run_record.seed}L AS seed",
        f"{run_record.partitions} AS partitions",
        f"{run_record.training_rows}L AS training_rows",
    )


def backtest_daily_retraining(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Score each labelled message with a forest trained once and with one retrained daily.

    The ROC AUC of both forests per date is written to ``<report>/auc``.
    """
    data = Dataset(spark, data_dir)
    report = report or new_scratch_path(spark, "backtest")
    return experiments.backtest_daily(
        data.table("train_lines"), data.table("feed_lines"), report
    )


def leave_one_family_out(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Evaluate how well a forest detects each attack family when it is excluded from training.

    Each family's ROC AUC, with and without it in the training set, is written to ``<report>/auc``.
    """
    data = Dataset(spark, data_dir)
    report = report or new_scratch_path(spark, "left-out")
    train_test_dfs = data.complete("train_records"), data.complete("test_records")
    return experiments.leave_families_out(*train_test_dfs, data.taxonomy(), report)


def train_then_detect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest, then load it in a streaming detector to alert on the test lines."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "train-then-detect")
    model_path = f"{scratch_dir}/model"
    train_path = data.path("train_lines")
    train(
        spark,
        "rf",
        "binary",
        train_path,
        None,
        model_path,
        f"{scratch_dir}/training",
        tune=False,
    )
    test_source = LineSource(data.path("test_lines"))
    stream_config = Stream(
        spark, test_source, f"{scratch_dir}/detection", f"{scratch_dir}/checkpoint"
    )
    alerts_df = Detector(stream_config, model_path).catch_up()
    return alerts_df.select("line_id", *CATEGORICAL, "score", "message")


def held_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training records, and return an alert for each flagged test record."""
    data = Dataset(spark, data_dir)
    with _training_records(data) as train_set:
        model = fit_classifier(train_set, kinds.RANDOM_FOREST).pipeline()
    flagged_df = model.transform(data.table("test_records")).filter(is_flagged())
    return flagged_df.select(
        "record_id", *CATEGORICAL, "score", format_alert_message().alias("message")
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC per forest size and fold, to show how stable the model selection is."""
    kind = kinds.RANDOM_FOREST
    with _training_records(Dataset(spark, data_dir)) as train_set:
        cv_result = tuning.cross_validate(train_set, kind)
        fold_sizes = tuning.fold_sizes(train_set, kind.folds)
    best_trial = cv_result.best
    rows = [
        (
            trial.settings["num_trees"],
            fold,
            fold_sizes[fold],
            auc,
            trial.mean_score,
            trial is best_trial,
        )
        for trial in cv_result.trials
        for fold, auc in enumerate(trial.fold_scores)
    ]
    schema = "num_trees int, fold int, fold_records bigint, auc double, mean_auc double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def resume_svm_grid_search(
    spark: SparkSession, data_dir: str, journal: str | None = None
) -> DataFrame:
    """Run the linear SVM grid search, resuming from an interrupted run's ``journal`` if given."""
    journal = journal or new_scratch_path(spark, "svm-search")
    _log.info("storing finished candidates in %s", journal)
    with _training_records(Dataset(spark, data_dir)) as train_set:
        cv_result = tuning.cross_validate(
            train_set, kinds.LINEAR_SVM, journal_folder=journal
        )
    return cv_result.to_table(spark).selectExpr(
        "reg_param",
        "max_iter",
        "fold_scores AS fold_f1",
        "mean_score AS mean_f1",
        "is_best",
    )


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Tune an elastic-net logistic regression and score the test records.

    Each candidate's weighted F1 is written to ``<report>/candidates``.
    """
    data = Dataset(spark, data_dir)
    kind = kinds.LOGISTIC_REGRESSION
    with _training_records(data) as train_set:
        cv_result = tuning.cross_validate(train_set, kind)
        model = fit_classifier(train_set, kind, cv_result.best.settings).pipeline()
    candidates_path = (
        f"{report or new_scratch_path(spark, 'logistic-search')}/candidates"
    )
    write_table(cv_result.to_table(spark), candidates_path)
    _log.info("stored the candidates in %s", candidates_path)
    scored_df = model.transform(
        BINARY_TARGET.with_actual(data.complete("test_records"))
    )
    return with_settings(
        scored_df.select("record_id", *_PREDICTION_COLUMNS), cv_result.best.settings
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training record's out-of-fold forest score, for leakage-free error analysis."""
    with _training_records(Dataset(spark, data_dir)) as train_set:
        predictions_df = tuning.out_of_fold_verdicts(train_set, kinds.RANDOM_FOREST)
    return predictions_df.select("record_id", "fold", *_PREDICTION_COLUMNS)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for four classifiers at default hyperparameters, to pick one to tune."""
    data = Dataset(spark, data_dir)
    with _training_records(data) as train_set:
        classifiers = fit_classifiers(train_set, _BASELINE_CLASSIFIERS)
    scored_df = score_with_classifiers(
        BINARY_TARGET.with_actual(data.complete("test_records")), classifiers
    )
    class_count_exprs = ("tp + fn AS attacks", "tn + fp AS normals")
    metrics_df = binary_metrics(scored_df, ["model"])
    return metrics_df.selectExpr(
        "model", *class_count_exprs, "tp", "fp", "accuracy", "weighted_f1", "auc"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled test records with each classifier before and after a save and reload."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "models")
    unlabelled_df = data.complete("test_records").drop(LABEL)

    def score_round_trip(kind: kinds.ClassifierSpec) -> DataFrame:
        model = fit_classifier(train_set, kind).pipeline()
        model_path = f"{scratch_dir}/{kind.name}"
        save_model(spark, model, model_path)
        before_df = model.transform(unlabelled_df).withColumnRenamed(
            "score", "score_before"
        )
        after_df = (
            load_model(spark, model_path)
            .transform(before_df)
            .withColumnRenamed("score", "score_after")
        )
        return after_df.select(
            lit(kind.name).alias("model"),
            "record_id",
            "score_before",
            "score_after",
            "predicted",
        )

    with _training_records(data) as train_set:
        scored_dfs = map_concurrently(
            spark, score_round_trip, _BASELINE_CLASSIFIERS, train_set.fits_at_once
        )
    return functools.reduce(DataFrame.union, scored_dfs)


def train_on_screened_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test records with a forest trained on the top 20 features by chi-square."""
    data = Dataset(spark, data_dir)
    top_features = select_top_features(data.complete("train_records"), 20)
    with _training_records(data, features=top_features) as train_set:
        model = fit_classifier(train_set, kinds.RANDOM_FOREST).pipeline()
    scored_df = model.transform(
        BINARY_TARGET.with_actual(data.complete("test_records"))
    )
    return scored_df.select(
        "record_id",
        lit(",".join(top_features)).alias("kept_features"),
        *_PREDICTION_COLUMNS,
    )


def _family_predictions(
    data: Dataset, kind: kinds.ClassifierSpec, **settings
) -> DataFrame:
    target = Target(data.taxonomy())
    with _training_records(data, target) as train_set:
        model = fit_classifier(train_set, kind, settings).pipeline()
    scored_df = model.transform(target.with_actual(data.complete("test_records")))
    families_col = string_array_literal(train_set.classes).alias("families")
    return scored_df.select("record_id", "actual", families_col, "scores", "predicted")


def family_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's attack family with one-vs-rest linear SVMs."""
    return _family_predictions(Dataset(spark, data_dir), kinds.LINEAR_SVM)


def family_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's attack family with one-vs-rest gradient-boosted trees."""
    return _family_predictions(Dataset(spark, data_dir), kinds.BOOSTED_TREES)


def family_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's attack family with a single decision tree of depth 10."""
    return _family_predictions(
        Dataset(spark, data_dir), kinds.DECISION_TREE, max_depth=10
    )


def family_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record's family probabilities with multinomial logistic regression."""
    return _family_predictions(Dataset(spark, data_dir), kinds.LOGISTIC_REGRESSION)


def challenge_deployed_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a challenger forest as the next version and evaluate it against the deployed ones."""
    data = Dataset(spark, data_dir)
    nodes_path = new_scratch_path(spark, "forest-nodes")
    deployed_forests = read_forests(spark, data.path("forest_nodes"))
    next_version = max((forest.version for forest in deployed_forests), default=0) + 1
    with _training_records(data, Target(data.taxonomy())) as train_set:
        classifier = fit_classifier(train_set, kinds.RANDOM_FOREST)
    write_table(
        publish_trees(spark, classifier, next_version).to_table(spark), nodes_path
    )
    metrics_df = version_metrics(
        data.complete("test_records"),
        deployed_forests + read_forests(spark, nodes_path),
    )
    return metrics_df.withColumn("is_deployed", col("model_version") < next_version)


def svm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear SVM's weights by feature name, provably within 0.5% of the optimum."""
    with _training_records(Dataset(spark, data_dir)) as train_set:
        return inspection.svm_weights(train_set).select("term", "weight", "objective")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged elastic-net logistic regression's sparse weights by feature name."""
    data = Dataset(spark, data_dir)
    with _training_records(data) as train_set:
        weights_df = inspection.logistic_weights(
            train_set, data.complete("train_records")
        )
    return weights_df.select("term", "weight", "objective")


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test loss after each of 15 boosting rounds, to show where it plateaus."""
    data = Dataset(spark, data_dir)
    with _training_records(data) as train_set:
        return inspection.boosting_curve(
            train_set, data.complete("test_records"), rounds=15
        )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves of a depth-5 decision tree as readable rules, with their coverage."""
    data = Dataset(spark, data_dir)
    with _training_records(data) as train_set:
        return inspection.tree_rules(
            train_set, data.complete("train_records"), {"max_depth": 5}
        )
