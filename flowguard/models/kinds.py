"""Specs for the five classifiers, with their default hyperparameters and tuning grids."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)

Settings = Mapping[str, int | float | str]
Grid = Mapping[str, Sequence[int | float | str]]

AUC = "auc"
WEIGHTED_F1 = "weighted_f1"

# Deeper trees cache each row's node id between passes instead of traversing from the root.
_MAX_TRAVERSAL_DEPTH = 10

# Maps each setting to its MLlib parameter name and its column type in reports.
_SETTINGS = {
    "num_trees": ("numTrees", "int"),
    "rounds": ("maxIter", "int"),
    "max_depth": ("maxDepth", "int"),
    "max_bins": ("maxBins", "int"),
    "impurity": ("impurity", "string"),
    "reg_param": ("regParam", "double"),
    "max_iter": ("maxIter", "int"),
    "l1_share": ("elasticNetParam", "double"),
    "tolerance": ("tol", "double"),
}


def setting_type(name: str) -> str:
    return _SETTINGS[name][1]


@dataclass(frozen=True)
class ClassifierSpec:
    """A classification algorithm with its default hyperparameters and tuning configuration.

    ``metric`` ranks binary candidates; multiclass candidates are always ranked by weighted F1.
    ``nested`` names a hyperparameter whose smaller values can be evaluated by truncating a model
    fitted with a larger value.
    """

    name: str
    estimator_class: type[Estimator]
    start: Settings
    grid: Grid
    folds: int
    metric: str
    nested: str | None = None
    two_classes_only: bool = False
    gives_probability: bool = True
    counts_classes_itself: bool = False

    def estimator(self, settings: Settings, seed: int) -> Estimator:
        """Build the MLlib estimator, with ``settings`` overriding the default hyperparameters."""
        params = {**self.start, **settings}
        estimator = self.estimator_class(
            **{_SETTINGS[name][0]: params[name] for name in params}
        )
        if self.estimator_class is RandomForestClassifier:
            estimator.setCacheNodeIds(estimator.getMaxDepth() > _MAX_TRAVERSAL_DEPTH)
        return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


def expand_grid(grid: Grid) -> list[dict]:
    """Return the Cartesian product of a grid's values, with the last setting varying fastest."""
    if unknown := sorted(set(grid) - set(_SETTINGS)):
        raise ValueError(
            f"unknown settings {unknown}; choose from {', '.join(_SETTINGS)}"
        )
    return [
        dict(zip(grid, values, strict=True))
        for values in itertools.product(*grid.values())
    ]


_PENALTY_GRID = {"reg_param": (0.1, 0.01, 0.05), "max_iter": (10, 20, 30, 40, 50)}

DECISION_TREE = ClassifierSpec(
    "dt",
    DecisionTreeClassifier,
    start={"max_depth": 2, "max_bins": 80},
    grid={
        "max_depth": (2, 5, 10, 20, 30),
        "max_bins": (10, 20, 30, 40, 50),
        "impurity": ("gini", "entropy"),
    },
    folds=5,
    metric=AUC,
    nested="max_depth",
)
RANDOM_FOREST = ClassifierSpec(
    "rf",
    RandomForestClassifier,
    start={"num_trees": 20, "max_depth": 5, "max_bins": 70},
    grid={"num_trees": (10, 20, 30, 40)},
    folds=5,
    metric=AUC,
)
BOOSTED_TREES = ClassifierSpec(
    "gbt",
    GBTClassifier,
    start={"rounds": 10, "max_depth": 5, "max_bins": 32},
    grid={
        "rounds": (5, 10, 15),
        "max_depth": (1, 2, 3, 4, 5, 10, 15, 20, 25, 30),
        "max_bins": (70, 80, 90, 100, 120),
    },
    folds=5,
    metric=AUC,
    nested="rounds",
    two_classes_only=True,
)
LINEAR_SVM = ClassifierSpec(
    "svm",
    LinearSVC,
    start={"reg_param": 0.1},
    grid=_PENALTY_GRID,
    folds=3,
    metric=WEIGHTED_F1,
    two_classes_only=True,
    gives_probability=False,
)
LOGISTIC_REGRESSION = ClassifierSpec(
    "lr",
    LogisticRegression,
    start={"reg_param": 0.01, "l1_share": 0.5},
    grid={**_PENALTY_GRID, "l1_share": (0.2, 0.5, 0.8)},
    folds=3,
    metric=WEIGHTED_F1,
    # Infer the class count from the data. If the label metadata declares two classes but only the
    # first occurs, MLlib always predicts the second.
    counts_classes_itself=True,
)

CLASSIFIER_SPECS = {
    spec.name: spec
    for spec in (
        DECISION_TREE,
        LINEAR_SVM,
        RANDOM_FOREST,
        BOOSTED_TREES,
        LOGISTIC_REGRESSION,
    )
}


def get_classifier_spec(name: str) -> ClassifierSpec:
    if name not in CLASSIFIER_SPECS:
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join(CLASSIFIER_SPECS)}"
        )
    return CLASSIFIER_SPECS[name]
