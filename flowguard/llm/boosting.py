"""Gradient-boosted trees that are fitted by aggregations and applied as one SQL expression.

Features are columns of small whole numbers, so each level of a tree needs one histogram of bounded
size over all examples. Splits and leaves follow the second-order rule for the logistic loss.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from flowguard.functions.literals import number_literal

_ROOT_NODE = 1
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Tree:
    """Node ``n`` sends a row to ``2n`` if its feature is at most its value, else to ``2n + 1``."""

    splits: dict[int, tuple[str, int]]
    steps: dict[int, float]

    def sql(self, outcome: Callable[[int], str], node: int = _ROOT_NODE) -> str:
        if node not in self.splits:
            return outcome(node)
        feature, value = self.splits[node]
        left = self.sql(outcome, 2 * node)
        right = self.sql(outcome, 2 * node + 1)
        return f"if({feature} <= {value}, {left}, {right})"

    def step_sql(self) -> str:
        return self.sql(lambda node: number_literal(self.steps[node]))


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        margin = " + ".join(
            [number_literal(self.prior), *(t.step_sql() for t in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def _build_histograms(examples: DataFrame, features: Sequence[str], tree: Tree) -> dict:
    """Per node and feature, the sums of residuals and of their weights at each value."""
    cells = examples.select(
        expr(tree.sql(str)).alias("node"),
        expr("positives - size * chance").alias("residual"),
        expr("size * chance * (1 - chance)").alias("weight"),
        posexplode(array(*features)).alias("feature", "value"),
    )
    # Decimals add up exactly, so the model does not depend on how the rows are partitioned.
    sums = (F.sum(col(name).cast("decimal(28, 9)")) for name in ("residual", "weight"))
    histograms = defaultdict(lambda: defaultdict(list))
    totals = sorted(cells.groupBy("node", "feature", "value").agg(*sums).collect())
    for node, feature, *cell in totals:
        histograms[node][features[feature]].append(
            (cell[0], float(cell[1]), float(cell[2]))
        )
    return histograms


def _find_best_split(
    histograms: dict[str, list],
) -> tuple[str, int, tuple, tuple] | None:
    """The feature and value with the highest gain, and the sums on either side."""

    def merit(residual: float, weight: float) -> float:
        return residual**2 / (weight + _L2_PENALTY)

    best, best_gain = None, _MIN_GAIN
    for feature, cells in histograms.items():
        total = (sum(c[1] for c in cells), sum(c[2] for c in cells))
        left = (0.0, 0.0)
        for value, residual, weight in cells[:-1]:
            left = (left[0] + residual, left[1] + weight)
            right = (total[0] - left[0], total[1] - left[1])
            if (gain := merit(*left) + merit(*right) - merit(*total)) > best_gain:
                best = (feature, value, left, right)
                best_gain = gain
    return best


def _grow_tree(
    examples: DataFrame, features: Sequence[str], depth: int, rate: float
) -> Tree:
    tree, growing = Tree({}, {}), [_ROOT_NODE]
    while growing and growing[0] < 1 << depth:
        histograms = _build_histograms(examples, features, tree)
        children = []
        for node in growing:
            if split := _find_best_split(histograms[node]):
                tree.splits[node] = split[:2]
                for child, (residual, weight) in enumerate(split[2:], 2 * node):
                    tree.steps[child] = rate * residual / (weight + _L2_PENALTY)
                    children.append(child)
        growing = children
    return tree


def fit_boosted_trees(
    examples: DataFrame, features: Sequence[str], trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit on rows that each stand for ``size`` examples, ``positives`` of them with label 1.

    Boosting stops early once no split helps. Without examples every probability is one half.
    """
    totals = examples.agg(F.sum("size"), F.sum("positives")).first()
    size, positives = (float(total or 0) for total in totals)
    model = BoostedTrees(math.log((positives + 1) / (size - positives + 1)))
    for _ in range(trees):
        tree = _grow_tree(
            examples.withColumn("chance", model.probability()), features, depth, rate
        )
        if not tree.splits:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model
