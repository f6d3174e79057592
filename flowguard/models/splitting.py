"""NumPy routines that select classification tree splits following MLlib's rules.

Counts have shape (class, cell), where a cell index is ``node * num_slots + slot``.
"""

import math
from typing import NamedTuple

import numpy as np

from flowguard.models.growing import NO_SPLIT, Slots

IMPURITIES = ("gini", "entropy")


class BestSplits(NamedTuple):
    """The best split slot (or ``NO_SPLIT``) and the left and right class counts for each node.

    Rows that pass a slot's test go left, unless the split is ``flipped``.
    """

    slots: np.ndarray
    flipped: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1) != 0)


def compute_impurity(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Compute Gini impurity or entropy, one class at a time so that ties round as in MLlib."""
    result = 1.0 if impurity == "gini" else 0.0
    for freq in counts / np.maximum(counts.sum(axis=0), 1):
        factor = (
            freq if impurity == "gini" else np.log(freq + (freq == 0)) / math.log(2)
        )
        result = result - freq * factor
    return result


def compute_gain(
    left: np.ndarray, right: np.ndarray, parent_impurity: np.ndarray, impurity: str
) -> np.ndarray:
    """Compute each split's impurity decrease. A split with an empty child has zero gain."""
    sizes = left.sum(axis=0), right.sum(axis=0)
    total = np.maximum(sizes[0] + sizes[1], 1)
    for child_counts, size in zip((left, right), sizes):
        parent_impurity = parent_impurity - size / total * compute_impurity(
            child_counts, impurity
        )
    return parent_impurity * (np.minimum(*sizes) > 0)


def best_splits(
    slots: Slots,
    cells: np.ndarray,
    counts: np.ndarray,
    impurity: str,
    candidates: np.ndarray | slice = slice(None),
) -> BestSplits:
    """Find each node's best split among the ``candidates``. Ties go to the earlier candidate.

    ``cells`` must be sorted and include all non-empty cells of every feature they cover. Nodes must
    be numbered consecutively from 0, each with at least one candidate cell.
    """
    nodes = cells // len(slots.features)
    slot_ids = cells - nodes * len(slots.features)
    feature_starts = _run_starts(cells - slot_ids + slots.features[slot_ids])
    feature_totals = np.add.reduceat(counts, feature_starts, axis=1)
    deltas = counts.copy()
    deltas[:, feature_starts[1:]] -= feature_totals[:, :-1]
    node_totals = feature_totals.take(_run_starts(nodes[feature_starts]), axis=1)
    is_category = slots.is_category[slot_ids]
    passing = np.where(is_category, counts, deltas.cumsum(axis=1))[:, candidates]

    nodes = nodes[candidates]
    slot_ids = slot_ids[candidates]
    flipped = is_category[candidates]
    failing = node_totals.take(nodes, axis=1) - passing
    if len(counts) == 2:
        flipped = flipped & (failing[1] <= passing[1])
    left = np.where(flipped, failing, passing)
    right = np.where(flipped, passing, failing)
    gains = compute_gain(
        left, right, compute_impurity(node_totals, impurity)[nodes], impurity
    )
    best_gains = np.maximum.reduceat(gains, _run_starts(nodes))
    best_idx = np.flatnonzero(gains == best_gains[nodes])
    best_idx = best_idx[_run_starts(nodes[best_idx])]
    best_slots = np.where(best_gains > 0, slot_ids[best_idx], NO_SPLIT)
    return BestSplits(
        best_slots, flipped[best_idx], left[:, best_idx].T, right[:, best_idx].T
    )
