"""Brute-force reference implementations of metrics."""

from collections import Counter
from collections.abc import Sequence

import numpy as np


def auc(rows: Sequence, score_column: str = "score") -> float:
    """Compute ROC AUC as the fraction of correctly ranked (attack, normal) pairs. Ties count as half."""
    attack_scores = np.array(
        [row[score_column] for row in rows if row.actual != "normal"]
    )
    normal_scores = np.array(
        [row[score_column] for row in rows if row.actual == "normal"]
    )
    return float(
        (np.sign(attack_scores[:, None] - normal_scores[None, :]).mean() + 1) / 2
    )


def weighted_f1(rows: Sequence) -> float:
    """Compute the support-weighted F1 score over labelled rows."""
    pairs = [(row.actual, row.predicted) for row in rows if row.actual is not None]
    support = Counter(actual for actual, _ in pairs)
    predicted_counts = Counter(predicted for _, predicted in pairs)
    true_positives = Counter(
        actual for actual, predicted in pairs if actual == predicted
    )
    return sum(
        n * 2 * true_positives[c] / (n + predicted_counts[c])
        for c, n in support.items()
    ) / len(pairs)


def is_approx_percentile(
    value: float, values: Sequence[float], percent: int, error: float
) -> bool:
    """Check that ``value`` is the given percentile of ``values`` within a relative rank ``error``."""
    samples = np.asarray(values)
    rank = len(values) * percent / 100
    tolerance = error * len(values) + 1
    num_below = (samples < value - 1e-9).sum()
    num_at_or_below = (samples <= value + 1e-9).sum()
    return bool(num_below <= rank + tolerance and num_at_or_below >= rank - tolerance)
