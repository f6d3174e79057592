"""Exchange clustering: move each word to the class that maximizes the bigram likelihood.

The corpus is represented only by ``context_counts``: for each word, how often each class follows
it and how often each precedes it. ``totals`` are those counts summed by the word's class. See
Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

import numpy as np

# The end-of-text token is word 0 and is always the only member of class 0.
END_ID = 0


def _entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def sum_by_class(context_counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    n_classes = context_counts.shape[1] // 2
    return np.stack(
        [
            context_counts[classes == class_id].sum(axis=0)
            for class_id in range(n_classes)
        ]
    )


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return (
        _entropy_terms(transitions).sum()
        - 2 * _entropy_terms(transitions.sum(axis=1)).sum()
    )


def run_exchange_sweep(
    context_counts: np.ndarray, classes: np.ndarray, other_totals: np.ndarray | int = 0
) -> np.ndarray:
    """Reassign each word in turn to its best class, holding the context counts fixed.

    ``other_totals`` are the class totals of the words not included in ``context_counts``.
    """
    classes = classes.copy()
    context_counts = context_counts.astype(np.float64)
    totals = sum_by_class(context_counts, classes) + other_totals
    class_freqs = totals.sum(axis=1) / 2
    word_freqs = context_counts.sum(axis=1) / 2
    for word_id in np.flatnonzero(word_freqs[1:]) + 1:
        word_contexts = context_counts[word_id]
        word_freq = word_freqs[word_id]
        totals[classes[word_id]] -= word_contexts
        class_freqs[classes[word_id]] -= word_freq
        nonzero_indices = np.flatnonzero(word_contexts)
        base_totals = totals[:, nonzero_indices]
        gains = (
            _entropy_terms(base_totals + word_contexts[nonzero_indices])
            - _entropy_terms(base_totals)
        ).sum(axis=1)
        gains -= 2 * (
            _entropy_terms(class_freqs + word_freq) - _entropy_terms(class_freqs)
        )
        classes[word_id] = 1 + gains[1:].argmax()
        totals[classes[word_id]] += word_contexts
        class_freqs[classes[word_id]] += word_freq
    return classes


def _compute_gains(
    totals: np.ndarray, counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute the gain from adding each count to each class, after removing it from its own."""
    unique_counts, inverse_indices = np.unique(counts, return_inverse=True)
    gains = (_entropy_terms(totals + unique_counts[:, None]) - _entropy_terms(totals))[
        inverse_indices
    ]
    current_totals = totals[classes]
    gains[np.arange(len(current_totals)), classes] = _entropy_terms(
        current_totals
    ) - _entropy_terms(current_totals - counts)
    return gains


def find_best_classes(
    context_counts: np.ndarray, classes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each word's best class if no other word moves. ``totals`` must include these words."""
    gains = -2 * _compute_gains(
        totals.sum(axis=1) / 2, context_counts.sum(axis=1) / 2, classes
    )
    for word_counts, class_totals in zip(
        np.ascontiguousarray(context_counts.T), totals.T
    ):
        nonzero_indices = np.flatnonzero(word_counts)
        gains[nonzero_indices] += _compute_gains(
            class_totals, word_counts[nonzero_indices], classes[nonzero_indices]
        )
    return 1 + gains[:, 1:].argmax(axis=1)
