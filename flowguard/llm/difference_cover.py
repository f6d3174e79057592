"""Difference covers and suffix array construction with the DC3 algorithm.

A difference cover is a set of residues whose pairwise differences include every residue modulo the
period. For any two positions, some common offset less than the period moves both into the cover.
"""

import itertools

import numpy as np

_BITS_PER_SYMBOL = 21
# Three symbols or ranks are packed into one 64-bit sort key.
MAX_SYMBOLS = (1 << _BITS_PER_SYMBOL) - 2


def find_min_difference_cover(period: int) -> tuple[int, ...]:
    """Find a minimum-size difference cover by brute force, for periods up to about 40."""
    for size in range(period):
        for residues in itertools.combinations(range(1, period), size):
            cover = (0, *residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    raise ValueError("the period must be positive")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using the cover {1, 2} modulo 3.

    Symbols must be between 1 and ``MAX_SYMBOLS``. See Kärkkäinen, Sanders and Burkhardt, "Linear
    work suffix array construction" (2006).
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"cannot sort more than {MAX_SYMBOLS:,} suffixes at once")
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    pairs = padded[:-1] << 2 * _BITS_PER_SYMBOL | padded[1:] << _BITS_PER_SYMBOL

    # Sort the sampled triples. An empty sentinel triple may be needed to end residue class 1.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    triples = pairs[sample] | padded[sample + 2]
    order = np.argsort(triples)

    # Rank the triples. If there are ties, recurse on the string of ranks to break them.
    is_new_triple = np.diff(triples[order], prepend=-1) > 0
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < size]

    # Merge in the non-sample suffixes, which start one and two positions before sampled ones.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] << _BITS_PER_SYMBOL | ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] | ranks[starts + 2]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    is_residue_one = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            one_symbol_key(sample[is_residue_one]), one_symbol_key(non_sample)
        )
        + np.searchsorted(
            two_symbol_key(sample[~is_residue_one]), two_symbol_key(non_sample)
        )
    )
    suffix_array = np.full(size, -1)
    suffix_array[merge_positions] = non_sample
    suffix_array[suffix_array < 0] = sample
    return suffix_array
