"""Words, hashes of windows and ranges of positions, for use inside tasks."""

import string
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Lower-cases A-Z and blanks every other ASCII byte that is not a letter or a digit.
WORD_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def generate_hash_seeds(purpose: str, count: int) -> np.ndarray:
    """64-bit numbers that look random and are the same on every machine."""
    return hash_words([f"{purpose} {number}".encode() for number in range(count)])


def tokenize_words(text: bytes) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


# Each leaves 1 when divided by 4, so that a sum of two loses just one bit.
_MULTIPLIERS = generate_hash_seeds("window", 32) << np.uint64(2) | np.uint64(1)


def get_doubling_shifts(width: int) -> list[int]:
    """The shifts by which windows of one item, joined with their shifted selves, reach a width."""
    return [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    for multiplier, shift in zip(_MULTIPLIERS, get_doubling_shifts(width)):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a range. Ranges may overlap, and exclude their ends."""
    changes = np.zeros(size + 1, np.int32)
    np.add.at(changes, np.clip(starts, 0, size), np.int32(1))
    np.add.at(changes, np.clip(ends, 0, size), np.int32(-1))
    return np.cumsum(changes[:-1], dtype=np.int32) > 0


def find_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest possible runs of marked positions."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    return list(zip(starts.tolist(), ends.tolist()))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def find_group_starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values, or of equal rows of a matrix, begins."""
    differs = values[1:] != values[:-1]
    if differs.ndim > 1:
        differs = differs.any(axis=1)
    return np.flatnonzero(np.concatenate([[len(values) > 0], differs]))
