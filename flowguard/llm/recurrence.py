"""Detect duplicate hashes without data skew from very frequent ones.

Each chunk resolves its own duplicates locally and shuffles one occurrence per hash for comparison
with other chunks. A passage found in a third of all documents therefore sends only one row per
chunk to the task that handles its hash.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count


def mark_local_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all hashes duplicated within the chunk, and all but one copy of each.

    Each row of ``hashes`` holds the 64-bit parts of one hash.
    """
    order = np.argsort(hashes[:, 0])
    sorted_hashes = hashes[order]
    match_indices = np.flatnonzero(
        (sorted_hashes[1:] == sorted_hashes[:-1]).all(axis=1)
    )
    is_redundant = np.zeros(len(hashes), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[match_indices]] = True
    return is_duplicate, is_redundant


def salt_duplicate_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return shuffle keys and a local duplicate mask, for when every occurrence must be kept.

    Redundant copies are already known to be duplicates, so they are salted with their position.
    """
    is_duplicate, is_redundant = mark_local_duplicates(hashes[:, None])
    salts = np.where(is_redundant, np.arange(1, len(hashes) + 1), 0)
    return hashes.view(np.int64) + salts, is_duplicate


def with_recurrence_flag(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``recurs``: true if the chunk-local ``repeats`` flag is set or the key is not unique."""
    has_duplicate_key = count("*").over(Window.partitionBy(*key_cols)) > 1
    return occurrences.withColumn("recurs", col("repeats") | has_duplicate_key)
