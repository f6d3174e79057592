"""Remove all occurrences of duplicate word sequences, using difference-cover anchors.

Anchors are short word n-grams, hashed only at positions whose residue modulo a period is in a
difference cover. For any two occurrences of a passage, some offset smaller than the period maps
both to a sampled position, so they share an aligned anchor. Each shared anchor is then extended to
the full windows that can contain it, and only those candidates are compared, by 128-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from xxhash import xxh3_64_digest, xxh3_128_digest

from flowguard.llm.chunks import (
    Columns,
    rows_to_columns,
    iter_numpy_lists,
    map_chunks,
    rows_of,
)
from flowguard.llm.corpus import scratch, store, select_doc_texts
from flowguard.llm.difference_cover import find_min_difference_cover
from flowguard.llm.recurrence import (
    mark_local_duplicates,
    salt_duplicate_keys,
    with_recurrence_flag,
)
from flowguard.llm.sequences import ranges_to_mask, find_runs, to_spans

# Periods that have a perfect difference cover, which is the sparsest possible.
_PERIODS = (1, 3, 7, 13, 21, 31)


class _TokenizedText:
    """Whitespace-normalized text with word offsets, so any word window is a byte slice."""

    def __init__(self, text: bytes) -> None:
        words = text.split()
        self.count = len(words)
        self.joined = b" ".join(words)
        space_offsets = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == ord(" "))
        self._bounds = np.concatenate([[0], space_offsets + 1, [len(self.joined) + 1]])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        joined = self.joined
        return [
            joined[start:end]
            for start, end in to_spans(self._bounds[starts], self._bounds[ends] - 1)
        ]


@dataclass(frozen=True)
class _Scheme:
    """Anchor sampling for ``width``-word windows, at the ``cover`` residues modulo ``period``."""

    width: int
    period: int
    cover: tuple[int, ...]

    @classmethod
    def for_width(cls, width: int) -> "_Scheme":
        """Use the longest period whose anchors span at least 40% of a window, to limit false matches."""
        period = max(p for p in _PERIODS if 5 * (width - p + 1) >= 2 * width)
        return cls(width, period, find_min_difference_cover(period))

    def list_anchors(self, chunk: pa.RecordBatch) -> Columns:
        anchor_width = self.width - self.period + 1
        digests, locations = [], []
        for doc_id, text in rows_of(chunk):
            words = _TokenizedText(text)
            if words.count >= self.width:
                starts = np.add.outer(
                    np.arange(0, words.count, self.period), self.cover
                ).ravel()
                starts = starts[starts <= words.count - anchor_width]
                anchors = words.slices(starts, starts + anchor_width)
                digests.append(b"".join(map(xxh3_64_digest, anchors)))
                locations.append((np.full(len(starts), doc_id), starts))
        if not locations:
            return []
        hashes = np.frombuffer(b"".join(digests), np.uint64)
        return *salt_duplicate_keys(hashes), *map(np.concatenate, zip(*locations))

    def extend(self, anchors: np.ndarray, num_words: int) -> np.ndarray:
        """Return a mask of the windows in a text of ``num_words`` words that contain an anchor."""
        return ranges_to_mask(
            anchors - self.period + 1, anchors + 1, max(0, num_words - self.width + 1)
        )

    def list_windows(self, chunk: pa.RecordBatch) -> Columns:
        """Hash the candidate windows around shared anchors and deduplicate them within the chunk."""
        digests, locations = [], []
        doc_ids = chunk["doc_id"].to_pylist()
        texts = chunk["text"].to_pylist()
        for doc_id, text, anchors in zip(
            doc_ids, texts, iter_numpy_lists(chunk["anchors"])
        ):
            words = _TokenizedText(text)
            starts = np.flatnonzero(self.extend(anchors, words.count))
            for batch_starts in np.array_split(starts, len(starts) // 10_000 + 1):
                windows = words.slices(batch_starts, batch_starts + self.width)
                digests.append(b"".join(map(xxh3_128_digest, windows)))
            locations.append((np.full(len(starts), doc_id), starts))
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        has_duplicates, is_redundant = mark_local_duplicates(hashes)
        columns = (*hashes.T, has_duplicates, *map(np.concatenate, zip(*locations)))
        return [column[~is_redundant] for column in columns]

    def cut_out_repeats(self, chunk: pa.RecordBatch) -> Columns:
        results = []
        list_columns = iter_numpy_lists(chunk["anchors"]), iter_numpy_lists(
            chunk["unique"]
        )
        for text, anchors, unique_starts in zip(
            chunk["text"].to_pylist(), *list_columns
        ):
            words = _TokenizedText(text)
            if not len(anchors):
                results.append((words.count, 0, [], words.joined))
                continue
            is_duplicate = self.extend(anchors, words.count)
            is_duplicate[unique_starts] = False
            starts, ends = find_runs(is_duplicate)
            is_removed = ranges_to_mask(starts, ends + self.width - 1, words.count)
            deduped_text = b" ".join(words.slices(*find_runs(~is_removed)))
            results.append(
                (
                    words.count,
                    int(is_removed.sum()),
                    to_spans(*find_runs(is_removed)),
                    deduped_text,
                )
            )
        return chunk["doc_id"], *rows_to_columns(results)


def _collect_starts_by_document(occurrences: DataFrame, output_col: str) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(collect_list("start").alias(output_col))


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a ``width``-word sequence that occurs more than once.

    Duplicates within a document count, and all occurrences are removed, including the first. Words
    are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input, so no words are removed from a text shorter than ``width``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` and the ``kept``
    words joined by single spaces. Null, empty and duplicate rows follow the package's conventions.
    """
    if width < 1:
        raise ValueError("width must be positive")
    corpus = select_doc_texts(docs)
    scheme = _Scheme.for_width(width)
    occurrence_schema = "repeats boolean, doc_id bigint, start int"
    with scratch(docs.sparkSession, "anchors") as materialize:
        anchors = map_chunks(
            corpus, scheme.list_anchors, f"key bigint, {occurrence_schema}"
        )
        shared_anchors = materialize(
            _collect_starts_by_document(
                with_recurrence_flag(anchors, "key").filter("recurs"), "anchors"
            )
        )
        windows = map_chunks(
            corpus.join(shared_anchors, "doc_id"),
            scheme.list_windows,
            f"high bigint, low bigint, {occurrence_schema}",
        )
        # Most windows around a shared anchor are duplicates, so collecting the unique ones is cheaper.
        unique_windows = with_recurrence_flag(windows, "high", "low").filter(
            "NOT recurs"
        )
        unique_starts = _collect_starts_by_document(unique_windows, "unique")
        dedup_metadata = store(
            shared_anchors.join(unique_starts, "doc_id", "left"), "repeated-passages"
        )
    return map_chunks(
        corpus.join(dedup_metadata, "doc_id", "left"),
        scheme.cut_out_repeats,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept string",
    )
