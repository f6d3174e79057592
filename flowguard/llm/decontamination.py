"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, so documents are scanned
without a shuffle. A benchmark too large for a single broadcast is processed in batches.
"""

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from flowguard.llm.chunks import (
    Columns,
    batches,
    broadcast,
    rows_to_columns,
    rows_of,
    with_computed_columns,
)
from flowguard.llm.corpus import pack_documents, store, text_bytes, unpack_documents
from flowguard.llm.sequences import (
    WORD_TRANSLATION_TABLE,
    ranges_to_mask,
    tokenize_words,
    find_runs,
    to_spans,
    hash_windows,
    hash_words,
)

# Maximum bytes of windows per broadcast. A task uses about four times this much memory.
BROADCAST_BYTES = 24 << 20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>, cleaned string"


class _WindowIndex:
    """Index of benchmark windows, with a hash bitmap prefilter and an exact lookup to verify hits."""

    def __init__(self, windows: Iterable[tuple[str | None, bytes]]) -> None:
        items_by_window = defaultdict(list)
        for item_id, window in windows:
            items_by_window[window].append(item_id)
        self._items = dict(items_by_window)
        hash_bits = (64 * len(items_by_window) + 1).bit_length()
        self._shift = np.uint64(64 - hash_bits)
        self._screen = np.zeros(1 << hash_bits, bool)
        windows_by_width = defaultdict(list)
        for window in items_by_window:
            windows_by_width[window.count(b" ") + 1].append(window)
        self._widths = sorted(windows_by_width)
        for width, window_group in windows_by_width.items():
            for batch in batches(window_group, len, 1 << 20):
                hashes = hash_windows(hash_words(b" ".join(batch).split()), width)[
                    ::width
                ]
                self._screen[hashes >> self._shift] = True

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str | None]]]:
        """Yield the start, end and benchmark item IDs of each matching window."""
        hashes = hash_words(words)
        for width in self._widths:
            candidate_starts = np.flatnonzero(
                self._screen[hash_windows(hashes, width) >> self._shift]
            )
            for start in candidate_starts.tolist():
                if item_ids := self._items.get(b" ".join(words[start : start + width])):
                    yield start, start + width, item_ids


def _iter_benchmark_windows(
    benchmark_df: DataFrame, width: int
) -> Iterator[tuple[str | None, bytes]]:
    items_df = benchmark_df.select(col("item_id").cast("string"), text_bytes())
    for item_id, text in items_df.toLocalIterator():
        words = tokenize_words(bytes(text))
        for start in range(max(len(words) - width + 1, bool(words))):
            yield item_id, b" ".join(words[start : start + width])


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove each span from the text, from the start of its first word to the end of its last."""
    word_starts, word_ends = find_runs(
        np.frombuffer(text.translate(WORD_TRANSLATION_TABLE), np.uint8) != ord(" ")
    )
    is_removed = ranges_to_mask(word_starts[starts], word_ends[ends - 1], len(text))
    return np.frombuffer(text, np.uint8)[~is_removed].tobytes()


def _scan_chunk(chunk: pa.RecordBatch, windows: Broadcast) -> Columns:
    """Find matches for ``windows`` and merge them with those from previous benchmark batches."""
    results = []
    for text, previous_spans, previous_item_ids in rows_of(chunk):
        words = tokenize_words(text)
        matched_item_ids = set(previous_item_ids)
        hits = [(span["start"], span["end"]) for span in previous_spans]
        for start, end, window_item_ids in windows.value.find(words):
            hits.append((start, end))
            matched_item_ids.update(window_item_ids)
        if not hits:
            results.append((len(words), 0, [], [], None))
            continue
        is_hit = ranges_to_mask(*np.array(hits).T, len(words))
        starts, ends = find_runs(is_hit)
        item_ids = sorted(matched_item_ids - {None})
        cleaned_text = _remove_word_spans(text, starts, ends)
        results.append(
            (
                len(words),
                int(is_hit.sum()),
                to_spans(starts, ends),
                item_ids,
                cleaned_text,
            )
        )
    return rows_to_columns(results)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a window from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``width`` consecutive words of an item's ``text``, or all words of a shorter, non-empty item.

    Adds ``n_words``, ``n_hit``, the matched word ``spans``, the sorted distinct ``item_ids`` as
    strings, and ``cleaned``, the text with the spans removed. Rows are processed independently; a
    null text has no words and stays null. Items with a null ID match but are not listed.
    """
    # The extra 32 bytes per window account for the overhead of its hash set entry.
    window_batches = batches(
        _iter_benchmark_windows(benchmark_df, width),
        lambda entry: len(entry[1]) + 32,
        broadcast_bytes,
    )

    def scan(df: DataFrame, batch: list) -> DataFrame:
        windows = broadcast(df.sparkSession, _WindowIndex(batch))
        scan_fn = functools.partial(_scan_chunk, windows=windows)
        input_cols = [text_bytes(), col("spans"), col("item_ids")]
        return with_computed_columns(df, input_cols, scan_fn, _CONTAMINATION_SCHEMA)

    empty_match_cols = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    scanned_df = scan(docs_df.withColumns(empty_match_cols), next(window_batches, []))
    for batch in window_batches:
        scanned_df = scan(store(scanned_df, "contamination"), batch)
    return scanned_df.withColumn(
        "cleaned", coalesce("cleaned", col("text").cast("string"))
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: str = "documents",
    width: int = 10,
) -> DataFrame:
    """Remove contaminated 'documents' or 'spans', preserving all input columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}; choose from documents, spans")
    scanned_df = find_contamination(pack_documents(docs_df), benchmark_df, width)
    if remove == "documents":
        return unpack_documents(scanned_df.filter("n_hit = 0"))
    return unpack_documents(scanned_df, text="cleaned")
