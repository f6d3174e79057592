"""Deduplicate byte substrings with difference-cover suffix arrays, keeping the first occurrence.

Only the first ``length`` bytes of a suffix (its window) are compared. Suffixes are partitioned so
that equal windows land in the same shard, and each shard is suffix-sorted independently:

1. A window's anchor is its minimizer: the minimum hash of the shorter k-mers inside it. Equal
   windows have equal anchors. Adjacent windows usually share one and are shuffled as one piece.
2. Pieces whose anchor occurs only once cannot contain a duplicate and are never shuffled.
3. Equal pieces are deduplicated to their first occurrence before and after the shuffle. A skewed
   anchor that still has too many pieces is split into single windows, which partition evenly.
4. Each shard runs DC3 (sort the sampled triples, recurse on their ranks, merge the remaining
   suffixes) and compares adjacent prefixes. The first of equal windows is kept; the rest are
   duplicates.

Hashes are used only to route suffixes. Equality is always checked on the raw bytes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from flowguard.llm.chunks import (
    Chunks,
    Columns,
    batches,
    rows_to_columns,
    iter_numpy_lists,
    map_chunks,
    map_partitions,
    rows_of,
    iter_sorted_groups,
)
from flowguard.llm.corpus import MaterializeFn, scratch, store, select_doc_texts
from flowguard.llm.difference_cover import build_suffix_array
from flowguard.llm.recurrence import salt_duplicate_keys, with_recurrence_flag
from flowguard.llm.sequences import (
    ranges_to_mask,
    get_doubling_shifts,
    generate_hash_seeds,
    find_runs,
    to_spans,
    find_group_starts,
    hash_windows,
)

MAX_LENGTH = 10_000
# Small shards fit in the CPU cache while sorting. An anchor's pieces always go to the same shard.
MAX_SHARD_BYTES = 1 << 17
MAX_ANCHOR_BYTES = 1 << 20

_BYTE_HASHES = generate_hash_seeds("byte", 256)
_POSITION_MASK = np.uint64((1 << 20) - 1)
_WINDOWS_PER_SEGMENT = 1 << 18
_MAX_PERIODIC_WINDOWS = 1 << 10
_PIECE_SCHEMA = (
    "anchor bigint, periodic boolean, piece binary, doc_id bigint, start int"
)


def _hash_seeds(text: bytes, length: int) -> np.ndarray:
    return hash_windows(
        _BYTE_HASHES[np.frombuffer(text, np.uint8)], max(1, 2 * length // 5)
    )


def _find_anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset, window count and periodic flag of each piece.

    A periodic piece contains its anchor more than once, so it may have internal duplicates.
    """
    kmer_hashes = _hash_seeds(text, length)
    num_windows = len(text) - length + 1
    minimizers = kmer_hashes & ~_POSITION_MASK | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    for shift in get_doubling_shifts(len(kmer_hashes) - num_windows + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    group_starts = find_group_starts(minimizers)
    anchors = kmer_hashes[minimizers[group_starts] & _POSITION_MASK]
    bucket_ids = group_starts // _MAX_PERIODIC_WINDOWS
    is_boundary = (anchors[1:] != anchors[:-1]) | (bucket_ids[1:] != bucket_ids[:-1])
    bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    starts = np.append(group_starts, num_windows)[bounds]
    return (
        anchors[bounds[:-1]],
        starts[:-1],
        starts[1:] - starts[:-1],
        bounds[1:] - bounds[:-1] > 1,
    )


def _extract_runs(chunk: pa.RecordBatch, length: int) -> Columns:
    runs = []
    for doc_id, text in rows_of(chunk):
        for offset in range(0, len(text) - length + 1, _WINDOWS_PER_SEGMENT):
            segment = text[offset : offset + _WINDOWS_PER_SEGMENT + length - 1]
            anchors, starts, window_counts, is_periodic = _find_anchored_runs(
                segment, length
            )
            doc_ids = np.full(len(starts), doc_id)
            runs.append((anchors, doc_ids, starts + offset, window_counts, is_periodic))
    if not runs:
        return []
    anchors, doc_ids, starts, window_counts, is_periodic = map(
        np.concatenate, zip(*runs)
    )
    keys, has_duplicates = salt_duplicate_keys(anchors)
    return keys, has_duplicates | is_periodic, doc_ids, starts << 32 | window_counts


def _unpack_runs(packed_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode runs packed as ``start << 32 | count`` into start and exclusive end window offsets."""
    starts = packed_runs >> 32
    return starts, starts + (packed_runs & 0xFFFFFFFF)


def _find_shared_runs(corpus: DataFrame, length: int) -> DataFrame:
    """Collect, per document, the runs of windows whose anchor occurs more than once."""
    schema = "key bigint, repeats boolean, doc_id bigint, run bigint"
    all_runs = map_chunks(
        corpus, functools.partial(_extract_runs, length=length), schema
    )
    shared_runs = with_recurrence_flag(all_runs, "key").filter("recurs")
    return shared_runs.groupBy("doc_id").agg(collect_list("run").alias("shared"))


def _extract_pieces(chunk: pa.RecordBatch, length: int) -> Columns:
    """Return the chunk's distinct pieces, each with the location of its first occurrence."""
    first_locations = {}
    doc_ids = chunk["doc_id"].to_pylist()
    texts = chunk["text"].to_pylist()
    for doc_id, text, shared_runs in zip(
        doc_ids, texts, iter_numpy_lists(chunk["shared"])
    ):
        for start, end in to_spans(*_unpack_runs(shared_runs)):
            piece = text[start : end + length - 1]
            location = (doc_id, start)
            if location < first_locations.setdefault(piece, location):
                first_locations[piece] = location
    if not first_locations:
        return []
    return (
        *_compute_anchors(list(first_locations), length),
        list(first_locations),
        *rows_to_columns(first_locations.values()),
    )


def _compute_anchors(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's anchor and whether the piece contains it more than once."""
    anchors, periodic_flags = [], []
    for batch in batches(pieces, len, _WINDOWS_PER_SEGMENT):
        text = b"".join(batch)
        kmer_hashes = _hash_seeds(text, length)
        sizes = np.fromiter(map(len, batch), np.int64)
        starts = np.cumsum(sizes) - sizes
        first_window_hashes = sliding_window_view(
            kmer_hashes, len(kmer_hashes) - len(text) + length
        )[starts]
        batch_anchors = first_window_hashes[
            np.arange(len(batch)),
            (first_window_hashes & ~_POSITION_MASK).argmin(axis=1),
        ]
        is_anchor = kmer_hashes == np.repeat(batch_anchors, sizes)[: len(kmer_hashes)]
        anchors.append(batch_anchors.view(np.int64))
        periodic_flags.append(np.add.reduceat(is_anchor, starts, dtype=np.int64) > 1)
    return np.concatenate(anchors), np.concatenate(periodic_flags)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    first_location = F.min(struct("doc_id", "start")).alias("first")
    distinct_pieces = pieces.groupBy("anchor", "periodic", "piece").agg(first_location)
    return distinct_pieces.select("anchor", "periodic", "piece", "first.*")


def _split_skewed_anchors(
    pieces: DataFrame, length: int, limit: int, materialize: MaterializeFn
) -> DataFrame:
    """Explode the pieces of anchors over ``limit`` bytes into windows keyed by their own hash."""
    anchor_sizes = pieces.groupBy("anchor").agg(F.sum(F.length("piece")).alias("bytes"))
    skewed_anchors = materialize(
        anchor_sizes.filter(col("bytes") > limit).select("anchor")
    )
    window = col("piece").substr(col("offset") + 1, lit(length))
    windows = (
        pieces.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("offset", explode(sequence(lit(0), F.length("piece") - length)))
        .select(
            xxhash64(window).alias("anchor"),
            lit(False).alias("periodic"),
            window.alias("piece"),
            "doc_id",
            (col("start") + col("offset")).alias("start"),
        )
    )
    return pieces.join(skewed_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_pieces(windows)
    )


def _find_first_occurrences(pieces: list[tuple], length: int) -> Columns:
    """Suffix-sort one shard and return the runs of windows that are first occurrences."""
    _, _, contents, doc_ids, starts = rows_to_columns(
        sorted(pieces, key=lambda piece: piece[3:])
    )
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.fromiter(map(len, contents), np.int64)
    offsets = np.cumsum(sizes) - sizes

    suffixes = build_suffix_array(text.astype(np.int64) + 1)
    suffixes = suffixes[
        ranges_to_mask(offsets, offsets + sizes - length + 1, len(text))[suffixes]
    ]
    prefixes = sliding_window_view(text, length).view(f"V{length}")[:, 0]
    batch_size = max(1, (1 << 24) // length)
    is_group_start = [[True]]
    for batch_start in range(0, len(suffixes) - 1, batch_size):
        sorted_prefixes = prefixes[suffixes[batch_start : batch_start + batch_size + 1]]
        is_group_start.append(sorted_prefixes[1:] != sorted_prefixes[:-1])

    # Pieces are in corpus order, so the smallest offset among equal windows is the first occurrence.
    is_earliest = np.zeros(len(text), bool)
    is_earliest[
        np.minimum.reduceat(suffixes, np.flatnonzero(np.concatenate(is_group_start)))
    ] = True
    run_starts, run_ends = find_runs(is_earliest)
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    doc_offsets = np.array(starts)[piece_indices] + run_starts - offsets[piece_indices]
    return np.array(doc_ids)[piece_indices], doc_offsets << 32 | run_ends - run_starts


def _suffix_sort_shards(chunks: Chunks, length: int) -> Iterator[Columns]:
    def count_bytes(group: list[tuple]) -> int:
        return sum(len(piece[2]) for piece in group)

    def may_have_duplicates(group: list[tuple]) -> bool:
        return len(group) > 1 or group[0][1]

    for groups in batches(iter_sorted_groups(chunks), count_bytes, MAX_SHARD_BYTES):
        if shard := [
            piece for group in groups if may_have_duplicates(group) for piece in group
        ]:
            yield _find_first_occurrences(shard, length)
        yield rows_to_columns(
            (doc_id, start << 32 | len(piece) - length + 1)
            for group in groups
            if not may_have_duplicates(group)
            for _, _, piece, doc_id, start in group
        )


def _remove_repeats(chunk: pa.RecordBatch, length: int) -> Columns:
    results = []
    list_columns = iter_numpy_lists(chunk["shared"]), iter_numpy_lists(
        chunk["earliest"]
    )
    for text, shared_runs, earliest_runs in zip(
        chunk["text"].to_pylist(), *list_columns
    ):
        num_bytes = len(text)
        removed_spans = []
        deduped_text = text
        if len(shared_runs):
            is_duplicate = ranges_to_mask(
                *_unpack_runs(shared_runs), num_bytes
            ) & ~ranges_to_mask(*_unpack_runs(earliest_runs), num_bytes)
            starts, ends = find_runs(is_duplicate)
            is_removed = ranges_to_mask(starts, ends + length - 1, num_bytes)
            removed_spans = to_spans(*find_runs(is_removed))
            deduped_text = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        results.append(
            (num_bytes, num_bytes - len(deduped_text), removed_spans, deduped_text)
        )
    return chunk["doc_id"], *rows_to_columns(results)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset, and may overlap. Duplicates are detected
    on the original input and never span documents, so a text shorter than ``length`` is unchanged.
    ``anchor_bytes`` limits the memory used per shard and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the ``kept``
    bytes, which are binary because a span may split a multi-byte character. Null, empty and
    duplicate rows follow the package's conventions.
    """
    if not 2 <= length <= MAX_LENGTH or anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"length must be 2 to {MAX_LENGTH}, anchor_bytes {MAX_ANCHOR_BYTES} at most"
        )
    corpus = select_doc_texts(docs)
    with scratch(docs.sparkSession, "suffix-sorting") as materialize:
        shared_runs = materialize(_find_shared_runs(corpus, length))
        extract_pieces = functools.partial(_extract_pieces, length=length)
        raw_pieces = map_chunks(
            corpus.join(shared_runs, "doc_id"), extract_pieces, _PIECE_SCHEMA
        )
        pieces = materialize(_deduplicate_pieces(raw_pieces))
        shards = _split_skewed_anchors(
            pieces, length, anchor_bytes, materialize
        ).repartition("anchor")
        earliest_runs = map_partitions(
            shards.sortWithinPartitions("anchor"),
            functools.partial(_suffix_sort_shards, length=length),
            "doc_id bigint, run bigint",
        )
        earliest_by_doc = earliest_runs.groupBy("doc_id").agg(
            collect_list("run").alias("earliest")
        )
        dedup_metadata = store(
            shared_runs.join(earliest_by_doc, "doc_id", "left"), "repeated-bytes"
        )
    return map_chunks(
        corpus.join(dedup_metadata, "doc_id", "left"),
        functools.partial(_remove_repeats, length=length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
