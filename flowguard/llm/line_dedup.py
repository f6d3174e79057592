"""Deduplicate lines shared by many documents, shuffling hashes and bitmaps instead of text.

Line hashes are range-partitioned and sorted by hash, document and position. The document that
retains a line therefore comes first in its hash group, so duplicates are found in a streaming pass.
Range partitioning spreads a very common line over many tasks. Groups at a chunk boundary may
continue in another chunk, so those few are resolved afterwards from their aggregated counts.
"""

import functools
import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    octet_length,
    replace,
    when,
)
from xxhash import xxh3_128_digest

from flowguard.llm.chunks import (
    Columns,
    rows_to_columns,
    iter_numpy_lists,
    map_chunks,
    rows_of,
    with_computed_columns,
)
from flowguard.llm.corpus import (
    deduplicate_by_id,
    pack_documents,
    scratch,
    store,
    text_bytes,
    select_doc_texts,
    unpack_documents,
)
from flowguard.llm.sequences import find_group_starts
from flowguard.operators.lookup import salted_join

_OCCURRENCE_SCHEMA = "digest binary, doc_id bigint, positions array<int>, n_lines int"


def _hash_lines(chunk: pa.RecordBatch, min_chars: int) -> Columns:
    """Emit one row per document and distinct normalized line of ``min_chars`` or more characters."""
    occurrences = []
    for doc_id, text in rows_of(chunk):
        lines, positions_by_digest = text.lower().split(b"\n"), defaultdict(list)
        for position, key in enumerate(map(bytes.strip, lines)):
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                positions_by_digest[xxh3_128_digest(key)].append(position)
        occurrences += [
            (digest, doc_id, positions, len(lines))
            for digest, positions in positions_by_digest.items()
        ]
    return rows_to_columns(occurrences)


def _find_duplicate_occurrences(chunk: pa.RecordBatch, min_documents: int) -> Columns:
    """Return the occurrences to drop, plus the first and last hash groups flagged ``is_open``."""
    digests = np.frombuffer(b"".join(chunk["digest"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    group_starts = find_group_starts(digests)
    group_sizes = np.diff(group_starts, append=len(digests))
    is_duplicate = np.repeat(group_sizes >= min_documents, group_sizes)
    is_duplicate[group_starts] = False
    is_open = np.zeros(len(digests), bool)
    is_open[: group_sizes[0]] = is_open[group_starts[-1] :] = True
    output_mask = is_duplicate | is_open
    return *chunk.filter(output_mask).columns, is_open[output_mask]


def _encode_bitmaps(chunk: pa.RecordBatch) -> Columns:
    bitmaps = []
    for n_lines, dropped_positions in zip(
        chunk["n_lines"].to_pylist(), iter_numpy_lists(chunk["dropped"])
    ):
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask).tobytes()))
    return chunk["doc_id"], bitmaps


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keeper: str = "largest",
) -> DataFrame:
    """Return ``doc_id`` and ``keep_bitmap`` for each document that has lines to drop.

    Texts are split on line feeds, and lines are normalized by stripping ASCII whitespace and
    lowercasing A-Z. A normalized line of at least ``min_chars`` characters that occurs in at least
    ``min_documents`` documents is dropped from all of them except the one with the 'largest' or
    'smallest' ``doc_id``, as set by ``keeper``. Bitmaps are zlib-compressed, with one bit per line,
    most significant bit first. Null, empty and duplicate rows follow the package conventions.
    """
    strategies = {"largest": (desc, F.max), "smallest": (asc, F.min)}
    if keeper not in strategies:
        raise ValueError(
            f"unknown keeper {keeper!r}; choose from {', '.join(strategies)}"
        )
    sort_fn, agg_fn = strategies[keeper]
    sort_keys = ("digest", sort_fn("doc_id"))
    with scratch(docs.sparkSession, "line-hashes") as materialize:
        # Materialize the hashes because range partitioning scans them again to sample boundaries.
        hash_lines_fn = functools.partial(_hash_lines, min_chars=min_chars)
        occurrences = materialize(
            map_chunks(select_doc_texts(docs), hash_lines_fn, _OCCURRENCE_SCHEMA)
        )
        sorted_df = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "positions"
        )
        find_duplicates_fn = functools.partial(
            _find_duplicate_occurrences, min_documents=min_documents
        )
        candidates = materialize(
            map_chunks(
                sorted_df, find_duplicates_fn, f"{_OCCURRENCE_SCHEMA}, is_open boolean"
            )
        )

        boundary_rows = candidates.filter("is_open")
        digest_counts = boundary_rows.groupBy("digest").agg(
            count("*").alias("n"), agg_fn("doc_id").alias("by")
        )
        frequent_digests = digest_counts.filter(col("n") >= min_documents)
        resolved = salted_join(
            boundary_rows, frequent_digests, "digest", by="doc_id", how="inner"
        )
        boundary_duplicates = resolved.filter("doc_id != by").select(
            *candidates.columns
        )
        dropped_lines = (
            boundary_duplicates.union(candidates.filter("NOT is_open"))
            .groupBy("doc_id", "n_lines")
            .agg(flatten(collect_list("positions")).alias("dropped"))
        )
        return store(
            map_chunks(
                dropped_lines, _encode_bitmaps, "doc_id bigint, keep_bitmap binary"
            ),
            "bitmaps",
        )


def _apply_bitmaps(chunk: pa.RecordBatch) -> Columns:
    results = []
    for text, bitmap in rows_of(chunk):
        if bitmap is None:
            results.append((0, None))
            continue
        lines = text.split(b"\n")
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines)
        )
        kept_lines = list(itertools.compress(lines, keep_mask.tolist()))
        results.append((len(lines) - len(kept_lines), b"\n".join(kept_lines)))
    return rows_to_columns(results)


def _with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the ``n_dropped`` and ``kept`` columns. Only texts that change are sent to Python."""
    inputs = [when(col("keep_bitmap").isNotNull(), text_bytes()), col("keep_bitmap")]
    # Bitmaps grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    joined = docs.join(bitmaps.hint("shuffle_hash"), "doc_id", "left")
    result = with_computed_columns(
        joined, inputs, _apply_bitmaps, "n_dropped bigint, kept string"
    )
    return result.withColumn("kept", coalesce("kept", col("text").cast("string")))


def get_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``. Empty text counts as one line."""
    text = col("text").cast("string")
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    n_lines = (n_line_feeds + 1).cast("bigint").alias("n_lines")
    return _with_kept_lines(select_doc_texts(docs), bitmaps).select(
        "doc_id", n_lines, "n_dropped", "kept"
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop lines according to ``bitmaps``, preserving all columns. Null text stays null."""
    result = _with_kept_lines(pack_documents(deduplicate_by_id(docs)), bitmaps)
    return unpack_documents(result, text="kept")
