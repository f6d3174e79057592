"""Generate candidate documents for near-duplicate matching without a self-join on large buckets.

A bucket is a group of potentially similar documents. Each member has a ``reach``: the size of the
largest shingle set it could match through this bucket. Small buckets are used as is, with the
reach acting as a length filter. Members of large buckets, such as pages sharing a site template,
are re-bucketed by an exact prefix filter: with all shingles in a global order, rarest first, two
similar sets must share a shingle in their prefixes, and the later it occurs in a set, the lower
that set's reach. See Xiao et al., "Efficient similarity joins for near duplicate detection"
(2008). Pages with enough unique content thus get no candidates, however much boilerplate they share.

The remaining documents are partitioned into stripes of bounded size, co-located by bucket. Each
document is replicated to one tile per stripe that may contain a match, so any two documents are
compared at most once and candidate pairs are never materialized.
"""

import functools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from flowguard.llm.buffers import get_data_and_offsets
from flowguard.llm.chunks import (
    Chunks,
    Columns,
    iter_numpy_lists,
    map_chunks,
    map_partitions,
)
from flowguard.llm.corpus import MaterializeFn
from flowguard.llm.sequences import find_group_starts
from flowguard.operators.lookup import salted_join

# Buckets with more members than this are prefix-filtered. Does not affect the resulting edges.
LARGE_GROUP_THRESHOLD = 16

_MEMBER_COLUMNS = ["doc_id", "component_id", "n_shingles"]
# Minimum weight of a document in shingles, which also bounds the number of documents per stripe.
_MIN_DOC_WEIGHT = 400
_CANDIDATE_CONDITION = (
    "NOT (component_id = lowest AND component_id = highest) "
    "AND smallest <= reach AND n_shingles <= farthest"
)


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _aggregate_entry_stats(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the per-group statistics used by ``_CANDIDATE_CONDITION``."""
    return entries_df.groupBy(*group_cols).agg(
        count("*").alias("population"),
        F.min("component_id").alias("lowest"),
        F.max("component_id").alias("highest"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
    )


def _filter_candidate_entries(entries_df: DataFrame) -> DataFrame:
    """Keep entries that may have a match in another component, and add their bucket's size."""
    bucket_stats_df = _aggregate_entry_stats(entries_df, "bucket").filter(
        "lowest < highest"
    )
    joined_df = salted_join(
        entries_df, bucket_stats_df, "bucket", by="doc_id", how="inner"
    )
    return joined_df.filter(_CANDIDATE_CONDITION).select(
        "bucket", *_MEMBER_COLUMNS, "reach", "population"
    )


def _entries(
    members_df: DataFrame, overlap_col: str, similarity: Fraction
) -> DataFrame:
    """Compute each member's ``reach``, given that it shares at most ``overlap_col`` shingles."""
    numerator, denominator = similarity.as_integer_ratio()
    max_union_size = (
        f"CAST({overlap_col} AS decimal(18, 0)) * {denominator} DIV {numerator}"
    )
    return members_df.selectExpr(
        "bucket",
        *_MEMBER_COLUMNS,
        f"{max_union_size} + {overlap_col} - n_shingles AS reach",
    )


def _pack_shingle_sets(chunk: pa.RecordBatch) -> Columns:
    """Pack a chunk's shingle sets into one row of bounded size, keyed by its first ``doc_id``."""
    shingles, _ = get_data_and_offsets(chunk["shingles"].cast(pa.binary()), np.int64)
    member_columns = ([chunk[name].to_numpy()] for name in _MEMBER_COLUMNS)
    return chunk["doc_id"][:1], *member_columns, [shingles]


def _iter_packs(chunks: Chunks, *array_cols: str) -> Iterator[tuple]:
    for chunk in chunks:
        yield from zip(
            chunk["pack"].to_pylist(),
            *(iter_numpy_lists(chunk[name]) for name in array_cols),
        )


def _count_shingle_documents(chunks: Chunks) -> Iterator[Columns]:
    """Yield each pack's distinct shingles with their document count and min/max component ID."""
    for pack_id, component_ids, sizes, shingles in _iter_packs(
        chunks, *_MEMBER_COLUMNS[1:], "shingles"
    ):
        order = np.argsort(shingles)
        starts = find_group_starts(shingles[order])
        component_ids = np.repeat(component_ids, sizes)[order]
        yield (
            np.full(len(starts), pack_id),
            shingles[order[starts]],
            np.diff(starts, append=len(order)),
            np.minimum.reduceat(component_ids, starts),
            np.maximum.reduceat(component_ids, starts),
        )


def _extract_prefixes(chunks: Chunks, similarity: Fraction) -> Iterator[Columns]:
    """Yield each set's prefix: the shingles whose remaining ``overlap`` is enough for a match.

    Shingles found in only one component sort first and need no bucket. The remaining overlap at a
    shingle is therefore its rank among the set's shared shingles, most frequent first.
    """
    for _, *member_columns, shingles, shared_shingles in _iter_packs(
        chunks, *_MEMBER_COLUMNS, "shingles", "commonest_first"
    ):
        sizes = member_columns[-1]
        ranks = (
            pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
        )
        sort_keys = (
            np.repeat(np.arange(len(sizes)), sizes) * len(shared_shingles) + ranks
        )
        doc_indices, ranks = np.divmod(
            np.sort(sort_keys[ranks >= 0]), len(shared_shingles)
        )
        overlaps = np.arange(1, len(doc_indices) + 1) - np.searchsorted(
            doc_indices, doc_indices
        )
        min_overlaps = np.array(
            [math.ceil(similarity * size) for size in sizes.tolist()]
        )
        in_prefix = overlaps >= min_overlaps[doc_indices]
        prefix_columns = (column[doc_indices[in_prefix]] for column in member_columns)
        yield shared_shingles[ranks[in_prefix]], *prefix_columns, overlaps[in_prefix]


def _build_prefix_entries(
    shingle_sets_df: DataFrame, similarity: Fraction, materialize: MaterializeFn
) -> DataFrame:
    """Build entries that use each set's prefix shingles as bucket keys.

    Each pack looks up the global frequency of a shingle once and orders its own sets locally.
    Widely shared shingles therefore produce one row per pack instead of one per document.
    """
    array_fields = ", ".join(
        f"{name} array<bigint>" for name in (*_MEMBER_COLUMNS, "shingles")
    )
    packs_df = materialize(
        map_chunks(shingle_sets_df, _pack_shingle_sets, f"pack bigint, {array_fields}")
    )
    counts_schema = _bigint_schema("pack", "bucket", "holders", "lowest", "highest")
    counts_df = materialize(
        map_partitions(packs_df, _count_shingle_documents, counts_schema)
    )
    doc_frequency = when(F.min("lowest") < F.max("highest"), F.sum("holders")).alias(
        "holders"
    )
    shared_df = counts_df.groupBy("bucket").agg(doc_frequency).dropna()
    frequencies_df = salted_join(
        counts_df.select("pack", "bucket"), shared_df, "bucket", by="pack", how="inner"
    )
    sorted_shingles = sort_array(collect_list(struct("holders", "bucket")), asc=False)
    shingle_order_df = frequencies_df.groupBy("pack").agg(
        sorted_shingles["bucket"].alias("commonest_first")
    )
    prefixes_df = map_partitions(
        packs_df.join(shingle_order_df.hint("shuffle_hash"), "pack"),
        functools.partial(_extract_prefixes, similarity=similarity),
        _bigint_schema("bucket", *_MEMBER_COLUMNS, "overlap"),
    )
    return _entries(prefixes_df, "overlap", similarity)


def _with_group_weight(docs_df: DataFrame, group_col: str) -> DataFrame:
    weight = F.sum(greatest("n_shingles", lit(_MIN_DOC_WEIGHT))).alias("weight")
    return salted_join(
        docs_df, docs_df.groupBy(group_col).agg(weight), group_col, "doc_id", "inner"
    )


def _assign_stripes(
    entries_df: DataFrame, shingles_per_stripe: int, materialize: MaterializeFn
) -> DataFrame:
    """Hash each document to a ``stripe`` within its ``home`` group, which is its largest bucket.

    A large component forms its own group, so that its stripes need not be compared to each other.
    """
    largest_bucket = F.max(struct("population", "bucket"))["bucket"].alias("bucket")
    docs_df = _with_group_weight(
        materialize(entries_df.groupBy(*_MEMBER_COLUMNS).agg(largest_bucket)),
        "component_id",
    )
    group_key_expr = f"if(weight > {shingles_per_stripe}, component_id, bucket) AS home"
    weighted_df = _with_group_weight(
        materialize(docs_df.selectExpr("doc_id", "n_shingles", group_key_expr)), "home"
    )
    stripe_index_expr = f"pmod(xxhash64(doc_id), ceil(weight / {shingles_per_stripe}))"
    return weighted_df.selectExpr(
        "doc_id", f"xxhash64(home, {stripe_index_expr}) AS stripe"
    )


def build_candidate_tiles(
    members_df: DataFrame,
    shingle_sets_df: DataFrame,
    similarity: Fraction,
    shingles_per_stripe: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build tiles covering every similar pair in a ``bucket`` that is not already connected.

    ``members_df`` also has ``doc_id``, ``component_id`` and ``n_shingles``, and ``shingle_sets_df``
    provides the ``shingles``. In a tile of two stripes, one stripe's documents are the probes and
    the other's are the targets. When a stripe is paired with itself, its documents are both.
    """
    candidates_df = materialize(
        _filter_candidate_entries(_entries(members_df, "n_shingles", similarity))
    )
    entries_df, large_buckets_df = (
        candidates_df.filter(f"population {op} {LARGE_GROUP_THRESHOLD}")
        for op in ("<=", ">")
    )
    if not large_buckets_df.isEmpty():
        large_bucket_docs_df = (
            large_buckets_df.select(*_MEMBER_COLUMNS)
            .distinct()
            .join(shingle_sets_df, "doc_id")
            .hint("rebalance")
        )
        entries_df = entries_df.union(
            materialize(
                _filter_candidate_entries(
                    materialize(
                        _build_prefix_entries(
                            large_bucket_docs_df, similarity, materialize
                        )
                    )
                )
            )
        )

    stripes_df = _assign_stripes(entries_df, shingles_per_stripe, materialize)
    assigned_df = materialize(entries_df.drop("population").join(stripes_df, "doc_id"))
    stripe_stats_df = _aggregate_entry_stats(
        assigned_df, "bucket", "stripe"
    ).withColumnRenamed("stripe", "other")
    joined_df = salted_join(
        assigned_df, stripe_stats_df, "bucket", by="doc_id", how="inner"
    )
    return (
        joined_df.filter(_CANDIDATE_CONDITION)
        .selectExpr(
            "xxhash64(least(stripe, other), greatest(stripe, other)) AS tile",
            "doc_id",
            "component_id",
            "stripe <= other AS is_probe",
            "stripe >= other AS is_target",
        )
        .distinct()
    )
