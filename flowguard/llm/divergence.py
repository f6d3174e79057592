"""Audit the divergence in term frequencies between the sources of each language.

Text is tokenized with a byte translation table that lowercases letters and replaces everything
else with spaces, followed by a split. One counter per document gives both term and document
frequencies. Only non-zero counts are stored or shuffled. Relative frequencies (``share``) are
scaled integers, so results are exact and independent of partitioning.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
)

from flowguard.llm.chunks import Chunks, Columns, batches, map_partitions
from flowguard.llm.corpus import scratch, store, text_bytes
from flowguard.operators.lookup import lookup_join

# Fixed-point scale: the integer that represents a relative frequency of 1.
SCALE = 1_000_000_000
# Approximate tile dimensions. A tile compares two stripes of sources on one block of terms.
SOURCES_PER_STRIPE = 64
TERMS_PER_BLOCK = 4_096

_GROUP_KEYS = ["lang", "source"]
_COMBINE_BATCH_ROWS = 1_000_000
_BYTES_PER_SOURCE = 96
_COUNT_SCHEMA = (
    "lang string, source string, term string, occurrences bigint, documents bigint"
)
_ITEM_SCHEMA = "lang string, source string, item string, value bigint"

_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NON_LETTER_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_NON_LETTER_BYTES),
)


def _count_document_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return term counts with one row per document and distinct term."""
    terms, counts, terms_per_doc = [], [], []
    for text in chunk["text"].to_pylist():
        counter = Counter(text.translate(_TERM_TRANSLATION_TABLE).split())
        terms += counter
        counts += counter.values()
        terms_per_doc.append(len(counter))
    group_keys = chunk.select(_GROUP_KEYS).take(
        np.repeat(np.arange(chunk.num_rows), terms_per_doc)
    )
    with_terms = group_keys.append_column("term", pa.array(terms, pa.binary()))
    return with_terms.append_column("n", pa.array(counts, pa.int64()))


def _count_partition_terms(chunks: Chunks) -> Iterator[Columns]:
    for count_batches in batches(
        map(_count_document_terms, chunks), len, _COMBINE_BATCH_ROWS
    ):
        grouped = pa.Table.from_batches(count_batches).group_by(
            [*_GROUP_KEYS, "term"], use_threads=False
        )
        totals = grouped.aggregate([("n", "sum"), ("n", "count")])
        for batch in totals.select(
            [*_GROUP_KEYS, "term", "n_sum", "n_count"]
        ).to_batches():
            yield batch.columns


def count_terms(docs_df: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. Counts are
    pre-aggregated map-side and repartitioned by term, so a dominant source does not cause skew.
    """
    encoded_df = docs_df.select(*map(text_bytes, [*_GROUP_KEYS, "text"]))
    partial_counts_df = map_partitions(
        encoded_df, _count_partition_terms, _COUNT_SCHEMA
    ).repartition("lang", "term")
    sum_exprs = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    return partial_counts_df.groupBy(*_GROUP_KEYS, "term").agg(*sum_exprs)


def _filter_to_vocabulary(counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Filter counts to each language's vocabulary, flagging one row per term as ``is_first``."""
    term_window = Window.partitionBy("lang", "term")
    return (
        counts_df.withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "in_language": F.sum("occurrences").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _compute_source_totals(docs_df: DataFrame, vocab_counts_df: DataFrame) -> DataFrame:
    """Compute source- and language-level totals for every source, including those with no terms."""
    sources_df = docs_df.select(
        *(text_bytes(name).cast("string").alias(name) for name in _GROUP_KEYS)
    )
    totals_df = (
        sources_df.withColumns({"occurrences": lit(0), "is_first": lit(False)})
        .unionByName(vocab_counts_df.select(*_GROUP_KEYS, "occurrences", "is_first"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("occurrences").alias("total"),
            count_if("is_first").alias("vocabulary"),
        )
    )
    # This window has one row per source, which is small next to the audit's row per source pair.
    language_window = Window.partitionBy("lang")
    return totals_df.withColumns(
        {
            "vocabulary": F.sum("vocabulary").over(language_window),
            "language_total": F.sum("total").over(language_window),
            "sources": count("*").over(language_window),
        }
    )


def _scaled_frequency(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return ``1 + floor(SCALE * smoothed frequency)``, using decimals to avoid 64-bit overflow."""
    numerator = f"(CAST({count_expr} AS decimal(20, 0)) + {smoothing}) * {SCALE}"
    return expr(
        f"1 + ({numerator}) DIV greatest({total_expr} + {smoothing} * vocabulary, 1)"
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the L1 distances between two stripes of sources.

    On a term that neither uses, two sources differ by the gap between their default (zero-count)
    frequencies. The first block adds that gap for the whole vocabulary, and each block corrects it
    for its own terms.
    """
    is_default_row = tile["term"].is_null()
    default_rows = tile.filter(is_default_row)
    term_rows = tile.filter(pc.invert(is_default_row))
    source_names = default_rows["source"].combine_chunks()
    default_freqs = default_rows["share"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    freqs = np.repeat(default_freqs[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(term_rows["source"], source_names).to_numpy()
    freqs[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()

    metadata = default_rows.slice(0, 1).to_pylist()[0]
    default_gap_weight = (
        metadata["vocabulary"] * (metadata["block"] == 0) - freqs.shape[1]
    )
    distances = np.array(
        [np.abs(freqs - source_freqs).sum(axis=1) for source_freqs in freqs]
    )
    distances += default_gap_weight * np.abs(default_freqs[:, None] - default_freqs)
    stripes = default_rows["stripe"].to_numpy()
    is_tile_pair = stripes[:, None] + stripes == metadata["low"] + metadata["high"]
    np.fill_diagonal(is_tile_pair, False)
    left, right = np.nonzero(is_tile_pair)
    pairs = (
        default_rows.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", source_names.take(right))
    )
    return pairs.append_column("value", pa.array(distances[left, right]))


def _compute_pairwise_distances(
    freqs_df: DataFrame, stripe_sources: int, block_terms: int
) -> DataFrame:
    """Compute the L1 distance between each pair of sources, using tiles of bounded size.

    A row with a null term holds the source's default frequency for the terms it does not use.
    """
    num_blocks_expr = f"greatest(ceil(vocabulary / {block_terms}), 1)"
    num_stripes_expr = f"ceil(sources / {stripe_sources})"
    block_ids_expr = f"if(term IS NULL, sequence(0L, {num_blocks_expr} - 1), array(pmod(hash(term), {num_blocks_expr})))"
    tiles_df = (
        freqs_df.withColumn("block", explode(expr(block_ids_expr)))
        .withColumn("stripe", expr(f"pmod(xxhash64(source), {num_stripes_expr})"))
        .withColumn("other", explode(expr(f"sequence(0L, {num_stripes_expr} - 1)")))
        .withColumns(
            {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
        )
        .drop("sources", "other")
    )
    partial_distances_df = tiles_df.groupBy(
        "lang", "low", "high", "block"
    ).applyInArrow(_compute_tile_distances, _ITEM_SCHEMA)
    return partial_distances_df.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _rank_items(items_df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items_df.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs_df: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    stripe_sources: int = SOURCES_PER_STRIPE,
    block_terms: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Report distances to other sources and overrepresented terms per ``lang`` and ``source``.

    A language's vocabulary is the ``V`` terms found in at least ``min_documents`` documents. For a
    source with ``N`` occurrences of those terms, each term's frequency is ``1 + floor(SCALE *
    (count + smoothing) / (N + smoothing * V))``. The same formula applies to the language as a
    whole. The result has two row types:

    - ``part`` 'pair': ``item`` is another source in the same language, and ``value`` is the L1
      distance between their frequencies, or 0 if the vocabulary is empty.
    - ``part`` 'term': ``item`` is one of the ``top_terms`` that the source uses with a higher
      frequency than its language does, and ``value`` is the difference.

    ``rank`` starts at 1 in descending order of value, with ties broken by the item's UTF-8 bytes.
    A null ``text``, ``lang`` or ``source`` is treated as empty, rows are not deduplicated, other
    columns are ignored, and empty input gives an empty result. ``stripe_sources`` and
    ``block_terms`` control task size and do not affect the result.
    """
    if smoothing < 0 or min(stripe_sources, block_terms) < 1:
        raise ValueError(
            "smoothing must not be negative, and stripes and blocks not empty"
        )
    with scratch(docs_df.sparkSession, "divergence") as materialize:
        vocab_counts_df = materialize(
            _filter_to_vocabulary(count_terms(docs_df), min_documents)
        )
        sources_df = materialize(_compute_source_totals(docs_df, vocab_counts_df))
        row_bytes = octet_length("lang") + octet_length("source") + _BYTES_PER_SOURCE
        term_freqs_df = lookup_join(
            vocab_counts_df,
            sources_df,
            sources_df.agg(F.sum(row_bytes)).first()[0] or 0,
            _GROUP_KEYS,
            by="term",
        )
        term_freqs_df = term_freqs_df.withColumn(
            "share", _scaled_frequency("occurrences", "total", smoothing)
        )

        freq_diff = col("share") - _scaled_frequency(
            "in_language", "language_total", smoothing
        )
        freq_diffs_df = term_freqs_df.select(
            *_GROUP_KEYS, col("term").alias("item"), freq_diff.alias("value")
        )
        top_terms_df = _rank_items(freq_diffs_df.filter("value > 0"), "term").filter(
            col("rank") <= top_terms
        )

        columns = [*_GROUP_KEYS, "vocabulary", "sources", "share"]
        default_freqs_df = sources_df.withColumn(
            "share", _scaled_frequency("0", "total", smoothing)
        ).select(*columns)
        freqs_df = term_freqs_df.select(*columns, "term").unionByName(
            default_freqs_df, allowMissingColumns=True
        )
        pairs_df = _rank_items(
            _compute_pairwise_distances(freqs_df, stripe_sources, block_terms), "pair"
        )
        return store(pairs_df.union(top_terms_df), "source-audit")
