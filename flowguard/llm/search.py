"""Exact BM25 top-k search with an inverted index and block-max WAND.

The index is split into shards of thousands of documents, built within each partition. Scores use
corpus-wide statistics, so merging the top hits of each shard gives the exact result.

Queries are never collected to the driver. A batch of queries is shuffled to each shard group, and
a task streams through the group's shards, carrying each query's score threshold from one shard to
the next; see ``wand``. A few pilot shards are searched first, and the resulting thresholds are
joined to the queries before searching the remaining shards.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from flowguard.llm import wand
from flowguard.llm.chunks import (
    Chunks,
    Columns,
    batches,
    rows_to_columns,
    map_chunks,
    map_partitions,
    rows_of,
)
from flowguard.llm.corpus import scratch, store, select_doc_texts
from flowguard.llm.sequences import tokenize_words
from flowguard.operators.lookup import salted_join

# Each query has a fixed per-shard overhead, so shards are as large as fits easily in task memory.
MAX_SHARD_DOCUMENTS = 16_384
MAX_SHARD_BYTES = 32 << 20
# Approximate number of query terms and results held per task. Larger query sets run in sequential
# batches, which keeps the shuffle files at any one time close to the size of the index.
QUERY_BATCH_ENTRIES = 2_000_000
# Indexed words searched per task, enough to amortise the cost of shuffling a query batch to it.
WORDS_PER_GROUP = 50_000_000

# Every Nth shard is searched first to provide an initial score threshold for the others.
_PILOT_SHARD_INTERVAL = 8
# Prime, so that shards built by the same task are spread across different groups.
_SHARD_ORDER_STRIDE = 1_000_003

_SHARD_SCHEMA = (
    "turn bigint, words bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "terms array<string>, list_sizes array<int>, postings binary, frequencies binary, "
    "block_ends binary, block_peaks binary"
)
_HIT_SCHEMA = "query_id bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted index with posting lists in ``shards`` and document frequencies in ``terms``.

    Each posting block also records its last document and maximum term frequency. Shards are
    assigned round-robin to search tasks by ``turn``, which increments across the indexing tasks.
    """

    shards: DataFrame
    terms: DataFrame
    documents: int
    words: int


def _build_posting_lists(
    entries: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the posting list sizes and the concatenated postings and term frequencies.

    ``entries`` holds the term id of every word in document order, and is modified in place.
    """
    entries <<= 16
    entries |= np.repeat(np.arange(len(doc_lengths), dtype=np.uint16), doc_lengths)
    entries.sort()
    is_first = np.ones(len(entries) + 1, bool)
    np.not_equal(entries[1:], entries[:-1], out=is_first[1:-1])
    frequencies = np.diff(np.flatnonzero(is_first).astype(np.uint32))
    distinct_entries = entries[is_first[:-1]]
    postings = distinct_entries.astype(np.uint16)
    distinct_entries >>= 16
    return np.bincount(distinct_entries), postings, frequencies


def _build_shard(documents: list[tuple[int, bytes]], shard_order: int) -> Columns:
    """Build one shard, numbering its documents by descending length."""
    vocab = defaultdict(itertools.count().__next__)
    term_ids = {
        doc_id: np.fromiter(map(vocab.__getitem__, tokenize_words(text)), "i4")
        for doc_id, text in documents
    }
    doc_ids = sorted(term_ids, key=lambda doc_id: (-len(term_ids[doc_id]), doc_id))
    doc_lengths = np.array([len(term_ids[doc_id]) for doc_id in doc_ids])
    terms = pa.array([list(vocab)], pa.list_(pa.string()))
    vocab.clear()
    entries = np.concatenate(
        [term_ids.pop(doc_id) for doc_id in doc_ids], dtype=np.int64
    )
    list_sizes, postings, frequencies = _build_posting_lists(entries, doc_lengths)
    del entries
    _, block_starts, block_ends = wand.compute_block_ranges(list_sizes)
    arrays = (
        postings,
        frequencies,
        postings[block_ends],
        np.maximum.reduceat(frequencies, block_starts),
    )
    metadata = (shard_order, doc_lengths.sum(), doc_ids, doc_lengths)
    buffers = map(np.ndarray.tobytes, arrays)
    return [
        *rows_to_columns([metadata]),
        terms,
        *rows_to_columns([(list_sizes.astype(np.int32), *buffers)]),
    ]


def _build_shards(chunks: Chunks, shard_documents: int) -> Iterator[Columns]:
    documents = itertools.chain.from_iterable(map(rows_of, chunks))
    min_doc_bytes = MAX_SHARD_BYTES // shard_documents
    shard_orders = itertools.count(TaskContext.get().partitionId(), _SHARD_ORDER_STRIDE)
    for shard in batches(
        documents, lambda row: max(len(row[1]), min_doc_bytes), MAX_SHARD_BYTES
    ):
        yield _build_shard(shard, next(shard_orders))


def build_index(
    docs: DataFrame, shard_documents: int = MAX_SHARD_DOCUMENTS
) -> InvertedIndex:
    """Build an inverted index. Terms are runs of letters, digits and non-ASCII characters.

    A-Z are lower-cased. Documents without terms count towards corpus statistics but never match.
    Null, empty and duplicate rows are handled according to the package conventions.
    """
    if not 1 <= shard_documents <= 1 << 15:
        raise ValueError("a shard holds 1 to 32,768 documents")
    build_fn = functools.partial(_build_shards, shard_documents=shard_documents)
    # One shard per file: Parquet writers and readers otherwise buffer hundreds of rows of any size.
    shards = store(
        map_partitions(select_doc_texts(docs), build_fn, _SHARD_SCHEMA),
        "index",
        maxRecordsPerFile=1,
    )
    list_sizes = shards.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    terms = store(
        list_sizes.groupBy("term").agg(F.sum("size").alias("documents")), "index-terms"
    )
    num_docs, num_words = shards.agg(F.sum(size("doc_ids")), F.sum("words")).first()
    return InvertedIndex(shards, terms, num_docs or 0, num_words or 0)


def _search_group(
    chunks: Chunks, scoring: wand.BM25Scorer, k: int
) -> Iterator[Columns]:
    """Search one shard group. Each row holds a ``query`` or a ``shard``, with queries first."""
    query_arrays = []
    for chunk in chunks:
        query_arrays.append(chunk["query"].drop_null())
        if chunk["query"].null_count:
            break
    else:
        return
    query_ids, terms, doc_freqs, thresholds = pa.concat_arrays(query_arrays).flatten()
    encoded_terms = terms.flatten().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    weights = np.empty(len(encoded_terms.dictionary))
    weights[term_ids] = scoring.weights(doc_freqs.flatten().to_numpy())
    top_hits = [
        wand.TopHits(term_ids[start:end], k, threshold / wand.SCORE_UNIT)
        for (start, end), threshold in zip(
            itertools.pairwise(terms.offsets.tolist()), thresholds.tolist()
        )
    ]
    shard_rows = (
        row
        for batch in itertools.chain(iter([chunk]), chunks)
        for row in batch["shard"]
    )
    del query_arrays, chunk, terms, doc_freqs
    for row in filter(lambda row: row.is_valid, shard_rows):
        shard = wand.Shard(row, encoded_terms.dictionary, weights, scoring)
        for hits in top_hits:
            hits.search(shard)
        # Release this shard before reading the next, to avoid holding two in memory.
        del shard, row
    yield rows_to_columns(
        (query_id, doc_id, score * wand.SCORE_UNIT)
        for query_id, hits in zip(query_ids.tolist(), top_hits)
        for doc_id, score in zip(hits.doc_ids.tolist(), hits.scores.tolist())
    )


def _search_shards(
    shards: DataFrame,
    num_words: float,
    queries: DataFrame,
    scoring: wand.BM25Scorer,
    k: int,
) -> DataFrame:
    """Return each query's top hits per shard group. ``num_words`` estimates the words in ``shards``."""
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    num_groups = max(2 * parallelism, math.ceil(num_words / WORDS_PER_GROUP))
    group = (col("turn") % num_groups).cast("int")
    assigned_shards = shards.select(group.alias("group"), struct("*").alias("shard"))
    replicated_queries = queries.select(
        explode(sequence(lit(0), lit(num_groups - 1))).alias("group"),
        struct("query_id", "term", "documents", "floor").alias("query"),
    )
    partitioned = replicated_queries.unionByName(
        assigned_shards, allowMissingColumns=True
    ).repartitionById(num_groups, "group")
    ordered = partitioned.sortWithinPartitions(isnull("query"))
    search_fn = functools.partial(_search_group, scoring=scoring, k=k)
    return map_partitions(ordered, search_fn, _HIT_SCHEMA)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    rank = row_number().over(rank_window).alias("rank")
    ranked = hits.select("query_id", rank, "doc_id", "score")
    return ranked.filter(col("rank") <= k)


def _split_pilot_shards(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into pilot and remaining shards, renumbering ``turn`` contiguously within each."""
    is_pilot = col("turn") % _PILOT_SHARD_INTERVAL == 0
    pilot_index = expr(f"turn DIV {_PILOT_SHARD_INTERVAL}")
    return (
        shards.filter(is_pilot).withColumn("turn", pilot_index),
        shards.filter(~is_pilot).withColumn("turn", col("turn") - pilot_index),
    )


def _search_batch(
    index: InvertedIndex, queries: DataFrame, scoring: wand.BM25Scorer, k: int
) -> DataFrame:
    pilot_shards, remaining_shards = _split_pilot_shards(index.shards)
    with scratch(queries.sparkSession, "pilot-search") as materialize:
        pilot_queries = queries.withColumn("floor", lit(0.0))
        pilot_hits = materialize(
            _rank_top_k(
                _search_shards(
                    pilot_shards,
                    index.words / _PILOT_SHARD_INTERVAL,
                    pilot_queries,
                    scoring,
                    k,
                ),
                k,
            )
        )
        thresholds = pilot_hits.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        seeded_queries = queries.join(thresholds, "query_id", "left").fillna(
            0.0, "floor"
        )
        hits = _search_shards(
            remaining_shards, index.words, seeded_queries, scoring, k
        ).unionByName(pilot_hits.drop("rank"))
        return store(_rank_top_k(hits, k), "search-hits")


def _extract_distinct_terms(chunk: pa.RecordBatch) -> Columns:
    return rows_to_columns(
        (query_id, term)
        for query_id, text in rows_of(chunk)
        for term in set(tokenize_words(text))
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_entries: int = QUERY_BATCH_ENTRIES,
) -> DataFrame:
    """Find the top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

    Each distinct term in a query's full text counts once, with IDF weight
    ``ln(1 + (N - n + 0.5) / (n + 0.5))`` when ``n`` of ``N`` documents contain it. Ties are broken
    by lowest ``doc_id``. Only documents that share a term with the query match, so a query may have
    fewer than ``k`` hits, or none. Query ids follow the package conventions for ``doc_id``.

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 at least 0, and b between 0 and 1")
    spark = queries.sparkSession
    avg_doc_length = index.words / index.documents if index.words else 1.0
    scoring = wand.BM25Scorer(index.documents, avg_doc_length, k1, b)
    query_texts = select_doc_texts(
        queries.select(col("query_id").alias("doc_id"), "text")
    )
    with scratch(spark, "queries") as materialize:
        terms = materialize(
            map_chunks(
                query_texts, _extract_distinct_terms, "query_id bigint, term string"
            )
        )
        matched_terms = salted_join(
            terms, index.terms, "term", by="query_id", how="inner"
        )
        terms_by_freq_desc = sort_array(
            collect_list(struct("documents", "term")), asc=False
        )
        term_lists = matched_terms.groupBy("query_id").agg(
            terms_by_freq_desc.alias("known")
        )
        term_lists = materialize(
            term_lists.select("query_id", "known.term", "known.documents")
        )
        num_entries = term_lists.agg(F.sum(size("documents") + k)).first()[0] or 1
        num_batches = math.ceil(num_entries / batch_entries)
        batch_id = pmod(F.hash("query_id"), lit(num_batches))
        batch_hits = [
            _search_batch(index, term_lists.filter(batch_id == i), scoring, k)
            for i in range(num_batches)
        ]
    schema = "query_id bigint, rank int, doc_id bigint, score double"
    paths = (path for hits in batch_hits for path in hits.inputFiles())
    return spark.read.schema(schema).parquet(*paths)
