"""Tests for near-duplicate clustering, connected components and top-k search."""

import random
import tracemalloc
import weakref
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lit

from flowguard.llm import candidates, near_dedup, search, wand
from flowguard.llm.components import connected_components
from flowguard.llm.corpus import deduplicate_by_id, scratch
from flowguard.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.building import (
    make_docs_df,
    collect_by_id,
    mutate_text,
    generate_text,
    make_dirty_docs_df,
)


def test_near_dedup_handles_edge_case_documents(spark, odd_docs):
    result_df = near_dedup.find_near_duplicate_groups(
        make_dirty_docs_df(spark, odd_docs, "kept", "digest")
    )
    expected = brute_force.cluster_near_duplicates(odd_docs, 5, 80)
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
    assert [expected[doc_id][1] for doc_id in (0, 1, 4, 6, 7, 8, 2**62)] == [
        0,
        1,
        3,
        -7,
        -7,
        8,
        -7,
    ]


def test_near_dedup_is_exact_for_dense_cluster_at_similarity_threshold(spark):
    base_text = generate_text(0, 200)
    docs = {n: mutate_text(base_text, n, 2 + n % 4) for n in range(150)}
    # Documents 900 and 901 have a Jaccard similarity of exactly 17/20; 900 and 902 have 16/19.
    words = [f"w{n}" for n in range(22)]
    docs |= {
        900: " ".join(words[:21]),
        901: " ".join(words[2:]),
        902: " ".join(words[:18]),
    }
    result_df = near_dedup.find_near_duplicate_groups(
        make_docs_df(spark, docs), 3, 0.85, stripe_shingles=4_000
    )
    expected = brute_force.cluster_near_duplicates(docs, 3, 85)
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
    assert 5 < len({component_id for _, component_id in expected.values()}) < 100
    assert [expected[doc_id][1] for doc_id in (901, 902)] == [900, 902]


def test_near_dedup_avoids_all_pairs_comparison_of_templated_pages(spark, monkeypatch):
    original_confirmed_links = near_dedup._confirmed_links
    comparison_counts = []

    def spy_confirmed_links(tiles, sets, forest):
        pair_counts_df = tiles.groupBy("tile").agg(
            expr("count_if(is_probe) * count_if(is_target) AS n")
        )
        comparison_counts[-1] += pair_counts_df.agg(F.sum("n")).first()[0] or 0
        return original_confirmed_links(tiles, sets, forest)

    monkeypatch.setattr(near_dedup, "_confirmed_links", spy_confirmed_links)
    for num_pages in (2_000, 16_000):
        # Any two pages share 40 shingles and have 4 to 10 unique ones each, so similarity is below 85%.
        unique_words_sql = "concat_ws(' ', transform(sequence(1, 4 + id % 7), n -> concat(id, 'x', n)))"
        text_col = concat_ws(
            " ", lit(generate_text(0, 42)), expr(unique_words_sql)
        ).alias("text")
        comparison_counts.append(0)
        docs_df = spark.range(num_pages).select(col("id").alias("doc_id"), text_col)
        assert (
            near_dedup.find_near_duplicate_groups(docs_df, 3, 0.85)
            .filter("kept")
            .count()
            == num_pages
        )
        assert comparison_counts[-1] <= 4 * num_pages


def test_prefixes_use_global_shingle_order_regardless_of_input_layout(spark):
    rng = random.Random(0)
    shingle_sets = {n: list(range(100 * n, 100 * n + n % 6)) for n in range(1, 30)}
    shingle_sets = {
        n: shingles + rng.sample(range(-12, 12), 15)
        for n, shingles in shingle_sets.items()
    }
    rows = [
        (n, n, len(shingles), np.array(shingles, np.int64).tobytes())
        for n, shingles in shingle_sets.items()
    ]
    schema = "doc_id bigint, component_id bigint, n_shingles bigint, shingles binary"
    doc_freqs = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    expected = []
    for doc_id, shingles in shingle_sets.items():
        rarest_first = sorted(
            shingles, key=lambda shingle: (doc_freqs[shingle], shingle)
        )
        expected += [
            (doc_id, s)
            for s in rarest_first[: len(shingles) // 5 + 1]
            if doc_freqs[s] > 1
        ]
    with scratch(spark, "prefixes") as materialize:
        shingles_df = create_local_dataframe(spark, rows, schema).repartition(5)
        entries_df = candidates._build_prefix_entries(
            shingles_df, Fraction(4, 5), materialize
        )
        assert sorted(entries_df.select("doc_id", "bucket").collect()) == sorted(
            expected
        )


def test_deduplicate_by_id_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "same", "a"), (1, "same", "b")]
    schema = "doc_id bigint, text string, source string"
    for ordered_rows in (rows, rows[::-1]):
        assert deduplicate_by_id(
            create_local_dataframe(spark, ordered_rows, schema)
        ).collect() == [rows[1]]


def test_connected_components_merges_edges_across_tasks(spark):
    chain = random.Random(0).sample(range(100, 200), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((7, n) for n in range(20)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
    with scratch(spark, "links") as materialize:
        actual = dict(
            connected_components(edges_df, materialize, links_per_task=20).collect()
        )
    expected = {n: min(chain) for n in chain} | {n: 0 for n in range(20)} | {51: 50}
    assert actual == {
        doc_id: root for doc_id, root in expected.items() if doc_id != root
    }


def assert_same_hits(result_df, expected: dict) -> None:
    actual = {
        (row.query_id, row.rank): (row.doc_id, row.score) for row in result_df.collect()
    }
    assert {key: hit[0] for key, hit in actual.items()} == {
        k: h[0] for k, h in expected.items()
    }
    assert all(
        actual[key][1] == pytest.approx(hit[1], abs=1e-5)
        for key, hit in expected.items()
    )


def test_search_merges_shards_and_batches_exactly(spark, odd_docs):
    index = search.build_index(
        make_dirty_docs_df(spark, odd_docs, "terms"), shard_documents=2
    )
    queries = {
        1: odd_docs[6],
        2: "ONE",
        3: None,
        4: "unheard",
        5: odd_docs[14],
        6: odd_docs[20],
    }
    queries_df = make_docs_df(spark, queries).withColumnRenamed("doc_id", "query_id")
    result_df = search.search(index, queries_df, k=2, batch_entries=5_000)
    assert_same_hits(result_df, brute_force.compute_bm25_top_k(odd_docs, queries, 2))


def test_shards_are_distributed_evenly_across_search_tasks(spark):
    docs_df = spark.range(0, 96, 1, 32).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text"
    )
    pilot_df, remaining_df = search._split_pilot_shards(
        search.build_index(docs_df).shards
    )
    for shards_df, shards_per_task in ((pilot_df, 1), (remaining_df, 7)):
        shard_counts = Counter(
            row.turn % 4 for row in shards_df.select("turn").collect()
        )
        assert shard_counts == dict.fromkeys(range(4), shards_per_task)


def build_single_shard(spark, docs: dict, k1: float = 1.2, b: float = 0.75):
    """Return one open shard of all documents and a function mapping text to its term IDs."""
    index = search.build_index(make_docs_df(spark, docs, partitions=1))
    terms, doc_freqs = index.terms.orderBy(desc("documents"), "term").toArrow().columns
    scorer = wand.BM25Scorer(index.documents, index.words / index.documents, k1, b)
    (row,) = index.shards.toArrow().to_struct_array()
    shard = wand.Shard(
        row, terms.combine_chunks(), scorer.weights(doc_freqs.to_numpy()), scorer
    )
    term_ids = {term: term_id for term_id, term in enumerate(terms.to_pylist())}
    return shard, lambda text: np.unique([term_ids[term] for term in text.split()])


def generate_zipf_text(seed: int, num_words: int) -> str:
    return " ".join(
        f"w{rank}" for rank in np.random.default_rng(seed).zipf(1.3, num_words) % 5_000
    )


XFAIL_FULL_POSTINGS_SCAN = pytest.mark.xfail(
    strict=True, reason="leading lists are read whole"
)


@pytest.mark.parametrize(
    "share", [1 / 2, pytest.param(1 / 3, marks=XFAIL_FULL_POSTINGS_SCAN)]
)
def test_search_without_initial_threshold_skips_most_blocks(spark, monkeypatch, share):
    docs = {n: generate_zipf_text(n, 20 + n % 90) for n in range(4_000)}
    queries = {n: docs[n] for n in range(0, 4_000, 400)}
    expected, (shard, get_term_ids) = brute_force.compute_bm25_top_k(
        docs, queries, 3
    ), build_single_shard(spark, docs)
    original_documents_at = shard.documents_at
    visited_blocks = set()

    def spy_documents_at(postings):
        visited_blocks.update(shard.block_lasts.searchsorted(postings).tolist())
        return original_documents_at(postings)

    monkeypatch.setattr(shard, "documents_at", spy_documents_at)
    for query_id, text in queries.items():
        visited_blocks.clear()
        hits = wand.TopHits(get_term_ids(text), 3)
        hits.search(shard)
        assert hits.doc_ids.tolist() == [
            expected[query_id, rank][0] for rank in (1, 2, 3)
        ]
        total_blocks = len(
            wand.compute_block_ranges(shard.sizes[shard.lists[hits.terms]])[0]
        )
        assert 0 < len(visited_blocks) < total_blocks * share


@pytest.mark.parametrize(("k1", "b"), [(0.0, 0.0), (1.2, 0.75), (3.0, 0.9)])
def test_pruning_preserves_hits_and_ties_across_bm25_parameters(spark, k1, b):
    docs = {n: generate_zipf_text(n % 250, 1 + n % 250) for n in range(500)}
    docs |= dict.fromkeys(range(500, 700), docs[30])
    queries = {n: docs[n] for n in range(0, 250, 10)}
    expected = brute_force.compute_bm25_top_k(docs, queries, 10, k1, b)
    (shard, get_term_ids), actual = build_single_shard(spark, docs, k1, b), {}
    for query_id, text in queries.items():
        hits = wand.TopHits(get_term_ids(text), 10)
        hits.search(shard)
        actual |= {
            (query_id, rank): n for rank, n in enumerate(hits.doc_ids.tolist(), 1)
        }
    assert actual == {key: doc_id for key, (doc_id, _) in expected.items()}


def test_index_writes_one_file_per_shard(spark):
    docs_df = spark.range(0, 12, 1, 1).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text"
    )
    shards_df = search.build_index(docs_df, shard_documents=2).shards
    assert len(shards_df.inputFiles()) == shards_df.count() == 6


def test_opening_shard_has_bounded_peak_memory(spark):
    text_sql = (
        "concat_ws(' ', transform(sequence(1, 250), n -> concat('w', (id + n) % 500)))"
    )
    index = search.build_index(
        spark.range(0, 4_000, 1, 1).selectExpr("id doc_id", f"{text_sql} text")
    )
    (row,) = index.shards.toArrow().to_struct_array()
    terms = row["terms"].values
    scorer = wand.BM25Scorer(4_000, 250, 1.2, 0.75)
    tracemalloc.start()
    wand.Shard(row, terms, np.ones(len(terms)), scorer)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 * index.words


def test_search_task_opens_one_shard_at_a_time(spark, monkeypatch):
    docs_df = spark.range(0, 6, 1, 1).selectExpr("id AS doc_id", "'word' AS text")
    shards = (
        search.build_index(docs_df, shard_documents=2)
        .shards.toArrow()
        .to_struct_array()
    )
    field_names = ["query_id", "term", "documents", "floor"]
    query = pa.StructArray.from_arrays([[1], [["word"]], [[6]], [0.0]], field_names)
    shard_column = pa.concat_arrays([pa.nulls(1, shards.type), *shards.chunks])
    query_column = pa.concat_arrays([query, pa.nulls(3, query.type)])
    batch = pa.record_batch({"query": query_column, "shard": shard_column})
    original_shard_cls, shard_refs = wand.Shard, []

    def open_shard_exclusively(*args):
        assert all(ref() is None for ref in shard_refs)
        shard_refs.append(weakref.ref(shard := original_shard_cls(*args)))
        return shard

    monkeypatch.setattr(wand, "Shard", open_shard_exclusively)
    ((_, doc_ids, _),) = search._search_group(
        iter([batch]), wand.BM25Scorer(6, 1, 1.2, 0.75), 10
    )
    assert doc_ids == tuple(range(6)) and len(shard_refs) == 3


def test_search_on_empty_index_returns_no_hits(spark, no_docs):
    queries_df = make_docs_df(spark, {1: "word"}).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert search.search(search.build_index(no_docs), queries_df).isEmpty()
