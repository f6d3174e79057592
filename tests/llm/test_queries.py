"""Test each built-in query on a full dataset against an independent reference."""

import os
import re
import statistics
import zlib

import pytest
import tokenizers

from flowguard.llm import bpe, queries
from tests.llm import brute_force
from tests.llm.building import collect_by_id, read_table_as_dict, sha256


@pytest.fixture(scope="module")
def docs(sample_data):
    return read_table_as_dict(sample_data, "documents", "doc_id", "text")


def assign_fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def hash_expected_text(expected: dict) -> dict:
    return {doc_id: (*row[:-1], sha256(row[-1])) for doc_id, row in expected.items()}


def collect_rows_by_id(result_df, schema: str) -> dict:
    assert result_df.schema.simpleString() == f"struct<doc_id:bigint,{schema}>"
    return collect_by_id(result_df, *result_df.columns[1:])


def test_most_similar_documents(spark, sample_data, docs):
    expected = brute_force.compute_bm25_top_k(
        docs, {n: t for n, t in docs.items() if n % 100 == 0}, 10
    )
    hits = queries.most_similar_documents(spark, sample_data).collect()
    assert len(hits) == len(expected)
    for query_id, rank, doc_id, score in hits:
        assert (doc_id, score) == pytest.approx(expected[query_id, rank], abs=1e-5)


def test_repeated_bytes(spark, sample_data, docs):
    schema = "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    actual = collect_rows_by_id(queries.repeated_bytes(spark, sample_data), schema)
    assert actual == hash_expected_text(brute_force.deduplicate_bytes(docs, 100))


def test_repeated_passages(spark, sample_data, docs):
    schema = "n_words:bigint,n_removed:bigint,kept_sha256:string"
    actual = collect_rows_by_id(queries.repeated_passages(spark, sample_data), schema)
    assert actual == hash_expected_text(brute_force.deduplicate_passages(docs, 35))


def test_url_verdicts_apply_rules_without_python_udfs(spark, sample_data):
    result_df = queries.url_verdicts(spark, sample_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Exchange hash")
    )
    rows = result_df.collect()
    urls = read_table_as_dict(sample_data, "pages", "page_id", "url")
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
    unmatched_rows = [row for row in rows if row.rule is None]
    assert all(
        row.verdict == ("block" if row.block_chance > 0.8 else "allow")
        for row in unmatched_rows
    )
    assert statistics.fmean(row.verdict == "block" for row in unmatched_rows) < 0.5
    assert len({row.block_chance for row in unmatched_rows}) > 5
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    matched_rows = [row for row in rows if row.rule]
    assert all(row.verdict == verdict_by_rule[row.rule] for row in matched_rows)
    assert (
        statistics.fmean(
            (r.block_chance > 0.5) == (r.verdict == "block") for r in matched_rows
        )
        > 0.97
    )


def test_near_duplicates(spark, sample_data, docs):
    schema = "n_shingles:bigint,component_id:bigint,kept:boolean"
    expected = brute_force.cluster_near_duplicates(docs, 3, 85)
    actual = collect_rows_by_id(queries.near_duplicates(spark, sample_data), schema)
    assert actual == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }


def test_quality_scores_generalize_to_held_out_labels(spark, sample_data, docs, capsys):
    schema = "held_out:boolean,score:double,predicted:int"
    scores_df = queries.quality_scores(spark, sample_data)
    scores_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert all(
        "text#" not in columns for columns in shuffle_inputs if "key_" in columns
    )
    actual = collect_rows_by_id(scores_df, schema)
    assert actual.keys() == docs.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert 0 <= score <= 1
        assert (held_out, predicted) == (assign_fold(doc_id, 5) == 0, score >= 0.3)
    labels = read_table_as_dict(sample_data, "labels", "doc_id", "quality")
    held_out_labels = {
        doc_id: label for doc_id, label in labels.items() if actual[doc_id][0]
    }
    assert (
        statistics.fmean(
            actual[doc_id][2] == label for doc_id, label in held_out_labels.items()
        )
        >= 0.95
    )


def test_benchmark_leaks(spark, sample_data, docs):
    schema = "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    items = list(
        read_table_as_dict(sample_data, "benchmark", "item_id", "text").items()
    )
    expected = {
        doc_id: (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in brute_force.contamination(
            docs, items, 10
        ).items()
    }
    assert (
        collect_rows_by_id(queries.benchmark_leaks(spark, sample_data), schema)
        == expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_data, docs
):
    train_docs = {
        doc_id: text for doc_id, text in docs.items() if assign_fold(doc_id, 7) != 2
    }
    expected = brute_force.compute_unigram_scores(docs, train_docs)
    rows = queries.language_model_scores(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert {row.train_tokens for row in rows} == {
        sum(expected[doc_id][0] for doc_id in train_docs)
    }
    for row in rows:
        assert row.held_out == (row.doc_id not in train_docs)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1


def test_repeated_lines(spark, sample_data, docs):
    schema = "n_lines:bigint,n_dropped:bigint,kept_sha256:string"
    actual = collect_rows_by_id(queries.repeated_lines(spark, sample_data), schema)
    assert actual == hash_expected_text(brute_force.deduplicate_lines(docs, 40, 5))


def test_token_round_trip(spark, sample_data, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in docs.items():
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
    schema = "n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    assert (
        collect_rows_by_id(queries.token_round_trip(spark, sample_data), schema)
        == expected
    )
