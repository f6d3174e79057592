"""Test the source divergence audit against dense brute-force and SQL references."""

import random

import pytest
from pyspark.sql.functions import lit

from flowguard.llm import divergence, queries, queries_sql
from flowguard.sources.workspace import create_local_dataframe
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.building import generate_text

SCHEMA = "lang string, source string, text string"


@pytest.fixture(scope="module")
def rows(odd_docs):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "b", "ｈ", "\U0001f310", "", None]
    regular_rows = [
        (rng.choice(["en", "fr"]), rng.choice(sources), generate_text(n, 60))
        for n in range(150)
    ]
    edge_case_rows = [
        (rng.choice(["", None]), rng.choice(sources), text)
        for text in odd_docs.values()
    ]
    return [
        *regular_rows,
        *regular_rows[:5],
        *edge_case_rows,
        ("en", "silent", "12 + 34"),
        ("en", "twin 1", "KA ka Té TÉ lo_lo@mi[ne`ru{sa"),
        ("en", "twin 2", "KA ka Té TÉ lo_lo@mi[ne`ru{sa"),
        ("fr", "long", "ka lo " * 800_000 + "mi"),
        ("too few", "a", "one"),
        ("too few", "b", None),
        *[("alone", "a", "same text")] * 3,
    ]


def run_source_audit(spark, rows, **options) -> list[tuple]:
    conflicting_cols = dict.fromkeys(
        ["term", "share", "total", "value", "rank"], lit("x")
    )
    docs_df = (
        create_local_dataframe(spark, rows, SCHEMA)
        .withColumns(conflicting_cols)
        .repartition(3)
    )
    return sorted(
        map(tuple, divergence.audit_sources(docs_df, 3, 2, 7, **options).collect())
    )


def test_audit_matches_brute_force_on_edge_cases(spark, rows):
    report = run_source_audit(spark, rows)
    assert report == brute_force.audit_sources(rows, 3, 2, 7)
    assert ("too few", "a", "pair", "b", 0, 1) in report
    assert not any(lang == "alone" for lang, *_ in report)


def test_audit_matches_brute_force_with_small_tiles_and_shuffle_join(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("flowguard.operators.lookup.MAX_BROADCAST_BYTES", 0)
    report = run_source_audit(spark, rows, stripe_sources=3, block_terms=100)
    assert report == brute_force.audit_sources(rows, 3, 2, 7)


def test_scaled_frequency_is_exact_when_product_overflows_int64(spark):
    count, total = 10**14 + 7, 3 * 10**14 + 1
    counts_df = create_local_dataframe(
        spark, [(count, total, 9)], "n bigint, total bigint, vocabulary bigint"
    )
    frequency = counts_df.select(divergence._scaled_frequency("n", "total", 5)).first()[
        0
    ]
    assert frequency == 1 + 10**9 * (count + 5) // (total + 45)


def test_empty_input_returns_no_rows(spark):
    assert run_source_audit(spark, []) == []


def test_query_matches_reference_sql(spark, sample_data):
    report_df = queries.source_divergence(spark, sample_data)
    assert_matches_sql(report_df, queries_sql.SOURCE_DIVERGENCE_SQL, sample_data)
