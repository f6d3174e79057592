"""Test the fill-in-the-middle (FIM) transform against brute force, its inverse and SQL."""

import random

import pytest

from flowguard.llm import fill_in_middle, queries, queries_sql
from flowguard.llm.fill_in_middle import Sentinels, restore_text
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.building import make_docs_df, generate_text, make_dirty_docs_df

UNIT_PATTERNS = {
    "token": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": ".",
}


@pytest.fixture(scope="module")
def docs(odd_docs):
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\r\x08\x0e\x85\xa0é😀<>PSM", "word", "<P", "M>"]
    short_docs = {n: "".join(rng.choices(fragments, k=n % 12)) for n in range(100, 700)}
    return (
        odd_docs | short_docs | {97: "has <S> in it", 98: generate_text(9, 9_000) * 90}
    )


@pytest.mark.parametrize(
    ("unit", "rates"),
    [("token", (100, 50)), ("line", (50, 80)), ("character", (90, 0))],
)
def test_transform_matches_brute_force_and_round_trips_on_edge_cases(
    spark, docs, unit, rates
):
    docs_df = make_dirty_docs_df(spark, docs, "form", "output")
    result_df = fill_in_middle.transform(docs_df, 7, *rates, unit=unit)
    rows = result_df.withColumn("restored", restore_text()).collect()
    assert len(rows) == len(docs) + 3 and {row.row for row in rows} == {"row"}
    for row in rows:
        actual = row.n, row.form, row.prefix_chars, row.middle_chars, row.output
        assert actual == brute_force.apply_fill_in_middle(
            row.doc_id, row.text, UNIT_PATTERNS[unit], 7, rates
        )
        assert row.restored == (row.text or "")


def test_accepts_custom_sentinels_and_rejects_ambiguous_ones(spark, no_docs):
    sentinels = Sentinels("«pre»", "«suf»", "«mid»")
    texts = {n: f"<P> {generate_text(n, 9)}" for n in range(20)} | {
        20: "has «mid» in it"
    }
    result_df = fill_in_middle.transform(
        make_docs_df(spark, texts), percent=100, sentinels=sentinels
    )
    for row in result_df.withColumn("restored", restore_text(sentinels)).collect():
        assert row.restored == row.text and (row.form == "plain") == (row.doc_id == 20)
    for ambiguous_sentinels in (
        Sentinels("##", "<S>", "<M>"),
        Sentinels("<P>", "<P>x", "<M>"),
    ):
        with pytest.raises(ValueError, match="sentinel"):
            fill_in_middle.transform(no_docs, sentinels=ambiguous_sentinels)


def test_handles_empty_input_and_null_or_empty_text(spark, no_docs):
    assert fill_in_middle.transform(no_docs).isEmpty()
    rows = fill_in_middle.transform(
        make_docs_df(spark, {1: None, 2: ""}, 1), percent=100
    ).collect()
    assert {(row.n, row.form, row.output) for row in rows} == {(0, "plain", "")}


def test_query_matches_reference_sql(spark, sample_data):
    examples_df = queries.middle_filling_examples(spark, sample_data)
    assert_matches_sql(examples_df, queries_sql.FILL_IN_MIDDLE_SQL, sample_data)
