"""Tests for the byte-, passage- and line-level deduplication operators."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowguard.llm import line_dedup
from flowguard.llm.difference_cover import find_min_difference_cover, build_suffix_array
from flowguard.llm.recurrence import salt_duplicate_keys
from flowguard.llm.substring_dedup import remove_repeated_passages
from flowguard.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.building import (
    make_docs_df,
    collect_by_id,
    generate_text,
    make_dirty_docs_df,
)


def collect_byte_dedup_results(result_df) -> dict:
    return collect_by_id(result_df, "n_bytes", "n_removed", F.size("spans"), "kept")


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_has_common_shift_for_any_two_positions(period, size):
    cover = set(find_min_difference_cover(period))
    assert len(cover) == size
    for a in range(period):
        for b in range(period):
            assert any(
                {(a + s) % period, (b + s) % period} <= cover for s in range(period)
            )


def test_salting_leaves_one_unsalted_occurrence_of_hot_key_per_chunk():
    hashes = np.array([7 << 40] * 500 + [9 << 40], np.uint64)
    keys, is_duplicate = salt_duplicate_keys(hashes)
    assert len(set(keys)) == len(hashes) and {7 << 40, 9 << 40} <= set(keys.tolist())
    assert is_duplicate.tolist() == [True] * 500 + [False]


def test_byte_dedup_handles_edge_case_documents(spark, odd_docs):
    result_df = remove_repeated_bytes(
        make_dirty_docs_df(spark, odd_docs, "spans", "kept", "shared")
    )
    assert collect_byte_dedup_results(result_df) == brute_force.deduplicate_bytes(
        odd_docs, 100
    )


def test_byte_dedup_handles_hot_anchors(spark):
    rng = random.Random(0)
    docs = {
        n: "".join(rng.choices("abé", [8, 4, 1], k=rng.randrange(90)))
        for n in range(120)
    }
    result_df = remove_repeated_bytes(
        make_docs_df(spark, docs), length=12, anchor_bytes=400
    )
    assert collect_byte_dedup_results(result_df) == brute_force.deduplicate_bytes(
        docs, 12
    )


def test_passage_dedup_handles_edge_case_documents(spark, odd_docs):
    result_df = remove_repeated_passages(
        make_dirty_docs_df(spark, odd_docs, "anchors", "unique")
    )
    actual = collect_by_id(result_df, "n_words", "n_removed", "kept")
    assert actual == brute_force.deduplicate_passages(odd_docs, 35)


def test_minimum_length_passage_is_detected_at_every_offset(spark):
    docs = {}
    for offset in range(22):
        for width in (34, 35):
            passage, doc_id = (
                generate_text(100 * width + offset, width),
                100 * width + 2 * offset,
            )
            docs[doc_id] = passage
            docs[doc_id + 1] = " ".join(
                [*(f"w{doc_id}x{n}" for n in range(offset)), passage, "end"]
            )
    actual = collect_by_id(remove_repeated_passages(make_docs_df(spark, docs)), "spans")
    for doc_id, (spans,) in actual.items():
        start = doc_id % 2 * (doc_id % 100 // 2)
        assert spans == ([(start, start + 35)] if doc_id >= 3_500 else [])


def test_line_dedup_handles_edge_case_documents(spark, odd_docs):
    docs_df = make_dirty_docs_df(spark, odd_docs, "keep_bitmap", "kept", "n_dropped")
    bitmaps_df = line_dedup.build_keep_bitmaps(docs_df)
    expected = brute_force.deduplicate_lines(odd_docs, 40, 5)
    assert (
        collect_by_id(
            line_dedup.get_kept_lines(docs_df, bitmaps_df),
            "n_lines",
            "n_dropped",
            "kept",
        )
        == expected
    )

    deduped_df = line_dedup.drop_lines(docs_df, bitmaps_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "text", "kept") == {
        doc_id: (text and expected[doc_id][2], "kept")
        for doc_id, text in odd_docs.items()
    }
    assert zlib.decompress(collect_by_id(bitmaps_df, "keep_bitmap")[20][0]) == bytes(
        [0b1011_0000]
    )


def test_line_dedup_handles_duplicates_spanning_arrow_batches(spark):
    rng = random.Random(1)
    lines = ["", "ab", "éé", "ééé", *(f"line {n}" for n in range(40))]
    weights = [1, 1, 1, 1, *(20 / (n + 1) for n in range(40))]
    docs = {n: "\n".join(rng.choices(lines, weights, k=6)) for n in range(60)}
    docs_df = make_docs_df(spark, docs)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    try:
        bitmaps_df = line_dedup.build_keep_bitmaps(
            docs_df, min_chars=3, min_documents=3, keeper="smallest"
        )
    finally:
        spark.conf.unset(conf_key)
    actual = collect_by_id(
        line_dedup.get_kept_lines(docs_df, bitmaps_df), "n_lines", "n_dropped", "kept"
    )
    assert actual == brute_force.deduplicate_lines(docs, 3, 3, min)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(no_docs, operator):
    assert operator(no_docs).isEmpty()
