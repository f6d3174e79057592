"""Tests for the row-wise operators: decontamination and tokenization."""

import json
import os
import subprocess
import sys

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm import bpe
from flowguard.llm.chunks import broadcast
from flowguard.llm.decontamination import decontaminate, find_contamination
from flowguard.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.building import (
    make_docs_df,
    collect_by_id,
    generate_text,
    make_dirty_docs_df,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return bpe.load_tokenizer(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return tokenizers.Tokenizer.from_file(tokenizer_path)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3_000])
def test_find_contamination_handles_edge_case_documents(
    spark, odd_docs, broadcast_bytes
):
    passage = generate_text(1, 60).split()
    items = [
        (10, ", ".join(passage[:14])),
        (9, " ".join(passage[8:40])),
        (9, "made-up NOTICE"),
    ]
    items += [
        (2, "echo echo"),
        (3, None),
        (4, "?!"),
        (None, "One"),
        (5, generate_text(77, 30)),
    ]
    docs_df = make_docs_df(spark, odd_docs)
    benchmark_df = create_local_dataframe(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    expected = brute_force.contamination(odd_docs, items, 10)
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == expected
    assert expected[20][2] == ["10", "9"]


def test_decontaminate_removes_spans_or_documents_and_preserves_columns(spark, no_docs):
    docs = {
        1: "Ask: the SECRET, answer? Then the secret answer.",
        2: "the answer",
        3: None,
    }
    docs_df = make_dirty_docs_df(spark, docs, "spans", "n_hit", "cleaned")
    benchmark_df = create_local_dataframe(
        spark, [(1, "the secret answer")], ITEM_SCHEMA
    )
    cleaned_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert cleaned_df.columns == docs_df.columns and cleaned_df.count() == 6
    assert {row.text for row in cleaned_df.collect()} == {
        "Ask: ? Then .",
        "the answer",
        None,
    }
    assert {row.doc_id for row in decontaminate(docs_df, benchmark_df).collect()} == {
        2,
        3,
        None,
    }
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 6
    assert decontaminate(no_docs, benchmark_df).isEmpty()


TEXT_FRAGMENTS = [
    *" \n\t\r\x85\xa0\x1c　'sStdm.!=07٣éñ中😀́\U00010940",
    "re",
    "ll",
    "ve",
    "the",
    "aaa",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|end"]), max_size=14
).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY | st.text(), max_size=6))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    tokenizer, library, texts
):
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert tokenizer.decode(encoded) == texts


def test_encode_and_decode_handle_edge_case_rows(
    spark, odd_docs, no_docs, tokenizer, library
):
    docs = odd_docs | {
        40: "ab" * 100_000,
        41: " " * 50_001,
        42: generate_text(3, 3_000).replace(" ", ""),
    }
    encoded_df = bpe.encode(
        make_dirty_docs_df(spark, docs, "token_ids", "decoded"), tokenizer
    )
    rows = bpe.decode(encoded_df, tokenizer).collect()
    assert len(rows) == len(docs) + 3
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert bpe.encode(no_docs, tokenizer, round_trip=True).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [([64, None, -3, 10**12, 65],), (None,), (partial_char_ids,)]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "token_ids array<bigint>"), tokenizer
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "ab",
        "",
        library.decode(partial_char_ids),
    ]


def test_load_tokenizer_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="only byte-level BPE"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_broadcast_unpickles_without_importing_flowguard(spark, tokenizer):
    script = (
        "import pickle, sys; sys.modules['flowguard'] = None; "
        "print(pickle.load(open(sys.argv[1], 'rb')).encode([b'a']).to_pylist())"
    )
    broadcast_tokenizer = broadcast(spark, tokenizer)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, broadcast_tokenizer._path]
    )
    assert stdout.strip() == b"[[64]]"
