"""Test SentencePiece encoding and decoding against the reference ``sentencepiece`` library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm import pieces, queries
from flowguard.sources.workspace import create_local_dataframe
from tests.llm.building import (
    collect_by_id,
    generate_text,
    read_table_as_dict,
    sha256,
    make_dirty_docs_df,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
FRAGMENTS = [
    *"ab -=.*/_\n\r\t01é▁\x00",
    "   ",
    " the",
    "ing",
    "<s>",
    "<0x41>",
    "梦",
    "\U0001fae8",
]
# UNK, BOS, EOS, the three byte-fallback tokens of one character, and a single space.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 229, 153, 132, 28705]


@pytest.fixture(scope="module")
def tokenizer():
    return pieces.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))


def assert_encoding_matches_reference(reference, tokenizer, texts: list[str]) -> None:
    token_ids = tokenizer.encode([text.encode() for text in texts])
    expected = [reference.encode(text) for text in texts]
    assert token_ids.to_pylist() == expected
    assert tokenizer.decode(token_ids).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_encode_matches_reference_for_arbitrary_text(library, tokenizer, texts):
    assert_encoding_matches_reference(library, tokenizer, texts)


def test_encode_matches_reference_for_all_pieces_and_tied_merges(library, tokenizer):
    vocab = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    runs = [
        f"x{unit * length}y" for unit in (" ", "-", "ab", "= ") for length in range(300)
    ]
    joined_pieces = "".join(
        random.Random(0).choices([text for text in vocab if text.isalpha()], k=9_000)
    )
    letters = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    assert_encoding_matches_reference(
        library, tokenizer, [*vocab, *runs, joined_pieces, letters, " " * 20_000]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 31_999) | st.sampled_from(EDGE_CASE_TOKEN_IDS)))
)
def test_decode_matches_reference_for_arbitrary_ids(library, tokenizer, id_lists):
    decoded = tokenizer.decode(pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encode_handles_edge_cases_and_multi_chunk_text(
    spark, odd_docs, no_docs, library, tokenizer
):
    docs_df = make_dirty_docs_df(
        spark, odd_docs | {99: generate_text(9, 9_000) * 90}, "token_ids", "decoded"
    )
    rows = pieces.encode(
        docs_df, tokenizer, add_start=True, add_end=True, round_trip=True
    ).collect()
    assert len(rows) == len(odd_docs) + 4 and {row.n for row in rows} == {"n"}
    for row in rows:
        assert row.token_ids == library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert row.decoded == library.decode(row.token_ids)
    assert pieces.encode(no_docs, tokenizer).isEmpty()


def test_decode_skips_null_and_out_of_range_ids(spark, tokenizer):
    rows = enumerate([None, [], [None, -1, 264, 32_000, 2**40, 287], [229, 153]])
    tokens_df = create_local_dataframe(
        spark, rows, "doc_id bigint, token_ids array<bigint>"
    )
    decoded = collect_by_id(pieces.decode(tokens_df, tokenizer), "decoded")
    assert decoded == {0: ("",), 1: ("",), 2: ("a b",), 3: ("��",)}


def test_normalizer_settings_are_applied_or_rejected(tmp_path):
    # Appending a protobuf field to the model file overrides the normalizer setting.
    no_dummy_prefix = b"\x1a\x02\x18\x00"
    remove_extra_whitespace = b"\x1a\x02\x20\x01"
    (path := tmp_path / "changed.model").write_bytes(
        MODEL_PATH.read_bytes() + no_dummy_prefix
    )
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert_encoding_matches_reference(
        reference, pieces.load_tokenizer(str(path)), ["a word", " a word", ""]
    )
    path.write_bytes(MODEL_PATH.read_bytes() + remove_extra_whitespace)
    with pytest.raises(ValueError, match="no normalization"):
        pieces.load_tokenizer(str(path))


def test_query_matches_reference(spark, sample_data, library):
    expected = {}
    for doc_id, text in read_table_as_dict(
        sample_data, "documents", "doc_id", "text"
    ).items():
        ids = library.encode(text or "", add_eos=True)
        expected[doc_id] = (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids)),
        )
    result_df = queries.piece_round_trip(spark, sample_data)
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
