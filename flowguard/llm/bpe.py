"""Vectorized byte-level BPE encoding and decoding.

Texts are split at boundaries that no token can span: pre-token boundaries, and between any two
bytes that are never adjacent in a vocabulary token and so can never be merged. The resulting
fragments are independent, so each batch's fragments are deduplicated and encoded together, and
the results are concatenated.
"""

import functools
import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, pre_tokenizers

from flowguard.llm.chunks import Columns, batches, broadcast, with_computed_columns
from flowguard.llm.corpus import text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Unicode has no letters, numbers or whitespace beyond its first four planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE = np.iinfo(np.int32).max
_ENCODE_BATCH_BYTES = 2 << 20


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the tokenizers library's Unicode data."""
    code_points = (
        0 if 0xD800 <= cp < 0xE000 else cp for cp in range(_NUM_CLASSIFIED_CODE_POINTS)
    )
    all_chars = "".join(map(chr, code_points))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in unsupported)
        or any(
            t[o]
            for t in spec["added_tokens"]
            for o in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE with the usual split and no normalizer is supported"
        )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a binary array. The array's offset must be zero."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and merge table. ``pairs`` is sorted, and ``ranks`` is aligned with it."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    added_ids: dict[bytes, int]
    classes: np.ndarray

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )

    def _piece_starts(self, text: bytes, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets at which a pre-token starts.

        A pre-token is a contraction or a run of letters, numbers, whitespace or other characters.
        A run includes one leading space, if present. No pre-token crosses any of ``boundaries``.
        """
        data = np.frombuffer(text, np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        classes = self.classes[code_points]
        is_space = classes == _SPACE
        is_interior = ~boundaries[char_offsets]
        is_run_start = np.ones(len(code_points), bool)
        is_run_start[1:] = (classes[1:] != classes[:-1]) & (
            is_space[1:] | (code_points[:-1] != ord(" "))
        )
        is_run_start[:-1] |= is_space[:-1] & ~is_space[1:] & is_interior[1:]
        start_mask = boundaries.copy()
        start_mask[char_offsets] |= is_run_start
        for match in _CONTRACTION_PATTERN.finditer(text):
            start, end = match.span()
            if start_mask[start] and not boundaries[start + 1 : end].any():
                start_mask[start + 1], start_mask[end] = False, True
        return start_mask

    def _cuts(
        self, texts: Sequence[bytes], offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated bytes of the texts and the offsets of the fragment boundaries."""
        text, added_token_spans = b"".join(texts), []
        if self.added_ids:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added_ids, key=len)[::-1]))
            )
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                added_token_spans += [
                    match.span() for match in pattern.finditer(text, start, end)
                ]
        boundaries = np.zeros(len(text) + 1, bool)
        boundaries[offsets] = boundaries[np.array(added_token_spans, np.int64)] = True
        split_mask = self._piece_starts(text, boundaries)
        data = np.frombuffer(text, np.uint8)
        split_mask[1:-1] |= ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in added_token_spans:
            split_mask[start + 1 : end] = False
        return data, np.flatnonzero(split_mask)

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Encode all fragments together. Each pass merges every fragment's lowest-ranked pairs."""
        data, offsets = _get_binary_buffers(fragments)
        # Once a fragment has no merges left, each token id is stored at its first byte's offset.
        tokens = np.full(len(data), -1, np.int32)
        ids = self.byte_ids[data]
        byte_offsets = np.arange(len(data))
        lengths = np.diff(offsets)
        ranks = np.append(self._ranks_of(ids[:-1], ids[1:]), _NO_MERGE)
        while len(ids):
            starts = np.cumsum(lengths) - lengths
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, starts)
            min_rank_per_token = np.repeat(min_ranks, lengths)
            active = min_rank_per_token != _NO_MERGE
            tokens[byte_offsets[~active]] = ids[~active]
            merge_idx = np.flatnonzero(active & (ranks == min_rank_per_token))
            # Pairs overlap in a run of identical tokens, so merge every other one from the left.
            run_starts = np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            merge_idx = merge_idx[
                (merge_idx - np.maximum.accumulate(run_starts)) % 2 == 0
            ]
            ids[merge_idx], active[merge_idx + 1] = (
                self.merged_ids[ranks[merge_idx]],
                False,
            )
            is_new = np.zeros(len(ids), bool)
            is_new[merge_idx] = True
            lengths = np.add.reduceat(active, starts, dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            ids = ids[active]
            byte_offsets = byte_offsets[active]
            ranks = ranks[active]
            is_new = is_new[active]
            stale_idx = np.flatnonzero(is_new[:-1] | is_new[1:])
            ranks[stale_idx] = self._ranks_of(ids[stale_idx], ids[stale_idx + 1])
        for content, token_id in self.added_ids.items():
            if (fragment_idx := pc.index(fragments, content).as_py()) >= 0:
                tokens[offsets[fragment_idx] : offsets[fragment_idx + 1]] = -1
                tokens[offsets[fragment_idx]] = token_id
        token_starts = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), tokens[token_starts]
        )

    def _encode_together(self, texts: Sequence[bytes]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, texts)])
        data, fragment_offsets = self._cuts(texts, offsets)
        fragments = _to_binary_array(data, fragment_offsets).dictionary_encode()
        encoded = self._merge(fragments.dictionary).take(fragments.indices)
        list_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, offsets)
        ]
        return pa.ListArray.from_arrays(list_offsets, encoded.values)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        arrays = [
            self._encode_together(batch)
            for batch in batches(texts, len, _ENCODE_BATCH_BYTES)
        ]
        return (
            pa.concat_arrays(arrays) if arrays else pa.array([], pa.list_(pa.int32()))
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        ids = token_ids.values.fill_null(-1).to_numpy()
        unknown_id = len(self.token_bytes) - 1
        indices = np.where(ids < 0, unknown_id, ids.clip(max=unknown_id))
        data, token_offsets = _get_binary_buffers(self.token_bytes.take(indices))
        text_offsets = token_offsets[token_ids.offsets.to_numpy()].tolist()
        return [
            str(data[a:b].data, "utf-8", "replace")
            for a, b in zip(text_offsets, text_offsets[1:])
        ]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizers JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file; executors receive the tokenizer as a broadcast variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    _validate_byte_level_spec(spec)
    vocabulary = spec["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    added_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }

    # Reserve an extra, empty entry that all unknown ids decode to.
    token_bytes = [b""] * (max([*vocabulary.values(), *added_ids.values()]) + 2)
    for token, token_id in vocabulary.items():
        if token.encode() not in added_ids:
            token_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
    joinable = np.zeros(1 << 16, bool)
    joinable[
        list({a << 8 | b for token in token_bytes for a, b in zip(token, token[1:])})
    ] = True
    for content, token_id in added_ids.items():
        token_bytes[token_id] = content

    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
    pairs = np.array([*pairs, np.iinfo(np.int64).max])
    order = np.argsort(pairs)
    return Tokenizer(
        token_bytes=pa.array(token_bytes, pa.binary()),
        byte_ids=np.array(
            [vocabulary[c] for c in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pairs=pairs[order],
        ranks=order.astype(np.int32),
        merged_ids=np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        ),
        joinable=joinable,
        added_ids=added_ids,
        classes=_build_char_class_table(),
    )


def _encode_chunk(
    chunk: pa.RecordBatch, tokenizer: Broadcast, round_trip: bool
) -> Columns:
    token_ids = tokenizer.value.encode(chunk.column(0).to_pylist())
    return [token_ids, tokenizer.value.decode(token_ids)] if round_trip else [token_ids]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, matching the tokenizers library with no special tokens added.

    Special tokens that appear literally in the text are encoded as their ids. With ``round_trip``,
    a ``decoded`` column is added in the same pass. Rows are encoded independently, and null text
    produces an empty array.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    encode_fn = functools.partial(
        _encode_chunk, tokenizer=tokenizer_bc, round_trip=round_trip
    )
    schema = "token_ids array<int>" + ", decoded string" * round_trip
    return with_computed_columns(docs, [text_bytes()], encode_fn, schema)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    token_ids = coalesce(col("token_ids").cast("array<bigint>"), array())
    return with_computed_columns(
        df,
        [token_ids],
        lambda chunk: [tokenizer_bc.value.decode(chunk.column(0))],
        "decoded string",
    )
