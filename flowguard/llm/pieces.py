"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The texts in a chunk are flattened into one symbol array and split into words at boundaries that no
piece can span. Each distinct word is encoded once. In each round, a segmented minimum selects the
best-ranked pair of every word (leftmost on ties), all selected pairs are merged at once, and the
array is compacted to drop words with no mergeable pairs left.

Each merge in a word takes one round, so words longer than ``MAX_ROUND_SYMBOLS`` symbols, such as a
page of spaces, use a heap-based fallback that applies the same merges in the same order.
"""

import array
import functools
import heapq
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from flowguard.llm.buffers import to_binary_array, get_data_and_offsets
from flowguard.llm.chunks import Columns, batches, broadcast, with_computed_columns
from flowguard.llm.corpus import text_bytes
from flowguard.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_piece_model,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_ROUND_SYMBOLS = 256

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
# A merge is packed as its rank in the high 32 bits and the resulting piece id in the low 32 bits.
_LOW_32_MASK = (1 << 32) - 1
_NO_RANK = (1 << 31) - 1
_NO_MERGE = _NO_RANK << 32
_MERGED_SYMBOL = -1
_ENCODE_BATCH_BYTES = 2 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _decode_utf8(data: memoryview) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))


def _get_surface_bytes(piece: Piece, unknown_text: str) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text_by_kind = {
        NORMAL: piece.text.replace(_SPACE_MARKER, " "),
        UNKNOWN: unknown_text,
    }
    return text_by_kind.get(piece.kind, "").encode()


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer backed by the lookup tables of a SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus ``size``.
    ``symbols``, ``can_lead`` and ``can_follow`` are indexed by code point; the last two indicate
    whether the character precedes or follows a different character in any piece. ``pairs`` is
    sorted and ``merges`` is aligned with it. ``surfaces`` and ``opens_blank`` have an extra entry
    for invalid ids.
    """

    size: int
    adds_blank: bool
    start_id: int | None
    end_id: int | None
    symbols: np.ndarray
    can_lead: np.ndarray
    can_follow: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    opens_blank: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "PieceTokenizer":
        pieces, size = model.pieces, len(model.pieces)
        vocab = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == NORMAL
        }
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[
            1
        ].tolist()
        merges = sorted(
            (
                vocab[text[:split]] << 32 | vocab[text[split:]],
                ranks[piece_id] << 32 | piece_id,
            )
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        symbols = np.arange(size, size + _NUM_CODE_POINTS, dtype=np.int32)
        can_lead, can_follow = np.zeros((2, _NUM_CODE_POINTS), bool)
        for text, piece_id in vocab.items():
            if len(text) == 1:
                symbols[ord(text)] = piece_id
        for left, right in {pair for text in vocab for pair in zip(text, text[1:])}:
            if left != right:
                can_lead[ord(left)] = can_follow[ord(right)] = True
        for table in (symbols, can_lead, can_follow):
            table[ord(" ")] = table[ord(_SPACE_MARKER)]
        surfaces = [_get_surface_bytes(piece, model.unknown_text) for piece in pieces]
        byte_pieces = sorted(
            (surfaces[i], i) for i in range(size) if pieces[i].kind == BYTE
        )
        return cls(
            size,
            model.adds_blank,
            model.start_id,
            model.end_id,
            symbols,
            can_lead,
            can_follow,
            *np.array([*merges, (np.iinfo(np.int64).max, _NO_MERGE)]).T.copy(),
            byte_ids=np.array([piece_id for _, piece_id in byte_pieces], np.int32),
            surfaces=pa.array([*surfaces, b""], pa.binary()),
            opens_blank=np.array(
                [*(piece.text.startswith(_SPACE_MARKER) for piece in pieces), False]
            ),
        )

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merges[indices], _NO_MERGE
        )

    @functools.cached_property
    def _merge_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merges.tolist()))

    def _merge_in_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each piece's id at its first position and ``_MERGED_SYMBOL`` at its others."""
        result = np.full_like(symbols, _MERGED_SYMBOL)
        positions = np.arange(len(symbols), dtype=np.int32)
        merges = np.append(self._merges_of(symbols[:-1], symbols[1:]), _NO_MERGE)
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            merges[starts - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                merges & ~_LOW_32_MASK | np.arange(len(symbols)), starts
            )
            has_merge = best < _NO_MERGE
            lefts = best[has_merge] & _LOW_32_MASK
            keep_mask = np.repeat(has_merge, sizes)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            symbols[lefts], keep_mask[lefts + 1] = merges[lefts] & _LOW_32_MASK, False

            symbols = symbols[keep_mask]
            positions = positions[keep_mask]
            merges = merges[keep_mask]
            sizes = sizes[has_merge] - 1
            merged = np.cumsum(sizes) - sizes + lefts - starts[has_merge]
            for stale in (
                merged[lefts > starts[has_merge]] - 1,
                merged[merged < len(symbols) - 1],
            ):
                merges[stale] = self._merges_of(symbols[stale], symbols[stale + 1])
        return result

    def _merge_from_heap(self, word: np.ndarray) -> array.array:
        """Compute the same result as ``_merge_in_rounds`` for one word, in near-linear time."""
        initial_merges = self._merges_of(word[:-1], word[1:])
        end = len(word)
        heap = np.sort(
            (initial_merges & ~_LOW_32_MASK | np.arange(end - 1))[
                initial_merges < _NO_MERGE
            ]
        ).tolist()
        symbols = array.array("i", word.tobytes())
        lookup_merge = self._merge_by_pair.get
        prev_pos = array.array("i", range(-1, end))
        next_pos = array.array("i", range(1, end + 1))

        def get_merge_at(pos: int) -> int:
            if pos < 0 or next_pos[pos] == end:
                return _NO_MERGE
            return lookup_merge(symbols[pos] << 32 | symbols[next_pos[pos]], _NO_MERGE)

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (merge := get_merge_at(left)) >> 32 != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = merge & _LOW_32_MASK, _MERGED_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (merge := get_merge_at(pos)) < _NO_MERGE:
                    heapq.heappush(heap, merge & ~_LOW_32_MASK | pos)
        return symbols

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        symbols, offsets = get_data_and_offsets(words, np.int32)
        symbols, sizes = symbols.copy(), np.diff(offsets)
        is_short = sizes <= MAX_ROUND_SYMBOLS
        in_short_word = np.repeat(is_short, sizes)
        symbols[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], sizes[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_from_heap(symbols[start:end])

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte pieces.
        is_unknown = symbols >= self.size
        code_points = symbols[is_unknown] - self.size
        lengths = (symbols != _MERGED_SYMBOL).astype(np.int32)
        lengths[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, lengths)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths))[offsets], ids)

    def _encode_together(self, texts: Sequence[str]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self.symbols[code_points]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        can_merge = self.can_lead[code_points[:-1]] & self.can_follow[code_points[1:]]
        is_boundary[1:-1], is_boundary[offsets] = (
            ~can_merge & (symbols[:-1] != symbols[1:]),
            True,
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(symbols, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, encoded.values)

    def encode(
        self,
        raw_texts: Sequence[bytes],
        prefix_ids: Sequence[int] = (),
        suffix_ids: Sequence[int] = (),
    ) -> pa.ListArray:
        """Return the token ids of each text, wrapped in ``prefix_ids`` and ``suffix_ids``."""
        texts = (
            " " * (self.adds_blank and bool(text)) + text.decode() for text in raw_texts
        )
        parts = [
            self._encode_together(batch)
            for batch in batches(texts, len, _ENCODE_BATCH_BYTES)
        ]
        encoded = (
            pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        )
        offsets = encoded.offsets.to_numpy()
        special_ids = np.array([*prefix_ids, *suffix_ids], np.int32)
        positions = np.where(
            np.arange(len(special_ids)) < len(prefix_ids),
            offsets[:-1, None],
            offsets[1:, None],
        )
        ids = np.insert(
            encoded.values.to_numpy(),
            positions.ravel(),
            np.tile(special_ids, len(encoded)),
        )
        return pa.ListArray.from_arrays(
            offsets + len(special_ids) * np.arange(len(offsets)), ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        offsets = token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(ids < 0, self.size, ids.clip(max=self.size))
        data, byte_offsets = get_data_and_offsets(self.surfaces.take(ids))
        # Strip the dummy prefix space from the first non-empty piece. Empty pieces end a byte run.
        non_empty = np.flatnonzero(np.diff(byte_offsets))
        first_pieces = np.append(non_empty, len(ids))[
            np.searchsorted(non_empty, offsets[:-1])
        ]
        first_pieces = first_pieces[first_pieces < offsets[1:]]
        skip_bytes = np.zeros(len(byte_offsets), np.int8)
        skip_bytes[first_pieces] = self.adds_blank & self.opens_blank[ids[first_pieces]]
        run_offsets = np.union1d(
            offsets, np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1]) + 1
        )
        spans = zip(
            (byte_offsets + skip_bytes)[run_offsets].tolist(),
            byte_offsets[run_offsets[1:]].tolist(),
        )
        runs = pa.array(
            [_decode_utf8(data[start:end].data) for start, end in spans], pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(run_offsets, offsets), runs), ""
        )


def load_tokenizer(path: str | None = None) -> PieceTokenizer:
    """Load a SentencePiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Only the application process needs the file; tasks receive the lookup tables by broadcast.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return PieceTokenizer.of(parse_piece_model(file.read()))


def _encode_chunk(
    chunk: pa.RecordBatch,
    tokenizer: Broadcast,
    ends: tuple[list, list],
    round_trip: bool,
) -> Columns:
    token_ids = tokenizer.value.encode(chunk.column(0).to_pylist(), *ends)
    return [token_ids, tokenizer.value.decode(token_ids)] if round_trip else [token_ids]


def encode(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    add_start: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that exactly matches the sentencepiece library without sampling.

    Pairs with equal scores merge leftmost first, and control piece names in the input are treated
    as plain text. With ``round_trip``, a ``decoded`` column is computed in the same pass. Rows are
    encoded independently, and a null or empty text yields only the requested start and end ids.
    All rows and columns are preserved, except for existing columns that the new ones overwrite.
    """
    ends = [tokenizer.start_id] * add_start, [tokenizer.end_id] * add_end
    if any(None in ids for ids in ends):
        raise ValueError("the model has no such start or end piece")
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    encode_fn = functools.partial(
        _encode_chunk, tokenizer=tokenizer_bc, ends=ends, round_trip=round_trip
    )
    schema = "token_ids array<int>" + ", decoded string" * round_trip
    return with_computed_columns(docs, [text_bytes()], encode_fn, schema)


def decode(df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the sentencepiece library.

    Control, null and out-of-range ids produce no text. A null list is treated as empty, and each
    byte of an invalid UTF-8 sequence becomes U+FFFD.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    token_ids = coalesce(col("token_ids").cast("array<bigint>"), F.array())
    return with_computed_columns(
        df,
        [token_ids],
        lambda chunk: [tokenizer_bc.value.decode(chunk.column(0))],
        "decoded string",
    )
