"""Parse the vocabulary from a SentencePiece model file (a single protobuf message)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Protobuf field numbers and enum values of the model file format.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_START_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_VARINT, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Pieces indexed by ID. ``start_id`` and ``end_id`` are None if there is no BOS/EOS piece."""

    pieces: list[Piece]
    adds_blank: bool
    start_id: int | None
    end_id: int | None
    unknown_text: str


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(message)) if message[i] < 0x80) + 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset:end])),
        end,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (_FIXED_SIZES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalization; raise ValueError for any other."""
    fields = list(_fields(content))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [
        _parse_piece(value) for field_number, value in fields if field_number == _PIECES
    ]
    characters = {
        piece.text for piece in pieces if piece.kind == NORMAL and len(piece.text) == 1
    }
    if (
        trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
        or not trainer.get(_BYTE_FALLBACK)
        or trainer.get(_BLANK_AS_SUFFIX)
        or normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_BLANKS, True)
        or not normalizer.get(_ESCAPE_BLANKS, True)
        or any(piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces)
        or any(
            piece.kind == NORMAL and not characters.issuperset(piece.text)
            for piece in pieces
        )
    ):
        raise ValueError(
            "only BPE with byte fallback, no normalization and no user-defined pieces is supported"
        )
    bos_eos_ids = trainer.get(_START_ID, 1), trainer.get(_END_ID, 2)
    return PieceModel(
        pieces,
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        *(piece_id if piece_id < len(pieces) else None for piece_id in bos_eos_ids),
        trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )
