"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO

from tradeyard.errors import InvalidRequest

# Protobuf field numbers in the model file, grouped by message.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """SentencePiece piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class PieceModel:
    """A SentencePiece BPE model. ``pieces`` holds ``(text, score, type)`` for each piece ID."""

    def __init__(self, content: bytes) -> None:
        self.content = content
        fields = list(_iter_proto_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self.pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self.unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.squeeze_spaces = bool(normalizer.get(_SQUEEZE_SPACES, True))

        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise InvalidRequest(
                "only merge-type (BPE) SentencePiece models can be used"
            )
        if denormalizer.get(_CHARACTER_MAP) or any(
            piece_type == PieceType.UNUSED for *_, piece_type in self.pieces
        ):
            raise InvalidRequest(
                "models with unused pieces or a denormalizer cannot be used"
            )


def _parse_piece(message: bytes) -> tuple[str, float, int]:
    fields = dict(_iter_proto_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return (
        fields[_PIECE_TEXT].decode(),
        score,
        fields.get(_PIECE_KIND, PieceType.NORMAL.value),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an int for varints, raw bytes for other wire types."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        match wire_type:
            case 0:
                yield field_number, _read_varint(stream)
            case 1:
                yield field_number, stream.read(8)
            case 2:
                yield field_number, stream.read(_read_varint(stream))
            case 5:
                yield field_number, stream.read(4)
            case _:
                raise InvalidRequest("this is not a SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise InvalidRequest("the SentencePiece model is cut off")
