"""Parse pieces, scores and options from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
# Enum values of the algorithm field (TrainerSpec.model_type).
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, with the model file's ``SPACE_MARK`` replaced by a plain space in ``text``."""

    text: str
    score: float
    kind: PieceType = PieceType.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of pieces ordered by id. Scores are merge priorities if ``is_bpe``, otherwise log probabilities."""

    pieces: list[Piece]
    is_bpe: bool = False
    adds_space: bool = True


def read_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model. Raises ValueError if the model normalizes or pre-tokenizes its input."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    unsupported = {
        "an algorithm other than unigram or BPE": algorithm not in (_UNIGRAM, _BPE),
        "a normalizer that loses text": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, True),
        "spaces at the ends of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} has {' and '.join(reasons)}")
    return PieceModel(pieces, algorithm == _BPE, bool(normalizer.get(_ADD_SPACE, True)))


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
