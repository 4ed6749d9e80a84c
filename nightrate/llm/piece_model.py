"""Load the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_SYMBOL = "▁"

# SentencePiece protobuf field numbers, grouped by message.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. BPE merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: int

    @property
    def byte(self) -> int:
        """The byte value of a byte-fallback piece such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback. A piece's ID is its index in ``pieces``."""

    pieces: list[Piece]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    unknown_surface: bytes


def load_piece_model(filename: str, model_dir: str | None = None) -> PieceModel:
    """Load a model file from ``model_dir``, defaulting to ``TOKENIZER_DIR``. Executors do not need the file.

    Raises ``ValueError`` for models that would tokenize differently from the SentencePiece library: those that are not
    BPE, lack byte fallback, normalize characters or whitespace, or contain user-defined or unused pieces.
    """
    model = _parse_proto_fields(
        Path(model_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
    )
    trainer = _parse_singular_fields(model[_TRAINER][-1])
    normalizer = _parse_singular_fields(model[_NORMALIZER][-1])
    pieces = [
        Piece(
            piece[_TEXT].decode(),
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            piece.get(_KIND, 1),
        )
        for piece in map(_parse_singular_fields, model[_PIECES])
    ]
    piece_types = {piece.kind for piece in pieces}
    checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "has no byte fallback": trainer.get(_BYTE_FALLBACK),
        "rewrites characters": not normalizer.get(_CHARACTER_MAP),
        "squeezes spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces in front": normalizer.get(_ESCAPE_SPACES, True)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "has user-defined or unused pieces": piece_types.isdisjoint(
            {PieceType.USER_DEFINED, PieceType.UNUSED}
        ),
    }
    if errors := [error for error, passed in checks.items() if not passed]:
        raise ValueError(
            f"The model {filename} is not supported: it {' and '.join(errors)}."
        )
    return PieceModel(
        pieces,
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _parse_proto_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number. Varints are decoded; other wire types remain bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
