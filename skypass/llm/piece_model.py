"""Parse the vocabulary and tokenization settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# SentencePiece protobuf enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types, and the byte lengths of the fixed-width types.
_VARINT = 0
_DELIMITED = 2
_FIXED_LENGTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the text, score and type of each piece, indexed by id, and the normalisation settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == _DELIMITED
                else (_FIXED_LENGTHS[tag & 7], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def read_piece_model(path: str | Path) -> PieceModel:
    """Load a BPE or unigram model from a local file. Raise ValueError for features that would encode incorrectly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer, normaliser = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    kinds = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    unsupported = {
        "word or character splitting": algorithm not in (_UNIGRAM, _BPE),
        "unused pieces": UNUSED in kinds,
        "user-defined pieces among unigram ones": USER_DEFINED in kinds
        and algorithm == _UNIGRAM,
        "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
    }
    if used_features := [
        feature for feature, is_used in unsupported.items() if is_used
    ]:
        raise ValueError(
            f"{path} uses {' and '.join(used_features)}, which is not supported"
        )
    return PieceModel(
        pieces=tuple(piece[_TEXT].decode() for piece in pieces),
        scores=tuple(
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ),
        kinds=kinds,
        is_bpe=algorithm == _BPE,
        adds_prefix=bool(normaliser.get(_ADD_PREFIX, True)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
    )
