"""Serialize a byte-level BPE vocabulary as a SentencePiece model, without training.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first. A ranked
vocabulary merges the lowest-ranked pair, so using negated ranks as scores produces the same tokens.
SentencePiece operates on characters, so each byte is mapped to a character with no special meaning.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Mapping

# Byte b maps to code point U+0100 + b.
BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER_SPEC = 2
MODEL_NORMALIZER_SPEC = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE = 3
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACE = 4
ESCAPE_WHITESPACE = 5
TYPE_UNKNOWN, TYPE_BPE = 2, 2


def to_piece(token: bytes) -> str:
    """Convert token bytes to a piece string, one character per byte."""
    return codecs.charmap_decode(token, "strict", BYTE_TO_CHAR)[0]


def from_piece(piece: str) -> bytes:
    """Convert a piece string back to token bytes."""
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def serialize(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a model whose pieces are the tokens in the given order, followed by the required ``<unk>``."""
    scores = {to_piece(token): -float(rank) for token, rank in ranks.items()}
    pieces = [
        _encode_field(PIECE_TEXT, piece.encode()) + _encode_field(PIECE_SCORE, score)
        for piece, score in scores.items()
    ]
    pieces.append(
        _encode_field(PIECE_TEXT, b"<unk>") + _encode_field(PIECE_TYPE, TYPE_UNKNOWN)
    )
    disabled_options = (
        _encode_field(option, False)
        for option in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACE, ESCAPE_WHITESPACE)
    )
    return b"".join(
        [
            *(_encode_field(MODEL_PIECE, piece) for piece in pieces),
            _encode_field(
                MODEL_TRAINER_SPEC, _encode_field(TRAINER_MODEL_TYPE, TYPE_BPE)
            ),
            _encode_field(
                MODEL_NORMALIZER_SPEC,
                _encode_field(NORMALIZER_NAME, b"identity")
                + b"".join(disabled_options),
            ),
        ]
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
