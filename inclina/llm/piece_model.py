"""Parse a SentencePiece model from its protobuf file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece types defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# The character that represents a space within pieces.
SPACE_MARK = "▁"

_BPE = 2


class PieceModel(NamedTuple):
    """A model's ``pieces`` (with spaces unescaped), ``scores`` and ``types``, indexed by id."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool
    unknown_text: str

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a BPE model with byte fallback and no normalization; raise ValueError otherwise."""
        fields = list(_fields(data))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            types=[entry.get(3, NORMAL) for entry in entries],
            adds_space=bool(normalizer.get(3, True)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )
        normal_pieces = {
            piece
            for piece, piece_type in zip(model.pieces, model.types)
            if piece_type == NORMAL
        }
        checks = {
            "is not BPE": trainer.get(3) != _BPE,
            "has no byte fallback": not trainer.get(35),
            "normalizes characters": bool(normalizer.get(2)),
            "removes spaces": normalizer.get(4, True),
            "does not mark spaces": not normalizer.get(5, True),
            "has pieces of other types": set(model.types)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in normal_pieces
            ),
            "has pieces made of unknown characters": set("".join(normal_pieces))
            - normal_pieces,
        }
        if reasons := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"This SentencePiece model {' and '.join(reasons)}")
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, start = 0, offset
        while offset == start or message[offset - 1] > 127:
            value |= (message[offset] & 127) << 7 * (offset - start)
            offset += 1
        return value

    while offset < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield number, message[offset - length : offset]
