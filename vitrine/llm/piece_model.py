"""Parser for SentencePiece model files. Field numbers follow the public `sentencepiece_model.proto`."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"

# Piece types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Model types.
UNIGRAM, BPE = 1, 2

_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    marker_is_suffix: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    escapes_spaces: bool


def read_model_file(path: str | None = None) -> bytes:
    """Read a model file on the machine that submits the job. Defaults to the 32k model in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and raw values of a protobuf message."""
    stream = BytesIO(message)

    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise ValueError("the model file is cut off")
        return data

    def read_varint() -> int:
        (byte,) = read_exact(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        elif wire_type == _DELIMITED:
            yield field_number, read_exact(read_varint())
        elif wire_type in (_FIXED32, _FIXED64):
            yield field_number, read_exact(4 if wire_type == _FIXED32 else 8)
        else:
            raise ValueError("this is not a SentencePiece model")


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def parse_model(serialized: bytes) -> PieceModel:
    fields = list(_iter_protobuf_fields(serialized))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    return PieceModel(
        pieces=[
            _parse_piece(value) for field_number, value in fields if field_number == 1
        ],
        algorithm=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, False)),
        marker_is_suffix=bool(trainer.get(24, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        adds_prefix=bool(normalizer.get(3, True)),
        squeezes_spaces=bool(normalizer.get(4, True)),
        escapes_spaces=bool(normalizer.get(5, True)),
    )
