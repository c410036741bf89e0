"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Piece types and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary indexed by token id, with ``SPACE_MARK`` replaced by a space."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model that uses byte fallback and no text normalization.

        Raises ``ValueError`` for any other model, since it would produce incorrect token ids.
        """
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(payload))
            for field_number, payload in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        )
        model = cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            types=[entry.get(_TYPE, NORMAL) for entry in entries],
            adds_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )
        vocab = model.merge_pieces()
        requirements = {
            "be of the merge type": trainer_spec.get(_MODEL_TYPE) == _BPE,
            "fall back to bytes": trainer_spec.get(_BYTE_FALLBACK),
            "leave characters as they are": not normalizer_spec.get(_CHARACTER_MAP),
            "keep repeated spaces": not normalizer_spec.get(_REMOVE_EXTRA_SPACES, True),
            "put spaces before words": not trainer_spec.get(_SPACE_AS_SUFFIX),
            "have no piece across words": not any(
                " " in piece.lstrip(" ") for piece in vocab
            ),
            "have a piece for each of its characters": set("".join(vocab))
            <= vocab.keys(),
            "have no user-defined pieces": set(model.types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model in {path} must {' and '.join(unmet)}")
        return model

    def merge_pieces(self) -> dict[str, int]:
        """Map each piece used in BPE merges to its token id."""
        indexed_pieces = enumerate(self.pieces)
        return {
            piece: token_id
            for token_id, piece in indexed_pieces
            if self.types[token_id] == NORMAL
        }

    def byte_pieces(self) -> dict[int, int]:
        """Map each byte value to the token id of its fallback piece, such as ``<0x0A>``."""
        return {
            int(piece[1:-1], 16): token_id
            for token_id, piece in enumerate(self.pieces)
            if self.types[token_id] == BYTE
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] > 127:
        value |= (message[position] & 127) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
