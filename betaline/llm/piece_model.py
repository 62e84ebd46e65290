"""Parse SentencePiece BPE model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 41, 42, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with `SPACE_MARK` replaced by plain spaces."""

    file: bytes
    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    adds_space: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model on the driver; it is then serialized with the tasks.

        The model must be a lossless BPE model: no text normalisation, and byte fallback for unknown
        characters. Any other model, or one with user-defined symbols, raises `ValueError`.
        """
        model_proto = Path(path).read_bytes()
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        for field_number, message in _iter_protobuf_fields(model_proto):
            if field_number == _PIECE:
                pieces.append(
                    {_KIND: _NORMAL, _SCORE: bytes(4)}
                    | dict(_iter_protobuf_fields(message))
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        if (
            trainer.get(_MODEL_TYPE) != _BPE
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
            or normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not normalizer.get(_MARK_SPACES, True)
            or specs[_DENORMALIZER].get(_CHARACTER_MAP)
            or any(
                piece[_KIND] not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
                for piece in pieces
            )
        ):
            raise ValueError(f"{path} is not a lossless merge-type model.")

        ids = {}
        costs = {}
        byte_ids = [0] * 256
        control_ids = []
        surfaces = []
        for piece_id, piece in enumerate(pieces):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            if piece[_KIND] == _NORMAL:
                ids[text], costs[text] = (
                    piece_id,
                    -struct.unpack("<f", piece[_SCORE])[0],
                )
                surfaces.append(text.encode())
            elif piece[_KIND] == _BYTE:
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece[_KIND] == _CONTROL:
                surfaces.append(b"")
                control_ids.append(piece_id)
            else:
                surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
        bos_eos_ids = trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2)
        adds_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        return cls(
            model_proto,
            ids,
            costs,
            byte_ids,
            control_ids,
            surfaces,
            *bos_eos_ids,
            adds_space,
        )

    def file_without_added_space(self) -> bytes:
        """Return the serialized model with `add_dummy_prefix` disabled, for mid-text segments.

        Appending the override is enough because protobuf keeps the last value of a field.
        """
        override = bytes([_DUMMY_PREFIX << 3, 0])
        return self.file + bytes([_NORMALIZER << 3 | 2, len(override)]) + override


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Varints are decoded; all other values stay as bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
