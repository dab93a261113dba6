"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()

# Protobuf field numbers in the model file, and the enum value for user-defined pieces.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_SPACE_AS_SUFFIX = 24
_PIECE_TYPE, _USER_DEFINED = 3, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


def without_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    Relies on appended protobuf fields overriding earlier ones.
    """
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


class CharacterMap:
    """Compiled rewrite rules: a double-array trie of source strings, whose leaves point at their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._has_leaf = (units & 0x100) > 0
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled[4 + size :]

    def rewrites(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, replacement)`` for each non-overlapping, leftmost-longest rule match."""
        if not len(self._label):
            return
        ends = np.zeros_like(starts)
        values = np.zeros_like(starts)
        # Vectorised trie traversal: start a search at every character and advance all of them one byte at a time.
        active = np.arange(len(starts))
        pos = starts
        nodes = np.full(len(starts), self._offset[0])
        while len(active):
            children = nodes ^ data[pos]
            matched = self._label[children] == data[pos]
            active = active[matched]
            pos = pos[matched] + 1
            children = children[matched]
            nodes = children ^ self._offset[children]
            has_leaf = self._has_leaf[children]
            ends[active[has_leaf]], values[active[has_leaf]] = (
                pos[has_leaf],
                self._value[nodes[has_leaf]],
            )
            in_bounds = pos < len(data)
            active = active[in_bounds]
            pos = pos[in_bounds]
            nodes = nodes[in_bounds]
        consumed = 0
        for start, end, value in np.column_stack([starts, ends, values])[
            ends > 0
        ].tolist():
            if start >= consumed:
                consumed = end
                yield start, end, self._replacements[
                    value : self._replacements.index(0, value)
                ]


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map and whitespace settings to text."""

    character_map: CharacterMap
    dummy_prefix: bool
    squeeze_spaces: bool
    space: bytes

    @classmethod
    def of_model(cls, model: bytes) -> "Normalizer":
        """Build a normaliser from a serialised SentencePiece model."""
        fields = list(_fields(model))
        trainer, settings = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        compiled = settings.get(_CHARACTER_MAP, b"")
        squeeze_spaces = bool(settings.get(_SQUEEZE_SPACES, True))
        piece_types = (
            dict(_fields(value)).get(_PIECE_TYPE)
            for number, value in fields
            if number == _PIECES
        )
        if trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Models that put the space mark at the end of a word are not supported"
            )
        if (compiled or squeeze_spaces) and _USER_DEFINED in piece_types:
            raise ValueError(
                "Models that exempt user-defined pieces from rewriting are not supported"
            )
        space = SPACE_MARK if settings.get(_ESCAPE_SPACES, True) else b" "
        return cls(
            CharacterMap(compiled),
            bool(settings.get(_DUMMY_PREFIX, True)),
            squeeze_spaces,
            space,
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8. Return the result and the source offset of each output byte, plus the end offset."""
        data, offsets, first_rewrite = self._rewrite(text)
        if self.squeeze_spaces:
            is_space = data == 0x20
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        offsets = np.append(offsets, len(text))
        if self.dummy_prefix and text:
            data = np.append(np.uint8(0x20), data)
            offsets = np.append(min(offsets[0], first_rewrite), offsets)
        normalized = data.tobytes().replace(b" ", self.space)
        offsets = np.repeat(
            offsets, np.append(1 + (len(self.space) - 1) * (data == 0x20), 1)
        )
        end = len(normalized)
        while self.squeeze_spaces and normalized.endswith(self.space, 0, end):
            end -= len(self.space)
        return normalized[:end], offsets[: end + 1]

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the character map, aligning each output byte to the start of its source character or rule match.

        Also returns the offset of the first match whose replacement is not a single space, because the first piece
        must cover that offset.
        """
        data = np.frombuffer(text, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        offsets = np.maximum.accumulate(np.arange(len(data)) * is_char_start)
        parts, prev_end, first_rewrite = [], 0, len(text)
        for start, end, replacement in self.character_map.rewrites(
            data, np.flatnonzero(is_char_start)
        ):
            parts.append((data[prev_end:start], offsets[prev_end:start]))
            parts.append(
                (np.frombuffer(replacement, np.uint8), np.full(len(replacement), start))
            )
            prev_end = end
            if replacement != b" ":
                first_rewrite = min(first_rewrite, start)
        parts.append((data[prev_end:], offsets[prev_end:]))
        return *(np.concatenate(column) for column in zip(*parts)), first_rewrite
