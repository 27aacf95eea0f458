"""Vectorized SentencePiece text normalization that tracks each byte's source offset."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import (
    lengths_to_offsets,
    span_mask,
    positions_in_row,
    row_indices,
)

# Field numbers of the SentencePiece model format, and the values used here.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
USER_PIECE, BYTE_PIECE = 4, 6
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
BPE_MODEL = 2
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
SPACE, SPACE_MARK = ord(" "), "▁".encode()


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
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


@dataclass(frozen=True)
class AlignedText:
    """A batch of normalized texts, aligned to their source bytes.

    ``origin`` holds the start offset of each byte's source span. ``ends`` holds, for each text,
    the end offset of its last byte's source span.
    """

    data: np.ndarray
    origin: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> AlignedText:
        """Return the texts without the bytes at ``positions``, which must be sorted ascending."""
        if not len(positions):
            return self
        data = np.delete(self.data, positions)
        origin = np.delete(self.origin, positions)
        return AlignedText(
            data,
            origin,
            self.bounds - np.searchsorted(positions, self.bounds),
            self.ends,
        )


class CharacterMap:
    """Compiled rewrite rules: a double-array trie, followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._ends_rule = (units >> 8) & 1 == 1
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, text: AlignedText) -> tuple[AlignedText, np.ndarray]:
        """Apply the rules by leftmost-longest match, leaving unmatched characters unchanged.

        Also returns a mask of the source bytes that map to a single space.
        """
        starts, ends, values = self._longest_matches(text)
        selected = _leftmost_disjoint(starts, ends)
        starts = starts[selected]
        ends = ends[selected]
        values = values[selected]
        lengths = self._terminators[np.searchsorted(self._terminators, values)] - values

        size = len(text.data)
        matched = span_mask(starts, ends, size)
        widths = np.where(matched, 0, 1)
        widths[starts] = lengths
        data = np.repeat(text.data, widths)
        new_offsets = lengths_to_offsets(widths)
        relative_pos = positions_in_row(lengths)
        replacements = self._replacements[np.repeat(values, lengths) + relative_pos]
        data[np.repeat(new_offsets[starts], lengths) + relative_pos] = replacements
        maps_to_space = (lengths == 1) & (self._replacements[values] == SPACE)
        is_space = np.where(
            matched,
            span_mask(starts[maps_to_space], ends[maps_to_space], size),
            text.data == SPACE,
        )
        return (
            AlignedText(
                data,
                np.repeat(text.origin, widths),
                new_offsets[text.bounds],
                text.ends,
            ),
            is_space,
        )

    def _longest_matches(
        self, text: AlignedText
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest trie match at every character at once, advancing one byte per step."""
        starts = np.flatnonzero(text.data & 0xC0 != 0x80)
        limits = np.repeat(
            text.bounds[1:], np.diff(np.searchsorted(starts, text.bounds))
        )
        ends = starts.copy()
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            byte = text.data[starts[active] + depth]
            depth = depth + 1
            nodes = nodes ^ byte
            has_transition = self._label[nodes] == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            matched = self._ends_rule[nodes]
            nodes = nodes ^ self._offset[nodes]
            ends[active[matched]] = starts[active[matched]] + depth
            values[active[matched]] = self._value[nodes[matched]]
            has_more = starts[active] + depth < limits[active]
            active, nodes = active[has_more], nodes[has_more]
        found = ends > starts
        return starts[found], ends[found], values[found]


class Normalizer:
    """SentencePiece normalizer that emits plain spaces instead of the model's space marker."""

    def __init__(self, spec: bytes):
        settings = dict(iter_protobuf_fields(spec))
        if not settings.get(ESCAPE_SPACES, True):
            raise ValueError("models that leave spaces unmarked are not supported")
        compiled = settings.get(CHARACTER_MAP)
        self.character_map = CharacterMap(compiled) if compiled else None
        self._dummy_prefix = settings.get(DUMMY_PREFIX, True)
        self._remove_extra_spaces = settings.get(REMOVE_EXTRA_SPACES, True)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> AlignedText:
        origin = np.arange(len(data), dtype=np.int32)
        origin[data & 0xC0 == 0x80] = 0
        text = AlignedText(data, np.maximum.accumulate(origin), offsets, offsets[1:])
        is_space = data == SPACE
        if self.character_map:
            text, is_space = self.character_map.rewrite(text)
        if self._remove_extra_spaces:
            text = _strip_trailing_spaces(
                _replace_space_markers(_collapse_spaces(text))
            )
            non_empty = np.diff(text.bounds) > 0
            non_space_pos = np.flatnonzero(~is_space)
            prefix_origins = non_space_pos[
                np.searchsorted(non_space_pos, offsets[:-1][non_empty])
            ]
        else:
            text = _replace_space_markers(text)
            non_empty = np.diff(offsets) > 0
            prefix_origins = offsets[:-1][non_empty]
        if not self._dummy_prefix:
            return text
        starts = text.bounds[:-1][non_empty]
        prefixed = np.insert(text.data, starts, SPACE), np.insert(
            text.origin, starts, prefix_origins
        )
        return AlignedText(
            *prefixed, text.bounds + lengths_to_offsets(non_empty), text.ends
        )


def _leftmost_disjoint(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan.

    The loop only iterates over the few matches that overlap.
    """
    overlaps = np.zeros(len(starts) + 1, bool)
    overlaps[1:-1] = starts[1:] < np.maximum.accumulate(ends)[:-1]
    selected, last_end = np.ones(len(starts), bool), 0
    for match in np.flatnonzero(overlaps[:-1] | overlaps[1:]):
        selected[match] = starts[match] >= last_end
        last_end = ends[match] if selected[match] else last_end
    return selected


def _collapse_spaces(text: AlignedText) -> AlignedText:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == SPACE
    is_redundant = np.append(True, is_space)
    is_redundant[text.bounds] = True
    return text.without(np.flatnonzero(is_space & is_redundant[:-1]))


def _replace_space_markers(text: AlignedText) -> AlignedText:
    """Replace literal space markers with spaces, since the model cannot distinguish the two."""
    markers = np.flatnonzero(text.data == SPACE_MARK[0])
    markers = markers[
        (text.data[markers + 1] == SPACE_MARK[1])
        & (text.data[markers + 2] == SPACE_MARK[2])
    ]
    data = text.data.copy()
    data[markers] = SPACE
    replaced = AlignedText(data, text.origin, text.bounds, text.ends)
    return replaced.without(np.add.outer(markers, [1, 2]).ravel())


def _strip_trailing_spaces(text: AlignedText) -> AlignedText:
    rows = row_indices(np.diff(text.bounds))
    non_space_cumsum = lengths_to_offsets(text.data != SPACE)
    trailing = np.flatnonzero(
        non_space_cumsum[:-1] == non_space_cumsum[text.bounds[1:]][rows]
    )
    ends = text.ends.copy()
    np.minimum.at(ends, rows[trailing], text.origin[trailing])
    return AlignedText(text.data, text.origin, text.bounds, ends).without(trailing)
