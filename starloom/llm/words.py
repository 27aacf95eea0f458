"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import lengths_to_offsets, flatten_bytes, positions_in_row

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """The words of a text column, split on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``bounds`` and ``counts`` hold the word
    offsets and word count of each text, and ``text_bounds`` holds its byte offsets.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = ~is_whitespace(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading them in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * (positions_in_row(tail_counts) + 1)
        tail = (
            blocks[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail = _mix(_mix(tail) + offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail, lengths_to_offsets(tail_counts)[:-1]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words.

    Each step combines two shorter windows, so the cost is logarithmic in the width.
    """
    hashes = _mix(word_hashes + np.uint64(seed))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        hashes = _mix(combined)
        current_width = current_width + step
    return hashes


def window_starts(offsets: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Return the start indices of windows that fit within one text, ``stride`` apart per text."""
    counts = np.maximum((np.diff(offsets) - width) // stride + 1, 0)
    strided_offsets = stride * lengths_to_offsets(counts)
    return np.arange(0, strided_offsets[-1], stride) + np.repeat(
        offsets[:-1] - strided_offsets[:-1], counts
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to an array in place."""
    for shift, factor in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values
