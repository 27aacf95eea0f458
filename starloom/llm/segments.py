"""Tokenization with a word-level cache, since most words in a corpus are repeated."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    to_string_array,
)
from starloom.llm.merges import WordMerger
from starloom.llm.words import is_whitespace

CACHE_ENTRIES = 1_000_000
SEGMENTS_PER_CALL = 500

# Non-ASCII Unicode whitespace (the highest is U+3000), looked up by its last two UTF-8 bytes.
MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16), [int.from_bytes(s[-2:]) for s in MULTIBYTE_SPACES]
)

PROBE_TEXT = "It's  a test,  \n\n with 12.5 cafés... and ́ too.\t(Done) "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class SegmentCache:
    """Calls ``encode`` once per distinct text segment and caches the resulting list of values."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._known = pa.array([], pa.large_string())
        self._values = encode(self._known)

    def __call__(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split UTF-8 ``data`` at ``boundaries`` and return the segments' values and offsets."""
        if len(self._known) > CACHE_ENTRIES:
            # Frequent segments appear early, so keep the oldest entries and evict the rest.
            self._known = self._known[: CACHE_ENTRIES // 2]
            self._values = self._values[: CACHE_ENTRIES // 2]
        segments = pc.dictionary_encode(to_string_array(data, boundaries))
        matches = pc.index_in(self._known, segments.dictionary)
        slots = np.full(len(segments.dictionary), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = segments.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._values = pa.concat_arrays([self._values, self._encode(misses)])
        encoded = self._values.take(slots).take(segments.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()


def find_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the pre-token boundaries that depend only on the two adjacent characters.

    These are the text offsets, any space or line feed after a non-whitespace character, and any
    comma or period after an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & ~is_whitespace(
        before
    )
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & is_letter

    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (before >= 0x80)) + 1
    suffixes = (
        256 * data[after_multibyte - 2].astype(np.int64) + data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[IS_MULTIBYTE_SPACE_SUFFIX[suffixes]]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedTokenizer:
    """A ``tokenizers`` wrapper that splits at `find_pretoken_boundaries` and encodes each segment.

    The result is exact for BPE with the usual pre-tokenization into letters, digits and symbols.
    A definition is rejected if splitting changes how it encodes a probe text. Each task gets its
    own copy, and therefore its own cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = WordMerger(self._tokenizer)
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self.encode_segments = SegmentCache(self._encode_each)
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "this tokenizer's tokens reach across spaces or punctuation"
            )

    @classmethod
    def load(cls, path: str) -> CachedTokenizer:
        return cls(Path(path).read_text("utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, without adding special tokens."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_pretoken_boundaries(data, text_offsets)
        ids, offsets = self.encode_segments(data, boundaries)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        is_plain = self._merger.accepts(segments)
        fallback = segments.filter(~is_plain).to_pylist()
        batches = (
            fallback[i : i + SEGMENTS_PER_CALL]
            for i in range(0, len(fallback), SEGMENTS_PER_CALL)
        )
        encoded = [
            self._merger.encode(segments.filter(is_plain)),
            *map(self._by_library, batches),
        ]
        positions = np.where(
            is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def _by_library(self, segments: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(segments)
        )
        return to_list_array(
            np.array(encoded.ids, np.int32), lengths_to_offsets(counts)
        )
