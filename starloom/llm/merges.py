"""Vectorized byte-pair encoding (BPE) of alphabetic words.

The tokenizers library's runtime is dominated by per-word overhead, not by merges. Alphabetic words
need none of its pre-tokenization rules, so they are merged here in batches, with the same result.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets, to_list_array

# Latin, Greek and Cyrillic letters lie below this code point.
ALPHABET_END = 0x530
MAX_WORD_LENGTH = 24
MERGE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class WordMerger:
    """Batch BPE encoder built from a tokenizer's merge rules and per-character symbols."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, MERGE_OPTIONS))
        has_added_words = any(
            t["content"].strip().isalpha() for t in config["added_tokens"]
        )
        is_supported = is_plain_bpe and not has_added_words
        symbol_map = (
            _build_char_symbol_map(tokenizer, vocab, suffix) if is_supported else {}
        )

        letters, spaces = (
            "".join(filter(predicate, symbol_map))
            for predicate in (str.isalpha, str.isspace)
        )
        self._pattern = (
            letters and rf"\A({'|'.join(spaces)})?[{letters}]{{1,{MAX_WORD_LENGTH}}}\z"
        )
        symbol_table = [
            symbol_map.get(chr(code_point), "") for code_point in range(ALPHABET_END)
        ]
        symbol_ids = [[vocab[symbol] for symbol in symbols] for symbols in symbol_table]
        self._symbols = pa.array(symbol_ids, pa.list_(pa.int64()))
        self._finals = np.array(
            [vocab[symbols[-1] + suffix] if symbols else 0 for symbols in symbol_table]
        )

        merges = model["merges"] if letters else []
        self._pairs = pa.array(
            [vocab[a] << 32 | vocab[b] for a, b in merges], pa.int64()
        )
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def accepts(self, segments: pa.Array) -> np.ndarray:
        """Return a mask of segments that are one short word after an optional space or newline."""
        if not self._pattern:
            return np.zeros(len(segments), bool)
        return pc.match_substring_regex(segments, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode accepted segments as token ids.

        Each iteration applies the leftmost highest-priority merge in every word.
        """
        joined = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_symbols = self._symbols.take(code_points)
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols, offsets = (
            char_symbols.values.to_numpy().copy(),
            char_symbols.offsets.to_numpy()[char_offsets],
        )
        symbols[offsets[1:] - 1] = self._finals[code_points[char_offsets[1:] - 1]]

        # Each word's symbols form a doubly linked list, ending in a shared unmergeable sentinel.
        sentinel, symbols = len(symbols), np.append(symbols, -1)
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = next_pos[sentinel] = (
            sentinel
        )
        unmergeable = len(self._merged) << 32

        def get_priorities(positions: np.ndarray) -> np.ndarray:
            ranks = pc.index_in(
                symbols[positions] << 32 | symbols[next_pos[positions]], self._pairs
            )
            return (
                ranks.fill_null(len(self._merged)).to_numpy().astype(np.int64) << 32
                | positions
            )

        priorities = get_priorities(np.arange(sentinel + 1))
        while len(
            pending := (best := np.minimum.reduceat(priorities, offsets[:-1]))[
                best < unmergeable
            ]
        ):
            left = pending & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[pending >> 32],
                -1,
                unmergeable,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.append(left, prev_pos[left])
            priorities[changed] = get_priorities(changed)
        return to_list_array(
            symbols[symbols >= 0].astype(np.int32),
            lengths_to_offsets(symbols >= 0)[offsets],
        )


def _build_char_symbol_map(
    tokenizer: Tokenizer, vocab: dict[str, int], suffix: str
) -> dict[str, str]:
    """Map each letter and leading whitespace character to its pre-tokenized symbols.

    Returns an empty dict if a letter's symbols depend on the surrounding letters.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    symbol_map = {}
    anchor = "".join(pre_tokenize("a"))
    for character in (" ", "\n", *filter(str.isalpha, map(chr, range(ALPHABET_END)))):
        parts = pre_tokenize(character + "a")
        symbols = "".join(parts).removesuffix(anchor)
        if len(parts) == 1 and all(s in vocab and s + suffix in vocab for s in symbols):
            symbol_map[character] = symbols
    word = "".join(filter(str.isalpha, symbol_map))
    return (
        symbol_map if pre_tokenize(word) == ["".join(map(symbol_map.get, word))] else {}
    )
