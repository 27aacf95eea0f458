"""Cross-document substring deduplication using fixed-size anchor blocks.

Each document is split into non-overlapping blocks of half a window. Any duplicate span fully
contains at least one block of the earlier document, so indexing the blocks misses no duplicates.

1. *Probe.* Look up every block-length sliding window among the blocks of all documents.
2. *Extend.* Expand each hit to every full window that contains it. Group these windows by hash to
   find their earliest document, so a passage shared by a million documents costs a million lookups
   and no pairwise comparisons.
3. *Remove.* Merge overlapping or adjacent duplicate windows into maximal spans and delete them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.names import quoted
from starloom.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    span_mask,
    to_list_array,
    row_sums,
    to_string_array,
)
from starloom.llm.shelves import MESSAGE_SCHEMA, KeyAggregator, ShardedDocuments
from starloom.llm.words import Words, window_hashes, window_starts

RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long>>"
)
ANCHOR, REPEATED = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shelf_bytes: int | None = None
) -> DataFrame:
    """Remove every span of ``window`` or more words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using hashes of more
    than 64 bits. Duplicates are detected on the original input, before any removal. Each output row
    has the deduplicated ``text`` (other whitespace is preserved), ``n_words`` before removal,
    ``n_removed`` and ``repeats``: the starting word, length and earliest source document of each
    removed span. These replace columns of the same name, and all other columns pass through.

    Null and short texts are unchanged. Rows that share an id are not deduplicated against each
    other, and rows with a null id are neither modified nor used as a source. Each task processes a
    shard of about ``shelf_bytes`` of text, or a single larger document.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough = docs.drop(*result_schema.names).columns
    aliased_cols = [
        F.col(quoted(name)).alias(f"kept_{i}") for i, name in enumerate(passthrough)
    ]
    df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *aliased_cols
    )

    shards = ShardedDocuments(df, shelf_bytes)
    anchors = _AnchorHits(shards.count)
    extensions = _FirstOccurrence(shards.count)
    hits = anchors.settle(
        shards.read(partial(_probe_anchors, window, anchors), MESSAGE_SCHEMA)
    )
    extended = shards.read_with(
        hits, partial(_extend_anchors, window, anchors, extensions), MESSAGE_SCHEMA
    )
    schema = StructType(df.schema.fields[2:] + result_schema.fields)
    deduplicated = shards.read_with(
        extensions.settle(extended), partial(_cut, window, extensions), schema
    )
    return deduplicated.toDF(*passthrough, *result_schema.names)


class _AnchorHits(KeyAggregator):
    """Find anchor blocks that occur more than once. False positives only affect performance."""

    key_type, value_type, answer_type = np.uint32, np.uint8, np.bool_

    def decide(self, values, groups):
        flags = groups.reduce(np.bitwise_or, values) | REPEATED * (groups.sizes > 1)
        is_hit = groups.spread(flags == ANCHOR | REPEATED)
        return is_hit, is_hit


class _FirstOccurrence(KeyAggregator):
    """Find each window's earliest document id and send it to shards with a later occurrence."""

    key_type, answer_type = np.uint64, np.int64
    value_type = np.dtype([("first", np.int64), ("has_later", np.bool_)])

    def decide(self, values, groups):
        earliest = groups.spread(groups.reduce(np.minimum, values["first"]))
        return values["has_later"] | (earliest < values["first"]), earliest


class _ShardWords(Words):
    """The words in a shard, mapped to their document ids."""

    def __init__(self, shelf: pa.Table):
        super().__init__(shelf["text"])
        self._ids = shelf["doc_id"].fill_null(0).to_numpy()
        self._has_id = np.repeat(shelf["doc_id"].is_valid().to_numpy(), self.counts)
        self._hashes = self.hashes()

    def windows(self, width: int, stride: int = 1) -> np.ndarray:
        starts = window_starts(self.bounds, width, stride)
        return starts[self._has_id[starts]]

    def hashes_at(self, starts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        return window_hashes(self._hashes, width, seed)[starts]

    def rows_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, starts, "right") - 1

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        return self._ids[self.rows_at(starts)]


def _block_length(window: int) -> int:
    """Return the largest block length such that a window at any offset contains a full block."""
    return (window + 1) // 2


def _probe_anchors(window: int, anchors: KeyAggregator, shelf: pa.Table) -> pa.Table:
    words = _ShardWords(shelf)
    block_len = _block_length(window)
    is_anchor = np.zeros(len(words.starts), np.uint8)
    is_anchor[words.windows(block_len, stride=block_len)] = ANCHOR
    probes = words.windows(block_len)
    groups = KeyGroups(words.hashes_at(probes, block_len))
    flags = groups.reduce(np.bitwise_or, is_anchor[probes]) | REPEATED * (
        groups.sizes > 1
    )
    return anchors.report(shelf, groups.keys, groups.keys, flags)


def _extend_anchors(
    window: int,
    anchors: KeyAggregator,
    extensions: KeyAggregator,
    shelf: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    words = _ShardWords(shelf)
    block_len = _block_length(window)
    probes = words.windows(block_len)
    hashes = words.hashes_at(probes, block_len)
    is_hit = np.zeros(len(words.starts), bool)
    is_hit[probes[anchors.look_up(replies, hashes, hashes)[0]]] = True

    starts = words.windows(window)
    hits_before = lengths_to_offsets(is_hit)
    starts = starts[hits_before[starts + window - block_len + 1] > hits_before[starts]]
    groups = KeyGroups(words.hashes_at(starts, window))
    ids = words.ids_at(starts)
    occurrences = np.empty(len(groups.keys), extensions.value_type)
    occurrences["first"] = groups.reduce(np.minimum, ids)
    occurrences["has_later"] = groups.reduce(np.maximum, ids) > occurrences["first"]
    keys = words.hashes_at(groups.pick(starts), window, seed=1)
    return extensions.report(shelf, groups.keys, keys, occurrences)


def _cut(
    window: int, extensions: KeyAggregator, shelf: pa.Table, replies: pa.Table
) -> pa.Table:
    words = _ShardWords(shelf)
    starts = words.windows(window)
    hashes, keys = (words.hashes_at(starts, window, seed) for seed in (0, 1))
    matched, source_ids = extensions.look_up(replies, hashes, keys)
    is_duplicate = source_ids < words.ids_at(starts[matched])
    span_starts, lengths, source_ids = _merge_windows(
        words, starts[matched[is_duplicate]], source_ids[is_duplicate], window
    )

    offsets = np.searchsorted(span_starts, words.bounds)
    spans = [
        span_starts - words.bounds[words.rows_at(span_starts)],
        lengths,
        source_ids,
    ]
    repeats = pa.StructArray.from_arrays(spans, ["start", "length", "source_id"])
    passthrough = shelf.drop_columns(["doc_id", "text", "shelf"])
    text = _remove_word_spans(words, span_starts, lengths, offsets).cast(
        shelf["text"].type
    )
    return pa.table(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "text": pc.if_else(shelf["text"].is_valid(), text, None),
            "n_words": words.counts,
            "n_removed": row_sums(lengths, offsets),
            "repeats": to_list_array(repeats, offsets),
        }
    )


def _merge_windows(
    words: _ShardWords, starts: np.ndarray, source_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows into maximal spans, returning starts, lengths and earliest sources."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (
        np.diff(words.rows_at(starts)) > 0
    )
    offsets = np.flatnonzero(is_boundary)
    first = starts[offsets[:-1]]
    last = starts[offsets[1:] - 1]
    return first, last + window - first, np.minimum.reduceat(source_ids, offsets[:-1])


def _remove_word_spans(
    words: _ShardWords,
    span_starts: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    next_word = np.append(words.starts, len(words.data))[span_starts + lengths]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word, words.text_bounds[words.rows_at(span_starts) + 1])
    data = words.data[~span_mask(byte_starts, byte_ends, len(words.data))]
    return to_string_array(
        data, words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[offsets]
    )
