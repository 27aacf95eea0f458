"""Exact token counts, updated incrementally after edits without re-encoding whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, flatten_bytes, to_string_array
from starloom.llm.frames import text_or_empty, with_computed_columns
from starloom.llm.segments import CachedTokenizer, find_pretoken_boundaries

LEAF_SEGMENTS = 8
MAX_LEAF_SEGMENTS = 4 * LEAF_SEGMENTS
CHARS, TOKENS = 0, 1


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` for each ``text``, and the ``token_tree`` used by `apply_edits`.

    Store the tree alongside the text. Null and empty texts have zero tokens. Rows are counted
    independently, and existing columns with the same names are replaced.
    """
    tokenizer = CachedTokenizer.load(tokenizer_path)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            trees = _build_trees(tokenizer, texts)
            yield [
                [tree.total(TOKENS) for tree in trees],
                [bytes(tree) for tree in trees],
            ]

    return with_computed_columns(
        docs, text_or_empty("text"), count_batches, "n_tokens long, token_tree binary"
    )


def apply_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` in order, and update ``text``, ``n_tokens`` and ``token_tree``.

    An edit is a struct of ``start``, ``length`` and ``replacement``, measured in code points of the
    text after all earlier edits. Only leaves that overlap or are adjacent to it are re-encoded.
    ``n_reencoded`` is the number of code points re-encoded; ``n_tokens_before`` is the old count.

    Spans are clipped to the text. A null length, replacement or text is treated as empty. Null
    edits and edits with a null start are skipped. A tree that is missing, null or does not match
    the text length is rebuilt first. Use the same tokenizer that built the trees.
    """
    tokenizer = CachedTokenizer.load(tokenizer_path)

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            texts, serialized_trees, edits = batch.flatten()
            trees = _load_or_rebuild_trees(tokenizer, texts, serialized_trees)
            old_counts = [tree.total(TOKENS) for tree in trees]
            documents = zip(texts.to_pylist(), trees, edits.to_pylist())
            yield [
                *zip(*(_edit_document(tokenizer, *document) for document in documents)),
                old_counts,
            ]

    tree_col = (
        F.col("token_tree")
        if "token_tree" in docs.columns
        else F.lit(None).cast("binary")
    )
    input_col = F.struct(text_or_empty("text"), tree_col, "edits")
    schema = "text string, n_tokens long, token_tree binary, n_reencoded long, n_tokens_before long"
    return with_computed_columns(docs, input_col, edit_batches, schema)


class SegmentTree:
    """A segment tree of code point and token counts. Each leaf covers a short run of pre-tokens.

    Node 1 is the root and node ``i`` has the children ``2i`` and ``2i + 1``. Leaves may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        level_size = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * level_size, 2), "<i4")
        nodes[level_size : level_size + len(leaves)] = leaves
        while level_size > 1:
            children = nodes[level_size : 2 * level_size]
            nodes[level_size // 2 : level_size] = children[0::2] + children[1::2]
            level_size //= 2
        return cls(nodes)

    @classmethod
    def load(cls, serialized: bytes) -> SegmentTree:
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    def __bytes__(self) -> bytes:
        return self._nodes.tobytes()

    def total(self, measure: int) -> int:
        return self._nodes.item(1, measure)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing, or nearest to, ``position``."""
        position = min(max(position, 0), self.total(CHARS) - 1)
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if (left_end := start + self._nodes.item(node, CHARS)) <= position:
                node, start = node + 1, left_end
        return node - self._first_leaf, start, start + self._nodes.item(node, CHARS)

    def spliced(self, first: int, last: int, leaves: np.ndarray) -> SegmentTree:
        """Return the tree with leaves ``first`` through ``last`` replaced by ``leaves``.

        If the leaf count is unchanged, only those leaves and their ancestors are updated, in place.
        """
        nodes = self._nodes
        low = self._first_leaf + first
        high = self._first_leaf + last
        if len(leaves) != last - first + 1:
            leaves = np.vstack(
                [nodes[self._first_leaf : low], leaves, nodes[high + 1 :]]
            )
            return self.over(leaves[leaves[:, CHARS] > 0])
        nodes[low : high + 1] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            children = nodes[2 * low : 2 * high + 2]
            nodes[low : high + 1] = children[0::2] + children[1::2]
        return self


def _build_trees(tokenizer: CachedTokenizer, texts: pa.Array) -> list[SegmentTree]:
    data, text_offsets = flatten_bytes(texts)
    boundaries = find_pretoken_boundaries(data, text_offsets)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(to_string_array(data, boundaries)).to_numpy()
    )
    prefix_sums = np.column_stack(
        [char_offsets, tokenizer.encode_segments(data, boundaries)[1]]
    )
    segment_offsets = np.searchsorted(boundaries, text_offsets).tolist()
    return [
        SegmentTree.over(
            np.diff(prefix_sums[[*range(start, end, LEAF_SEGMENTS), end]], axis=0)
        )
        for start, end in zip(segment_offsets, segment_offsets[1:])
    ]


def _load_or_rebuild_trees(
    tokenizer: CachedTokenizer, texts: pa.Array, serialized_trees: pa.Array
) -> list[SegmentTree]:
    trees = [
        SegmentTree.load(nodes) if nodes else None
        for nodes in serialized_trees.to_pylist()
    ]
    lengths = pc.utf8_length(texts).to_pylist()
    stale = [
        tree is None or tree.total(CHARS) != length
        for tree, length in zip(trees, lengths)
    ]
    rebuilt = iter(_build_trees(tokenizer, texts.filter(stale)))
    return [next(rebuilt) if is_stale else tree for tree, is_stale in zip(trees, stale)]


def _edit_document(
    tokenizer: CachedTokenizer, text: str, tree: SegmentTree, edits: list[dict] | None
) -> tuple[str, int, bytes, int]:
    n_reencoded = 0
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        # A boundary depends on both adjacent characters, so extend the region beyond the edit.
        first, low, _ = tree.leaf_at(start - 1)
        last, _, high = tree.leaf_at(end)
        region = text[low:start] + (edit["replacement"] or "") + text[end:high]
        tree = tree.spliced(
            first, last, _encode_leaves(tokenizer, region, last - first + 1)
        )
        text = text[:low] + region + text[high:]
        n_reencoded = n_reencoded + len(region)
    return text, tree.total(TOKENS), bytes(tree), n_reencoded


def _encode_leaves(
    tokenizer: CachedTokenizer, region: str, num_leaves: int
) -> np.ndarray:
    """Encode a region as ``num_leaves`` leaves, or more if any would exceed `MAX_LEAF_SEGMENTS`."""
    data = region.encode()
    boundaries = find_pretoken_boundaries(
        np.frombuffer(data, np.uint8), [0, len(data)]
    ).tolist()
    num_segments = len(boundaries) - 1
    if num_segments > num_leaves * MAX_LEAF_SEGMENTS:
        num_leaves = num_segments // LEAF_SEGMENTS
    offsets = [
        boundaries[num_segments * i // num_leaves] for i in range(num_leaves + 1)
    ]
    parts = [data[start:end].decode() for start, end in zip(offsets, offsets[1:])]
    return np.array([(len(part), tokenizer.count(part)) for part in parts])
