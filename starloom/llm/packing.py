"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import to_binary_array, flatten_bytes
from starloom.llm.frames import text_or_empty, with_computed_columns
from starloom.llm.segments import CachedTokenizer
from starloom.llm.shelves import assign_shards, one_task_each

GROUP_BYTES = 8 << 20

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "token_ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    row: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``offset`` in the sequence, and its ``token_ids`` as little-endian 32-bit integers.
    ``sequence_id`` values are unique but not consecutive. ``doc_id`` is the only input column kept.

    Documents are randomly partitioned into groups of about ``group_bytes`` of text, and each group
    is packed by one task. Documents longer than a sequence are split. Others are split only if a
    group's padding ratio would exceed ``max_padding``, in which case the shortest sequences are
    redistributed into the free space of the rest.

    Null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows
    with a null id. Ties are broken by ``doc_id``. The result is deterministic for the same rows
    and ``seed``, unless the duplicates of a single row exceed the group size.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one id")
    tokenizer = CachedTokenizer.load(tokenizer_path)
    id_type = np.min_scalar_type(max(end_id, tokenizer.highest_id))

    def encode(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in chunks:
            ids, offsets = tokenizer.encode(texts)
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
            yield [to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))]

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sharded, num_groups = assign_shards(texts, group_bytes, seed)
    encoded = with_computed_columns(
        sharded, text_or_empty("text"), encode, "ids binary"
    ).drop("text")
    pack = partial(_pack_group, id_type, capacity, max_padding)
    return one_task_each(encoded, "shelf", num_groups).applyInArrow(
        lambda group: pack(group), from_arrow_schema(PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``token_ids`` and its pieces' ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
    )


class TournamentTree:
    """Binary tree over bins, where each node stores the maximum free space in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough free space and return that bin's index."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        free_space[node] -= size
        bin_index = node - self._first_leaf
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_index


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    tree = TournamentTree(len(pieces), capacity)
    bins = [[] for _ in pieces]
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bins[tree.place(piece.length)].append(piece)
    return [bin_pieces for bin_pieces in bins if bin_pieces]


def _reduce_padding(
    bins: list[list[Piece]], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Redistribute the emptiest bins until padding is within ``max_padding`` or cannot be reduced.

    The remaining bins with the most free space are filled first.
    """
    total_tokens = sum(map(_total_length, bins))
    num_bins = len(bins)
    while (num_bins - 1) * capacity >= total_tokens and 1 - total_tokens / (
        num_bins * capacity
    ) > max_padding:
        num_bins -= 1
    bins = sorted(bins, key=_total_length, reverse=True)
    unassigned = [piece for bin_pieces in bins[num_bins:] for piece in bin_pieces]
    for bin_pieces in reversed(bins[:num_bins]):
        free_space = capacity - _total_length(bin_pieces)
        while unassigned and free_space:
            row, start, length = unassigned.pop()
            if length > free_space:
                unassigned.append(Piece(row, start + free_space, length - free_space))
            bin_pieces.append(Piece(row, start, min(length, free_space)))
            free_space -= bin_pieces[-1].length
    return bins[:num_bins]


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _pack_group(
    id_type: np.dtype, capacity: int, max_padding: float, group: pa.Table
) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    data, byte_offsets = flatten_bytes(group["ids"])
    ids = np.split(
        data.view(id_type).astype("<u4"), byte_offsets[1:-1] // id_type.itemsize
    )
    pieces = [
        Piece(row, start, min(capacity, len(token_ids) - start))
        for row, token_ids in enumerate(ids)
        for start in range(0, len(token_ids), capacity)
    ]
    bins = _reduce_padding(
        first_fit_decreasing(pieces, capacity), capacity, max_padding
    )

    doc_ids, rows = group["doc_id"].to_pylist(), []
    for sequence_id, bin_pieces in enumerate(
        bins, start=group["shelf"][0].as_py() << 32
    ):
        offset = 0
        for row, start, length in bin_pieces:
            tokens = ids[row][start : start + length].tobytes()
            rows.append(
                (
                    doc_ids[row],
                    start,
                    length,
                    len(ids[row]),
                    sequence_id,
                    offset,
                    tokens,
                )
            )
            offset += length
    return pa.table([list(column) for column in zip(*rows)], schema=PIECE_SCHEMA)
