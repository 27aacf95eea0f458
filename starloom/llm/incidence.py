"""Construction and block multiplication of the document by n-gram incidence matrix."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    flatten_bytes,
    positions_in_row,
    row_indices,
    row_sums,
    run_offsets,
)
from starloom.llm.shelves import MESSAGE_SCHEMA, KeyAggregator, ShardedDocuments
from starloom.llm.words import Words, window_hashes, window_starts

INCIDENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "row_id": pa.int64(),
        "columns": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "core_length": pa.int64(),
    }
)

# A column that fills more than this fraction of a tile is cheaper to multiply in dense form.
DENSITY_THRESHOLD = 1 / 256
PANEL_COLUMNS = 4096


def build_incidence_matrix(
    docs: DataFrame, n: int, threshold: Fraction, shard_bytes: int | None
) -> DataFrame:
    """Build one row per document, with its ``size`` and, if it can reach ``threshold``, columns.

    An n-gram unique to one document cannot contribute to an overlap, so ``columns`` holds only the
    hashes of shared n-grams. A row with fewer than ``threshold * size`` of those cannot match any
    other, and has only ``doc_id`` and ``size`` set. Otherwise:

    - ``digest`` is equal for identical sets. Among duplicates within a shard, only the first has
      columns and a unique ``row_id``.
    - ``prefix`` holds enough of the rarest columns to overlap the prefix of every matching row
      (prefix filtering).
    - For a match of equal or larger size, that overlap includes one of the first ``core_length``
      columns.
    """
    input_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = ShardedDocuments(input_df, shard_bytes)
    aggregator = _DocumentFrequency(shards.count)
    shared = aggregator.settle(
        shards.read(partial(_count_shingles, n, aggregator), MESSAGE_SCHEMA)
    )
    build_rows = partial(_build_rows, n, threshold, aggregator)
    return shards.read_with(shared, build_rows, from_arrow_schema(INCIDENCE_SCHEMA))


class _DocumentFrequency(KeyAggregator):
    """Count the documents containing each n-gram. An overcount only retains an unneeded column."""

    key_type, value_type, answer_type = np.uint32, np.uint32, np.uint32

    def decide(self, values, groups):
        totals = groups.spread(groups.reduce(np.add, values.astype(np.int64)))
        return totals > 1, np.minimum(totals, np.iinfo(self.answer_type).max)


def _shingle_sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text, and their row offsets."""
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    hashes = window_hashes(padded, n)[window_starts(lengths_to_offsets(lengths), n)]

    offsets = lengths_to_offsets(np.maximum(lengths - n + 1, 0))
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _count_shingles(n: int, census: KeyAggregator, shelf: pa.Table) -> pa.Table:
    hashes = np.sort(_shingle_sets(shelf["text"], n)[0])
    offsets = run_offsets(hashes)
    distinct = hashes[offsets[:-1]]
    return census.report(shelf, distinct, distinct, np.diff(offsets))


def _build_rows(
    n: int,
    threshold: Fraction,
    census: KeyAggregator,
    shelf: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    shelf = shelf.sort_by("doc_id")
    hashes, offsets = _shingle_sets(shelf["text"], n)
    doc_freq = np.ones(len(hashes), np.uint32)
    shared, totals = census.look_up(replies, hashes, hashes)
    doc_freq[shared] = totals
    sizes = np.diff(offsets).tolist()
    n_shared = row_sums(doc_freq > 1, offsets).tolist()

    rows = []
    seen_digests = set()
    first_row_id = shelf["shelf"][0].as_py() << 32
    for doc_id, start, size, count in zip(
        shelf["doc_id"].to_pylist(), offsets, sizes, n_shared
    ):
        rows.append(row := {"doc_id": doc_id, "size": size})
        slack = count - math.ceil(threshold * size)
        if doc_id is None or not size or slack < 0:
            continue
        doc_hashes = hashes[start : start + size]
        freqs = doc_freq[start : start + size]
        row["digest"] = hashlib.blake2b(doc_hashes.tobytes(), digest_size=16).digest()
        if row["digest"] not in seen_digests:
            seen_digests.add(row["digest"])
            row["row_id"], columns = first_row_id + len(rows), doc_hashes[freqs > 1]
            rarest = np.argsort(freqs[freqs > 1], kind="stable")[: slack + 1]
            row["columns"], row["prefix"] = columns.tobytes(), columns[rarest].view(
                np.int64
            )
            row["core_length"] = (
                count - math.ceil(2 * threshold / (1 + threshold) * size) + 1
            )
    return pa.Table.from_pylist(rows, INCIDENCE_SCHEMA)


def similar_in_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Find row pairs across blocks ``low`` and ``high`` that meet the Jaccard threshold."""
    left, right = (
        tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    )
    left_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    left_sizes = left["size"].to_numpy()
    right_sizes = right["size"].to_numpy()

    # Solve overlap / (total - overlap) >= p / q for the minimum overlap, in integer arithmetic.
    total = np.add.outer(left_sizes, right_sizes)
    min_overlap = -(
        -threshold.numerator * total // (threshold.numerator + threshold.denominator)
    )
    candidates = (
        np.minimum.outer(_count_nonzeros(left), _count_nonzeros(right)) >= min_overlap
    )
    id_filter = np.less if tile["low"][0] == tile["high"][0] else np.not_equal
    candidates &= id_filter.outer(left_ids, right_ids)

    rows = np.flatnonzero(candidates.any(axis=1))
    cols = np.flatnonzero(candidates.any(axis=0))
    overlap = np.zeros_like(total)
    overlap[np.ix_(rows, cols)] = block_product(
        left["columns"].take(rows), right["columns"].take(cols)
    )
    i, j = np.nonzero(candidates & (overlap >= min_overlap))
    return pa.table(
        {
            "doc_id": np.minimum(left_ids[i], right_ids[j]),
            "other_id": np.maximum(left_ids[i], right_ids[j]),
            "n_common": overlap[i, j],
            "similarity": overlap[i, j] / (total[i, j] - overlap[i, j]),
        }
    )


def _count_nonzeros(block: pa.Table) -> np.ndarray:
    return pc.binary_length(block["columns"]).to_numpy() // 8


def block_product(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse rows stored as packed column hashes."""
    (left_data, left_indptr), (right_data, right_indptr) = flatten_bytes(
        left
    ), flatten_bytes(right)
    left_row, right_row = (
        row_indices(np.diff(ptr) // 8) for ptr in (left_indptr, right_indptr)
    )
    groups = KeyGroups(np.concatenate([left_data, right_data]).view(np.uint64))
    columns = groups.spread(np.arange(len(groups.keys)))
    left_column, right_column = np.split(columns, [len(left_row)])
    right_nnz = np.bincount(right_column, minlength=len(groups.keys))
    is_dense = right_nnz * (groups.sizes - right_nnz) > DENSITY_THRESHOLD * len(
        left
    ) * len(right)

    # Sparse columns: increment the output cell of each left/right entry pair that shares a column.
    n_matches = np.where(is_dense, 0, right_nnz)[left_column]
    posting = np.repeat(
        lengths_to_offsets(right_nnz)[left_column], n_matches
    ) + positions_in_row(n_matches)
    cells = np.repeat(left_row, n_matches) * len(right)
    cells += right_row[np.argsort(right_column)][posting]
    product = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_count = int(is_dense.sum())
    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, dense_count, PANEL_COLUMNS):
        width = min(PANEL_COLUMNS, dense_count - start)
        left_panel = _build_dense_panel(
            left_row, dense_index[left_column] - start, len(left), width
        )
        right_panel = _build_dense_panel(
            right_row, dense_index[right_column] - start, len(right), width
        )
        product += (left_panel @ right_panel.T).astype(np.int64)
    return product


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    panel = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
