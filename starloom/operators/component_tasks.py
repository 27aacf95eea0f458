"""Partition-local edge contraction for connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EDGES_PER_CHUNK = 1_000_000


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, linking nodes to their local component's smallest node."""
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_CHUNK:
            yield _contract_edges(chunk)
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract_edges(chunk)


def _contract_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)

    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_root := root[root], root):
            root = compressed_root

    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(root[children])}
    )
