"""Top levels of the kd-tree that partitions projected vectors into cells across the cluster.

Splits are fitted on a bounded sample, then used to assign every vector to a leaf cell. Each cell's
bounding box is computed from all its vectors, so a poor sample causes skew but no missed
neighbours. Only the sample's projections and one bounding box per cell are collected to the
driver, and the number of cells never exceeds the sample size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array
from starloom.llm.frames import bounded_sample, with_computed_columns
from starloom.llm.projected_index import KdTree, Projection, squared_gaps
from starloom.operators.joins import broadcast_if_small


def group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, ...]]:
    """Map each embedding dimension to the row indices and matrix of its vectors."""
    dimensions = np.asarray(pc.list_value_length(embeddings))
    groups = {}
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        values = np.asarray(pc.list_flatten(embeddings.take(indices))).astype(
            np.float64
        )
        groups[dimension] = indices, values.reshape(-1, dimension)
    return groups


def assign_cells(
    vectors: DataFrame, projection: Projection, sample_size: int
) -> DataFrame:
    """Add each vector's projected ``point`` and its ``cell``. Requires at least one vector."""

    def assign_leaves(df: DataFrame, tree: KdTree) -> DataFrame:
        def project_and_assign(batches: Iterator[pa.Array]) -> Iterator[list]:
            for batch in batches:
                points = _apply_by_dimension(batch, projection.of_vectors)
                offsets = projection.count * np.arange(len(batch) + 1)
                yield [to_list_array(points.ravel(), offsets), tree.leaves_of(points)]

        return with_computed_columns(
            df, F.col("embedding"), project_and_assign, "point array<double>, cell int"
        )

    sample_ids = bounded_sample(vectors.select("vec_id"), sample_size, "vec_id")
    sample = vectors.join(
        broadcast_if_small(sample_ids, sample_size), "vec_id", "left_semi"
    )
    single_leaf_tree = KdTree(np.zeros((1, projection.count)))
    points = (
        assign_leaves(sample, single_leaf_tree)
        .select("vec_id", "point")
        .toArrow()
        .sort_by("vec_id")["point"]
    )
    return assign_leaves(
        vectors, KdTree(pc.list_flatten(points).to_numpy().reshape(len(points), -1))
    )


@dataclass(frozen=True)
class Cells:
    """Ids (``numbers``), bounding boxes and total element counts (``values``) of non-empty cells."""

    projection: Projection
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    values: np.ndarray

    @classmethod
    def measure(cls, assigned_vectors: DataFrame, projection: Projection) -> Cells:
        coordinates = [F.col("point")[axis] for axis in range(projection.count)]
        bounds = (F.array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max))
        cell_stats = sorted(
            assigned_vectors.groupBy("cell")
            .agg(*bounds, F.sum(F.size("embedding")))
            .collect()
        )
        cell_ids, low, high, element_counts = map(np.array, zip(*cell_stats))
        return cls(projection, cell_ids.astype(np.int32), low, high, element_counts)

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Add ``homes``, the nearest cells to probe first for each query.

        Selects one cell per tree level, since any split may separate a query from its neighbours.
        """
        num_probes = max(len(self.numbers).bit_length() - 1, 1)

        def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[list]:
            for batch in batches:
                yield [
                    [
                        self.numbers[np.argsort(sq_dists)[:num_probes]]
                        for sq_dists in self._gaps(batch)
                    ]
                ]

        return with_computed_columns(
            queries, F.col("embedding"), find_nearest_cells, "homes array<int>"
        )

    def with_others_in_reach(self, queries: DataFrame) -> DataFrame:
        """Add the candidate ``cells`` outside ``homes`` where a match may score above ``floor``."""

        def find_candidate_cells(batches: Iterator[pa.Array]) -> Iterator[list]:
            for batch in batches:
                embeddings, probed_cells, thresholds = batch.flatten()
                norms = _apply_by_dimension(
                    embeddings, lambda matrix: np.linalg.norm(matrix, axis=1)
                )
                sq_radii = self.projection.reach(norms, thresholds.to_numpy())
                masks = (
                    sq_dists <= sq_radius
                    for sq_dists, sq_radius in zip(self._gaps(embeddings), sq_radii)
                )
                per_query = zip(masks, probed_cells.to_pylist())
                yield [
                    [
                        np.setdiff1d(self.numbers[mask], probed)
                        for mask, probed in per_query
                    ]
                ]

        input_col = F.struct("embedding", "homes", "floor")
        return with_computed_columns(
            queries, input_col, find_candidate_cells, "cells array<int>"
        )

    def _gaps(self, queries: pa.Array) -> Iterator[np.ndarray]:
        for point in _apply_by_dimension(queries, self.projection.of_queries):
            yield squared_gaps(point, self.low, self.high)


def _apply_by_dimension(
    embeddings: pa.Array, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a matrix function to vectors grouped by dimension, preserving input order."""
    indices, matrices = zip(*group_by_dimension(embeddings).values())
    return np.concatenate(list(map(func, matrices)))[
        np.argsort(np.concatenate(indices))
    ]
