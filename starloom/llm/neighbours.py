"""Approximate nearest neighbour search by inner product, using a distributed kd-tree.

Each query first searches its nearest cells. The k-th score found there is a lower bound, which the
chi-square test uses to decide which other cells to probe and how much of each to search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.functions.literals import literal_array
from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.cells import Cells, group_by_dimension, assign_cells
from starloom.llm.projected_index import LEAF_SIZE, ProjectedIndex, Projection
from starloom.llm.shelves import one_task_each
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

SHARD_VALUES = 1 << 20
QUERIES_PER_SEARCH = 512

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_projections: int = 12,
    confidence: float = 0.95,
    shard_values: int = SHARD_VALUES,
    max_sample_rows: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, with ties broken by the
    smaller id. Each true neighbour is found with a probability of at least ``confidence``. The less
    clustered the vectors are, the more candidates must be verified to meet that guarantee.

    Every vector is indexed, in cells whose boundaries are fitted on at most ``max_sample_rows``
    vectors. Each task holds about ``shard_values`` vector components from one cell and as many from
    the queries probing it, so skew from duplicate vectors or queries is spread over several tasks.

    Rows are dropped if their id is null, or if their vector is null, has a null component, or has
    a zero or non-finite norm. Duplicate ids keep the lexicographically smallest vector. Vectors of
    different dimensions are not compared. If either input is empty, so is the result.
    """
    if k < 1 or max_sample_rows < 1:
        raise ValueError("k and max_sample must be at least 1")
    with scratch_scope() as cleaned_scope:
        cleaned_vectors, metrics = materialize_with_metrics(
            _clean_vectors(vectors),
            values=F.sum(F.size("embedding")),
            square=F.max(_squared_norm()),
        )
    if not metrics["values"]:
        return _top_k_matches(
            vectors.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table()), k
        )
    projection = Projection(
        math.sqrt(metrics["square"]), num_projections, confidence, seed
    )
    sample_rows = min(
        LEAF_SIZE * math.ceil(metrics["values"] / shard_values), max_sample_rows
    )
    assigned_vectors = materialize(
        assign_cells(cleaned_vectors, projection, sample_rows)
    )
    cleaned_scope.free()
    cells = Cells.measure(assigned_vectors, projection)

    assigned_queries = materialize(cells.with_homes(_clean_vectors(queries)))
    initial_probes = assigned_queries.withColumn("floor", F.lit(-math.inf)).withColumn(
        "cell", F.explode("homes")
    )
    initial_matches = _top_k_matches(
        _visit(initial_probes, assigned_vectors, cells, k, shard_values), k
    )
    if len(cells.numbers) == 1:
        return initial_matches

    initial_matches = materialize(initial_matches)
    lower_bounds = initial_matches.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = assigned_queries.join(lower_bounds, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    extra_probes = materialize(cells.with_others_in_reach(bounded_queries)).withColumn(
        "cell", F.explode("cells")
    )
    return _top_k_matches(
        initial_matches.drop("rank").union(
            _visit(extra_probes, assigned_vectors, cells, k, shard_values)
        ),
        k,
    )


def _squared_norm() -> Column:
    vector = F.col("embedding").cast("array<double>")
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _clean_vectors(df: DataFrame) -> DataFrame:
    squared_norm = _squared_norm()
    valid_df = df.where(
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _visit(
    visits: DataFrame, placed: DataFrame, cells: Cells, k: int, shard_values: int
) -> DataFrame:
    """Search each probed ``cell``, in tiles that pair one query block with one vector shard."""
    shard_counts, block_counts = np.zeros((2, cells.numbers[-1] + 1), np.int64)
    shard_counts[cells.numbers] = np.ceil(cells.values / shard_values)
    for cell, num_values in (
        visits.groupBy("cell").agg(F.sum(F.size("embedding"))).collect()
    ):
        block_counts[cell] = math.ceil(num_values / shard_values)
    tile_offsets = lengths_to_offsets(block_counts * shard_counts)

    def lookup_by_cell(values: np.ndarray) -> Column:
        return literal_array(values.tolist(), "bigint")[F.col("cell")]

    def hash_to_bucket(counts: np.ndarray) -> Column:
        return F.pmod(F.xxhash64("vec_id"), lookup_by_cell(counts))

    def explode_buckets(counts: np.ndarray) -> Column:
        return F.explode(
            F.when(
                lookup_by_cell(counts) > 0,
                F.sequence(F.lit(0), lookup_by_cell(counts) - 1),
            )
        )

    def group_by_tile(
        df: DataFrame, block: Column, shard: Column, *extra_columns: str
    ) -> GroupedData:
        bucketed = df.select("*", block.alias("block"), shard.alias("shard"))
        tile = (
            lookup_by_cell(tile_offsets)
            + F.col("block") * lookup_by_cell(shard_counts)
            + F.col("shard")
        )
        tiled = bucketed.select(
            "vec_id", "embedding", *extra_columns, tile.cast("int").alias("tile")
        )
        return one_task_each(tiled, "tile", max(int(tile_offsets[-1]), 1))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k, cells.projection), MATCH_SCHEMA
        )

    query_tiles = group_by_tile(
        visits, hash_to_bucket(block_counts), explode_buckets(shard_counts), "floor"
    )
    cogrouped = query_tiles.cogroup(
        group_by_tile(
            placed, explode_buckets(block_counts), hash_to_bucket(shard_counts)
        )
    )
    return cogrouped.applyInArrow(search_tile, from_arrow_schema(MATCH_SCHEMA))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, projection: Projection
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("vec_id")
    queries_by_dim = group_by_dimension(block["embedding"])
    vectors_by_dim = group_by_dimension(shard["embedding"])
    for dimension in queries_by_dim.keys() & vectors_by_dim.keys():
        (query_rows, queries), (vector_rows, vectors) = (
            queries_by_dim[dimension],
            vectors_by_dim[dimension],
        )
        index = ProjectedIndex(
            shard["vec_id"].to_numpy()[vector_rows], vectors, projection
        )
        query_ids, lower_bounds = (
            block[name].to_numpy()[query_rows] for name in ("vec_id", "floor")
        )
        for start in range(0, len(queries), QUERIES_PER_SEARCH):
            batch = slice(start, start + QUERIES_PER_SEARCH)
            ids, scores = index.search(
                query_ids[batch], queries[batch], lower_bounds[batch], k
            )
            match_indices = np.nonzero(np.isfinite(scores))
            columns = [
                query_ids[batch][match_indices[0]],
                ids[match_indices],
                scores[match_indices],
            ]
            yield pa.record_batch(columns, schema=MATCH_SCHEMA)
