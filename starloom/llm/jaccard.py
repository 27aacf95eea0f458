"""Exact n-gram Jaccard self-join, as a blocked sparse product of the incidence matrix.

Nearly all of the product is zero or below the minimum overlap for the two set sizes, so only tiles
that can contain a similar pair are multiplied. Rows whose prefixes share a column form a *band*,
keyed by that column's first document. Each band is split into blocks of bounded size, and each task
multiplies one pair of blocks (a *tile*).

A document's shingle set holds its distinct word n-grams, or a single shingle if it has fewer than
``n`` words. Text is split on ASCII whitespace, and A to Z are lowercased. Sets are compared by
64-bit hashes. Null and blank texts have an empty set and never match, nor do rows without a
``doc_id``. Rows that share an id count as one document with the union of their edges. Each task
processes about ``shelf_bytes`` of text, or a single larger document.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.incidence import build_incidence_matrix, similar_in_tile
from starloom.operators.component_tasks import contract_edges
from starloom.operators.components import connected_components
from starloom.operators.joins import broadcast_if_small
from starloom.sources.scratch import materialize, materialize_with_metrics

PILOT_ROWS = 32
BLOCK_ROWS = 256
BLOCK_ENTRIES = 500_000

PAIR_SCHEMA = "doc_id long, other_id long, n_common long, similarity double"
EDGE_SCHEMA = "node long, parent long"


class JaccardJoin:
    """Self-join of documents whose n-gram Jaccard similarity is at least ``threshold``."""

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        shelf_bytes: int | None = None,
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._rows = materialize(
            build_incidence_matrix(docs, n, self._threshold, shelf_bytes)
        )
        self._filled = self._rows.filter("columns IS NOT NULL")
        first_aggs = F.min("doc_id").alias("original_id"), F.min_by(
            "row_id", "doc_id"
        ).alias("first")
        self._originals = _broadcast_or_shuffle(
            self._filled.groupBy("digest").agg(*first_aggs)
        )

    def copies(self) -> DataFrame:
        """Return each row's ``n_shingles`` and ``original_id``, the lowest id with the same set."""
        # Rows with a null digest bypass the join, where they would all land in one partition.
        matched = self._rows.join(self._originals, "digest").drop("first")
        unmatched = self._rows.filter("digest IS NULL").withColumn(
            "original_id", F.col("doc_id")
        )
        return matched.unionByName(unmatched).selectExpr(
            "doc_id", "size AS n_shingles", "original_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of originals, with ``doc_id < other_id``.

        Use `copies` to map documents with identical shingle sets to their original.
        """
        find_pairs = partial(similar_in_tile, self._threshold)
        blocks = _assign_blocks(
            self._members.withColumn("leads", F.lit(True)), BLOCK_ROWS
        )
        return self._multiply(blocks, find_pairs, PAIR_SCHEMA).distinct()

    def classes(self) -> DataFrame:
        """Return each row's ``n_shingles`` and ``component_id``, the lowest id in its component.

        This avoids enumerating all pairs. A pilot pass multiplies each band with one of its own
        small blocks, which connects a large cluster of near-duplicates at linear cost. A second
        pass multiplies only the tiles that could still merge components.
        """

        def compute_edges(block_df: DataFrame) -> DataFrame:
            # Materialize so that no task needs a second Python worker for connected components.
            tile_func = partial(_spanning_forest_edges, self._threshold)
            return materialize(self._multiply(block_df, tile_func, EDGE_SCHEMA))

        blocks = _assign_blocks(
            self._members.withColumn("leads", F.lit(True)), PILOT_ROWS
        )
        pilot_edges = compute_edges(blocks.withColumn("leading_blocks", F.lit(1)))
        duplicate_edges = self.copies().selectExpr(
            "doc_id AS node", "original_id AS parent"
        )
        components = connected_components(pilot_edges.union(duplicate_edges))

        multi_block_members = blocks.filter("blocks > 1").select(*self._members.columns)
        unresolved = _unresolved_band_members(multi_block_members, components)
        if not unresolved.isEmpty():
            remaining_edges = compute_edges(_assign_blocks(unresolved, BLOCK_ROWS))
            components = connected_components(remaining_edges.union(components))

        labelled = self._rows.join(components, F.col("doc_id") == F.col("node"), "left")
        return labelled.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )

    @cached_property
    def _members(self) -> DataFrame:
        """The originals in each ``band``. At least one row of a similar pair is ``core`` there."""
        originals = self._filled.join(self._originals, "digest").filter(
            "row_id = first"
        )
        prefix_grams = originals.selectExpr(
            "*", "posexplode(prefix) AS (place, gram)"
        ).selectExpr("row_id", "doc_id", "size", "gram", "place < core_length AS core")
        band = F.expr("min_by(row_id, doc_id) FILTER (WHERE core) AS band")
        bands = (
            prefix_grams.groupBy("gram")
            .agg(band, F.count("*").alias("holders"))
            .filter("band IS NOT NULL AND holders > 1")
        )
        banded = prefix_grams.join(_broadcast_or_shuffle(bands.drop("holders")), "gram")
        members = banded.groupBy("band", "row_id", "doc_id")
        return materialize(
            members.agg(F.max("size").alias("entries"), F.max("core").alias("core"))
        )

    def _multiply(
        self, blocks: DataFrame, tile_func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``tile_func`` to each tile pairing a leading block with any block of its band."""
        assignments = _broadcast_or_shuffle(
            blocks.select("row_id", "band", "block", "blocks", "leading_blocks")
        )
        rows = self._filled.select("row_id", "doc_id", "size", "columns").join(
            assignments, "row_id"
        )
        partner_blocks = F.expr(
            "sequence(0, if(block < leading_blocks, blocks, leading_blocks) - 1)"
        )
        tiles = rows.withColumn("partner", F.explode(partner_blocks)).select(
            "band",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            *("block", "doc_id", "size", "columns"),
        )
        return tiles.groupBy("band", "low", "high").applyInArrow(
            lambda tile: tile_func(tile), schema
        )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate similar documents, keeping the lowest ``doc_id`` in each connected component.

    If that id has several rows, the one whose text sorts last is kept. Rows with a null id are
    always kept. The output has the same columns as ``docs``.
    """
    components = JaccardJoin(docs, n, threshold).classes().filter("doc_id IS NOT NULL")
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids, metrics = materialize_with_metrics(
        id_counts.filter("doc_id <> component_id OR count > 1"),
        ids=F.count("*"),
        repeated=F.expr("count_if(doc_id = component_id)"),
    )

    def filter_by_ids(ids: DataFrame, num_ids: int, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), num_ids)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, metrics["ids"], "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    repeated = filter_by_ids(
        duplicate_ids.filter("doc_id = component_id"), metrics["repeated"], "left_semi"
    )
    deduped = repeated.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _broadcast_or_shuffle(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table: broadcast if small, else shuffled so skewed keys can be split."""
    materialized, metrics = materialize_with_metrics(lookup, count=F.count("*"))
    return broadcast_if_small(materialized, metrics["count"])


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each band into ``blocks``; the ``leading_blocks`` hold the ``leads`` rows."""

    def count_blocks(condition: Column) -> Column:
        rows = F.count_if(condition)
        entries = F.sum(F.when(condition, F.col("entries")).otherwise(0))
        return F.least(
            rows, F.ceil(F.greatest(rows / block_rows, entries / BLOCK_ENTRIES))
        )

    is_leading = F.col("leads")
    block_counts = members.groupBy("band").agg(
        count_blocks(is_leading).alias("leading_blocks"),
        (count_blocks(is_leading) + count_blocks(~is_leading)).alias("blocks"),
    )
    # The row that keys a band is the likeliest source of its near-duplicates, so pin it to block 0.
    row_hash = F.when(F.col("row_id") == F.col("band"), 0).otherwise(
        F.xxhash64("row_id")
    )
    num_leading = F.col("leading_blocks")
    trailing_block = num_leading + F.pmod(row_hash, F.col("blocks") - num_leading)
    block = F.when(is_leading, F.pmod(row_hash, num_leading)).otherwise(trailing_block)
    return members.join(_broadcast_or_shuffle(block_counts), "band").withColumn(
        "block", block
    )


def _unresolved_band_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of bands that span multiple components, with a ``leads`` flag.

    Any missing edge has an endpoint outside its band's largest component, and a core endpoint.
    Either set of rows therefore suffices as the leading rows, and the smaller set is used.
    """
    labelled = members.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(*members.columns, F.coalesce("component", "doc_id").alias("component"))
    component_stats = labelled.groupBy("band", "component").agg(
        F.count("*").alias("rows"), F.count_if("core").alias("cores")
    )
    band_stats = component_stats.groupBy("band").agg(
        F.max(F.struct("rows", "component"))["component"].alias("largest"),
        (F.sum("rows") - F.max("rows")).alias("strays"),
        F.sum("cores").alias("cores"),
    )
    is_leading = F.expr("if(cores < strays, core, component <> largest)").alias("leads")
    unresolved_bands = _broadcast_or_shuffle(band_stats.filter("strays > 0"))
    return materialize(
        labelled.join(unresolved_bands, "band").select(*members.columns, is_leading)
    )


def _spanning_forest_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the tile's similar pairs, with at most one edge per row."""
    pairs = (
        similar_in_tile(threshold, tile)
        .select([0, 1])
        .rename_columns(["node", "parent"])
    )
    return pa.Table.from_batches(contract_edges(iter(pairs.to_batches())), pairs.schema)
