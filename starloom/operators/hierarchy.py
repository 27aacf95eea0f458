"""Parent-child hierarchies of any depth, which may contain cycles and unknown parents.

Both operators take one row per node with the columns ``node`` and ``parent``. They double the
distance covered in each iteration, so a chain of n nodes needs about log2(n) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import with_group_aggregates
from starloom.sources.scratch import IterationCheckpointer


def ancestors(nodes_df: DataFrame) -> DataFrame:
    """Build a closure table: one row per ``node`` and ``ancestor``, with the shortest ``distance``.

    Every node is its own ancestor at distance 0. ``is_top`` marks ancestors without a known
    parent. Cycles are traversed once.
    """
    resolved_df = _nullify_unknown_parents(nodes_df)
    self_pairs_df = resolved_df.selectExpr(
        "node", "node AS ancestor", "0 AS distance", "parent IS NULL AS is_top"
    )
    edges_df = resolved_df.filter("parent <> node").selectExpr(
        "node", "parent AS ancestor", "1 AS distance"
    )
    closure_df = edges_df.join(self_pairs_df.select("ancestor", "is_top"), "ancestor")

    max_distance = 1
    checkpointer = IterationCheckpointer()
    while True:
        closure_df, metrics = checkpointer.store(
            closure_df,
            unfinished=F.expr(f"count_if(distance = {max_distance} AND NOT is_top)"),
        )
        if not metrics["unfinished"]:
            return self_pairs_df.unionByName(closure_df)
        frontier_df = closure_df.filter(F.col("distance") == max_distance).selectExpr(
            "node", "ancestor AS via"
        )
        extended_df = frontier_df.join(
            closure_df.withColumnRenamed("node", "via"), "via"
        ).selectExpr(
            "node", "ancestor", f"distance + {max_distance} AS distance", "is_top"
        )
        closure_df = (
            closure_df.unionByName(extended_df.filter("node <> ancestor"))
            .groupBy("node", "ancestor", "is_top")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def subtree_totals(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``total_<measure>``, the sum over each node and its descendants, counting each once.

    Nodes in a cycle share the total of the cycle and all its descendants. Measures must not be
    null. Unlike a sum over `ancestors`, this keeps one row per node regardless of depth.
    """
    total_cols = [f"total_{name}" for name in measures]
    # After k iterations, `jump` is the ancestor 2^k levels up, the totals cover the nodes fewer
    # than 2^k levels down, and `low` is the smallest node on the path to `jump`.
    state_df = _nullify_unknown_parents(nodes_df).selectExpr(
        "node",
        "parent AS jump",
        "node AS low",
        *measures,
        *(f"{name} AS {total_col}" for name, total_col in zip(measures, total_cols)),
    )
    prev_reached_count = None
    checkpointer = IterationCheckpointer()
    while True:
        state_df, metrics = checkpointer.store(
            _pointer_jumping_step(state_df, measures, total_cols),
            jumping=F.count("jump"),
            reached=F.count_if("reached"),
            unsettled=F.expr("count_if(reached AND ring <> low)"),
        )
        # Once the set of reached nodes stops changing, it contains exactly the nodes in cycles.
        if not metrics["jumping"] or (
            metrics["reached"] == prev_reached_count and not metrics["unsettled"]
        ):
            break
        prev_reached_count = metrics["reached"]

    cycle_sums = {f"_ring_{name}": F.sum(name) for name in measures}
    return with_group_aggregates(state_df, ["ring"], **cycle_sums).selectExpr(
        "node",
        *measures,
        *(
            f"if(reached AND jump IS NOT NULL, {cycle_sum_col}, {total_col}) AS {total_col}"
            for cycle_sum_col, total_col in zip(cycle_sums, total_cols)
        ),
    )


def _nullify_unknown_parents(nodes_df: DataFrame) -> DataFrame:
    known_nodes_df = nodes_df.selectExpr("node AS parent", "node AS _known")
    return (
        nodes_df.join(known_nodes_df, "parent", "left")
        .drop("parent")
        .withColumnRenamed("_known", "parent")
    )


def _pointer_jumping_step(
    state_df: DataFrame, measures: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    descendant_totals_df = (
        state_df.filter("jump IS NOT NULL")
        .groupBy(F.col("jump").alias("node"))
        .agg(
            F.struct(
                *(F.sum(total_col).alias(total_col) for total_col in total_cols)
            ).alias("below")
        )
    )
    jump_targets_df = state_df.selectExpr(
        "node AS jump", "jump AS next_jump", "low AS next_low"
    )
    return (
        state_df.join(jump_targets_df, "jump", "left")
        .join(descendant_totals_df, "node", "left")
        .selectExpr(
            "node",
            "next_jump AS jump",
            "least(low, next_low) AS low",
            "next_low AS ring",
            "below IS NOT NULL AS reached",
            *measures,
            *(
                f"{total_col} + coalesce(below.{total_col}, 0) AS {total_col}"
                for total_col in total_cols
            ),
        )
    )
