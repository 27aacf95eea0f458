"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import component_tasks
from starloom.sources.scratch import IterationCheckpointer

# Pickle the task module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(component_tasks)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest node in it.

    These root nodes are omitted from the result, so callers should left-join and coalesce
    ``component`` with the node itself.

    Each iteration contracts edges within partitions, keeps each node's smallest parent, links its
    other parents to that one and applies pointer jumping. Path lengths halve per iteration, and a
    large component is never collected into a single task.
    """
    links_df = edges_df.toDF("node", "parent").filter("node <> parent")
    checkpointer = IterationCheckpointer()
    while True:
        contracted_df = links_df.mapInArrow(
            component_tasks.contract_edges, links_df.schema
        )
        # After contraction a node has at most one parent per chunk, which bounds these sets.
        parents_df = contracted_df.groupBy("node").agg(
            F.array_sort(F.collect_set("parent")).alias("all")
        )
        forest_df, metrics = checkpointer.store(
            parents_df.selectExpr(
                "node", "all[0] AS parent", "slice(all, 2, size(all)) AS rivals"
            ),
            undecided=F.expr("count_if(size(rivals) > 0)"),
        )
        grandparents_df = forest_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        joined_df = forest_df.join(grandparents_df, "parent", "left")
        if (
            not metrics["undecided"]
            and joined_df.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return forest_df.selectExpr("node", "parent AS component")
        links_df = joined_df.selectExpr(
            "explode(array_append(rivals, node)) AS node",
            "coalesce(grandparent, parent) AS parent",
        )
