"""Test connected components and hierarchies against brute force on pointer-doubling edge cases."""

import random
from collections import Counter

import pytest

from starloom.operators import component_tasks
from starloom.operators.components import connected_components
from starloom.operators.hierarchy import ancestors, subtree_totals
from tests.support import collect_sorted_rows


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )


def test_connected_components_of_chain_star_and_random_graphs(
    spark, many_tasks, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(component_tasks, "EDGES_PER_CHUNK", 25)
    rng = random.Random(5)
    nodes = [f"{rng.choice('aé😀～')}{i}" for i in range(900)]
    rng.shuffle(nodes)
    chain_edges = list(zip(nodes[:300], nodes[1:300]))
    star_edges = [(max(nodes[300:600]), node) for node in nodes[300:600]]
    random_edges = [tuple(rng.sample(nodes[600:], 2)) for _ in range(170)]
    edges = chain_edges + star_edges + random_edges + random_edges[:20]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, "x")], "a string, b string")
    )
    assert collect_sorted_rows(components_df) == reference_connected_components(edges)


def make_cycle(start_id, size):
    return {start_id + offset: start_id + (offset + 1) % size for offset in range(size)}


def make_chain(parent, start_id, size):
    return {
        start_id + offset: start_id + offset - 1 if offset else parent
        for offset in range(size)
    }


HIERARCHIES = {
    "flat": {1: None, 2: 404},
    "deep": make_chain(None, 0, 17) | make_chain(3, 100, 5),
    "rings": make_cycle(0, 1)
    | make_cycle(10, 2)
    | make_cycle(20, 8)
    | make_cycle(40, 21)
    | make_chain(45, 100, 9),
    "random": {node: random.Random(node).randrange(130) for node in range(120)},
}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_ancestors(spark, shape):
    parents = HIERARCHIES[shape]
    expected = sorted(
        (node, ancestor, distance, parents[ancestor] not in parents)
        for node in parents
        for distance, ancestor in enumerate(get_ancestor_path(parents, node))
    )
    nodes_df = spark.createDataFrame(parents.items(), "node long, parent long")
    assert collect_sorted_rows(ancestors(nodes_df)) == expected


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals(spark, shape):
    parents = HIERARCHIES[shape]
    expected_totals = Counter()
    for node in parents:
        expected_totals.update(
            dict.fromkeys(get_ancestor_path(parents, node), node * node + 1)
        )
    nodes_df = spark.createDataFrame(parents.items(), "node long, parent long")
    totals_df = subtree_totals(
        nodes_df.selectExpr("*", "node * node + 1 AS value"), ["value"]
    )
    assert collect_sorted_rows(totals_df.drop("value")) == sorted(
        expected_totals.items()
    )
