"""Tests comparing nearest-neighbour search with brute-force inner products."""

from collections import defaultdict

import numpy as np
import pytest

from starloom.llm import neighbours
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.projected_index import ProjectedIndex, Projection, chi_square_quantile
from starloom.llm.queries import embedding_neighbours
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import losing_shuffle_output, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate the scores and their ranking, then return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, _, vec_id, score in collect_sorted_rows(result_df):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, ranking in neighbours_by_query.items():
        assert ranking == sorted(set(ranking)) and len(ranking) == k
        products = vectors @ vectors[query_id]
        products[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in ranking}
            & set(np.argsort(-products, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_early_termination_skips_most_clustered_vectors():
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(100, 64)), 200, axis=0)
    vectors += 0.15 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(
        np.arange(20_000), vectors, Projection(1.0, 12, 0.95, seed=0)
    )
    query_ids = np.arange(0, 20_000, 100)
    ids, _ = index.search(
        query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf), 10
    )
    ground_truth = np.argsort(-vectors[query_ids] @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                np.isin(actual, expected).mean()
                for actual, expected in zip(ids, ground_truth)
            ]
        )
        >= 0.95
    )
    assert index.verified < 0.25 * len(query_ids) * len(vectors)


def test_clustered_queries_probe_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(14)
    calls = []
    original_visit = neighbours._visit
    monkeypatch.setattr(
        neighbours, "_visit", lambda *args: calls.append(args) or original_visit(*args)
    )
    vectors = np.repeat(rng.normal(size=(200, 16)), 40, axis=0)
    vectors += 0.05 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, k=10, shard_values=4000
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 8000, 20), 10) >= 0.95
    (initial_probes_df, _, cells, *_), (extra_probes_df, *_) = calls
    assert (
        len(cells.numbers) == 32
        and initial_probes_df.count() + extra_probes_df.count() < 0.2 * 400 * 32
    )


def test_skewed_duplicate_vectors_are_spread_across_tasks(spark, monkeypatch):
    input_dfs = []
    partition_fn = neighbours.one_task_each
    monkeypatch.setattr(
        neighbours,
        "one_task_each",
        lambda *args: input_dfs.append(args[0]) or partition_fn(*args),
    )
    vectors = np.random.default_rng(15).normal(size=(1800, 4))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    with losing_shuffle_output(spark):
        result = collect_sorted_rows(
            nearest_neighbours(df, df, k=2, shard_values=800).drop("score")
        )
    assert len(result) == 2 * 1800
    assert {row[1:] for row in result if row[0] > 3 and row[0] % 3 == 0} == {
        (1, 0),
        (2, 3),
    }
    assert (
        max(
            size
            for input_df in input_dfs
            for _, size in collect_sorted_rows(input_df.groupBy("tile").count())
        )
        < 300
    )


def test_finds_largest_inner_products_for_unnormalised_vectors(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(1500, 8)) * rng.lognormal(size=(1500, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id < 700"), df, k=5, shard_values=4000
    )
    assert check_and_compute_recall(result_df, vectors, range(700), 5) >= 0.95


def test_breaks_ties_by_id_and_ignores_invalid_rows(spark):
    duplicates = [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(10, 300)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [9.0, None, 9.0],
        [np.nan, 9.0, 9.0],
        [np.inf, 9.0, 9.0],
    ]
    edge_cases = [
        *enumerate(invalid_vectors),
        (None, [9.0] * 3),
        (7, [1.0, 2.0]),
        (8, [3.0, 4.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*duplicates, *duplicates[:5], *edge_cases], SCHEMA)
    )
    result_df = nearest_neighbours(
        df.filter("vec_id < 8 OR vec_id = 11"), df, 3, shard_values=400
    )
    assert collect_sorted_rows(result_df.drop("score")) == [
        (7, 1, 8),
        (11, 1, 10),
        (11, 2, 12),
        (11, 3, 13),
    ]


def test_empty_queries_or_corpus_return_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert nearest_neighbours(single_row_df, empty_df, 3).collect() == []


def test_sample_data_meets_recall_target(spark, large_dir):
    rows = sorted(
        read_sample_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = embedding_neighbours(spark, large_dir)
    assert (
        check_and_compute_recall(result_df, vectors, range(0, len(rows), 20), 20)
        >= 0.95
    )
