"""Test frequent pairs and itemsets against brute-force combination counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.baskets import _count_sets, frequent_pairs, frequent_itemsets
from tests.support import collect_sorted_rows


@pytest.fixture
def baskets():
    rng = random.Random(6)
    weights = [1 / (1 + item) for item in range(60)]
    small_baskets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 7))) for _ in range(150)
    ]
    large_baskets = [set(rng.sample(range(60), size)) for size in (20, 25, 25, 30, 40)]
    return [sorted(basket) for basket in small_baskets + large_baskets]


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket long, item long")


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(3, 512), (3, 8), (1, 8), (6, 3)]
)
def test_frequent_pairs(spark, many_tasks, baskets, min_baskets, large_basket):
    item_counts = count_itemsets(baskets, 1)
    expected = sorted(
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            frequent_pairs(make_baskets_df(spark, baskets), min_baskets, large_basket)
        )
        == expected
    )


@pytest.mark.parametrize("large_basket", [512, 8])
def test_partitions_are_sized_by_pair_count(spark, monkeypatch, large_basket):
    max_partition_sizes = []

    def count_sets_spy(pairs_df, size):
        partition_sizes_df = (
            pairs_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return _count_sets(pairs_df, size)

    monkeypatch.setattr(
        "starloom.operators.baskets.PAIRS_PER_TASK", 5000, raising=False
    )
    monkeypatch.setattr("starloom.operators.baskets._count_sets", count_sets_spy)
    items_df = spark.range(30_000).selectExpr("id div 20 AS basket", "id % 20 AS item")
    pairs_df = frequent_pairs(items_df, 3, large_basket)
    assert collect_sorted_rows(pairs_df) == [
        (*pair, 1500, 1500, 1500) for pair in combinations(range(20), 2)
    ]
    assert max(max_partition_sizes) < 3 * 5000


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating pairs for the two baskets containing every item would yield ten billion rows."""
    basket_expr = "explode(array(-2, -1, id div 2)) AS basket"
    pairs_df = frequent_pairs(
        spark.range(100_000).selectExpr(basket_expr, "id AS item"), 3
    )
    summary_df = pairs_df.groupBy(pairs_df.item_2 - pairs_df.item_1, "baskets").count()
    assert collect_sorted_rows(summary_df) == [(1, 3, 50_000)]


@pytest.mark.parametrize("min_baskets", [4, 30, 1000])
def test_frequent_itemsets(spark, baskets, min_baskets):
    expected = sorted(
        (list(itemset), count)
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(baskets, size).items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            frequent_itemsets(make_baskets_df(spark, baskets), min_baskets, 4)
        )
        == expected
    )
