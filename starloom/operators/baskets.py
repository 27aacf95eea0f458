"""Market basket analysis with exact counts and no limit on basket size.

Inputs must be distinct, non-null rows of ``basket`` and ``item``, and are scanned several times.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small
from starloom.operators.ranking import top_k
from starloom.operators.schemas import union_all
from starloom.sources.scratch import materialize, materialize_with_metrics

LARGE_BASKET_THRESHOLD = 512
PAIRS_PER_TASK = 1_000_000


def frequent_pairs(
    items_df: DataFrame,
    min_baskets: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find pairs ``item_1`` < ``item_2`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's support count; ``baskets_1`` and ``baskets_2`` are those of its items.
    ``min_baskets`` is expected to be small.

    Infrequent items are pruned first. Baskets with more than ``large_basket_threshold`` items are
    never expanded into all their pairs: see `_pairs_with_large_baskets`.
    """
    frequent_items_df = materialize(_frequent_items(items_df, min_baskets))
    pruned_df = items_df.join(frequent_items_df, "item", "left_semi")
    basket_sizes_df = pruned_df.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > large_basket_threshold
    basket_sizes_df, metrics = materialize_with_metrics(
        basket_sizes_df,
        large=F.count_if(is_large),
        pairs=F.expr(f"sum(size * least(size - 1, {large_basket_threshold})) div 2"),
    )
    if metrics["large"]:
        large_baskets_df = broadcast_if_small(
            basket_sizes_df.filter(is_large), metrics["large"]
        )
        pair_counts_df = _pairs_with_large_baskets(
            pruned_df,
            large_baskets_df,
            min_baskets,
            large_basket_threshold,
            metrics["pairs"],
        )
    else:
        item_lists_df = _collect_sorted_items(
            _repartition_by_pair_count(pruned_df, metrics["pairs"], "basket"), "basket"
        )
        pair_counts_df = _count_sets(
            _extend_itemsets(_extend_itemsets(item_lists_df, 1), 2), 2
        )

    pairs_df = pair_counts_df.filter(F.col("baskets") >= min_baskets)
    for side in (1, 2):
        pairs_df = pairs_df.join(
            frequent_items_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs_df.select("item_1", "item_2", "baskets", "baskets_1", "baskets_2")


def frequent_itemsets(
    items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find frequent sets of 2 to ``max_size`` sorted ``items``, with support counts in ``baskets``.

    ``min_baskets`` should be a fixed fraction of all baskets, so that the number of frequent items,
    and hence the longest item list, does not grow with the data. Uses Apriori (Agrawal and Srikant,
    1994): itemsets are extended one item at a time, and only while all their subsets are frequent.
    """
    frequent_items_df = materialize(_frequent_items(items_df, min_baskets))
    item_lists_df = _collect_sorted_items(
        items_df.join(frequent_items_df, "item", "left_semi"), "basket"
    ).select("rest")
    occurrences_df = _extend_itemsets(
        materialize(item_lists_df.filter("size(rest) > 1")), 1
    )

    itemset_dfs, prev_itemsets_df = [], None
    for size in range(2, max_size + 1):
        item_cols = _item_column_names(size)
        occurrences_df = _extend_itemsets(occurrences_df, size)
        if prev_itemsets_df is not None:
            for subset in combinations(item_cols[:-1], size - 2):
                join_keys = [*subset, item_cols[-1]]
                occurrences_df = occurrences_df.join(
                    prev_itemsets_df.toDF(*join_keys), join_keys, "left_semi"
                )
        itemsets_df, metrics = materialize_with_metrics(
            _count_sets(occurrences_df, size).filter(F.col("baskets") >= min_baskets),
            count=F.count("*"),
        )
        itemset_dfs.append(
            itemsets_df.select(F.array(*item_cols).alias("items"), "baskets")
        )
        if not metrics["count"]:
            break
        prev_itemsets_df = itemsets_df.select(*item_cols)
        occurrences_df = occurrences_df.join(prev_itemsets_df, item_cols, "left_semi")
    return union_all(itemset_dfs)


def _pairs_with_large_baskets(
    items_df: DataFrame,
    large_baskets_df: DataFrame,
    min_baskets: int,
    block_size: int,
    intra_block_pair_count: int,
) -> DataFrame:
    """Compute exact counts for a superset of the frequent pairs using prefix filtering.

    Each item's ``min_baskets - 1`` largest large baskets (its suffix) are excluded from candidate
    generation. A frequent pair is still generated from the smallest basket it shares, and the
    suffixes are then probed only for those candidates. The remaining items of a large basket are
    split into blocks, which are paired in separate tasks.
    """
    large_basket_items_df = materialize(items_df.join(large_baskets_df, "basket"))
    suffix_df = materialize(
        top_k(
            large_basket_items_df, ["item"], [F.desc("size"), "basket"], min_baskets - 1
        ).drop("size", "rank")
    )
    prefix_df = large_basket_items_df.join(suffix_df, ["basket", "item"], "left_anti")
    prefix_counts_df = prefix_df.groupBy("basket").count()
    (cross_block_pair_count,) = prefix_counts_df.selectExpr(
        "sum(count * count) div 2"
    ).first()
    block_count = F.ceil(F.col("size") / block_size)
    blocked_items_df = items_df.join(
        large_baskets_df, "basket", "left_anti"
    ).withColumn("block", F.lit(0))
    blocked_items_df = blocked_items_df.unionByName(
        prefix_df.select(
            "basket", "item", F.pmod(F.xxhash64("item"), block_count).alias("block")
        )
    )
    blocks_df = _collect_sorted_items(
        _repartition_by_pair_count(
            blocked_items_df, intra_block_pair_count, "basket", "block"
        ),
        "basket",
        "block",
    )

    intra_block_pairs_df = _extend_itemsets(_extend_itemsets(blocks_df, 1), 2).select(
        "item_1", "item_2"
    )
    replicated_blocks_df = blocks_df.filter("block > 0").selectExpr(
        "basket", "explode(sequence(0, block - 1)) AS block", "rest AS visitors"
    )
    joined_blocks_df = replicated_blocks_df.join(blocks_df, ["basket", "block"])
    cross_block_pairs_df = (
        _repartition_by_pair_count(
            joined_blocks_df, cross_block_pair_count, "basket", "visitors", "block"
        )
        .selectExpr("explode(visitors) AS visitor", "rest")
        .selectExpr("visitor", "explode(rest) AS host")
        .selectExpr(
            "least(visitor, host) AS item_1", "greatest(visitor, host) AS item_2"
        )
    )
    candidates_df = materialize(
        _count_sets(intra_block_pairs_df.unionByName(cross_block_pairs_df), 2)
    )

    probes_df = union_all(
        candidates_df.join(
            suffix_df.withColumnRenamed("item", join_key), join_key
        ).selectExpr("item_1", "item_2", "basket", f"{probe_col} AS item")
        for join_key, probe_col in (("item_1", "item_2"), ("item_2", "item_1"))
    )
    suffix_matches_df = (
        probes_df.join(large_basket_items_df, ["basket", "item"], "left_semi")
        .drop("item")
        .distinct()
    )
    partial_counts_df = candidates_df.unionByName(_count_sets(suffix_matches_df, 2))
    return partial_counts_df.groupBy("item_1", "item_2").agg(
        F.sum("baskets").alias("baskets")
    )


def _repartition_by_pair_count(
    df: DataFrame, pair_count: int | None, *partition_cols: str
) -> DataFrame:
    """Size partitions by the expected number of output pairs, which Spark cannot estimate."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, (pair_count or 0) // PAIRS_PER_TASK + 1), *partition_cols
    )


def _frequent_items(items_df: DataFrame, min_baskets: int) -> DataFrame:
    counts_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts_df.filter(F.col("baskets") >= min_baskets)


def _collect_sorted_items(items_df: DataFrame, *group_cols: str) -> DataFrame:
    return items_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )


def _extend_itemsets(occurrences_df: DataFrame, position: int) -> DataFrame:
    """Explode ``rest`` into ``item_<position>``, keeping only the larger items in ``rest``."""
    exploded_df = occurrences_df.selectExpr(
        "*", f"posexplode(rest) AS (_place, item_{position})"
    )
    return exploded_df.withColumn(
        "rest", F.expr("slice(rest, _place + 2, size(rest))")
    ).drop("_place")


def _item_column_names(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _count_sets(occurrences_df: DataFrame, size: int) -> DataFrame:
    return occurrences_df.groupBy(*_item_column_names(size)).agg(
        F.count("*").alias("baskets")
    )
