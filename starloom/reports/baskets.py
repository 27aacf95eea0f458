"""Market basket analysis for cross-selling and product bundles."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import views
from starloom.model.shops import GOODS, MUSIC, Shop, ShopTables
from starloom.operators.baskets import frequent_pairs, frequent_itemsets
from starloom.sources.scratch import materialize


def tracks_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return track pairs that co-occur on at least ``min_baskets`` invoices, with their lift."""
    items, basket_count = _basket_items(ShopTables.open(spark, data_dir), MUSIC)
    pairs = frequent_pairs(items, min_baskets)
    track_pairs = pairs.toDF("track_a", "track_b", "baskets", "baskets_a", "baskets_b")
    lift = F.expr(f"double(baskets) * {basket_count} / (double(baskets_a) * baskets_b)")
    return track_pairs.withColumn("lift", lift)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets in goods orders that meet both ``min_baskets`` and ``min_support``."""
    items, basket_count = _basket_items(ShopTables.open(spark, data_dir), GOODS)
    threshold = max(min_baskets, math.ceil(min_support * basket_count))
    return frequent_itemsets(items, threshold, max_size).selectExpr(
        "array_join(items, ',') AS products",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {basket_count} AS support",
    )


def _basket_items(tables: ShopTables, shop: Shop) -> tuple[DataFrame, int]:
    """Return distinct (basket, item) rows and the basket count, with one basket per document ID."""
    lines = views.lines(tables, shop).selectExpr(
        "document_id AS basket", "productid AS item"
    )
    items = materialize(lines.dropna().distinct())
    return items, items.select("basket").distinct().count()
