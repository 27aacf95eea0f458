"""Key integrity and skew checks. The sources enforce neither primary nor foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model.shops import ShopTables
from starloom.operators.joins import lookup_key
from starloom.operators.keys import find_key_violations
from starloom.operators.schemas import union_all

CANDIDATE_KEYS = {
    "music_invoice": ["invoiceid"],
    "music_invoiceline": ["invoicelineid"],
    "goods_orders": ["orderid"],
    "goods_order_details": ["orderid", "productid"],
    "music_customer": ["email"],
}

# Star schema joins, as (child table, foreign key column, parent table, parent key).
FOREIGN_KEYS = [
    ("music_invoiceline", "invoiceid", "music_invoice", "invoiceid"),
    ("music_invoiceline", "trackid", "music_track", "trackid"),
    ("music_invoice", "customerid", "music_customer", "customerid"),
    ("music_customer", "supportrepid", "music_employee", "employeeid"),
    ("music_track", "genreid", "music_genre", "genreid"),
    ("goods_order_details", "orderid", "goods_orders", "orderid"),
    ("goods_order_details", "productid", "goods_products", "productid"),
    ("goods_orders", "customerid", "goods_customers", "customerid"),
    ("goods_orders", "employeeid", "goods_employees", "employeeid"),
    ("goods_products", "categoryid", "goods_categories", "categoryid"),
]

JOIN_COLUMNS = [
    ("music_invoiceline", "trackid"),
    ("music_invoice", "customerid"),
    ("goods_order_details", "productid"),
    ("goods_orders", "customerid"),
    ("goods_orders", "employeeid"),
]


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate and null values that disqualify each candidate key as a primary key."""
    tables = ShopTables.open(spark, data_dir)
    return union_all(
        find_key_violations(tables[table], key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, key in CANDIDATE_KEYS.items()
    )


def find_orphan_keys(
    df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return non-null ``column`` values not in ``parent_df``, as strings with their ``row_count``.

    Both sides are counted in a single aggregation, which avoids key skew and sorting.
    """
    refs = df.select(F.col(column).alias("id"), F.lit(False).alias("is_known"))
    by_id = (
        refs.union(parent_df.select(key, F.lit(True)))
        .filter("id IS NOT NULL")
        .groupBy("id")
    )
    counts = by_id.agg(
        F.count("*").alias("row_count"), F.bool_or("is_known").alias("is_known")
    )
    missing_id = (
        F.col("id").cast(refs.schema["id"].dataType).cast("string").alias("missing_id")
    )
    return counts.filter("NOT is_known").select(missing_id, "row_count")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values across all star schema joins."""
    tables = ShopTables.open(spark, data_dir)

    def check_foreign_key(
        table: str, column: str, parent_table: str, key: str
    ) -> DataFrame:
        orphans = find_orphan_keys(tables[table], column, tables[parent_table], key)
        return orphans.selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def measure_lookup_fan_out(
    df: DataFrame, join_key: Column, dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Count a dimension lookup's input, output and null-key rows per natural key.

    Rows are pre-aggregated, so the lookup processes each natural key only once.
    """
    counts = df.groupBy(join_key.alias(natural_key)).agg(
        F.count("*").alias("input_rows")
    )
    return (
        lookup_key(counts, dimension, natural_key, natural_key, key)
        .groupBy(natural_key)
        .agg(
            F.max("input_rows").alias("input_rows"),
            F.sum("input_rows").alias("output_rows"),
            F.count_distinct(key).alias("distinct_keys"),
            F.expr(f"sum(if({key} IS NULL, input_rows, 0)) AS null_key_rows"),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values in at least ``share`` of the non-null rows, in one pass with bounded memory.

    All such values are returned, and none below half of ``share``. ``estimated_rows`` comes from
    a frequent-items sketch whose error is less than a tenth of ``share``.
    """
    sketch = f"approx_top_k({column}, {round(2 / share)}, {round(40 / share)}) AS top"
    non_null_df = df.filter(F.col(column).isNotNull())
    return (
        non_null_df.selectExpr(sketch, "count(*) AS total_rows")
        .selectExpr("inline(top)", "total_rows")
        .filter(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .selectExpr(
            "string(item) AS key_value", "count AS estimated_rows", "total_rows"
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot product, customer and employee keys that cause join skew in the source tables."""
    tables = ShopTables.open(spark, data_dir)
    return union_all(
        find_heavy_hitters(tables[table], column, share).selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for table, column in JOIN_COLUMNS
    )
