"""Per-shop sales views with conformed column names, at the grains that reports need.

A *sale* is a line row joined to a header row of the same document, which is the fact table's grain.
Duplicates on either side fan out, and lines without a header are dropped. Each view covers one
shop so that joins use the shop's own compact ids; `union_shops` combines the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.aggregates import sum_or_zero
from starloom.functions.casts import FLOATING_TYPES, try_cast_to_type
from starloom.functions.ids import add_source_prefix
from starloom.functions.money import TOTAL, sum_line_amounts, sum_money, to_ticks
from starloom.functions.names import ColumnOrName, quoted
from starloom.model.shops import SHOPS, SOURCE, Shop, ShopTables
from starloom.operators.joins import enrich, shuffle_hash_if_large, join_header
from starloom.operators.schemas import union_all


def union_shops(build_view: Callable[[Shop], DataFrame]) -> DataFrame:
    """Union a view across all shops, prepending the shop code as ``sourcesystemkey``."""
    return union_all(
        build_view(shop).selectExpr(f"'{shop.code}' AS {SOURCE}", "*") for shop in SHOPS
    )


def as_date(df: DataFrame, column: str) -> Column:
    """Cast a column to date, whether it is a string (in extracts) or a timestamp (once landed)."""
    return try_cast_to_type(F.col(column), dict(df.dtypes)[column], "date")


def as_timestamp(df: DataFrame, column: str) -> Column:
    """Cast a column to ``timestamp_ntz``, accepting the same inputs as `as_date`."""
    return try_cast_to_type(F.col(column), dict(df.dtypes)[column], "timestamp_ntz")


def natural_id(shop: Shop, df: DataFrame, column: str) -> Column:
    """Prefix a source id with the shop code to form a warehouse-wide id, such as ``CHN_42``."""
    return add_source_prefix(
        shop.code, column, integral=dict(df.dtypes)[column] in FLOATING_TYPES
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, adding each key's row count as ``copies``.

    Rows that share a key must be identical. Unused columns are pruned before the shuffle.
    """
    first_exprs = [
        f"first({quoted(name)}) AS {quoted(name)}" for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*map(F.expr, [*first_exprs, "count(*) AS copies"]))


def headers(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return all header rows with conformed ``document_id`` and ``date`` columns."""
    headers_df = tables[shop.headers]
    dated_df = headers_df.withColumn("date", as_date(headers_df, shop.document_date))
    return dated_df.withColumnRenamed(shop.document_id, "document_id")


def lines(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return all line rows, with id columns renamed by `as_lines`."""
    return as_lines(tables[shop.lines], shop)


def as_lines(df: DataFrame, shop: Shop) -> DataFrame:
    """Rename the id columns of a shop's line rows to ``document_id`` and ``productid``."""
    rename_map = {shop.document_id: "document_id", shop.product_id: "productid"}
    return df.withColumnsRenamed(rename_map)


def customers(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return the shop's customers: ``customerid``, ``customer_id`` and ``country``."""
    customers_df = tables[shop.customers]
    customer_id = natural_id(shop, customers_df, "customerid").alias("customer_id")
    return customers_df.select("customerid", customer_id, "country")


def products(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return the products: ``productid``, ``product_id``, ``productname`` and ``group_id``."""
    products_df = tables[shop.products]
    return products_df.select(
        F.col(shop.product_id).alias("productid"),
        natural_id(shop, products_df, shop.product_id).alias("product_id"),
        F.col(shop.product_name).alias("productname"),
        F.col(shop.group_id).alias("group_id"),
    )


def grouped_products(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return `products` with the genre or category name as ``product_group``."""
    groups_df = tables[shop.groups].withColumnRenamed(shop.group_id, "group_id")
    return enrich(
        products(tables, shop),
        groups_df,
        "group_id",
        {"product_group": shop.group_name},
    )


def sales(tables: ShopTables, shop: Shop) -> DataFrame:
    """Join `lines` to `headers`, giving one row per sale with the unit price as ``price_ticks``."""
    headers_df = shuffle_hash_if_large(headers(tables, shop), tables.largest_bytes)
    joined_df = join_header(lines(tables, shop), headers_df, "document_id")
    return joined_df.withColumn("price_ticks", to_ticks("unitprice"))


def sale_measures() -> list[Column]:
    """Return the aggregate expressions for `sales`: ``fact_rows``, ``units`` and ``amount``."""
    return [
        F.count("*").alias("fact_rows"),
        sum_or_zero("quantity").alias("units"),
        sum_line_amounts("quantity", "price_ticks").alias("amount"),
    ]


def rollup_measures() -> list[Column]:
    """Return the aggregate expressions that roll `sale_measures` up to a coarser grain."""
    return [
        sum_or_zero("fact_rows").alias("fact_rows"),
        sum_or_zero("units").alias("units"),
        sum_money("amount").alias("amount"),
    ]


def documents(tables: ShopTables, shop: Shop) -> DataFrame:
    """Return one row per document that has sales, with its `headers` columns and `sale_measures`.

    Both sides are pre-aggregated to one row per document before the shuffle and join, so neither
    a very large document nor a heavily duplicated header causes skew.
    """
    lines_df = lines(tables, shop).withColumn("price_ticks", to_ticks("unitprice"))
    totals_df = lines_df.groupBy("document_id").agg(*sale_measures())
    distinct_headers_df = deduplicate_with_counts(headers(tables, shop), "document_id")
    return join_header(totals_df, distinct_headers_df, "document_id").withColumns(
        {
            "fact_rows": F.expr("fact_rows * copies"),
            "units": F.expr("units * copies"),
            "amount": F.expr(
                f"if(copies = 1, amount, CAST(amount * copies AS {TOTAL}))"
            ),
        }
    )


def all_documents(tables: ShopTables) -> DataFrame:
    """Union both shops' `documents`, keeping the source, ``document_id``, ``date`` and measures."""
    columns = ["document_id", "date", "fact_rows", "units", "amount"]
    return union_shops(lambda shop: documents(tables, shop).select(columns))


def product_totals(
    tables: ShopTables, shop: Shop, *group_cols: ColumnOrName
) -> DataFrame:
    """Aggregate `sale_measures` by ``productid`` and ``group_cols``, ready to join to products."""
    return sales(tables, shop).groupBy("productid", *group_cols).agg(*sale_measures())
