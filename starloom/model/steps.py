"""Intermediate star schema results exposed as tables, for tracing a value back to its source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts
from starloom.model import views
from starloom.model.calendar import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_dim_date,
)
from starloom.model.dimensions import stage_dim_customer
from starloom.model.facts import Dimensions, resolve_header_keys, with_measures
from starloom.model.shops import MUSIC, SOURCE, Shop, ShopTables
from starloom.sources.scratch import materialize_with_metrics


def paired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both shops' sales with their natural keys, before any dimension lookup."""
    tables = ShopTables.open(spark, data_dir)

    def build_shop_sales(shop: Shop) -> DataFrame:
        sales_df = with_measures(views.sales(tables, shop))
        return sales_df.select(
            "document_id",
            date_key("date").alias("datekey"),
            views.natural_id(shop, sales_df, "customerid").alias("customer_id"),
            views.natural_id(shop, sales_df, "productid").alias("product_id"),
            "salesquantity",
            "unitprice",
            "totalamount",
        )

    return views.union_shops(build_shop_sales)


def conformed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both shops' customers in the dimension schema, before length limits are enforced."""
    return stage_dim_customer(ShopTables.open(spark, data_dir))


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track and goods product with the id and name of its genre or category."""
    tables = ShopTables.open(spark, data_dir)
    catalogue_df = views.union_shops(lambda shop: views.grouped_products(tables, shop))
    return catalogue_df.select(
        SOURCE, "product_id", "productname", "group_id", "product_group"
    )


def credited_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice row with its customer and that customer's support rep."""
    tables = ShopTables.open(spark, data_dir)
    invoices_df = resolve_header_keys(tables, MUSIC, Dimensions.unkeyed(tables, MUSIC))
    return invoices_df.withColumnRenamed("document_id", "invoiceid")


def document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every header row with its date attributes, even outside the date dimension's range."""
    header_dates_df = _header_dates(ShopTables.open(spark, data_dir))
    return header_dates_df.select(
        "*", date_key("date").alias("datekey"), *date_parts("date")
    )


def covering_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension extended to cover all document dates, with daily header counts."""
    header_dates_df = _header_dates(ShopTables.open(spark, data_dir))
    daily_counts_df, bounds = materialize_with_metrics(
        header_dates_df.groupBy("date").agg(F.count("*").alias("header_rows")),
        first=F.least(F.min("date"), F.lit(CALENDAR_START_DATE)).cast("string"),
        last=F.greatest(F.max("date"), F.lit(CALENDAR_END_DATE)).cast("string"),
    )
    calendar_df = build_dim_date(
        spark, *map(date.fromisoformat, (bounds["first"], bounds["last"]))
    )
    joined_df = calendar_df.join(daily_counts_df, "date", "left").fillna(
        {"header_rows": 0}
    )
    return joined_df.select(*calendar_df.columns, "header_rows")


def _header_dates(tables: ShopTables) -> DataFrame:
    return views.union_shops(
        lambda shop: views.headers(tables, shop).select("document_id", "date")
    )
