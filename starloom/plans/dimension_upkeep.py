"""Dimension maintenance between full refreshes, which reassign keys and discard history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import line_amount, sum_money, to_price
from starloom.model import views
from starloom.model.facts import DimensionLookup
from starloom.model.shops import GOODS, MUSIC, Shop, ShopTables
from starloom.operators.changes import (
    diff_snapshots,
    latest_per_key,
    upsert_dimension,
    build_scd2_history,
)
from starloom.operators.keys import get_next_key, with_surrogate_key
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

BILLING_DIMENSION = "dimcustomer_billing"
ADDRESS_HISTORY = "customer_address_history"
PRODUCT_REGISTER = "dimproduct_register"
EARLY_ARRIVING_SALES = "sales_of_inferred_products"


def upsert_members(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Upsert changes into a dimension table and return its members with the action taken on each.

    The operation is idempotent. See `upsert_dimension` for the merge rules.
    """
    with warehouse.draft() as draft:
        merged = upsert_dimension(
            draft.read(table), changes, natural_key, surrogate_key
        )
        draft.replace(table, merged.drop("previous_key", "action"))
    return merged


def append_missing_members(
    draft: Draft, table: str, members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Append and return new dimension members, assigning the next available surrogate keys.

    ``members`` must be unique on ``natural_key``. Missing columns are filled with nulls. The
    dimension is created if it does not exist.
    """
    if table not in draft.tables:
        inserts = with_surrogate_key(members, surrogate_key)
    else:
        existing = draft.read(table)
        missing = members.join(existing.select(natural_key), natural_key, "left_anti")
        keyed = with_surrogate_key(
            missing, surrogate_key, start=get_next_key(existing, surrogate_key)
        )
        inserts = existing.limit(0).unionByName(keyed, allowMissingColumns=True)
    draft.append(table, inserts)
    return inserts


def diff_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the members a refresh from the ``new`` goods catalogue would add, remove or change."""

    def to_members(catalogue: DataFrame) -> DataFrame:
        return catalogue.select(
            views.natural_id(GOODS, catalogue, "productid").alias("product_id"),
            F.col("productname").alias("name"),
            F.col("categoryid").alias("categorykey"),
        )

    return diff_snapshots(
        to_members(old), to_members(new), "product_id", ["name", "categorykey"]
    )


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each music customer's address from their latest invoice, preserving surrogate keys.

    The first run seeds the dimension from the customer table. Invoiced customers missing from the
    dimension are inserted.
    """
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    if BILLING_DIMENSION not in warehouse.release().tables:
        customers = tables[MUSIC.customers]
        customer_id = views.natural_id(MUSIC, customers, "customerid").alias(
            "customer_id"
        )
        seed = customers.select(customer_id, "address", "city", "country")
        warehouse.replace(BILLING_DIMENSION, with_surrogate_key(seed, "customerkey"))

    invoices = tables[MUSIC.headers]
    billing_addresses = invoices.select(
        views.natural_id(MUSIC, invoices, "customerid").alias("customer_id"),
        views.as_timestamp(invoices, "invoicedate").alias("billed_at"),
        "invoiceid",
        *(
            F.col(f"billing{name}").alias(name)
            for name in ("address", "city", "country")
        ),
    ).filter("customer_id IS NOT NULL AND billed_at IS NOT NULL")
    order_by = ["billed_at", "invoiceid"]
    changes = latest_per_key(billing_addresses, "customer_id", order_by).drop(*order_by)
    merged = upsert_members(
        warehouse, BILLING_DIMENSION, changes, "customer_id", "customerkey"
    )
    return merged.select(
        "customerkey",
        "previous_key",
        "customer_id",
        "address",
        "city",
        "country",
        "action",
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each goods customer's ship-to address from their orders."""
    orders = ShopTables.open(spark, data_dir)[GOODS.headers]
    tracked_cols = ["address", "city", "country"]
    shipments = orders.filter("customerid IS NOT NULL").select(
        "orderid",
        views.natural_id(GOODS, orders, "customerid").alias("customer_id"),
        views.as_timestamp(orders, "orderdate").alias("ordered_at"),
        *(F.col(f"ship{name}").alias(name) for name in tracked_cols),
    )
    events = shipments.filter("ordered_at IS NOT NULL").distinct()
    history = build_scd2_history(
        events, "customer_id", "ordered_at", "orderid", tracked_cols
    )
    flagged = history.selectExpr(
        "* EXCEPT (event_count)",
        "valid_to IS NULL AS is_current",
        "event_count AS order_count",
    )
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(ADDRESS_HISTORY, flagged)
    return warehouse.read(ADDRESS_HISTORY)


def inferred_product_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create inferred members for products that are sold before they appear in the catalogue.

    Members are never deleted from the product register, so its keys are stable. An inferred
    member's name is filled in once the catalogue lists it. The early-arriving sales keyed by this
    run are stored as well. Returns the new inferred members with their sales totals.
    """
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    catalogue = views.union_shops(lambda shop: views.products(tables, shop))

    def append_products(draft: Draft, members: DataFrame) -> DataFrame:
        return append_missing_members(
            draft, PRODUCT_REGISTER, members, "product_id", "productkey"
        )

    def upsert_catalogue(draft: Draft) -> None:
        products = catalogue.select("product_id", "productname")
        if PRODUCT_REGISTER not in draft.tables:
            append_products(draft, products)
            return
        merged = upsert_dimension(
            draft.read(PRODUCT_REGISTER), products, "product_id", "productkey"
        )
        if not merged.filter("action <> 'unchanged'").isEmpty():
            draft.replace(PRODUCT_REGISTER, merged.drop("previous_key", "action"))

    def get_unmatched_sales(lookup: DimensionLookup, shop: Shop) -> DataFrame:
        # Unmatched lines are rare, so filter to them before joining to the headers.
        lines = lookup.add_key(shop, views.lines(tables, shop), "productid")
        unmatched_lines = lines.filter("productid IS NOT NULL AND productkey IS NULL")
        return unmatched_lines.join(views.headers(tables, shop), "document_id").select(
            "document_id",
            views.natural_id(shop, lines, "productid").alias("product_id"),
            date_key("date").alias("datekey"),
            line_amount("quantity", to_price("unitprice")).alias("totalamount"),
        )

    with warehouse.draft() as draft:
        upsert_catalogue(draft)
        lookup = DimensionLookup(
            draft.read(PRODUCT_REGISTER), "product_id", "productkey"
        )
        early_sales = materialize(
            views.union_shops(lambda shop: get_unmatched_sales(lookup, shop))
        )
        inferred = append_products(draft, early_sales.select("product_id").distinct())
        keyed_sales = early_sales.join(
            inferred.select("product_id", "productkey"), "product_id"
        )
        draft.append(EARLY_ARRIVING_SALES, keyed_sales)

    return keyed_sales.groupBy("productkey", "product_id").agg(
        F.min("datekey").alias("first_datekey"),
        F.count("*").alias("fact_rows"),
        sum_money("totalamount").alias("amount"),
    )
