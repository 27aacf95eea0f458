"""Reconciliation checks of fact table row counts and amounts against the source systems."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.aggregates import sum_or_zero
from starloom.functions.dates import date_key
from starloom.functions.money import (
    sum_line_amounts,
    sum_money,
    to_price,
    to_ticks,
    zero_if_null,
)
from starloom.model import views
from starloom.model.calendar import CALENDAR_START_DATE, in_calendar
from starloom.model.facts import Dimensions, resolve_header_keys
from starloom.model.shops import MUSIC, SOURCE, Shop, ShopTables
from starloom.operators.joins import join_header
from starloom.sources.scratch import materialize

AMOUNT_TOLERANCE = Decimal("0.01")


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per source that are dropped, duplicated or missing a key in the fact table.

    Invariant: ``fact_rows = input_lines - dropped_lines + extra_rows``.
    """
    tables = ShopTables.open(spark, data_dir)

    def sum_metric(name: str, document_expr: str) -> Column:
        return sum_or_zero(F.expr(document_expr)).alias(name)

    def reconcile(shop: Shop) -> DataFrame:
        dimensions = Dimensions.unkeyed(tables, shop)
        lines = dimensions.product.add_key(shop, views.lines(tables, shop), "productid")
        priced_lines = lines.withColumn("price_ticks", to_ticks("unitprice"))
        document_totals = priced_lines.groupBy("document_id").agg(
            *views.sale_measures(),
            F.expr("count_if(product_id IS NULL) AS productless"),
        )
        headers = resolve_header_keys(tables, shop, dimensions).selectExpr(
            "document_id",
            "datekey IS NULL AS undated",
            "customer_id IS NULL AS no_customer",
            "employee_id IS NULL AS no_employee",
        )
        joined = document_totals.withColumnRenamed("fact_rows", "line_count").join(
            views.deduplicate_with_counts(headers, "document_id"), "document_id", "left"
        )
        return joined.agg(
            sum_metric("input_lines", "line_count"),
            sum_metric("dropped_lines", "if(copies IS NULL, line_count, 0)"),
            sum_metric("extra_rows", "line_count * (copies - 1)"),
            sum_metric("fact_rows", "line_count * copies"),
            sum_metric("units", "units * copies"),
            sum_money(F.expr("amount * copies")).alias("amount"),
            sum_metric("null_datekey", "if(undated, line_count * copies, 0)"),
            sum_metric("null_customerkey", "if(no_customer, line_count * copies, 0)"),
            sum_metric("null_employeekey", "if(no_employee, line_count * copies, 0)"),
            sum_metric("null_productkey", "productless * copies"),
        )

    return views.union_shops(reconcile)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize undated and out-of-range sales that an inner join to the date dimension drops."""
    tables = ShopTables.open(spark, data_dir)

    def get_unmatched_documents(shop: Shop) -> DataFrame:
        # Materialize the few unmatched headers so Spark knows their size before shuffling lines.
        headers = views.headers(tables, shop).select("document_id", "date")
        unmatched_headers = materialize(
            headers.filter(~in_calendar("date").eqNullSafe(True))
        )
        sales = join_header(views.lines(tables, shop), unmatched_headers, "document_id")
        priced_sales = sales.withColumn("price_ticks", to_ticks("unitprice"))
        grouped = priced_sales.groupBy(
            F.struct("document_id", "date").alias("document")
        )
        return grouped.agg(*views.sale_measures()).select(
            "document.date", "fact_rows", "amount"
        )

    reason = (
        F.when(F.col("date").isNull(), "undated")
        .when(F.year("date") < CALENDAR_START_DATE.year, "before")
        .otherwise("after")
    )
    by_day = views.union_shops(get_unmatched_documents).groupBy(
        SOURCE, date_key("date").alias("datekey"), reason.alias("reason")
    )
    return by_day.agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count("*").alias("documents"),
        sum_money("amount").alias("amount"),
    )


def invoice_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose total is null or differs from the sum of their lines by over a cent."""
    tables = ShopTables.open(spark, data_dir)
    lines = views.deduplicate_with_counts(tables[MUSIC.lines], "invoicelineid")
    line_totals = (
        lines.withColumn("ticks", to_ticks("unitprice"))
        .groupBy("invoiceid")
        .agg(
            F.count("*").alias("line_count"),
            sum_line_amounts("quantity", "ticks").alias("line_total"),
        )
    )
    invoices = views.deduplicate_with_counts(tables[MUSIC.headers], "invoiceid")
    invoice_totals = invoices.join(line_totals, "invoiceid", "left").select(
        "invoiceid",
        to_price("total").alias("recorded_total"),
        F.zeroifnull("line_count").alias("line_count"),
        zero_if_null("line_total").alias("line_total"),
    )
    difference = F.col("recorded_total") - F.col("line_total")
    return invoice_totals.withColumn("difference", difference).filter(
        ~(F.abs("difference") <= AMOUNT_TOLERANCE).eqNullSafe(True)
    )
