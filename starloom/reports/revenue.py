"""Gross revenue reports by source and time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import iso_week, iso_weekday, month_index
from starloom.functions.money import ratio, sum_money
from starloom.model import views
from starloom.model.calendar import (
    calendar_year,
    date_series,
    build_dim_date,
    in_calendar,
)
from starloom.model.dimensions import DIM_SOURCE_SYSTEM, build_dim_source_system
from starloom.model.shops import SHOPS, SOURCE, Shop, ShopTables
from starloom.sources.warehouse import Warehouse

ACTIVE_WINDOW_DAYS = 28


def revenue_by_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the source dimension and return summary metrics per shop, even those without sales."""
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(DIM_SOURCE_SYSTEM.name, build_dim_source_system(spark))
    totals = (
        views.all_documents(ShopTables.open(spark, data_dir))
        .groupBy(SOURCE)
        .agg(F.count("*").alias("documents"), *views.rollup_measures())
    )
    shops = (
        warehouse.read(DIM_SOURCE_SYSTEM.name).join(totals, SOURCE, "left").fillna(0)
    )
    # collect_list is safe here because there is only one row per shop.
    with_grand_total = shops.selectExpr(
        "collect_list(struct(*)) AS shops", "sum(amount) AS overall"
    )
    return with_grand_total.selectExpr("inline(shops)", "overall").select(
        *shops.columns,
        ratio("amount", "documents").alias("amount_per_document"),
        ratio("amount", "overall").alias("share"),
    )


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and revenue per source and quarter. Totals match the fact table.

    Sales that are undated or outside the calendar have a null year and quarter.
    """
    documents = views.all_documents(ShopTables.open(spark, data_dir))
    dim_date = F.broadcast(
        build_dim_date(spark)
    )  # Safe to broadcast: always 11,323 rows.
    by_quarter = documents.join(dim_date, "date", "left").groupBy(
        SOURCE, "year", "quarter"
    )
    return by_quarter.agg(*views.rollup_measures())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct known customers over source, year and country.

    ``level`` is the grouping ID, a bitmask of rolled-up columns: source = 4, year = 2, country = 1.
    """
    tables = ShopTables.open(spark, data_dir)

    def get_year_country_totals(shop: Shop) -> DataFrame:
        grouped = views.documents(tables, shop).groupBy(
            "customerid", calendar_year("date")
        )
        totals = grouped.agg(*views.rollup_measures())
        # Each customer has one source and country, so counts are additive over both. Year rollups
        # count a customer only in their first year. Each window partition has at most 32 rows.
        is_first_year = (
            F.row_number().over(Window.partitionBy("customerid").orderBy("year")) == 1
        )
        with_country = totals.join(views.customers(tables, shop), "customerid", "left")
        return (
            with_country.withColumn("is_first", is_first_year)
            .groupBy("year", "country")
            .agg(
                *views.rollup_measures(),
                F.count("customer_id").alias("in_year"),
                F.expr(
                    "count_if(is_first AND customer_id IS NOT NULL) AS first_in_year"
                ),
            )
        )

    customer_count = F.when(F.grouping("year") == 1, F.sum("first_in_year")).otherwise(
        F.sum("in_year")
    )
    cube = (
        views.union_shops(get_year_country_totals)
        .cube(SOURCE, "year", "country")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *views.rollup_measures(),
            customer_count.alias("customers"),
        )
    )
    return cube.select(
        "level", SOURCE, "year", "country", "fact_rows", "amount", "customers"
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and YTD revenue per source, with month-over-month and year-over-year growth.

    Growth is null if the comparison month had no revenue; there is no fallback to an earlier month.
    """
    documents = views.all_documents(ShopTables.open(spark, data_dir)).filter(
        in_calendar("date")
    )
    by_month = documents.groupBy(SOURCE, F.trunc("date", "month").alias("month"))
    month_window = Window.partitionBy(SOURCE).orderBy(month_index("month"))

    def compute_growth(lag_months: int) -> Column:
        prior_amount = F.sum("amount").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(F.col("amount") - prior_amount, prior_amount)

    ytd_window = Window.partitionBy(SOURCE, F.year("month")).orderBy("month")
    return by_month.agg(sum_money("amount").alias("amount")).withColumns(
        {
            "year_to_date": F.sum("amount").over(ytd_window),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def daily_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of revenue, rolling sums and active customers per source.

    The 28-day distinct customer count is a running sum of deltas: +1 when a customer becomes
    active and -1 when they become inactive. This avoids exploding each row 28 times.
    """
    tables = ShopTables.open(spark, data_dir)

    def get_daily_deltas(shop: Shop) -> DataFrame:
        documents = views.documents(tables, shop).filter(in_calendar("date"))
        daily_totals = documents.groupBy("customerid", "date").agg(
            F.sum("amount").alias("amount")
        )
        # One row per customer and day, so each window partition has at most 11,323 rows.
        over_clause = "OVER (PARTITION BY customerid ORDER BY date)"
        activity = daily_totals.join(
            views.customers(tables, shop), "customerid", "left"
        ).selectExpr(
            "date",
            "amount",
            "int(customer_id IS NOT NULL) AS known",
            f"datediff(date, lag(date) {over_clause}) <= {ACTIVE_WINDOW_DAYS} AS was_active",
            f"datediff(lead(date) {over_clause}, date) <= {ACTIVE_WINDOW_DAYS} AS stays_active",
        )
        deltas = activity.selectExpr(
            f"""stack(2, date, amount, if(was_active, 0, known),
                         date_add(date, {ACTIVE_WINDOW_DAYS}), NULL, if(stays_active, 0, -known)
            ) AS (date, amount, change)"""
        )
        return deltas.union(date_series(spark).selectExpr("date", "NULL", "0"))

    by_day = (
        views.union_shops(get_daily_deltas)
        .filter(in_calendar("date"))
        .groupBy(SOURCE, "date")
    )
    daily_series = by_day.agg(
        sum_money("amount").alias("amount"), F.sum("change").alias("change")
    )
    date_window = Window.partitionBy(SOURCE).orderBy("date")
    return daily_series.select(
        SOURCE,
        "date",
        "amount",
        F.sum("amount").over(date_window.rowsBetween(-6, 0)).alias("amount_7d"),
        F.sum("amount").over(date_window.rowsBetween(-27, 0)).alias("amount_28d"),
        F.sum("change").over(date_window).alias("customers_28d"),
    )


def weekly_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both shops' total and weekend revenue per ISO week (Monday to Sunday)."""
    documents = views.all_documents(ShopTables.open(spark, data_dir)).filter(
        in_calendar("date")
    )

    def sum_revenue(shop: Shop, suffix: str, date_filter: Column) -> Column:
        filtered_amount = F.when(
            (F.col(SOURCE) == shop.code) & date_filter, F.col("amount")
        )
        return sum_money(filtered_amount).alias(f"{shop.code.lower()}_{suffix}")

    week_start = F.trunc("date", "week").alias("week_start")
    return documents.groupBy(week_start, iso_week("date").alias("week")).agg(
        *(sum_revenue(shop, "amount", F.lit(True)) for shop in SHOPS),
        *(sum_revenue(shop, "weekend", iso_weekday("date") >= 6) for shop in SHOPS),
    )
