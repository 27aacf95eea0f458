"""Product sales reports. Sales are aggregated per product before joining to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    TOTAL,
    line_amount,
    ratio,
    sum_line_amounts,
    sum_money,
    to_price,
)
from starloom.model import views
from starloom.model.calendar import calendar_year, in_calendar
from starloom.model.shops import GOODS, SOURCE, Shop, ShopTables
from starloom.operators.joins import enrich
from starloom.operators.ranking import top_k, with_group_position


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` known products by revenue per source and calendar year."""
    tables = ShopTables.open(spark, data_dir)

    def get_yearly_totals(shop: Shop) -> DataFrame:
        grouped = views.sales(tables, shop).groupBy(
            "productid", F.year("date").alias("year")
        )
        # Filter after aggregating: filtering first would reparse every date to drop very few rows.
        totals = grouped.agg(
            *views.sale_measures(), in_calendar(F.max("date")).alias("counts")
        )
        return totals.filter("counts").join(views.products(tables, shop), "productid")

    ranked = top_k(
        views.union_shops(get_yearly_totals),
        [SOURCE, "year"],
        [F.desc("amount"), "product_id"],
        k,
    )
    return ranked.select(
        SOURCE, "year", "rank", "product_id", "productname", "units", "amount"
    )


def product_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue, products sold and share of source revenue per genre or category."""
    tables = ShopTables.open(spark, data_dir)

    def get_yearly_totals(shop: Shop) -> DataFrame:
        totals = views.product_totals(tables, shop, calendar_year("date"))
        return totals.join(views.grouped_products(tables, shop), "productid", "left")

    grouped = views.union_shops(get_yearly_totals).groupBy(
        SOURCE, "year", "product_group"
    )
    totals = grouped.agg(
        F.count("product_id").alias("products"), *views.rollup_measures()
    )
    year_total = F.sum("amount").over(Window.partitionBy(SOURCE, "year"))
    return totals.drop("fact_rows").withColumn("share", ratio("amount", year_total))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue within each source and assign ABC classes.

    Class is A if higher-ranked products total under 80% of revenue, B if under 95%, otherwise C.
    """
    tables = ShopTables.open(spark, data_dir)

    def get_product_revenue(shop: Shop) -> DataFrame:
        totals = views.product_totals(tables, shop).filter("amount > 0")
        return totals.join(views.products(tables, shop), "productid").select(
            "product_id", "amount"
        )

    order_by = [F.desc("amount"), "product_id"]
    return with_group_position(
        views.union_shops(get_product_revenue), [SOURCE], order_by, "amount"
    ).selectExpr(
        "product_id",
        "amount",
        "position AS rank",
        "running_total AS cumulative_amount",
        """CASE WHEN (running_total - amount) * 100 < group_total * 80 THEN 'A'
                WHEN (running_total - amount) * 100 < group_total * 95 THEN 'B'
                ELSE 'C' END AS abc_class""",
    )


def unsold_products(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return products with no sales in ``year``, along with their last sale date before it."""
    tables = ShopTables.open(spark, data_dir)

    def find_unsold(shop: Shop) -> DataFrame:
        sales_history = (
            views.sales(tables, shop)
            .groupBy("productid")
            .agg(
                F.count_if(F.year("date") == year).alias("sales_in_year"),
                F.max(F.when(F.year("date") < year, F.col("date"))).alias("last_sold"),
            )
        )
        products = views.products(tables, shop).join(sales_history, "productid", "left")
        return products.filter("coalesce(sales_in_year, 0) = 0")

    return views.union_shops(find_unsold).selectExpr(
        "product_id", "last_sold", "sales_in_year IS NULL AS never_sold"
    )


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, discounts and net revenue for goods per year and category.

    Each sale's discount amount is rounded to four decimal places before summing.
    """
    tables = ShopTables.open(spark, data_dir)
    sales = views.sales(tables, GOODS).withColumn("rate", to_price("discount"))
    # Apply the rate's integer and fractional parts separately to avoid decimal precision loss.
    amount = line_amount("quantity", to_price("unitprice"))
    rate_integer = F.col("rate").cast("bigint")
    rate_fraction = (F.col("rate") - rate_integer).cast("decimal(4,4)")
    priced_sales = sales.withColumn("amount", F.when(F.col("rate") != 0, amount))
    discount_amount = (F.col("amount") * rate_fraction).cast(TOTAL) + F.col(
        "amount"
    ) * rate_integer

    product_totals = priced_sales.groupBy(
        "productid", F.year("date").alias("year")
    ).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.col("rate") > 0).alias("discounted_rows"),
        sum_line_amounts("quantity", "price_ticks").alias("gross"),
        F.sum(discount_amount).alias("rebate"),
    )
    products = tables[GOODS.products]
    with_category = enrich(
        product_totals, products, "productid", {"categorykey": "categoryid"}
    )
    totals = with_category.groupBy("year", "categorykey").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("discounted_rows").alias("discounted_rows"),
        sum_money("gross").alias("gross"),
        sum_money("rebate").alias("rebate"),
    )
    return totals.withColumn("net", F.col("gross") - F.col("rebate"))
