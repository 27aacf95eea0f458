"""Approximate aggregates from bounded-size sketches, for full-history dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import line_amount, to_price
from starloom.model import views
from starloom.model.calendar import calendar_year
from starloom.model.shops import SOURCE, Shop, ShopTables
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

CUSTOMER_SKETCHES = "monthly_customer_sketches"

# 2^14 HyperLogLog registers: at most 16 KB per month, with a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def monthly_customer_sketches(tables: ShopTables) -> DataFrame:
    """Build a mergeable ``sketch`` of customer IDs on dated documents per source and ``month``."""

    def hash_customer_ids(shop: Shop) -> DataFrame:
        # Hash the IDs so that empty strings, which the sketch would skip, are also counted.
        headers = views.headers(tables, shop).filter(
            "customerid IS NOT NULL AND date IS NOT NULL"
        )
        return headers.selectExpr(
            "trunc(date, 'month') AS month", "xxhash64(customerid) AS buyer"
        )

    by_month = views.union_shops(hash_customer_ids).groupBy(SOURCE, "month")
    return by_month.agg(F.hll_sketch_agg("buyer", SKETCH_BITS).alias("sketch"))


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall by merging monthly sketches."""
    period_expr = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    return (
        sketches.selectExpr(SOURCE, period_expr, "sketch")
        .groupBy(SOURCE, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly customer sketches and estimate active customers per month, year and overall."""
    warehouse = Warehouse.at(spark, target)
    sketches = monthly_customer_sketches(ShopTables.open(spark, data_dir))
    warehouse.replace(CUSTOMER_SKETCHES, sketches)
    return estimate_customers_per_period(warehouse.read(CUSTOMER_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of sale amounts per source and calendar year.

    The sketch uses doubles, so its estimates serve only as thresholds. Each reported value is the
    smallest actual decimal amount at or above its threshold.
    """
    tables = ShopTables.open(spark, data_dir)

    def get_sale_amounts(shop: Shop) -> DataFrame:
        amount = line_amount("quantity", to_price("unitprice")).alias("amount")
        return views.sales(tables, shop).select(calendar_year("date"), amount)

    sales = materialize(views.union_shops(get_sale_amounts)).filter(
        "amount IS NOT NULL"
    )
    keyed_sales = sales.select(F.struct(SOURCE, "year").alias("group"), "amount")
    amount_double = F.col("amount").cast("double")
    probabilities = [percent / 100 for percent in PERCENTILES]
    thresholds = keyed_sales.groupBy("group").agg(
        F.percentile_approx(amount_double, probabilities, QUANTILE_ACCURACY).alias(
            "cuts"
        )
    )
    candidates = (
        F.when(amount_double >= F.col("cuts")[i], F.col("amount"))
        for i in range(len(PERCENTILES))
    )
    # Safe to broadcast: one row of thresholds per shop and calendar year.
    yearly_stats = (
        keyed_sales.join(F.broadcast(thresholds), "group")
        .groupBy("group")
        .agg(
            F.count("*").alias("fact_rows"),
            F.array(*map(F.min, candidates)).alias("amount"),
        )
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(PERCENTILES)).alias("percent"), "amount")
    )
    exploded = yearly_stats.select("group.*", "fact_rows", quantiles)
    return exploded.select(SOURCE, "year", "percent", "fact_rows", "amount")
