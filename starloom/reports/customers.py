"""Customer reports: revenue rankings, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.money import TOTAL, ratio, sum_money
from starloom.functions.text import folded
from starloom.model import views
from starloom.model.calendar import in_calendar
from starloom.model.shops import SOURCE, Shop, ShopTables
from starloom.operators.ranking import exact_quantiles, top_k
from starloom.sources.scratch import materialize

SCORING_DATE = date(2025, 1, 1)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` known customers by revenue per source and normalized country."""
    tables = ShopTables.open(spark, data_dir)

    def get_customer_totals(shop: Shop) -> DataFrame:
        totals = (
            views.documents(tables, shop)
            .groupBy("customerid")
            .agg(F.count("*").alias("documents"), sum_money("amount").alias("amount"))
        )
        matched = totals.join(views.customers(tables, shop), "customerid").drop(
            "customerid"
        )
        return matched.withColumn("country", folded("country"))

    order_by = [F.desc("amount"), "customer_id"]
    ranked = top_k(
        views.union_shops(get_customer_totals), [SOURCE, "country"], order_by, k
    )
    return ranked.select(
        SOURCE, "country", "rank", "customer_id", "documents", "amount"
    )


def compute_rfm(tables: ShopTables, as_of: date = SCORING_DATE) -> DataFrame:
    """Compute recency, frequency and revenue per known customer from sales before ``as_of``."""

    def compute_measures(shop: Shop) -> DataFrame:
        prior_documents = views.documents(tables, shop).filter(F.col("date") < as_of)
        totals = prior_documents.groupBy("customerid").agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_money("amount").alias("amount"),
        )
        matched = totals.join(views.customers(tables, shop), "customerid")
        return matched.select("customer_id", "recency_days", "frequency", "amount")

    return views.union_shops(compute_measures)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and revenue within their source.

    A score is 1 plus the number of quintile boundaries that the customer strictly exceeds, or one
    extra point for each full 20% of the source's customers with a strictly worse value. Comparing
    against boundaries avoids sorting the customers and gives tied values the same score.
    """
    customers = materialize(compute_rfm(ShopTables.open(spark, data_dir), as_of))
    metrics = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "amount"}
    probabilities = {f"fifth_{n}": Fraction(n, 5) for n in range(1, 5)}

    stack_args = ", ".join(
        f"'{score}', CAST({expr} AS {TOTAL})" for score, expr in metrics.items()
    )
    stacked = customers.selectExpr(
        SOURCE, f"stack({len(metrics)}, {stack_args}) AS (score, merit)"
    )
    quintiles = exact_quantiles(stacked, [SOURCE, "score"], "merit", probabilities)
    pivoted = quintiles.groupBy(SOURCE).pivot("score", list(metrics))
    boundaries = pivoted.agg(F.first(F.array(*probabilities)))

    score_exprs = (
        f"1 + size(filter({score}, boundary -> {expr} > boundary)) AS {score}"
        for score, expr in metrics.items()
    )
    joined = customers.join(
        F.broadcast(boundaries), SOURCE
    )  # Safe to broadcast: one row per shop.
    return joined.selectExpr(
        "customer_id", "recency_days", "frequency", "amount", *score_exprs
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    tables = ShopTables.open(spark, data_dir)

    def get_active_months(shop: Shop) -> DataFrame:
        documents = views.documents(tables, shop).filter(in_calendar("date"))
        months = documents.select(
            "customerid", F.trunc("date", "month").alias("month")
        ).distinct()
        matched = months.join(views.customers(tables, shop), "customerid", "left_semi")
        # Each window partition has at most 372 rows, one per calendar month.
        cohort = F.min("month").over(Window.partitionBy("customerid"))
        return matched.select("month", cohort.alias("cohort"))

    months_since = (month_index("month") - month_index("cohort")).alias("months_since")
    by_cohort_month = views.union_shops(get_active_months).groupBy(
        SOURCE, "cohort", months_since
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy(SOURCE, "cohort"))
    return (
        by_cohort_month.agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_customers", "cohort_size"))
    )
