"""Invoice- and order-level reports: value percentiles, stratified samples and shipping delays."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import ratio
from starloom.model import views
from starloom.model.calendar import calendar_year
from starloom.model.shops import GOODS, SOURCE, ShopTables
from starloom.operators.ranking import exact_quantiles, with_group_position

PERCENTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
    "max_value": Fraction(1),
}


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact document value percentiles (no interpolation) per source and calendar year."""
    documents = views.all_documents(ShopTables.open(spark, data_dir))
    amounts = documents.select(SOURCE, calendar_year("date"), "amount")
    percentiles = exact_quantiles(amounts, [SOURCE, "year"], "amount", PERCENTILES)
    return percentiles.withColumnRenamed("row_count", "documents")


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) documents per source and year, with sampling weights.

    Documents are ordered by a seeded hash of their ID, so the sample does not depend on
    partitioning or row order.
    """
    documents = views.all_documents(ShopTables.open(spark, data_dir)).select(
        SOURCE, "document_id", F.year("date").alias("year"), "fact_rows", "amount"
    )
    hashed = documents.withColumn("lot", F.xxhash64(F.lit(seed), SOURCE, "document_id"))
    numbered = with_group_position(hashed, [SOURCE, "year"], ["lot", "document_id"])
    sample_size = F.expr(f"(group_size + {one_in - 1}) div {one_in}")
    sample = numbered.filter(F.col("position") <= sample_size)
    return sample.select(
        *documents.columns, ratio("group_size", sample_size).alias("weight")
    )


def get_shipments(tables: ShopTables) -> DataFrame:
    """Return deduplicated, dated goods orders with ``date``, ``due`` and ``shipped`` columns."""
    headers = views.headers(tables, GOODS)
    date_cols = {
        "due": views.as_date(headers, "requireddate"),
        "shipped": views.as_date(headers, "shippeddate"),
    }
    return views.deduplicate_with_counts(
        headers.withColumns(date_cols), "document_id"
    ).filter("date IS NOT NULL")


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to ship and late, unshipped and invalid orders per carrier and order month."""
    orders = get_shipments(ShopTables.open(spark, data_dir))
    lead_times = orders.withColumn(
        "days", F.expr("if(shipped >= date, datediff(shipped, date), NULL)")
    )
    return lead_times.groupBy("shipvia", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("order_count"),
        F.expr("count_if(shipped IS NULL) AS unshipped"),
        F.expr("count_if(shipped < date) AS impossible"),
        F.expr("count_if(shipped >= date AND shipped > due) AS late"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
