"""A daily snapshot of unshipped goods orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL, sum_line_amounts, sum_money, to_ticks
from starloom.model import views
from starloom.model.calendar import CALENDAR_START_DATE, CALENDAR_END_DATE
from starloom.model.shops import GOODS, ShopTables
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

ORDER_BACKLOG = "open_order_backlog"


def open_order_backlog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the open order count, amount, overdue count and maximum age per carrier and day.

    An order is open from its order date through the day before it ships, or indefinitely if it
    never ships. To avoid exploding each order into one row per day, orders are aggregated into
    daily deltas, and running totals over those deltas give the backlog on every day.
    """
    deltas = materialize(
        _daily_backlog_deltas(_get_open_orders(ShopTables.open(spark, data_dir)))
    )
    carrier_window = Window.partitionBy("shipvia").orderBy("date")

    # A day's orders are the oldest once all earlier orders have shipped, until they all ship too.
    prior_end = F.max("until").over(
        carrier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = deltas.withColumn(
        "since", F.greatest("date", prior_end, F.lit(CALENDAR_START_DATE))
    )
    open_days = intervals.filter("since < until").selectExpr(
        "shipvia", "date AS oldest", "explode(sequence(since, until - 1)) AS date"
    )

    totals = deltas.unionByName(open_days, allowMissingColumns=True).select(
        "date",
        "shipvia",
        F.sum("orders").over(carrier_window).alias("open_orders"),
        F.sum("amount").over(carrier_window).cast(TOTAL).alias("open_amount"),
        F.sum("overdue").over(carrier_window).alias("overdue_orders"),
        F.datediff("date", "oldest").alias("oldest_days"),
    )
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(ORDER_BACKLOG, totals.filter("oldest_days IS NOT NULL"))
    return warehouse.read(ORDER_BACKLOG)


def _get_open_orders(tables: ShopTables) -> DataFrame:
    """Return orders open over a non-empty range [``date``, ``until``), with their ``amount``."""
    headers = views.headers(tables, GOODS)
    periods = headers.select(
        "document_id",
        "shipvia",
        "date",
        F.least(
            views.as_date(headers, "shippeddate"), F.lit(CALENDAR_END_DATE) + 1
        ).alias("until"),
        views.as_date(headers, "requireddate").alias("due"),
    )
    lines = views.lines(tables, GOODS).withColumn("ticks", to_ticks("unitprice"))
    totals = lines.groupBy("document_id").agg(
        sum_line_amounts("quantity", "ticks").alias("amount")
    )
    orders = views.deduplicate_with_counts(periods, "document_id").filter(
        "date < until"
    )
    return orders.join(totals, "document_id", "left")


def _daily_backlog_deltas(orders: DataFrame) -> DataFrame:
    """Sum backlog deltas per carrier and day, with the latest ``until`` of that day's orders."""
    events = orders.selectExpr(
        "*", "if(due + 1 < until, 1, 0) AS gets_late"
    ).selectExpr(
        "shipvia",
        """stack(3, date, 1, amount, 0, until,
                    greatest(least(due + 1, until), date), 0, NULL, gets_late, NULL,
                    until, -1, -amount, -gets_late, NULL)
           AS (date, orders, amount, overdue, until)""",
    )
    return events.groupBy("shipvia", "date").agg(
        F.sum("orders").alias("orders"),
        sum_money("amount").alias("amount"),
        F.sum("overdue").alias("overdue"),
        F.max("until").alias("until"),
    )
