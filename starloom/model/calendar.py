"""The date dimension and the range of years it covers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts
from starloom.functions.names import ColumnOrName
from starloom.operators.schemas import TableSpec

CALENDAR_START_DATE = date(2000, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)

DIM_DATE = TableSpec(
    "dimdate",
    {
        "datekey": "int",
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "week": "int",
        "day": "int",
        "dayofweek": "int",
    },
    key="datekey",
)


def date_series(
    spark: SparkSession,
    start: date = CALENDAR_START_DATE,
    end: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Return one ``date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{start.isoformat()}', int(id)) AS date")


def build_dim_date(
    spark: SparkSession,
    start: date = CALENDAR_START_DATE,
    end: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the date dimension. ``year`` is the calendar year although ``week`` is the ISO week."""
    dates = date_series(spark, start, end)
    return dates.select(date_key("date").alias("datekey"), "date", *date_parts("date"))


def in_calendar(date_col: ColumnOrName) -> Column:
    """Check whether a date is in the date dimension's range, without a join."""
    return F.year(date_col).between(CALENDAR_START_DATE.year, CALENDAR_END_DATE.year)


def calendar_year(date_col: ColumnOrName) -> Column:
    """Return the ``year``, or null if out of range, as a left join to the date dimension would."""
    return F.when(in_calendar(date_col), F.year(date_col)).alias("year")
