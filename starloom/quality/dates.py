"""Checks for unparseable date strings and late-arriving documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_day, parse_date_formats
from starloom.functions.names import column_named
from starloom.model import views
from starloom.model.shops import SOURCE, Shop, ShopTables
from starloom.operators.cleaning import date_like_columns
from starloom.operators.schemas import union_all

TABLES_WITH_DATE_STRINGS = (
    "music_invoice",
    "music_employee",
    "goods_orders",
    "goods_employees",
    "goods_products",
)
RECOVERABLE_DATE_FORMATS = ("MM/DD/YYYY", "YYYYMMDD")


def find_unparseable_values(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``raw_value`` for each date string that ingestion would null."""
    columns = date_like_columns(df)
    if not columns:
        raise ValueError(
            "the table has no date text; check the extract, not the landed table"
        )
    unpivoted = df.unpivot(
        [], list(map(column_named, columns)), "column_name", "raw_value"
    )
    return unpivoted.filter(
        F.col("raw_value").isNotNull() & parse_day("raw_value").isNull()
    )


def date_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that date parsing silently nulls, and try fallback formats on them."""
    tables = ShopTables.open(spark, data_dir)
    rejects = union_all(
        find_unparseable_values(tables[table]).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in TABLES_WITH_DATE_STRINGS
    )
    counts = rejects.groupBy(rejects.columns).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "recovered", parse_date_formats("raw_value", RECOVERABLE_DATE_FORMATS)
    )


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document entry lag per source and month, to size a load's lookback window."""
    tables = ShopTables.open(spark, data_dir)

    def get_entry_dates(shop: Shop) -> DataFrame:
        df = views.headers(tables, shop)
        dates = df.select(
            "document_id", "date", views.as_date(df, "entrytime").alias("entered")
        )
        return views.deduplicate_with_counts(dates, "document_id")

    documents = views.union_shops(get_entry_dates).filter("date IS NOT NULL")
    return documents.groupBy(SOURCE, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("documents"),
        F.expr("count_if(entered IS NULL) AS unknown_lag"),
        F.expr("count_if(datediff(entered, date) > 1) AS late"),
        F.expr("count_if(entered > last_day(date)) AS after_month_end"),
        F.expr("max(datediff(entered, date)) AS max_lag_days"),
    )
