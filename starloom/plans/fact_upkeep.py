"""Incremental loads and backfills that update fact tables without a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import line_amount, sum_money, to_price
from starloom.functions.names import ColumnOrName
from starloom.model import views
from starloom.model.shops import GOODS, SOURCE, Shop, ShopTables
from starloom.operators.joins import (
    distinct_after_join,
    shuffle_hash_if_large,
    join_header,
)
from starloom.operators.keys import split_with_surrogate_key, with_surrogate_key
from starloom.sources.warehouse import ConcurrentChangeError, Draft, Warehouse

log = logging.getLogger(__name__)

FACT_BY_ENTRY = "factsales_by_entry"
FACT_BY_YEAR = "factsales_by_year"


def append_batches(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    surrogate_key: str,
    audit: Callable[[Draft, int], None] | None = None,
) -> list[int]:
    """Append rows missing from the table, one ``batch`` at a time in ascending order.

    The ``surrogate_key`` sequence continues without gaps. Each batch is committed together with
    its source row count and checksum, so an interrupted job is safe to rerun. A batch that has
    since changed is reprocessed and its missing rows, including duplicates, are appended. The load
    is append-only, so a corrected row is treated as a new row.

    ``audit`` is called after each batch is written and can raise to prevent its commit. Returns the
    IDs of the batches that had rows appended.
    """
    release = warehouse.release()
    initial_state = {"batches": [], "next_key": 1}
    state, fingerprints = release.progress.get(
        table, initial_state
    ), _batch_fingerprints(df)
    changed_ids = {
        b
        for b in fingerprints
        if fingerprints[b] != state.get("contents", {}).get(str(b))
    }
    stale_ids = changed_ids.intersection(state["batches"])
    pending = df.filter(F.col("batch").isin(changed_ids - stale_ids))
    if stale_ids:
        in_stale_batch = F.col("batch").isin(stale_ids)
        existing = release.read(table).filter(in_stale_batch).select(df.columns)
        pending = pending.union(df.filter(in_stale_batch).exceptAll(existing))

    batches = split_with_surrogate_key(
        pending, surrogate_key, "batch", start=state["next_key"]
    )
    if not batches and table not in release.tables:
        warehouse.replace(table, with_surrogate_key(pending, surrogate_key))
    for batch_id, batch_df in batches.items():
        with warehouse.draft() as draft:
            if draft.progress.get(table, initial_state) != state:
                raise ConcurrentChangeError(f"another job is appending to {table}")
            rows_written = draft.append(table, batch_df)
            state = {
                "batches": sorted({*state["batches"], batch_id}),
                "contents": state.get("contents", {})
                | {str(batch_id): fingerprints[batch_id]},
                "next_key": state["next_key"] + rows_written,
            }
            if audit:
                audit(draft, batch_id)
            draft.progress[table] = state
        log.info("appended %d rows of batch %d to %s", rows_written, batch_id, table)
    return list(batches)


def _batch_fingerprints(df: DataFrame) -> dict[int, str]:
    """Compute the row count and an order-independent checksum for each batch."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(19,0)"))
    return dict(
        df.groupBy("batch").agg(F.concat_ws("/", F.count("*"), checksum)).collect()
    )


def sales_by_entry_year(tables: ShopTables) -> DataFrame:
    """Return goods sales with the order entry year as ``batch``, or 0 if it is unknown.

    Batching by entry time rather than order date ensures late-arriving orders are loaded.
    """
    orders = views.headers(tables, GOODS)
    batched = orders.withColumn(
        "batch", F.zeroifnull(F.year(views.as_date(orders, "entrytime")))
    )
    hinted_orders = shuffle_hash_if_large(batched, tables.largest_bytes)
    sales = join_header(views.lines(tables, GOODS), hinted_orders, "document_id")
    return _select_fact_columns(GOODS, sales, "batch")


def summarize_batches(fact: DataFrame) -> DataFrame:
    """Return each batch's row count, late rows (dated in an earlier year), amount and key range."""
    return fact.groupBy("batch").agg(
        F.count("*").alias("fact_rows"),
        F.expr("count_if(datekey div 10000 < batch) AS late_rows"),
        sum_money("totalamount").alias("amount"),
        F.min("factsalekey").alias("first_key"),
        F.max("factsalekey").alias("last_key"),
    )


def fact_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load the goods fact table by entry year and return a summary of each year."""
    warehouse = Warehouse.at(spark, target)
    sales = sales_by_entry_year(ShopTables.open(spark, data_dir))
    append_batches(warehouse, FACT_BY_ENTRY, sales, "factsalekey")
    return summarize_batches(warehouse.read(FACT_BY_ENTRY))


def write_sales_by_year(warehouse: Warehouse, tables: ShopTables) -> int:
    """Write all sales as load 1, partitioned by year; undated sales go in the null partition."""
    fact = _build_yearly_load(1, lambda shop: views.sales(tables, shop))
    return warehouse.replace(FACT_BY_YEAR, fact, partition_by="year")


def restate_year(
    warehouse: Warehouse,
    tables: ShopTables,
    year: int,
    load_number: int,
    drop_repeats: bool,
) -> int:
    """Overwrite one year's fact partition from ``tables``, leaving other partitions untouched.

    If ``drop_repeats`` is set, exact duplicate header and line rows are removed.
    """

    def get_sales(shop: Shop) -> DataFrame:
        year_headers = views.headers(tables, shop).filter(F.year("date") == year)
        headers = year_headers.select("document_id", "date", "customerid")
        lines = views.lines(tables, shop)
        if not drop_repeats:
            return join_header(lines, headers, "document_id")
        # Deduplicate lines after the join, when only the target year's lines remain.
        return distinct_after_join(
            join_header(lines, headers.distinct(), "document_id")
        )

    with warehouse.draft() as draft:
        return draft.replace_partition(
            FACT_BY_YEAR, year, _build_yearly_load(load_number, get_sales)
        )


def fact_period_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2023
) -> DataFrame:
    """Backfill one year of the fact table as load 2, deduplicating re-sent source rows.

    The first run starts with a full load. Returns the row count and amount per source, year and
    load.
    """
    tables = ShopTables.open(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    if FACT_BY_YEAR not in warehouse.release().tables:
        write_sales_by_year(warehouse, tables)
    restate_year(warehouse, tables, year, load_number=2, drop_repeats=True)
    return (
        warehouse.read(FACT_BY_YEAR)
        .groupBy(SOURCE, "year", "load_number")
        .agg(F.count("*").alias("fact_rows"), sum_money("totalamount").alias("amount"))
    )


def _build_yearly_load(
    load_number: int, get_sales: Callable[[Shop], DataFrame]
) -> DataFrame:
    load_cols = F.lit(load_number).alias("load_number"), F.year("date").alias("year")
    return views.union_shops(
        lambda shop: _select_fact_columns(shop, get_sales(shop), *load_cols)
    )


def _select_fact_columns(
    shop: Shop, sales: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Select fact columns with natural keys, which unlike surrogate keys survive a refresh."""
    return sales.withColumn("unitprice", to_price("unitprice")).select(
        "document_id",
        date_key("date").alias("datekey"),
        views.natural_id(shop, sales, "customerid").alias("customer_id"),
        views.natural_id(shop, sales, "productid").alias("product_id"),
        "quantity",
        "unitprice",
        line_amount("quantity", "unitprice").alias("totalamount"),
        *extra_cols,
    )
