"""Streaming updates to sales tables from orders and line items. Late data is always accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import date_key, parse_day, parse_timestamp
from starloom.functions.money import line_amount, to_price, to_ticks
from starloom.model import views
from starloom.model.facts import (
    FACT_SALES,
    Dimensions,
    resolve_header_keys,
    resolve_sale_keys,
)
from starloom.model.shops import EXTRACT_SCHEMAS, GOODS, MUSIC, ShopTables
from starloom.operators.joins import enrich, join_header
from starloom.operators.keys import with_surrogate_key
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.feeds import Inbox, publish_batches
from starloom.streaming.history import (
    upsert_into_buckets,
    filter_by_batch_ids,
    read_matching_history,
    deduplicate_batch,
)

MUSIC_FACT = "music_factsales"
PAIRED_ORDER_LINES = "paired_order_lines"
DAILY_REVENUE = "daily_category_revenue"
CUSTOMER_LATEST = "customer_latest"

# State tables for the order-to-line join and for order deduplication.
JOIN_STATE_TABLE = "paired_order_lines_held"
COUNTED_ORDERS_TABLE = "customer_latest_orders"


def append_music_facts(
    warehouse: Warehouse,
    lines_inbox: Inbox,
    tables: ShopTables,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming invoice lines to the fact table with consecutive surrogate keys.

    ``tables`` provides the static invoices and dimensions. Lookups are the same as for the batch
    fact table; invoice-level keys are resolved once, when the stream starts.
    """
    dimensions = Dimensions.unkeyed(tables, MUSIC)
    keyed_headers_df = resolve_header_keys(tables, MUSIC, dimensions)
    invoices_df = materialize(keyed_headers_df.sortWithinPartitions("document_id"))
    bookmark_key = f"next_key/{MUSIC_FACT}"

    def append_facts(draft: Draft, batch_df: DataFrame) -> None:
        lines_df = views.as_lines(batch_df, MUSIC)
        sales_df = resolve_sale_keys(
            lines_df,
            filter_by_batch_ids(invoices_df, lines_df, "document_id"),
            MUSIC,
            dimensions.product,
        )
        dimension_keys = (lookup.key for lookup in dimensions.lookups())
        facts_df = sales_df.select(
            "invoicelineid", "datekey", *dimension_keys, "salesquantity", "totalamount"
        )
        start_key = draft.progress.get(bookmark_key, 1)
        row_count = draft.append(
            MUSIC_FACT, with_surrogate_key(facts_df, FACT_SALES.key, start=start_key)
        )
        draft.progress[bookmark_key] = start_key + row_count

    stream_df = lines_inbox.stream(warehouse.spark, EXTRACT_SCHEMAS[MUSIC.lines])
    return publish_batches(stream_df, warehouse, MUSIC_FACT, append_facts, every)


def pair_orders_with_lines(
    warehouse: Warehouse,
    orders_inbox: Inbox,
    lines_inbox: Inbox,
    every: str | None = None,
) -> StreamingQuery:
    """Join the order and line streams, appending each match regardless of arrival order.

    Both matched and unmatched rows stay in the join state, because a duplicate arriving on the
    other side must match again.
    """

    def split_orders_and_lines(state_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        orders_df = state_df.filter("is_order").select(
            "orderid", "customerid", "datekey"
        )
        return orders_df, state_df.filter("NOT is_order").drop("customerid", "datekey")

    def append_pairs(draft: Draft, batch_df: DataFrame) -> None:
        previous_state_df = (
            draft.read(JOIN_STATE_TABLE) if JOIN_STATE_TABLE in draft.tables else None
        )
        draft.append(JOIN_STATE_TABLE, batch_df)
        new_orders_df, new_lines_df = split_orders_and_lines(
            draft.last_appended(JOIN_STATE_TABLE)
        )
        all_orders_df, _ = split_orders_and_lines(draft.read(JOIN_STATE_TABLE))

        # Join new lines to all orders, then old lines to new orders, so each pair is emitted once.
        joined_df = new_lines_df.join(
            filter_by_batch_ids(all_orders_df, new_lines_df, "orderid"), "orderid"
        )
        if previous_state_df is not None:
            _, old_lines_df = split_orders_and_lines(previous_state_df)
            joined_df = joined_df.union(
                filter_by_batch_ids(old_lines_df, new_orders_df, "orderid").join(
                    new_orders_df, "orderid"
                )
            )
        amount = line_amount("quantity", to_price("unitprice")).alias("totalamount")
        columns = ["orderid", "productid", "customerid", "datekey", "quantity", amount]
        draft.append(PAIRED_ORDER_LINES, joined_df.select(columns))

    headers_df = orders_inbox.stream(
        warehouse.spark, EXTRACT_SCHEMAS[GOODS.headers]
    ).select("orderid", "customerid", date_key(parse_day("orderdate")).alias("datekey"))
    lines_df = lines_inbox.stream(warehouse.spark, EXTRACT_SCHEMAS[GOODS.lines]).drop(
        "discount"
    )
    combined_df = headers_df.withColumn("is_order", F.lit(True)).unionByName(
        lines_df.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    sort_columns = {JOIN_STATE_TABLE: "orderid"}
    return publish_batches(
        combined_df, warehouse, PAIRED_ORDER_LINES, append_pairs, every, sort_columns
    )


def maintain_daily_revenue(
    warehouse: Warehouse,
    lines_inbox: Inbox,
    tables: ShopTables,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate incoming order lines into totals per day and category.

    The totals are the only state, so a late line updates its order date's totals at any age.
    """
    grain = ["datekey", "categorykey"]
    orders_df = views.headers(tables, GOODS).select(
        "document_id", date_key("date").alias("datekey")
    )

    def update_totals(draft: Draft, batch_df: DataFrame) -> None:
        lines_df = views.as_lines(batch_df, GOODS)
        enriched_df = enrich(
            lines_df, tables[GOODS.products], "productid", {"categorykey": "categoryid"}
        )
        sales_df = join_header(
            enriched_df,
            filter_by_batch_ids(orders_df, lines_df, "document_id"),
            "document_id",
        )
        priced_df = sales_df.withColumn("price_ticks", to_ticks("unitprice"))
        totals_df = priced_df.groupBy(grain).agg(*views.sale_measures())
        if DAILY_REVENUE in draft.tables:
            combined_df = draft.read(DAILY_REVENUE).unionByName(totals_df)
            totals_df = combined_df.groupBy(grain).agg(*views.rollup_measures())
        draft.replace(DAILY_REVENUE, totals_df)

    stream_df = lines_inbox.stream(warehouse.spark, EXTRACT_SCHEMAS[GOODS.lines])
    return publish_batches(stream_df, warehouse, DAILY_REVENUE, update_totals, every)


def maintain_customer_latest(
    warehouse: Warehouse,
    orders_inbox: Inbox,
    every: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Upsert one row per goods customer: first and last order, latest ship-to and order count.

    Orders are deduplicated first. The latest order is determined by event time, not arrival time.

    The table is partitioned by ``bucket``, a hash of the customer id, and each batch reads and
    rewrites only the buckets containing its customers. The first batch fixes the bucket count;
    for best performance, set ``num_buckets`` higher than the number of customers per batch.
    """
    latest_columns = [
        "last_order_at",
        "last_orderid",
        "shipaddress",
        "shipcity",
        "shipcountry",
    ]

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        customers_df = df.groupBy("customerid").agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max(F.struct(*latest_columns)).alias("latest"),
            F.sum("order_count").alias("order_count"),
        )
        return customers_df.select(
            "customerid", "first_order_at", "latest.*", "order_count"
        )

    def upsert_customers(draft: Draft, batch_df: DataFrame) -> None:
        counted_orders_df = read_matching_history(
            draft, COUNTED_ORDERS_TABLE, batch_df, "last_orderid"
        )
        draft.append(
            COUNTED_ORDERS_TABLE, deduplicate_batch(batch_df, counted_orders_df)
        )
        updates_df = draft.last_appended(COUNTED_ORDERS_TABLE).selectExpr(
            "*", "last_order_at AS first_order_at", "1L AS order_count"
        )
        upsert_into_buckets(
            draft,
            CUSTOMER_LATEST,
            updates_df,
            "customerid",
            aggregate_by_customer,
            num_buckets,
        )

    stream_df = orders_inbox.stream(warehouse.spark, EXTRACT_SCHEMAS[GOODS.headers])
    parsed_df = stream_df.withColumns(
        {
            "last_order_at": parse_timestamp("orderdate"),
            "last_orderid": F.col("orderid"),
        }
    )
    valid_df = parsed_df.filter("customerid IS NOT NULL AND last_order_at IS NOT NULL")
    orders_df = valid_df.select("customerid", *latest_columns)
    sort_columns = {COUNTED_ORDERS_TABLE: "last_orderid"}
    return publish_batches(
        orders_df, warehouse, CUSTOMER_LATEST, upsert_customers, every, sort_columns
    )
