"""Streaming ingestion of extracts into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.operators.cleaning import Cleaning
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.feeds import Inbox, publish_batches
from starloom.streaming.history import read_matching_history, deduplicate_batch


def land_stream(
    warehouse: Warehouse,
    table: str,
    inbox: Inbox,
    schema: StructType | str,
    cleaner: Cleaning = Cleaning(),
    every: str | None = None,
) -> StreamingQuery:
    """Append all incoming rows to a raw table, applying the same cleaning as a batch load."""
    cleaned_df = cleaner.apply(inbox.stream(warehouse.spark, schema))
    return publish_batches(cleaned_df, warehouse, table, every=every)


def land_deduplicated_stream(
    warehouse: Warehouse,
    table: str,
    inbox: Inbox,
    schema: StructType | str,
    id_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming rows, deduplicating on all columns against the table's full history.

    ``id_column`` is only used to prune the history lookup and works best if it increases over time.
    """

    def append_new_rows(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(
            table,
            deduplicate_batch(
                batch_df, read_matching_history(draft, table, batch_df, id_column)
            ),
        )

    stream_df = inbox.stream(warehouse.spark, schema)
    return publish_batches(
        stream_df, warehouse, table, append_new_rows, every, {table: id_column}
    )
