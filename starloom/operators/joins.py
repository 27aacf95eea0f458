"""Join helpers for dimensional loads.

The joins never force a broadcast, since header and dimension tables grow over time: Spark
broadcasts a side only when it is small enough. Otherwise both sides feed the join directly from a
shuffle, the plan shape that adaptive query execution (AQE) needs to split a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column
from starloom.session import is_large_table

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def shuffle_hash_if_large(headers_df: DataFrame, table_bytes: int) -> DataFrame:
    """Hint a shuffled hash join on the headers if `is_large_table` holds for the larger side.

    Each task then hashes only its partition of the headers and streams the lines without sorting.
    Unlike the settings from `get_session_for_size`, the hint still applies when the DataFrame is
    used in another session. It prevents a broadcast, so use it for full tables, not small subsets.
    """
    return (
        headers_df.hint("shuffle_hash") if is_large_table(table_bytes) else headers_df
    )


def join_header(lines_df: DataFrame, headers_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join lines to headers. Duplicates on either side fan out; orphan lines are dropped."""
    return lines_df.join(headers_df, join_key)


def enrich(
    df: DataFrame, lookup_df: DataFrame, join_key: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Left-join columns from a lookup table; ``column_map`` maps output names to lookup names."""
    lookup_cols = [
        F.col(source_name).alias(name) for name, source_name in column_map.items()
    ]
    return df.join(lookup_df.select(join_key, *lookup_cols), join_key, "left")


def lookup_key(
    df: DataFrame,
    dimension_df: DataFrame,
    source_id: ColumnOrName,
    member_id: ColumnOrName,
    *keys: str,
) -> DataFrame:
    """Add ``keys`` from the dimension member whose ``member_id`` matches the row's ``source_id``.

    Unmatched rows are kept with null keys. The dimension is not deduplicated, so duplicate ids
    fan out the matching rows.
    """
    members_df = dimension_df.select(as_column(member_id).alias("_member"), *keys)
    return df.join(members_df, as_column(source_id) == F.col("_member"), "left").drop(
        "_member"
    )


def lookup_key_via(
    df: DataFrame,
    bridge_df: DataFrame,
    join_key: str,
    dimension_df: DataFrame,
    bridge_id: ColumnOrName,
    member_id: ColumnOrName,
    key: str,
) -> DataFrame:
    """Look up a dimension key as in `lookup_key`, through a bridge table joined on ``join_key``.

    The bridge is joined to the dimension first, so the large input is joined only once.
    """
    bridge_ids_df = bridge_df.select(join_key, as_column(bridge_id).alias("_hop"))
    key_map_df = lookup_key(bridge_ids_df, dimension_df, "_hop", member_id, key).select(
        join_key, key
    )
    return df.join(key_map_df, join_key, "left")


def distinct_after_join(df: DataFrame) -> DataFrame:
    """Deduplicate a join result, shuffling on the entire row.

    A plain ``distinct`` would reuse the join's partitioning and leave a hot key in one task.
    """
    return df.select(F.struct("*").alias("_row")).distinct().select("_row.*")


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window function.

    Rows with a null in ``group_cols`` get nulls. ``df`` is read twice, so it should be cheap to
    compute.
    """
    # Grouping by a struct forces Spark to reshuffle the small aggregate for the join. Reusing the
    # aggregate's partitioning would prevent AQE from splitting a skewed group.
    grouped = df.groupBy(F.struct(*group_cols).alias("_group"))
    aggregated_df = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return df.join(
        aggregated_df.select("_group.*", *aggregates), list(group_cols), "left"
    )
