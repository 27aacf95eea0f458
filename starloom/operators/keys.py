"""Surrogate key generation and primary key validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.aggregates import sum_or_zero
from starloom.functions.casts import INTEGER_TYPES
from starloom.functions.literals import literal_array
from starloom.functions.names import ColumnOrName, column_named
from starloom.operators.schemas import union_all
from starloom.operators.slices import (
    SLOT_COLUMN,
    slice_id,
    materialize_sections,
    materialize_slices,
)
from starloom.session import map_concurrently


class PrimaryKeyError(ValueError):
    """Raised when a primary key has duplicate or null values."""


def with_surrogate_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName] = (), start: int = 1
) -> DataFrame:
    """Prepend a gapless bigint surrogate key column, numbered from ``start``.

    With ``order_by``, keys follow that order and are deterministic. Without it, they follow the
    input order, like an identity column, and require no shuffle.
    """
    return union_with_surrogate_key([df], key, order_by, start)


def union_with_surrogate_key(
    dfs: Sequence[DataFrame],
    key: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
) -> DataFrame:
    """Union DataFrames with one surrogate key sequence, numbering each after the previous one."""

    def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, list[Row]]:
        materialized_df = materialize_slices(df, order_by)
        return materialized_df, _collect_partition_stats(materialized_df)

    return union_all(
        _assign_keys(
            map_concurrently(dfs[0].sparkSession, materialize_with_stats, dfs),
            key,
            start,
        )
    )


def split_with_surrogate_key(
    df: DataFrame, key: str, section_col: str, start: int = 1
) -> dict[Any, DataFrame]:
    """Split rows by a non-null, low-cardinality column, with one key sequence ordered by its value.

    The input is computed once and not shuffled, so each section stays distributed across all tasks.
    """
    materialized_df = materialize_sections(df, section_col)
    stats_by_section = defaultdict(list)
    for stats in _collect_partition_stats(materialized_df, section_col):
        stats_by_section[stats[section_col]].append(stats)
    section_values = sorted(stats_by_section)
    sections = [
        (materialized_df.filter(F.col(section_col) == value), stats_by_section[value])
        for value in section_values
    ]
    return dict(zip(section_values, _assign_keys(sections, key, start)))


def _collect_partition_stats(materialized_df: DataFrame, *group_cols: str) -> list[Row]:
    """Collect the first slot and row count by slice (one per write task) and ``group_cols``."""
    grouped = materialized_df.groupBy(slice_id().alias("slice"), *group_cols)
    return sorted(
        grouped.agg(
            F.min(SLOT_COLUMN).alias("first_slot"), F.count("*").alias("size")
        ).collect()
    )


def _assign_keys(
    dfs_with_stats: Iterable[tuple[DataFrame, list[Row]]], key: str, start: int
) -> list[DataFrame]:
    """Convert slots to consecutive keys by adding a per-slice offset."""
    keyed_dfs = []
    for df, partition_stats in dfs_with_stats:
        offsets = [0] * (partition_stats[-1].slice + 1 if partition_stats else 0)
        for stats in partition_stats:
            offsets[stats.slice] = start - stats.first_slot
            start += stats.size
        offset = literal_array(offsets, "bigint")[slice_id()]
        keyed_dfs.append(
            df.select((offset + F.col(SLOT_COLUMN)).alias(key), "*").drop(SLOT_COLUMN)
        )
    return keyed_dfs


def get_next_key(table: DataFrame, key: str) -> int:
    """Return the table's maximum key plus one, or 1 if the table is empty."""
    return (table.agg(F.max(key)).first()[0] or 0) + 1


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, plus one for all rows with a null in any key column.

    ``key_value`` concatenates the key columns with ``|``. ``distinct_rows`` is 1 when the offending
    rows are exact duplicates, which can safely be deduplicated.
    """
    is_key_complete = reduce(and_, (F.col(name).isNotNull() for name in key_cols))
    key_exprs = [F.when(is_key_complete, F.col(name)).alias(name) for name in key_cols]
    distinct_rows_df = df.groupBy(*map(column_named, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    key_counts_df = distinct_rows_df.groupBy(key_exprs).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts_df.filter(~is_key_complete | (F.col("row_count") > 1)).select(
        F.when(is_key_complete, F.concat_ws("|", *key_cols)).alias("key_value"),
        F.when(is_key_complete, "duplicate").otherwise("null").alias("violation"),
        "row_count",
        "distinct_rows",
    )


def validate_primary_key(df: DataFrame, key: str, table: str) -> None:
    """Raise `PrimaryKeyError` unless ``key`` is non-null and unique."""
    if not _count_keys_by_block(df, key).filter("distinct_keys <> row_count").isEmpty():
        violation = find_key_violations(df.select(key), [key]).first()
        raise PrimaryKeyError(
            f"{table}.{key} is not a primary key: {violation.row_count} row(s) have the value "
            f"{violation.key_value}"
        )


def summarize_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count``, exact ``distinct_keys``, ``min_key`` and ``max_key``."""
    return _count_keys_by_block(df, key).agg(
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("distinct_keys").alias("distinct_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )


def _count_keys_by_block(df: DataFrame, key: str) -> DataFrame:
    """Count keys per block. Integer keys are shuffled as one bitmask per 64 consecutive values."""
    keys_df = df.select(key).toDF("key")
    if keys_df.dtypes[0][1] in INTEGER_TYPES:
        block_expr = "shiftright(key, 6)"
        bit_expr = "shiftleft(1L, int(key & 63))"
    else:
        block_expr = "key"
        bit_expr = "if(key IS NULL, 0L, 1L)"
    return keys_df.groupBy(F.expr(block_expr)).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"bit_count(coalesce(bit_or({bit_expr}), 0)) AS distinct_keys"),
        F.expr("min(key) AS min_key"),
        F.expr("max(key) AS max_key"),
    )
