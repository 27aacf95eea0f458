"""Streaming state persisted across micro-batches.

These jobs accept arbitrarily late data, so state can never be evicted. A state store would have
to hold the full history on the executors. State is kept in warehouse tables instead, published
with each batch and compacted in id order. Each batch reads only the id ranges it references, so
Parquet statistics skip the remaining data, and only rows with matching ids are shuffled. The
joins run as batch joins, which lets Spark split skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import INTEGER_TYPES
from starloom.functions.names import column_named
from starloom.operators.joins import broadcast_if_small
from starloom.sources.warehouse import Draft, Release


def read_matching_history(
    release: Release, table: str, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Read the rows of a table whose id appears in the batch, selecting the batch's columns."""
    if table not in release.tables:
        return batch_df.limit(0)
    return filter_by_batch_ids(
        release.read(table).select(batch_df.columns), batch_df, id_column
    )


def filter_by_batch_ids(
    history_df: DataFrame, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the history rows whose id appears in the batch, using null-safe equality.

    The history is prefiltered on id ranges, built by grouping the batch's ids by the order of
    magnitude of their distance from the median. This gives at most 131 ranges and isolates outliers.
    """
    ids_df = batch_df.select(column_named(id_column).alias("_id"))
    numeric_id = (
        F.col("_id").cast("double")
        if ids_df.dtypes[0][1] in INTEGER_TYPES
        else F.lit(0.0)
    )
    distance = numeric_id - F.lit(
        ids_df.agg(F.percentile_approx(numeric_id, 0.5)).first()[0]
    )
    magnitude = F.signum(distance) * F.floor(F.log2(1 + F.abs(distance)))
    id_ranges = (
        ids_df.groupBy(magnitude)
        .agg(F.min("_id"), F.max("_id"), F.count("*"))
        .collect()
    )

    history_id = column_named(id_column)
    range_predicates = (history_id.between(low, high) for _, low, high, _ in id_ranges)
    candidates_df = history_df.filter(
        reduce(or_, range_predicates, history_id.isNull())
    )
    distinct_ids_df = broadcast_if_small(
        ids_df.distinct(), sum(count for *_, count in id_ranges)
    )
    return candidates_df.join(
        distinct_ids_df, history_id.eqNullSafe(F.col("_id")), "left_semi"
    )


def deduplicate_batch(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the distinct batch rows not in ``history_df``. Null equals null and NaN equals NaN.

    Uses a single aggregation, so heavily duplicated rows are combined before the shuffle.
    """
    tagged_df = batch_df.withColumn("_new", F.lit(True)).union(
        history_df.withColumn("_new", F.lit(False))
    )
    distinct_df = tagged_df.groupBy(batch_df.columns).agg(F.every("_new").alias("_new"))
    return distinct_df.filter("_new").drop("_new")


def upsert_into_buckets(
    draft: Draft,
    table: str,
    updates_df: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    num_buckets: int,
) -> None:
    """Upsert ``updates_df`` into a table by ``key``, rewriting only the affected hash buckets.

    ``merge`` reduces existing and new rows to one row per key. The bucket count is fixed by the
    table's first upsert.
    """
    is_bucketed = f"buckets/{table}" in draft.progress
    num_buckets = draft.progress.setdefault(f"buckets/{table}", num_buckets)
    bucket_col = F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int").alias("bucket")

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        merged_df = merge(existing_df.drop("bucket").unionByName(updates_df))
        return merged_df.select("*", bucket_col).hint("rebalance", "bucket")

    if is_bucketed:
        affected_buckets = [
            bucket for (bucket,) in updates_df.select(bucket_col).distinct().collect()
        ]
        existing_df = draft.read(table).filter(F.col("bucket").isin(affected_buckets))
        draft.replace_partitions(table, affected_buckets, merge_updates(existing_df))
    else:
        existing_df = (
            draft.read(table) if table in draft.tables else updates_df.limit(0)
        )
        draft.replace(table, merge_updates(existing_df), partition_by="bucket")
