"""Materialized, numbered partitions (slices) for operators that need a global ordering.

A window over an entire table or a very large group runs in a single task. These operators instead
process each slice independently and combine the results using one summary row per slice. Slices
are first written to shared storage so that row placement is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

SLOT_COLUMN = "_slot"

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_OFFSET_BITS = 33


def materialize_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Materialize ``df`` with row IDs in `SLOT_COLUMN` that are consecutive within each slice.

    Without ``order_by`` there is no shuffle. With it, IDs follow the sort order, and rows with
    equal sort keys are still distributed across slices by source partition.
    """
    if order_by:
        tagged = df.withColumn("_origin", F.spark_partition_id())
        repartitioned = tagged.repartitionByRange(*order_by, "_origin").drop("_origin")
        df = repartitioned.sortWithinPartitions(*order_by)
    indexed = df.withColumn(SLOT_COLUMN, F.monotonically_increasing_id())
    return materialize(indexed, options=COMPACT_PARQUET_OPTIONS)


def materialize_sections(df: DataFrame, partition_col: str) -> DataFrame:
    """Like an unordered `materialize_slices`, but partition the output by ``partition_col``.

    Within each slice, rows with the same ``partition_col`` value have consecutive IDs.
    """
    indexed = df.sortWithinPartitions(partition_col).withColumn(
        SLOT_COLUMN, F.monotonically_increasing_id()
    )
    return materialize(
        indexed, partition_by=partition_col, options=COMPACT_PARQUET_OPTIONS
    )


def slice_id() -> Column:
    return F.shiftright(SLOT_COLUMN, _OFFSET_BITS).cast("int")
