"""Scalable per-group ranking, running totals and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName
from starloom.operators.slices import SLOT_COLUMN, slice_id, materialize_slices


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit in each task before the shuffle, so no task has to hold a full group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_group_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    total_of: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    If ``total_of`` is given, also add that column's inclusive ``running_total`` and its
    ``group_total``. The column must not contain nulls. Large groups are split across tasks.
    """
    materialized = materialize_slices(df, [*group_by, *order_by])
    sliced = materialized.withColumns(
        {"_group": F.struct(*group_by), "_slice": slice_id()}
    )
    measure = F.col(total_of) if total_of else F.lit(0)

    slice_stats = sliced.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"),
        F.max(SLOT_COLUMN).alias("_last"),
        F.sum(measure).alias("_sum"),
    )
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_slice")
    offsets = slice_stats.select(
        "_group",
        "_slice",
        (F.sum("_rows").over(running_window) - F.col("_last")).alias(
            "_slot_to_position"
        ),
        (F.sum("_sum").over(running_window) - F.col("_sum")).alias("_total_before"),
        F.sum("_rows").over(group_window).alias("group_size"),
        F.sum("_sum").over(group_window).alias("group_total"),
    )

    new_cols = [
        (F.col(SLOT_COLUMN) + F.col("_slot_to_position")).alias("position"),
        "group_size",
    ]
    if total_of:
        slice_sum = F.sum(measure).over(
            Window.partitionBy("_group", "_slice").orderBy(SLOT_COLUMN)
        )
        new_cols += [
            (F.col("_total_before") + slice_sum).alias("running_total"),
            "group_total",
        ]
    return sliced.join(offsets, ["_group", "_slice"], "left").select(
        *df.columns, *new_cols
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``row_count`` and exact quantiles of each group.

    ``fractions`` maps output column names to fractions. For n values, the quantile is the value at
    position ceil(fraction * n). Nulls are ignored, and duplicates are aggregated before sorting.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative_counts = with_group_position(
        counts, group_by, [value_col], total_of="count"
    )

    def quantile(fraction: Fraction) -> Column:
        threshold = F.col("group_total") * fraction.numerator
        return F.min(
            F.when(
                F.col("running_total") * fraction.denominator >= threshold,
                F.col(value_col),
            )
        )

    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("count").alias("row_count"),
        *(quantile(fraction).alias(name) for name, fraction in fractions.items()),
    )
