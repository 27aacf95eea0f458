"""Aggregates that return 0 instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum integers as a bigint, ignoring nulls and defaulting to 0."""
    return F.coalesce(F.sum(value), F.lit(0))
