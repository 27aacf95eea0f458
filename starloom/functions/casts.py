"""Casts that apply SQL column type constraints, which Spark's built-in casts do not enforce."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import parse_day, parse_timestamp

FLOATING_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def length_limit(data_type: str) -> int | None:
    """Return n for ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", data_type)
    return int(match[1]) if match else None


def storage_type(data_type: str) -> str:
    return data_type if length_limit(data_type) is None else "string"


def try_cast_to_type(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value from ``source_type`` to ``target_type``, returning null on failure.

    Strings may exceed ``varchar(n)`` only by trailing spaces, which are truncated; n counts code
    points. Fractional values cast to an integer are rounded, whereas Spark's cast truncates them.
    """
    if source_type == target_type:
        return value
    if (limit := length_limit(target_type)) is not None:
        text = value if source_type == "string" else value.cast("string")
        truncated = F.when(
            F.length(F.rtrim(text)) <= limit, F.substring(text, 1, limit)
        )
        return F.when(F.octet_length(text) <= limit, text).otherwise(truncated)
    if target_type in INTEGER_TYPES and source_type in FLOATING_TYPES:
        return F.rint(value).try_cast(target_type)
    if target_type in INTEGER_TYPES and source_type.startswith("decimal"):
        return F.round(value).try_cast(target_type)
    if source_type == "string" and target_type in ("date", "timestamp_ntz"):
        return parse_day(value) if target_type == "date" else parse_timestamp(value)
    return value.try_cast(target_type)


def is_present(value: Column, data_type: str) -> Column:
    """Return whether the value is neither null nor NaN."""
    return (
        value.isNotNull() & ~F.isnan(value)
        if data_type in FLOATING_TYPES
        else value.isNotNull()
    )


def strict_cast(
    value: Column, source_type: str, target_type: str, label: str
) -> Column:
    """Like `try_cast_to_type`, but an invalid value fails the job with ``label`` in the error."""
    if source_type == target_type:
        return value
    error = F.raise_error(f"{label}: a value does not fit {target_type}")
    return F.coalesce(
        try_cast_to_type(value, source_type, target_type),
        F.when(is_present(value, source_type), error),
    )


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)
