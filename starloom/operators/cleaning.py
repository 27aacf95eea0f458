"""Light cleaning applied to tables during ingestion into the raw layer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import INTEGER_TYPES
from starloom.functions.dates import parse_date_formats, parse_timestamp
from starloom.functions.names import column_named, normalize_name

DATE_TOKENS = ("date", "time")

EPOCH_UNITS_PER_SECOND = {"second": 1, "millisecond": 1_000, "microsecond": 1_000_000}
# Unix epoch seconds at the start of year 1 and of year 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def build_normalized_name_map(names: Iterable[str]) -> dict[str, str]:
    """Map each normalized name to its original, raising `ValueError` on a collision."""
    name_map: dict[str, str] = {}
    for name in names:
        normalized = normalize_name(name)
        if normalized in name_map:
            raise ValueError(
                f"{name_map[normalized]!r} and {name!r} would both be named {normalized!r}"
            )
        name_map[normalized] = name
    return name_map


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    return df.toDF(*build_normalized_name_map(df.columns))


def date_like_columns(
    df: DataFrame,
    tokens: Sequence[str] = DATE_TOKENS,
    dtypes: Sequence[str] = ("string",),
) -> list[str]:
    """Return the columns of the given ``dtypes`` whose name contains any of the ``tokens``.

    This is a substring match, so it also picks up names such as ``updatedby``.
    """
    return [
        name
        for name, dtype in df.dtypes
        if dtype in dtypes and any(token.lower() in name.lower() for token in tokens)
    ]


def coerce_timestamps(
    df: DataFrame,
    tokens: Sequence[str] = DATE_TOKENS,
    layouts: Sequence[str] = (),
    epoch_unit: str | None = None,
) -> DataFrame:
    """Convert the `date_like_columns` to ``timestamp_ntz``; invalid values become null.

    Each value is parsed independently as ISO text, falling back to the date formats in ``layouts``.
    Integer columns are converted from Unix epoch time only if ``epoch_unit`` is given.
    """
    parsed_cols = {}
    for name in date_like_columns(df, tokens):
        raw_col = column_named(name)
        parsed_cols[name] = parse_timestamp(raw_col)
        if layouts:
            fallback = parse_date_formats(raw_col, layouts).cast("timestamp_ntz")
            parsed_cols[name] = F.coalesce(parsed_cols[name], fallback)
    if epoch_unit:
        for name in date_like_columns(df, tokens, INTEGER_TYPES):
            parsed_cols[name] = _from_epoch(
                column_named(name).cast("bigint"), epoch_unit
            )
    return df.withColumns(parsed_cols)


def _from_epoch(epoch_col: Column, unit: str) -> Column:
    units_per_second = EPOCH_UNITS_PER_SECOND[unit]
    in_range = epoch_col.between(
        _FIRST_SECOND * units_per_second, _END_SECOND * units_per_second - 1
    )
    return F.when(
        in_range, F.timestamp_add(unit, epoch_col, F.expr("TIMESTAMP_NTZ '1970-01-01'"))
    )


@dataclass(frozen=True)
class Cleaning:
    """Normalizes column names, then applies `coerce_timestamps`. Supports streaming DataFrames."""

    tokens: Sequence[str] = DATE_TOKENS
    layouts: Sequence[str] = ()
    epoch_unit: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        normalized_df = normalize_columns(df)
        return coerce_timestamps(
            normalized_df, self.tokens, self.layouts, self.epoch_unit
        )
