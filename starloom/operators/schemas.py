"""Table specifications and helpers for conforming DataFrames to their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import (
    is_present,
    storage_type,
    strict_cast,
    try_cast_to_type,
)
from starloom.functions.names import ColumnOrName, as_column, column_named


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns with their SQL types, and optional primary key."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None

    def without_key(self) -> TableSpec:
        """Return the spec without its primary key, for loads that generate the key later."""
        return TableSpec(
            self.name, {n: t for n, t in self.columns.items() if n != self.key}
        )


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    mapping: Mapping[str, ColumnOrName | None] | None = None,
) -> DataFrame:
    """Select the columns of ``spec`` in declared order, without validating values.

    ``mapping`` gives the source of each target column, with None producing a typed null. Unmapped
    columns are selected by name.
    """
    columns = []
    for name, sql_type in spec.columns.items():
        source = mapping[name] if mapping and name in mapping else column_named(name)
        value = (
            F.lit(None).cast(storage_type(sql_type))
            if source is None
            else as_column(source)
        )
        columns.append(value.alias(name))
    return df.select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast ``df`` to ``spec`` with the semantics of an INSERT into named columns.

    Missing columns are filled with nulls. A value that overflows or is too long fails the job with
    an error naming the table and column.
    """
    if unknown_cols := [name for name in df.columns if name not in spec.columns]:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_cols)}")
    mapping: dict[str, Column | None] = dict.fromkeys(spec.columns)
    for name, source_type in df.dtypes:
        label = f"{spec.name}.{name}"
        mapping[name] = strict_cast(
            column_named(name), source_type, spec.columns[name], label
        )
    return conform_to_schema(df, spec, mapping)


def try_cast_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a cast expression for each ``spec`` column in ``df``; invalid values become null."""
    source_types = dict(df.dtypes)
    return {
        name: try_cast_to_type(column_named(name), source_types[name], sql_type)
        for name, sql_type in spec.columns.items()
        if name in source_types
    }


def schema_violations(df: DataFrame, spec: TableSpec) -> Column:
    """List each row's columns that would fail `enforce_schema`, comma-separated (empty if none)."""
    source_types = dict(df.dtypes)
    violations = [
        F.when(
            is_present(column_named(name), source_types[name]) & cast_value.isNull(),
            name,
        )
        for name, cast_value in try_cast_columns(df, spec).items()
    ]
    return F.concat_ws(",", *violations)
