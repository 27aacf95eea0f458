"""Helpers for normalizing and quoting table and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def normalize_name(name: str) -> str:
    """Lowercase a name and replace each space with an underscore."""
    return name.lower().replace(" ", "_")


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return F.col(quoted(name))


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
