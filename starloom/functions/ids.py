"""Natural ids that stay unique across source systems with overlapping ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column


def add_source_prefix(
    system_code: str | Column, source_id: ColumnOrName, integral: bool = False
) -> Column:
    """Prefix an id with its source system code, as in ``CHN_42``. Null ids stay null.

    Set ``integral`` for ids stored as floating point, so that 3.0 becomes ``CHN_3``.
    """
    value = as_column(source_id).cast("bigint") if integral else as_column(source_id)
    return F.concat(F.lit(system_code), F.lit("_"), value.cast("string"))


def strip_source_prefix(system_code: str, natural_id: ColumnOrName) -> Column:
    """Return the unprefixed id as a string, or null if it belongs to another source system."""
    prefix = f"{system_code}_"
    source_id = F.substr(natural_id, F.lit(len(prefix) + 1))
    return F.when(as_column(natural_id).startswith(prefix), source_id)
