"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 2 << 20
CHUNK_ROWS = 2048

ChunkFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def text_or_empty(column: str | Column) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: ChunkFunction,
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them with an Arrow UDF.

    ``compute`` runs once per task. It receives ``source`` in chunks of up to ``chunk_size`` bytes
    or elements and yields the new columns for each chunk. An oversized value gets its own chunk.
    No other column leaves the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            chunk for batch in batches for chunk in _iter_chunks(batch, chunk_size)
        ):
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(run, result_type).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns(columns)
        .drop(result_col)
    )


def _iter_chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(payload).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_rows = (
            np.searchsorted(offsets, offsets[start] + chunk_size, "right") - 1 - start
        )
        count = int(np.clip(max_rows, 1, CHUNK_ROWS))
        yield values.slice(start, count)
        start += count


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample up to ``size`` rows by hashing ``keys``, independently of partitioning."""
    key_hash = F.xxhash64(*keys)
    # Pre-filter so the final sort only sees on the order of ``size`` rows.
    fraction = 2 * (size + 100) / max(df.count(), 1)
    return df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
