"""Column-level profiling of source and landed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.casts import FLOATING_TYPES, INTEGER_TYPES
from starloom.functions.literals import literal_array
from starloom.model.shops import EXTRACT_SCHEMAS, ShopTables, raw_table_name
from starloom.operators.schemas import union_all
from starloom.sources.warehouse import Release


def summarize_landed_columns(
    release: Release, names: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per column of the named tables (default: all), scanning each table once.

    Each row has ``table_name``, 1-based ``position``, ``column_name``, ``is_timestamp``,
    ``row_count``, ``null_count``, ``earliest`` and ``latest`` (timestamp columns only), and
    ``binary_bytes``.
    """
    return union_all(
        _summarize_columns(name, release.read(name)) for name in names or release.tables
    )


def summarize_landed_tables(release: Release) -> DataFrame:
    """Return each table's ordered column names, row count, null count and bytes of binary data."""
    return (
        summarize_landed_columns(release)
        .groupBy("table_name")
        .agg(
            F.expr(
                "listagg(column_name, ',') WITHIN GROUP (ORDER BY position) AS column_names"
            ),
            F.max("row_count").alias("row_count"),
            F.sum("null_count").alias("null_cells"),
            F.sum("binary_bytes").alias("binary_bytes"),
        )
    )


def distinct_row_counts(release: Release) -> DataFrame:
    """Count total and distinct rows per table to detect duplicates introduced by a load."""

    def count_rows(name: str) -> DataFrame:
        df = _rename_columns_by_position(release.read(name))
        return (
            df.groupBy(df.columns)
            .count()
            .agg(
                F.lit(name).alias("table_name"),
                F.expr("coalesce(sum(count), 0) AS row_count"),
                F.count("*").alias("distinct_rows"),
            )
        )

    return union_all(map(count_rows, release.tables))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and blank counts and the maximum length of each column.

    All columns share one aggregation, which combines equal values map-side before the shuffle.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    unpivoted, offset = [], 0
    for df in tables.values():
        unpivoted.append(_unpivot_cells(df, offset))
        offset += len(df.columns)

    counts = (
        union_all(unpivoted)
        .groupBy("number", "whole", "fraction", "text", "bytes")
        .count()
    )
    is_null = "whole IS NULL AND fraction IS NULL AND text IS NULL AND bytes IS NULL"
    stats = counts.groupBy("number").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
        F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        F.expr("sum(count) FILTER (WHERE trim(text) = '') AS blank_count"),
        F.expr("max(coalesce(length(text), length(bytes))) AS max_length"),
    )
    metadata = spark.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    for field, values in zip(("table_name", "column_name", "kind"), zip(*columns)):
        metadata = metadata.withColumn(field, _literal_at(values, "number"))
    return metadata.join(stats, "number", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "if(kind = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "max_length",
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all source columns, to find keys and lengths before declaring warehouse types."""
    tables = ShopTables.open(spark, data_dir)
    return profile_columns({name: tables[name] for name in EXTRACT_SCHEMAS})


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table, as control totals for reconciling a raw load."""
    tables = ShopTables.open(spark, data_dir)
    return union_all(
        tables[name].selectExpr(
            f"'{raw_table_name(name)}' AS table_name", "count(*) AS row_count"
        )
        for name in EXTRACT_SCHEMAS
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ..., so they are safe to reference in generated SQL."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def _literal_at(values: Iterable[str], index_col: str) -> Column:
    return F.get(literal_array(values, "string"), index_col)


def _summarize_columns(table_name: str, df: DataFrame) -> DataFrame:
    structs = []
    for column, dtype in _rename_columns_by_position(df).dtypes:
        is_timestamp = dtype.startswith("timestamp")
        timestamp = f"CAST({column if is_timestamp else 'NULL'} AS TIMESTAMP_NTZ)"
        size = f"coalesce(sum(length({column})), 0)" if dtype == "binary" else "0L"
        structs.append(
            f"struct({is_timestamp} AS is_timestamp, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count,"
            f" min({timestamp}) AS earliest, max({timestamp}) AS latest, {size} AS binary_bytes)"
        )
    summary = _rename_columns_by_position(df).selectExpr(
        f"array({', '.join(structs)}) AS entries"
    )
    return summary.selectExpr("posexplode(entries) AS (index, entry)").select(
        F.lit(table_name).alias("table_name"),
        F.expr("index + 1 AS position"),
        _literal_at(df.columns, "index").alias("column_name"),
        "entry.*",
    )


def _unpivot_cells(df: DataFrame, offset: int) -> DataFrame:
    """Unpivot to one row per cell: its column index, and its value in the matching typed column."""
    fields = {
        "whole": "bigint",
        "fraction": "double",
        "text": "string",
        "bytes": "binary",
    }
    args = []
    for index, (column, dtype) in enumerate(
        _rename_columns_by_position(df).dtypes, offset
    ):
        if dtype in INTEGER_TYPES or dtype in FLOATING_TYPES:
            dtype = "bigint" if dtype in INTEGER_TYPES else "double"
        elif dtype in ("date", "timestamp_ntz"):
            column = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column})"
            dtype = "bigint"
        elif dtype != "binary":
            dtype = "string"
        values = (
            f"CAST({column if t == dtype else 'NULL'} AS {t})" for t in fields.values()
        )
        args += [str(index), *values]
    stack_expr = (
        f"stack({len(df.columns)}, {', '.join(args)}) AS (number, {', '.join(fields)})"
    )
    return _rename_columns_by_position(df).selectExpr(stack_expr)
