"""Source systems, each with a prefix and a set of tables that can be listed and read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.functions.names import column_named
from starloom.session import get_session_for_size
from starloom.sources.paths import StoragePath

# Sentinel value for each type, chosen to fall outside the range of almost any real column.
SENTINEL_DEFAULTS = {
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "double": "-1.7976931348623E308D",
    "string": r"'\U0010FFFF'",
}


class Source(Protocol):
    """Interface that a source system must implement for raw loads."""

    prefix: str

    def table_names(self) -> list[str]:
        """Return the user table names as they appear in the source system."""

    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of a table."""


@dataclass(frozen=True)
class ParquetSource:
    """Read tables from files or folders named ``<file_prefix><table>.parquet`` in ``folder``.

    A table's schema comes from its first file. The read fails if another file is missing a column.
    """

    spark: SparkSession
    prefix: str
    folder: str
    file_prefix: str = ""

    def table_names(self) -> list[str]:
        return [
            name.removeprefix(self.file_prefix).removesuffix(".parquet")
            for name in StoragePath(self.spark, self.folder).names()
            if name.startswith(self.file_prefix) and name.endswith(".parquet")
        ]

    def read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{self.file_prefix}{table}.parquet"
        df = get_session_for_size(
            self.spark, StoragePath(self.spark, path).size()
        ).read.parquet(path)
        if missing_columns := find_missing_columns(df, path):
            raise LookupError(f"some files of {path} lack {', '.join(missing_columns)}")
        return df


@dataclass(frozen=True)
class DataFrameSource:
    """Source backed by caller-supplied DataFrames, loaded from any format Spark supports."""

    prefix: str
    tables: Mapping[str, DataFrame]

    def table_names(self) -> list[str]:
        return list(self.tables)

    def read(self, table: str) -> DataFrame:
        return self.tables[table]


def find_missing_columns(df: DataFrame, path: str) -> list[str]:
    """Return the columns of ``df``, a scan of ``path``, that are missing from any Parquet file.

    Spark would silently fill these columns with nulls.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    first_file = unquote(files[0])
    data_fields = [
        field
        for field in df.schema
        if f"/{field.name}=".lower() not in first_file.lower()
    ]

    def find_missing_in_file(file: str) -> set[str]:
        file_columns = {
            name.lower() for name in StoragePath(spark, file).parquet_columns()
        }
        return {
            field.name
            for field in data_fields
            if field.name.lower() not in file_columns
        }

    files_to_check = {first_file}
    if len(files) > 1:
        files_to_check.update(
            map(
                unquote,
                [
                    files[len(files) - 1],
                    *_find_files_missing_columns(spark, path, data_fields),
                ],
            )
        )
    return sorted(set().union(*map(find_missing_in_file, files_to_check)))


def _find_files_missing_columns(
    spark: SparkSession, path: str, fields: list[StructField]
) -> list[str]:
    """For each column with a type in `SENTINEL_DEFAULTS`, find one file that appears to lack it.

    Spark substitutes a column's default when a file is missing that column. The scan for these
    sentinel defaults runs on the executors and uses footer statistics to skip complete files.
    """
    sentinel_fields = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for field in fields
        if (sentinel := SENTINEL_DEFAULTS.get(field.dataType.simpleString()))
    ]
    if not sentinel_fields:
        return []
    sentinel_checks = [
        column_named(f.name) == F.expr(f.metadata["EXISTS_DEFAULT"])
        for f in sentinel_fields
    ]
    sentinel_df = (
        spark.read.schema(StructType(sentinel_fields))
        .parquet(path)
        .filter(reduce(or_, sentinel_checks))
    )
    files_df = sentinel_df.agg(
        *(
            F.min(F.when(check, F.col("_metadata.file_path")))
            for check in sentinel_checks
        )
    )
    return [file for file in files_df.first() if file]
