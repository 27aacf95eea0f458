"""SQLite source that reads database files in parallel on the executors."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starloom.sources import sqlite_tasks
from starloom.sources.paths import StoragePath

# Pickle the task module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sqlite_tasks)

SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "binary": BinaryType(),
}

# SQLite storage classes mapped to Spark types, ordered from widest to narrowest.
STORAGE_CLASSES = {
    "blob": "binary",
    "text": "string",
    "real": "double",
    "integer": "bigint",
}


@dataclass(frozen=True)
class SqliteSource:
    """Read user tables from one or more SQLite files. A table may be sharded across files.

    Tables are split into ranges of ``rows_per_split`` rows by rowid, falling back to the primary
    key. Files on a mount shared by all executors are read in place. A remote file is read by at
    most eight tasks, each of which first downloads it to local disk, so very large remote sources
    should be sharded. Views and ``sqlite_`` tables are skipped.

    Columns use their declared types unless ``column_types`` maps a table and column name to
    ``bigint``, ``double``, ``string`` or ``binary``. A type mismatch fails the read. A column with
    no declared type is inferred as the narrowest type that fits its values across all files.
    """

    spark: SparkSession
    prefix: str
    paths: Sequence[str]
    rows_per_split: int = 1_000_000
    column_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        return sorted(self._shards)

    def read(self, table: str) -> DataFrame:
        if table not in self._shards:
            raise LookupError(
                f"no table {table!r} in the files of source {self.prefix!r}"
            )
        schema = self._schema(table)
        shards = self._shards[table]
        splits = [
            {"path": shard["path"], **split}
            for shard in shards
            for split in shard["splits"]
        ]
        read_splits = partial(
            sqlite_tasks.read_splits, table=table, schema=to_arrow_schema(schema)
        )
        return self._one_task_each(splits).mapInArrow(read_splits, schema)

    @cached_property
    def _shards(self) -> dict[str, list[dict]]:
        """Shard metadata by table name, with one entry per file that contains the table."""
        paths = sorted(
            {str(StoragePath(self.spark, path).qualified()) for path in self.paths}
        )
        if not paths:
            raise ValueError(f"source {self.prefix!r} has no database files")
        describe_files = partial(
            sqlite_tasks.describe_files, rows_per_split=self.rows_per_split
        )
        files_df = self._one_task_each([{"path": path} for path in paths])
        shards = defaultdict(list)
        for (description,) in files_df.mapInArrow(
            describe_files, "description string"
        ).collect():
            shard = json.loads(description)
            shards[shard["table"]].append(shard)
        return dict(shards)

    def _schema(self, table: str) -> StructType:
        overrides = self._undeclared_types(table) | dict(
            self.column_types.get(table, {})
        )
        first, *others = self._shards[table]
        columns = first["columns"] | overrides
        for shard in others:
            names_match = shard["columns"].keys() == first["columns"].keys()
            if not names_match or shard["columns"] | overrides != columns:
                raise ValueError(
                    f"table {table!r} has other columns in {shard['path']} than in {first['path']}"
                )
        return StructType(
            [StructField(name, SPARK_TYPES[dtype]) for name, dtype in columns.items()]
        )

    def _undeclared_types(self, table: str) -> dict[str, str]:
        classes_by_column = defaultdict(set)
        for shard in self._shards[table]:
            for name, classes in shard["columns"].items():
                if isinstance(classes, list):
                    classes_by_column[name].update(classes)
        return {
            name: next(
                (STORAGE_CLASSES[c] for c in STORAGE_CLASSES if c in classes), "string"
            )
            for name, classes in classes_by_column.items()
        }

    def _one_task_each(self, tasks: list[dict[str, str]]) -> DataFrame:
        tasks_df = self.spark.createDataFrame(pa.Table.from_pylist(tasks))
        if len(tasks) <= self.spark.sparkContext.defaultParallelism:
            return tasks_df
        return tasks_df.repartition(len(tasks))


def read_sqlite(
    spark: SparkSession, paths: Sequence[str], table: str, **options
) -> DataFrame:
    """Read a full SQLite table into a DataFrame. ``options`` are passed to `SqliteSource`."""
    return SqliteSource(spark, "sqlite", paths, **options).read(table)
