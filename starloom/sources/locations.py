"""Resolve path patterns to source systems."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from starloom.sources.paths import StoragePath
from starloom.sources.sqlite import SqliteSource
from starloom.sources.systems import ParquetSource, Source


def open_source(spark: SparkSession, prefix: str, pattern: str) -> Source:
    """Open a Parquet or SQLite source from a glob pattern.

    ``extracts/music_*.parquet`` matches Parquet tables, with the wildcard giving the table name.
    Any other pattern, such as ``shop.db`` or ``shards/*.sqlite``, matches SQLite files.
    """
    folder, _, file_glob = pattern.rpartition("/")
    folder = folder or "."
    if file_glob.endswith("*.parquet"):
        return ParquetSource(spark, prefix, folder, file_glob.removesuffix("*.parquet"))
    files = StoragePath(spark, folder).names(files_only=True)
    return SqliteSource(
        spark, prefix, [f"{folder}/{f}" for f in files if fnmatchcase(f, file_glob)]
    )
