"""Named Parquet tables under one root folder, updated using the write-audit-publish pattern.

Each write is staged in a new folder under ``data/`` that is invisible to readers. Publishing adds
a small manifest under ``releases/`` listing the folders of each table. A job's changes therefore
become visible atomically across all its tables, and a failed job requires no cleanup.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.names import quoted
from starloom.session import create_child_session, get_session_for_size
from starloom.sources.paths import ManagedFolder, StoragePath
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_folder

# Serialize publishing within an application, regardless of file system guarantees.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Raised when another job published a change to the same table first."""


@dataclass(frozen=True)
class StoredTable:
    """Table storage metadata. ``restated`` maps overwritten partitions to their latest folders."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    restated: dict[str, str] = field(default_factory=dict)


class Release:
    """A published snapshot of the warehouse that provides consistent reads across tables.

    ``progress`` holds the bookmarks that incremental jobs publish along with their data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        tables: dict[str, StoredTable],
        progress: dict[str, Any],
    ):
        self.warehouse = warehouse
        self.number = number
        self.tables = tables
        self.progress = progress

    def read(self, name: str, spark: SparkSession | None = None) -> DataFrame:
        """Read a table using ``spark``, defaulting to a session from `get_session_for_size`."""
        table = self._table(name)
        df = self._scan(table, table.folders, spark)
        if not table.restated:
            return df
        partition_col = F.col(table.partition_by).cast("string")
        partitions_by_folder = defaultdict(list)
        for partition, folder in table.restated.items():
            partitions_by_folder[folder].append(partition)
        unchanged_df = df.filter(
            partition_col.isNull() | ~partition_col.isin(*table.restated)
        )
        restated_dfs = (
            self._scan(table, [f], spark).filter(
                partition_col.isin(partitions_by_folder[f])
            )
            for f in partitions_by_folder
        )
        return reduce(DataFrame.unionByName, restated_dfs, unchanged_df)

    def size(self, name: str) -> int:
        """Return the total size of a table's data folders in bytes."""
        table = self._table(name)
        folders = {*table.folders, *table.restated.values()}
        return sum((self.warehouse.root / "data" / folder).size() for folder in folders)

    def sql_session(self, names: Iterable[str] | None = None) -> SparkSession:
        """Create an isolated session with the named tables (default: all) as read-only views."""
        session = create_child_session(self.warehouse.spark)
        for name in self.tables if names is None else names:
            # Spark allows INSERT into a view over a plain file scan; the projection prevents it.
            self.read(name, session).select("*").createTempView(quoted(name))
        return session

    def last_appended(self, name: str) -> DataFrame:
        """Return the rows added to a table by the most recent write."""
        table = self._table(name)
        return self._scan(table, table.folders[-1:])

    def _scan(
        self, table: StoredTable, folders: list[str], spark: SparkSession | None = None
    ) -> DataFrame:
        paths = [self.warehouse.root / "data" / folder for folder in folders]
        spark = spark or get_session_for_size(
            self.warehouse.spark, sum(path.size() for path in paths)
        )
        return spark.read.schema(StructType.fromJson(table.schema)).parquet(
            *map(str, paths)
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise LookupError(f"no table {name!r} in {self.warehouse.root}")
        return self.tables[name]


class Draft(Release):
    """Staged changes for the next release, visible only to the job writing them."""

    def __init__(self, base: Release):
        super().__init__(
            base.warehouse, base.number, dict(base.tables), dict(base.progress)
        )
        self._own_folders: list[ManagedFolder] = []

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Create a table or overwrite its data and schema. Return the number of rows written."""
        folder, row_count = self._write(name, df, partition_by)
        self.tables[name] = StoredTable(df.schema.jsonValue(), [folder], partition_by)
        return row_count

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows without rewriting existing data, creating the table if needed."""
        if name not in self.tables:
            return self.replace(name, df)
        table = self._table_accepting(name, df)
        if table.partition_by:
            raise ValueError(
                f"{name} is partitioned; replace a partition instead of appending"
            )
        folder, row_count = self._write(name, df)
        self.tables[name] = replace(table, folders=[*table.folders, folder])
        return row_count

    def replace_partition(self, name: str, value: int | str, df: DataFrame) -> int:
        """Overwrite one partition with the matching rows of ``df``, emptying it if none match."""
        return self.replace_partitions(name, [value], df)

    def replace_partitions(
        self, name: str, values: Collection[int | str], df: DataFrame
    ) -> int:
        """Overwrite multiple partitions in a single write. See `replace_partition`."""
        table = self._table_accepting(name, df)
        if not table.partition_by:
            raise ValueError(f"{name} is not partitioned")
        matching_df = df.filter(F.col(table.partition_by).isin(list(values)))
        folder, row_count = self._write(name, matching_df, table.partition_by)
        restated = table.restated | {str(value): folder for value in values}
        self.tables[name] = replace(table, restated=restated)
        return row_count

    def compact(self, name: str, num_folders: int, order_by: str | None = None) -> None:
        """Merge the last ``num_folders`` folders, range-partitioning by ``order_by`` if given."""
        table = self._table(name)
        df = self._scan(table, table.folders[-num_folders:])
        if order_by:
            # Salt with a row hash so a skewed key can span multiple range partitions.
            salt = F.xxhash64(*map(quoted, df.columns))
            df = df.repartitionByRange(order_by, salt).sortWithinPartitions(order_by)
        folder, _ = self._write(name, df)
        self.tables[name] = replace(
            table, folders=[*table.folders[:-num_folders], folder]
        )

    def adopt(
        self,
        name: str,
        schema: StructType,
        parent: ManagedFolder,
        partition_by: str | None = None,
    ) -> None:
        """Move the Parquet files in ``parent/name`` into the warehouse and register the table.

        For partitioned data, ``partition_by`` is the top-level partition column.
        """
        folder = self.new_folder(name)
        parent.move_out(name, folder)
        self.tables[name] = StoredTable(schema.jsonValue(), [folder.name], partition_by)

    def drop(self, name: str) -> None:
        """Drop a table from this release if it exists. Earlier releases keep their files."""
        self.tables.pop(name, None)

    def new_folder(self, label: str) -> ManagedFolder:
        """Allocate a data folder that is deleted if this draft is abandoned."""
        folder = ManagedFolder(self.warehouse.root / "data", label)
        self._own_folders.append(folder)
        return folder

    def abandon(self) -> None:
        for folder in self._own_folders:
            folder.remove()

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> tuple[str, int]:
        folder = self.new_folder(name)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        try:
            observed_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                str(folder), partitionBy=partition_by
            )
        except Exception:
            folder.remove()
            raise
        return folder.name, observation.get["rows"]

    def _table_accepting(self, name: str, df: DataFrame) -> StoredTable:
        table = self._table(name)
        expected_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return table


class Warehouse:
    """A collection of tables stored under ``root`` on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root).qualified()
        self._newest_seen = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or an application-scoped temporary one if it is None."""
        return cls(spark, root or str(create_scratch_folder(spark, "warehouse")))

    def release(self, number: int | None = None) -> Release:
        """Load a release by number, defaulting to the latest. Release 0 is empty."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self._release_file(number).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use `release` for consistent multi-table reads."""
        return self.release().read(name)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite one table and publish it. Return the number of rows written."""
        with self.draft() as draft:
            return draft.replace(name, df, partition_by)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage changes and publish them atomically, or roll back if the block raises."""
        base = self.release()
        draft = Draft(base)
        try:
            yield draft
        except Exception:
            draft.abandon()
            raise
        if (draft.tables, draft.progress) != (base.tables, base.progress):
            self._publish(base, draft)

    def superseded_folders(self, releases_to_keep: int = 1) -> list[str]:
        """List data folders not referenced by the last ``releases_to_keep`` releases.

        Nothing is deleted. Call this only while no job is writing, because the folders of
        unpublished drafts are listed too.
        """
        latest_number = self._newest_number()
        data_dir = self.root / "data"
        referenced_folders = {
            folder
            for number in range(
                max(latest_number - releases_to_keep, 0) + 1, latest_number + 1
            )
            for table in self.release(number).tables.values()
            for folder in (*table.folders, *table.restated.values())
        }
        all_folders = data_dir.names() if data_dir.exists() else []
        return [
            str(data_dir / name)
            for name in all_folders
            if name not in referenced_folders
        ]

    def _publish(self, base: Release, draft: Draft) -> None:
        with _PUBLISH_LOCK:
            latest = base if self._newest_number() == base.number else self.release()
            tables = _rebase_draft(base.tables, draft.tables, latest.tables)
            manifest = {
                "tables": {
                    name: asdict(table) for name, table in sorted(tables.items())
                },
                "progress": _rebase_draft(
                    base.progress, draft.progress, latest.progress
                ),
            }
            self._release_file(latest.number + 1).create_text(json.dumps(manifest))

    def _release_file(self, number: int) -> StoragePath:
        return self.root / "releases" / f"{number:010d}.json"

    def _newest_number(self) -> int:
        number = self._newest_seen
        releases_dir = self.root / "releases"
        if number == 0 and releases_dir.exists():
            manifest_files = [
                name for name in releases_dir.names() if name.endswith(".json")
            ]
            number = max(
                (int(name.removesuffix(".json")) for name in manifest_files), default=0
            )
        while self._release_file(number + 1).exists():
            number += 1
        self._newest_seen = number
        return number


def _rebase_draft(base: dict, draft: dict, latest: dict) -> dict:
    """Apply the diff from ``base`` to ``draft`` onto ``latest``, raising on write conflicts."""
    changed = {name for name in {*base, *draft} if base.get(name) != draft.get(name)}
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConcurrentChangeError(
            f"changed by another job meanwhile: {', '.join(conflicts)}"
        )
    retained = {name: value for name, value in latest.items() if name not in changed}
    return retained | {name: draft[name] for name in changed if name in draft}
