"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> StoragePath:
        """Return the fully qualified path, including its URI scheme."""
        return StoragePath(
            self._spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the file size or recursive folder size in bytes, or 0 if the path is missing."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self, files_only: bool = False) -> list[str]:
        """List the names of this folder's direct children, sorted by code point."""
        if not self.exists():
            raise FileNotFoundError(self._text)
        entries = self._file_system.listStatus(self._path)
        return sorted(
            e.getPath().getName() for e in entries if not files_only or e.isFile()
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read the column names from a Parquet file's footer without starting a Spark job."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        footer = reader.readFooter(self._spark._jsc.hadoopConfiguration(), self._path)
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = StoragePath(
            self._spark, f"{self._text}.{uuid.uuid4().hex}.pending"
        )._path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self._text)


class ManagedFolder(StoragePath):
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, parent: StoragePath, label: str):
        safe_label = "".join(
            c if c.isascii() and c.isalnum() else "_" for c in label
        ).strip("_")
        self.name = f"{safe_label}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def move_out(self, name: str, target: StoragePath) -> None:
        """Move an entry of this folder to a path that does not exist yet."""
        if not self._file_system.rename((self / name)._path, target._path):
            raise OSError(f"could not move {self / name} to {target}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Create the folder now and remove it when the Spark application ends."""
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
