"""Intermediate tables materialized on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.session import is_local
from starloom.sources.paths import ManagedFolder, StoragePath

# Parquet v2 uses delta encoding for increasing keys and dictionary encoding for wide decimals.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_OPEN_SCOPES: ContextVar[tuple[ScratchScope, ...]] = ContextVar(
    "scratch_scopes", default=()
)


class ScratchScope:
    """Tracks the scratch folders of one job step so they can be deleted when the step finishes."""

    def __init__(self) -> None:
        self.folders: list[ManagedFolder] = []

    def free(self) -> None:
        while self.folders:
            self.folders.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Track scratch folders created in the block, and delete them immediately if it raises."""
    scope = ScratchScope()
    token = _OPEN_SCOPES.set((*_OPEN_SCOPES.get(), scope))
    try:
        yield scope
    except Exception:
        scope.free()
        raise
    finally:
        _OPEN_SCOPES.reset(token)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until it is freed or Spark stops."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = ManagedFolder(StoragePath(spark, base_dir), label)
    folder.remove_at_exit()
    for scope in _OPEN_SCOPES.get():
        scope.folders.append(folder)
    return folder


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives Spark the actual size
    of the result for broadcast join planning. ``options`` are passed to the writer.
    """
    spark = df.sparkSession
    path = str(create_scratch_folder(spark, "stage") / "rows")
    df.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, options=options), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._last = ScratchScope()

    def store(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``df`` via `materialize_with_metrics`, then delete the previous checkpoint."""
        with scratch_scope() as scope:
            result = materialize_with_metrics(df, **metrics)
        self._last.free()
        self._last = scope
        return result
