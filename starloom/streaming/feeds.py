"""Read incoming files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Draft, Warehouse

# Number of folders in one compaction tier that are merged into a single folder in the next.
COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class Inbox:
    """Streaming source for a directory tree that receives one table's fully written Parquet files.

    ``max_bytes_per_batch`` limits the micro-batch size; remaining files go into later batches.
    """

    folder: str
    max_bytes_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        # By default Spark ignores files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[Draft, DataFrame], object] | None = None,
    every: str | None = None,
    sort_columns: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes each micro-batch as one warehouse release.

    ``process_batch`` writes a batch to the draft; by default the batch is appended to ``table``.
    The batch id is published with the data, so a batch replayed after a crash is detected and
    skipped. The query processes all available data and stops, unless ``every`` sets a trigger
    interval such as ``"1 minute"``. In both modes, a restart resumes from the checkpoint.

    Appended tables are compacted as the stream runs, sorted by their column in ``sort_columns``.
    Folder count and write amplification grow logarithmically with the number of batches. Each
    batch cleans up its own scratch tables.
    """
    bookmark_key = f"stream/{table}"
    checkpoint = warehouse.root / "streams" / table
    if bookmark_key in warehouse.release().progress and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which files {table} has"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope() as scratch, warehouse.draft() as draft:
            if batch_id <= draft.progress.get(bookmark_key, -1):
                return
            previous_tables = dict(draft.tables)
            if process_batch:
                process_batch(draft, batch_df)
            else:
                draft.append(table, batch_df)
            num_folders = _count_folders_to_compact(batch_id + 1)
            for name, previous in previous_tables.items():
                if num_folders > 1 and len(
                    draft.tables.get(name, previous).folders
                ) > len(previous.folders):
                    draft.compact(name, num_folders, (sort_columns or {}).get(name))
            draft.progress[bookmark_key] = batch_id
        scratch.free()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )


def _count_folders_to_compact(num_appends: int) -> int:
    """Return how many of the latest folders to compact after ``num_appends`` appends.

    Compaction cascades: merging a full tier can fill the next, which is merged in the same pass.
    """
    num_folders = 1
    while num_appends % COMPACTION_FAN_IN == 0:
        num_folders = num_folders + COMPACTION_FAN_IN - 1
        num_appends = num_appends // COMPACTION_FAN_IN
    return num_folders
