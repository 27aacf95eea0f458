"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
# Start high on a cluster: adaptive execution coalesces small shuffle partitions but never adds any.
CLUSTER_SHUFFLE_PARTITIONS = 8000

# Compressed sizes used by `get_session_for_size`: the large-table threshold, input per shuffle
# partition, input per task, and the broadcast threshold used before the uncompressed size is known.
LARGE_TABLE_BYTES = 8 << 20
PARTITION_BYTES = 2 << 20
TASK_BYTES = 16 << 20
BROADCAST_THRESHOLD_BYTES = 256 << 10

# ANSI mode raises errors on overflow, and adaptive execution splits skewed join partitions. Both
# are Spark defaults, set explicitly because the jobs depend on them.
DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the master from ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        not is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", CLUSTER_SHUFFLE_PARTITIONS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_child_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL config but its own temp views and current database."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and child.conf.isModifiable(key):
            child.conf.set(key, value)
    return child


def is_large_table(table_bytes: int) -> bool:
    """Return whether a table's compressed size is too large for Spark's default task sizing."""
    return table_bytes > LARGE_TABLE_BYTES


def get_session_for_size(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Return a session tuned to keep task sizes bounded for a table of the given size.

    Spark sizes tasks and broadcasts by compressed bytes, but narrow numeric rows expand 10-20x in
    a sort or hash table. A large table therefore gets a child session with smaller tasks and a
    shuffle partition count proportional to its size. Unlike a repartition, this still allows skew
    join optimization. Stricter existing settings are preserved, and ``spark`` is not modified.
    """
    if not is_large_table(table_bytes):
        return spark
    child = create_child_session(spark)
    conf = child.conf
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    conf.set(
        aqe_broadcast_key,
        conf.get(aqe_broadcast_key, None)
        or conf.get("spark.sql.autoBroadcastJoinThreshold"),
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
        "spark.sql.autoBroadcastJoinThreshold": BROADCAST_THRESHOLD_BYTES,
    }
    for key, limit in limits.items():
        conf.set(key, min(limit, _parse_bytes(conf.get(key, None) or str(limit))))
    # Spark uses initialPartitionNum only if coalescing is enabled, and shuffle.partitions otherwise.
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    for key in (initial_partitions_key, shuffle_partitions_key):
        configured_partitions = int(
            conf.get(key, None) or conf.get(shuffle_partitions_key)
        )
        conf.set(key, max(configured_partitions, table_bytes // PARTITION_BYTES))
    return child


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small tables don't leave the cluster idle.

    All jobs finish before this returns or raises the first failure. The jobs inherit the
    caller's job group, scheduler pool and context variables.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
