"""Size-bounded document sharding and key aggregation across shards.

A corpus has as many n-grams as words, far too many to shuffle as one row each. Instead, each shard
pre-aggregates its n-grams and sends them as packed messages to reducers, each of which owns a hash
range. Reducers reply only for the few relevant keys. However frequent a key is, it reaches its
reducer once per shard.

There are as many reducers as shards, so messages shrink as the shard count grows. They hold about
60 keys if a shard has ``20 * sqrt(corpus bytes)`` bytes: the default up to 100 GB, and 200 MB for
100 TB. A task needs about 25 times that in memory. Smaller shards give the same result, but tend
towards one shuffled row per key. Set `SHARD_BYTES_CONF_KEY` on the session to change the default
for all jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import KeyGroups, to_binary_array, flatten_bytes, run_offsets
from starloom.sources.scratch import materialize

SHARD_BYTES = 6 << 20
SHARD_BYTES_CONF_KEY = "spark.starloom.shelfBytes"
ROW_OVERHEAD_BYTES = 64
MAX_TASKS = 50_000
MESSAGE_SCHEMA = "receiver int, sender int, keys binary, values binary"


def assign_shards(
    docs: DataFrame, shelf_bytes: int, seed: int = 0
) -> tuple[DataFrame, int]:
    """Hash rows into shards of about ``shelf_bytes`` of text; return them and the shard count.

    The shard id, in the ``shelf`` column, is derived from ``doc_id`` and ``text``, so it is stable
    on recomputation. A row with enough duplicates to overflow its shard is distributed by position
    instead, and that assignment is materialized.
    """

    def with_shard_id(rows: DataFrame, number: Column) -> DataFrame:
        return rows.withColumn("shelf", F.pmod(number, F.lit(num_shards)).cast("int"))

    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    sizes = docs.groupBy(doc_hash.alias("lot")).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    # The collected list is bounded: there are fewer skewed hashes than shards.
    skewed_hash = F.when(F.col("all") - F.col("one") > shelf_bytes, F.col("lot"))
    total_bytes, skewed_hashes = sizes.agg(
        F.sum("all"), F.collect_list(skewed_hash)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / shelf_bytes)
    if not skewed_hashes:
        return with_shard_id(docs, doc_hash), num_shards
    rebalanced = with_shard_id(
        docs.filter(doc_hash.isin(skewed_hashes)),
        F.xxhash64(F.monotonically_increasing_id()),
    )
    return (
        with_shard_id(docs.filter(~doc_hash.isin(skewed_hashes)), doc_hash).union(
            materialize(rebalanced)
        ),
        num_shards,
    )


def one_task_each(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Repartition and group by the id column ``number``, whose values are below ``count``.

    The task count scales with the data rather than with a config setting. Above `MAX_TASKS`, each
    task processes an equal share of the groups, one at a time.
    """
    return rows.repartitionById(min(count, MAX_TASKS), F.col(number)).groupBy(number)


class ShardedDocuments:
    """Documents that are shuffled once and then read shard by shard in multiple passes."""

    def __init__(self, docs: DataFrame, shelf_bytes: int | None = None):
        default_bytes = int(
            docs.sparkSession.conf.get(SHARD_BYTES_CONF_KEY, str(SHARD_BYTES))
        )
        sharded, self.count = assign_shards(docs, shelf_bytes or default_bytes)
        self._shelves = one_task_each(sharded, "shelf", self.count)

    def read(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._shelves.applyInArrow(lambda shard: func(shard), schema)

    def read_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each shard, cogrouped with the messages addressed to it."""
        cogrouped = self._shelves.cogroup(
            one_task_each(replies, "receiver", self.count)
        )
        return cogrouped.applyInArrow(
            lambda shard, messages: func(shard, messages), schema
        )


class KeyAggregator:
    """A cross-shard aggregation over hashed keys. Subclasses set the dtypes and implement `decide`.

    The hash selects the reducer, and the key identifies an entry within that reducer. The number
    of reducers grows with the corpus, so the collision probability per key stays constant.
    """

    key_type: DTypeLike
    value_type: DTypeLike
    answer_type: DTypeLike

    def __init__(self, num_reducers: int):
        self.tellers = num_reducers

    def decide(
        self, values: np.ndarray, groups: KeyGroups
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return which reported entries need a reply, and the result for every entry."""
        raise NotImplementedError

    def report(
        self, shard: pa.Table, hashes: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Build a shard's messages to the reducers. ``hashes`` must be distinct and ascending."""
        keys = keys.astype(self.key_type)
        values = values.astype(self.value_type)
        return _pack_messages(self._teller(hashes), shard["shelf"][0], keys, values)

    def settle(self, reports: DataFrame) -> DataFrame:
        """Aggregate the reports from all shards and return the reducers' replies."""

        def reduce_messages(messages: pa.Table) -> pa.Table:
            shard_ids, keys, values = _unpack_messages(
                messages, self.key_type, self.value_type
            )
            selected, results = self.decide(values, KeyGroups(keys))
            results = results[selected].astype(self.answer_type)
            return _pack_messages(
                shard_ids[selected], messages["receiver"][0], keys[selected], results
            )

        return one_task_each(reports, "receiver", self.tellers).applyInArrow(
            reduce_messages, MESSAGE_SCHEMA
        )

    def look_up(
        self, replies: pa.Table, hashes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the entries that received a reply, and their results."""

        def composite_key(reducer_id: np.ndarray, key: np.ndarray) -> pa.Array:
            return pa.array(
                (reducer_id.astype(np.uint64) << np.uint64(32))
                ^ key.astype(self.key_type)
            )

        reducer_ids, reply_keys, results = _unpack_messages(
            replies, self.key_type, self.answer_type
        )
        matches = pc.index_in(
            composite_key(self._teller(hashes), keys),
            composite_key(reducer_ids, reply_keys),
        )
        indices = np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False))
        return indices, results[matches.drop_null().to_numpy()]

    def _teller(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.tellers)) >> np.uint64(32)


def _pack_messages(
    receivers: np.ndarray, sender: pa.Scalar, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    offsets = run_offsets(receivers)
    return pa.table(
        {
            "receiver": receivers[offsets[:-1]].astype(np.int32),
            "sender": pa.repeat(sender, len(offsets) - 1),
            "keys": to_binary_array(keys, offsets).cast(pa.binary()),
            "values": to_binary_array(values, offsets).cast(pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, key_type: DTypeLike, value_type: DTypeLike
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = flatten_bytes(messages["keys"])
    values, _ = flatten_bytes(messages["values"])
    counts = np.diff(offsets) // np.dtype(key_type).itemsize
    senders = np.repeat(messages["sender"].to_numpy(), counts)
    return senders, keys.view(key_type), values.view(value_type)
