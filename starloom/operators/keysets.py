"""Surrogate key bitmaps for filtering and comparing large tables without shuffling them.

A ``word`` indexes a range of 64 consecutive integer keys, and its ``mask`` has one bit per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import column_named
from starloom.operators.joins import broadcast_if_small
from starloom.sources.scratch import materialize_with_metrics

# Approximate broadcast size of a page of 64 masks, measured in narrow rows.
_ROWS_PER_PAGE = 8


def build_key_bitmasks(df: DataFrame, key: str) -> DataFrame:
    """Encode a non-null integer column as rows of ``word`` and ``mask``."""
    mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _bit_offset(F.col(key)))
    )
    return df.groupBy(_word_index(key).alias("word")).agg(mask.alias("mask"))


class KeySet:
    """An exact set of keys, built from bitmasks in the format of `build_key_bitmasks`.

    Sets spanning up to about 500 million keys are broadcast; larger ones use a shuffle join.
    """

    def __init__(self, masks_df: DataFrame):
        entries = F.collect_list(F.struct(_bit_offset(F.col("word")), "mask"))
        pages_df = masks_df.groupBy(_word_index("word").alias("_page")).agg(
            F.map_from_entries(entries).alias("found")
        )
        dense_masks_expr = "transform(sequence(0, 63), i -> coalesce(try_element_at(found, i), 0L)) AS _masks"
        materialized_df, metrics = materialize_with_metrics(
            pages_df.selectExpr("_page", dense_masks_expr), count=F.count("*")
        )
        self._pages = broadcast_if_small(
            materialized_df, metrics["count"] * _ROWS_PER_PAGE
        )

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set."""
        return self._join(df, key, "left_semi")

    def remove(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in the set."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        bit = F.bit_get(
            F.get("_masks", _bit_offset(_word_index(key))), _bit_offset(F.col(key))
        )
        return df.join(
            self._pages,
            (_word_index(_word_index(key)) == F.col("_page")) & (bit == 1),
            how,
        )


def count_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row of ``inserted``, ``deleted``, ``updated`` and ``unchanged`` counts.

    Rows are matched by primary key, and inserts and deletes are derived from the keys alone. Rows
    with keys on both sides are hashed, and only words whose 64-bit hashes do not XOR to zero are
    compared row by row.
    """
    old_masks_df = build_key_bitmasks(old_df, key).toDF("word", "old")
    new_masks_df = build_key_bitmasks(new_df, key).toDF("word", "new")
    masks_df, metrics = materialize_with_metrics(
        old_masks_df.join(new_masks_df, "word", "full").fillna(0),
        inserted=F.expr("sum(bit_count(new & ~old))"),
        deleted=F.expr("sum(bit_count(old & ~new))"),
        shared=F.expr("sum(bit_count(old & new))"),
    )
    matched_df = KeySet(masks_df.selectExpr("word", "old & new AS mask")).keep(
        old_df.unionByName(new_df), key
    )
    columns = list(map(column_named, old_df.columns))
    # xxhash64 skips nulls, so include null flags to detect a value that moved to the next column.
    checksum = F.bit_xor(F.xxhash64(*columns, *(column.isNull() for column in columns)))
    changed_words_df = (
        matched_df.groupBy(_word_index(key).alias("word"))
        .agg(checksum.alias("rest"))
        .filter("rest <> 0")
    )
    candidate_keys = KeySet(changed_words_df.selectExpr("word", "-1L AS mask"))

    old_candidates_df = candidate_keys.keep(old_df, key).select(
        key, F.struct(*columns).alias("old")
    )
    new_candidates_df = candidate_keys.keep(new_df, key).select(
        key, F.struct(*columns).alias("new")
    )
    return old_candidates_df.join(new_candidates_df, key).selectExpr(
        f"{metrics['inserted'] or 0}L AS inserted",
        f"{metrics['deleted'] or 0}L AS deleted",
        "count_if(old <> new) AS updated",
        f"{metrics['shared'] or 0}L - count_if(old <> new) AS unchanged",
    )


def _word_index(value: Column | str) -> Column:
    return F.shiftright(value, 6)


def _bit_offset(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")
