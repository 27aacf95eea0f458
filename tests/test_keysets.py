"""Test key sets and change counts against results computed in plain Python."""

import random

import pytest

from starloom.operators.keysets import KeySet, count_changes, build_key_bitmasks
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_key_set_filters_by_exact_membership(
    spark, many_tasks, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("starloom.operators.joins.BROADCAST_ROWS", broadcast_rows)
    all_keys = [(key,) for key in (-(2**63), *range(-200, 9000), 2**63 - 1)]
    selected_keys = {
        all_keys[0],
        all_keys[-1],
        *random.Random(3).sample(all_keys, 3000),
    }
    key_set = KeySet(
        build_key_bitmasks(spark.createDataFrame(selected_keys, "key long"), "key")
    )
    df = spark.createDataFrame(all_keys, "key long")
    assert collect_sorted_rows(key_set.keep(df, "key")) == sorted(selected_keys)
    assert collect_sorted_rows(key_set.remove(df, "key")) == sorted(
        set(all_keys) - selected_keys
    )
    assert ("hashpartitioning" in get_executed_plan(key_set.remove(df, "key"))) == (
        broadcast_rows == 0
    )


def test_count_changes_detects_values_swapped_between_rows_or_columns(spark):
    old_records = {key: (key, None) for key in range(500)}
    new_records = {key: old_records[key] for key in old_records if key % 7} | {
        1000: (None, None),
        1001: (1, 1),
    }
    new_records |= {
        1: (None, 1),
        100: old_records[101],
        101: old_records[100],
        499: (None, None),
    }
    before_df, after_df = (
        spark.createDataFrame(
            [(key, *records[key]) for key in records], "key long, a long, b long"
        )
        for records in (old_records, new_records)
    )
    assert collect_sorted_rows(count_changes(before_df, after_df, "key")) == [
        (2, 72, 4, 424)
    ]
    assert collect_sorted_rows(count_changes(before_df.limit(0), after_df, "key")) == [
        (430, 0, 0, 0)
    ]
    assert collect_sorted_rows(
        count_changes(before_df.limit(0), after_df.limit(0), "key")
    ) == [(0, 0, 0, 0)]
