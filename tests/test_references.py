"""Tests for detecting orphaned foreign keys."""

from starloom.quality.keys import find_orphan_keys
from tests.support import get_executed_plan, collect_sorted_rows


def test_find_orphan_keys_uses_one_shuffle_and_no_sort(spark, many_tasks):
    child_df = spark.createDataFrame(
        [(1,), (1,), (2,), (2,), (3,), (None,)], "ref long"
    )
    parent_df = spark.createDataFrame(
        [(1.0,), (1.0,), (2.5,), (4.0,), (None,)], "key double"
    )
    orphans_df = find_orphan_keys(child_df, "ref", parent_df, "key")
    assert collect_sorted_rows(orphans_df) == [("2", 2), ("3", 1)]
    plan = get_executed_plan(orphans_df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan
