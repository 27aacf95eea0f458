"""Test that deterministic jobs match their reference SQL."""

import pytest
from starloom.plans import dimension_upkeep, tables
from starloom.quality import keys
from starloom.reports import customers, employees, products
from tests.support import (
    assert_contiguous_keys,
    assert_frames_equal,
    run_duckdb,
    get_reference_sql,
)


def test_upsert_preserves_existing_keys_and_assigns_contiguous_new_keys(
    spark, data_dir
):
    job = dimension_upkeep.dim_customer_upsert
    merged = job(spark, data_dir).toArrow()
    expected = run_duckdb(data_dir, get_reference_sql(job))
    assert_frames_equal(merged.drop_columns(["customerkey", "previous_key"]), expected)

    rows = merged.to_pylist()
    existing_rows = [row for row in rows if row["action"] != "inserted"]
    assert_contiguous_keys([row["customerkey"] for row in rows])
    assert_contiguous_keys([row["customerkey"] for row in existing_rows])
    assert all(row["previous_key"] == row["customerkey"] for row in existing_rows)
    assert merged["previous_key"].null_count == len(rows) - len(existing_rows) > 0
