"""Test that task count, not task size, grows with data volume. All sales data is synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom import session
from starloom.model import views
from starloom.model.facts import fact_invoice_lines, fact_order_lines
from starloom.model.shops import GOODS, MUSIC, ShopTables, raw_table_name
from starloom.model.steps import paired_lines
from starloom.plans import fact_upkeep
from starloom.plans.tables import create_table_as
from starloom.reports.sketches import approx_amount_quantiles
from tests.support import (
    assert_frames_equal,
    run_duckdb,
    get_executed_plan,
    get_reference_sql,
    write_extracts,
)

LINES_PER_SHOP = 20_000
PAIRING_JOBS = [paired_lines, fact_invoice_lines, fact_order_lines]


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    rng = random.Random(4)
    document_ids = range(LINES_PER_SHOP // 4)
    days = [
        f"{rng.choice([2022, 2023])}-03-{rng.randint(10, 28)}" for _ in document_ids
    ]
    headers = [
        {
            "invoiceid": i,
            "orderid": i,
            "invoicedate": day,
            "orderdate": day,
            "entrytime": day,
        }
        for i, day in enumerate(days)
    ]
    lines = [
        {
            "invoiceid": i,
            "orderid": i,
            "unitprice": rng.randrange(10**6) / 100,
            "quantity": units,
        }
        for i in document_ids
        for units in range(4)
    ]
    extracts = dict.fromkeys(["music_invoice", "goods_orders"], headers)
    extracts |= dict.fromkeys(["music_invoiceline", "goods_order_details"], lines)
    return write_extracts(tmp_path_factory.mktemp("sales"), extracts)


@pytest.fixture
def large_at_small_sizes(configure, monkeypatch):
    """Lower size thresholds so small tables count as large; default to one shuffle partition."""
    for name, size_kib in {
        "LARGE_TABLE_BYTES": 16,
        "PARTITION_BYTES": 8,
        "TASK_BYTES": 64,
    }.items():
        monkeypatch.setattr(session, name, size_kib << 10, raising=False)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        }
    )


@pytest.fixture
def lopsided_root(spark, warehouse, sales_dir):
    """Return the root of a warehouse whose raw layer has all goods sales but one music sale only."""
    tables = ShopTables.open(spark, sales_dir)
    for name in (GOODS.headers, GOODS.lines, MUSIC.headers):
        warehouse.replace(raw_table_name(name), tables[name])
    warehouse.replace(raw_table_name(MUSIC.lines), tables[MUSIC.lines].limit(1))
    return str(warehouse.root)


def max_rows_per_file(df):
    return max(pq.read_table(file).num_rows for file in df.inputFiles())


def get_header_join_strategies(spark, df):
    """Return the (strategy, build side) of each line-to-header join when `df` runs in `spark`."""
    plan = get_executed_plan(spark.createDataFrame([], df.schema).unionByName(df))
    return set(re.findall(r"(\w+Join)\S* \[document_id#.*Inner(?:, (Build\w+))?", plan))


def test_sized_session_keeps_stricter_settings_and_does_not_modify_parent(
    spark, configure
):
    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    configure({"spark.sql.files.maxPartitionBytes": "1MB", broadcast_key: "-1"})
    parent_conf = spark.conf.getAll
    sized_conf = session.get_session_for_size(spark, 1 << 30).conf
    assert (
        sized_conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "512"
    )
    assert sized_conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert sized_conf.get(broadcast_key) == "-1"
    assert (
        spark.conf.getAll == parent_conf
        and session.get_session_for_size(spark, 1000) is spark
    )


def test_sql_reads_large_tables(spark, warehouse, sales_dir, large_at_small_sizes):
    lines_df = ShopTables.open(spark, sales_dir)["goods_order_details"]
    warehouse.replace("stored", lines_df)
    query = "SELECT * FROM {stored} UNION ALL SELECT * FROM {given}"
    assert (
        create_table_as(warehouse, "twice", query, given=lines_df) == 2 * LINES_PER_SHOP
    )


def test_period_backfill_bounds_task_size(
    spark, warehouse, sales_dir, large_at_small_sizes
):
    job = fact_upkeep.fact_period_backfill
    assert_frames_equal(
        job(spark, sales_dir, str(warehouse.root)),
        run_duckdb(sales_dir, get_reference_sql(job)),
    )
    assert (
        max_rows_per_file(warehouse.read(fact_upkeep.FACT_BY_YEAR)) < LINES_PER_SHOP / 4
    )


def test_incremental_load_bounds_task_size(
    spark, warehouse, sales_dir, large_at_small_sizes
):
    job = fact_upkeep.fact_incremental_load
    assert_frames_equal(
        job(spark, sales_dir, str(warehouse.root)),
        run_duckdb(sales_dir, get_reference_sql(job)),
    )
    assert (
        max_rows_per_file(warehouse.read(fact_upkeep.FACT_BY_ENTRY))
        < LINES_PER_SHOP / 4
    )


@pytest.mark.parametrize("feature", ["adaptive", "adaptive.coalescePartitions"])
def test_incremental_load_bounds_task_size_without_partition_coalescing(
    spark, warehouse, sales_dir, large_at_small_sizes, configure, feature
):
    configure({f"spark.sql.{feature}.enabled": "false"})
    job = fact_upkeep.fact_incremental_load
    assert_frames_equal(
        job(spark, sales_dir, str(warehouse.root)),
        run_duckdb(sales_dir, get_reference_sql(job)),
    )
    assert (
        max_rows_per_file(warehouse.read(fact_upkeep.FACT_BY_ENTRY))
        < LINES_PER_SHOP / 4
    )


def test_quantile_staging_bounds_task_size(spark, sales_dir, large_at_small_sizes):
    quantiles_df = approx_amount_quantiles(spark, sales_dir)
    assert (
        sum(row.fact_rows for row in quantiles_df.collect()) == 5 * 2 * LINES_PER_SHOP
    )
    assert max_rows_per_file(quantiles_df) < LINES_PER_SHOP / 4


def test_quantile_staging_on_raw_layer_bounds_task_size(
    spark, lopsided_root, large_at_small_sizes, configure
):
    # Disable broadcast joins: the landed order IDs and dates would fit, so no lines would be sorted.
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    quantiles_df = approx_amount_quantiles(spark, lopsided_root)
    assert sum(row.fact_rows for row in quantiles_df.collect()) == 5 * (
        LINES_PER_SHOP + 1
    )
    assert max_rows_per_file(quantiles_df) < LINES_PER_SHOP / 4


def test_header_join_bounds_task_size(spark, sales_dir, large_at_small_sizes):
    sales = (
        paired_lines(spark, sales_dir)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_frames_equal(
        sales.drop_columns("task"),
        run_duckdb(sales_dir, get_reference_sql(paired_lines)),
    )
    rows_per_task = sales.group_by(["task", "sourcesystemkey"]).aggregate(
        [([], "count_all")]
    )
    assert max(rows_per_task["count_all"].to_pylist()) < LINES_PER_SHOP / 4


def test_header_join_on_raw_layer_bounds_task_size(
    spark, lopsided_root, large_at_small_sizes
):
    sales = (
        paired_lines(spark, lopsided_root)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert sales.num_rows == LINES_PER_SHOP + 1
    rows_per_task = sales.group_by(["task", "sourcesystemkey"]).aggregate(
        [([], "count_all")]
    )
    assert max(rows_per_task["count_all"].to_pylist()) < LINES_PER_SHOP / 4


@pytest.mark.parametrize("job", PAIRING_JOBS)
def test_headers_are_hash_join_build_side_in_caller_session(
    spark, sales_dir, large_at_small_sizes, job
):
    assert get_header_join_strategies(spark, job(spark, sales_dir)) == {
        ("ShuffledHashJoin", "BuildRight")
    }


def test_raw_layer_headers_are_hash_join_build_side(
    spark, lopsided_root, large_at_small_sizes
):
    tables = ShopTables.open(spark, lopsided_root)
    for sales_df in (
        views.sales(tables, GOODS),
        fact_upkeep.sales_by_entry_year(tables),
    ):
        assert get_header_join_strategies(spark, sales_df) == {
            ("ShuffledHashJoin", "BuildRight")
        }


def test_small_tables_use_broadcast_join(spark, sales_dir):
    joins = get_header_join_strategies(spark, paired_lines(spark, sales_dir))
    assert {strategy for strategy, _ in joins} == {"BroadcastHashJoin"}


def test_header_hash_join_splits_skewed_partition(
    spark, sales_dir, large_at_small_sizes
):
    tables = ShopTables.open(spark, sales_dir)
    lines_df = tables.spark.range(0, 5 * LINES_PER_SHOP, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 1000, 1) AS orderid", "double(hash(id)) AS unitprice"
    )
    sales_df = views.sales(tables.replacing({GOODS.lines: lines_df}), GOODS).select(
        "unitprice", "date"
    )
    assert "ShuffledHashJoin(skew=true) [document_id#" in get_executed_plan(sales_df)
    assert sales_df.count() == 5 * LINES_PER_SHOP
