"""Test that each streaming job matches its batch equivalent after a crash and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.crosscheck import duckdb_statement
from starloom.model.shops import EXTRACT_SCHEMAS, ShopTables
from starloom.operators.cleaning import Cleaning
from starloom.sources.scratch import create_scratch_folder
from starloom.streaming import landing, sales
from starloom.streaming.feeds import Inbox, publish_batches
from starloom.streaming.history import filter_by_batch_ids
from tests.support import (
    assert_contiguous_keys,
    assert_frames_equal,
    run_duckdb,
    get_executed_plan,
    collect_sorted_rows,
)

ORDERS = "goods_orders"
LINES = "goods_order_details"


@pytest.fixture
def shops(spark, awkward_dir):
    return ShopTables.open(spark, awkward_dir)


@pytest.fixture
def replay(warehouse, awkward_dir, tmp_path, configure):
    """Provide a runner that streams shuffled extracts in two halves and returns the output table.

    The last checkpoint commit is deleted after each half to simulate a crash, so Spark
    replays that micro-batch on restart.
    """
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(table_name, start_query, *extracts, max_bytes=None):
        inboxes = [Inbox(str(tmp_path / name), max_bytes) for name in extracts]
        for half in (0, 1):
            for name in extracts:
                rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
                indices = random.Random(8).sample(range(len(rows)), len(rows))
                (tmp_path / name).mkdir(exist_ok=True)
                for part in (2 * half, 2 * half + 1):
                    pq.write_table(
                        rows.take(indices[part::4]), tmp_path / name / f"{part}.parquet"
                    )
            start_query(*inboxes).awaitTermination()
            commits_dir = Path(
                str(warehouse.root).removeprefix("file:"),
                "streams",
                table_name,
                "commits",
            )
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in [
                commits_dir / str(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ]:
                path.unlink()
        return warehouse.read(table_name).toArrow()

    return run


def get_expected_result(awkward_dir, name):
    return run_duckdb(awkward_dir, duckdb_statement("starloom.streaming", name))


def test_landed_stream_matches_batch_load(warehouse, shops, replay):
    def start_query(inbox):
        return landing.land_stream(warehouse, "raw", inbox, EXTRACT_SCHEMAS[ORDERS])

    landed = replay("raw", start_query, ORDERS, max_bytes=1)
    assert_frames_equal(landed, Cleaning().apply(shops[ORDERS]).toArrow())
    assert warehouse.release().number == 4


def test_redelivered_rows_are_deduplicated_across_restarts(
    warehouse, shops, replay, tmp_path
):
    def start_query(inbox):
        schema = EXTRACT_SCHEMAS[LINES]
        return landing.land_deduplicated_stream(
            warehouse, "lines", inbox, schema, "orderid"
        )

    distinct_lines = shops[LINES].distinct().toArrow()
    assert_frames_equal(replay("lines", start_query, LINES), distinct_lines)
    shops[LINES].write.parquet(str(tmp_path / LINES / "again"))
    start_query(Inbox(str(tmp_path / LINES))).awaitTermination()
    assert_frames_equal(warehouse.read("lines"), distinct_lines)


def test_streamed_facts_have_contiguous_surrogate_keys(
    warehouse, shops, replay, awkward_dir
):
    def start_query(inbox):
        return sales.append_music_facts(warehouse, inbox, shops)

    fact = replay(sales.MUSIC_FACT, start_query, "music_invoiceline")
    assert_contiguous_keys(fact["factsalekey"].to_pylist())
    assert_frames_equal(
        fact.drop_columns("factsalekey"),
        get_expected_result(awkward_dir, "music_facts"),
    )


def test_orders_join_lines_regardless_of_arrival_order(warehouse, replay, awkward_dir):
    def start_query(orders_inbox, lines_inbox):
        return sales.pair_orders_with_lines(warehouse, orders_inbox, lines_inbox)

    joined = replay(sales.PAIRED_ORDER_LINES, start_query, ORDERS, LINES)
    assert_frames_equal(joined, get_expected_result(awkward_dir, "paired_order_lines"))


def test_daily_revenue_does_not_double_count_replayed_batches(
    warehouse, shops, replay, awkward_dir
):
    def start_query(inbox):
        return sales.maintain_daily_revenue(warehouse, inbox, shops)

    totals = replay(sales.DAILY_REVENUE, start_query, LINES)
    assert_frames_equal(
        totals, get_expected_result(awkward_dir, "daily_category_revenue")
    )


def test_late_and_duplicate_orders_do_not_overwrite_latest(
    warehouse, replay, awkward_dir
):
    def start_query(inbox):
        return sales.maintain_customer_latest(warehouse, inbox)

    latest = replay(sales.CUSTOMER_LATEST, start_query, ORDERS, max_bytes=1)
    assert_frames_equal(
        latest.drop_columns("bucket"),
        get_expected_result(awkward_dir, "customer_latest"),
    )


def test_long_stream_bounds_folder_count_and_bucket_rewrites(
    warehouse, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    (tmp_path / "in").mkdir()
    for batch_id in range(20):
        order_ids = [0, *range(10 * batch_id, 10 * batch_id + 10)]
        orders = {
            "orderid": order_ids,
            "customerid": [f"C{i // 10}" for i in order_ids],
        }
        orders["orderdate"] = ["2024-01-01"] * len(order_ids)
        pq.write_table(pa.table(orders), tmp_path / "in" / f"{batch_id:02}.parquet")
    sales.maintain_customer_latest(
        warehouse, Inbox(str(tmp_path / "in"), 1)
    ).awaitTermination()

    counts_df = warehouse.read(sales.CUSTOMER_LATEST).select(
        "customerid", "order_count"
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (f"C{batch_id}", 10) for batch_id in range(20)
    )
    release_tables = [warehouse.release(number).tables for number in range(1, 21)]
    assert (
        max(
            len(tables[sales.COUNTED_ORDERS_TABLE].folders) for tables in release_tables
        )
        <= 6
    )
    buckets = [
        tables[sales.CUSTOMER_LATEST].restated.items() for tables in release_tables
    ]
    assert all(len(after - before) == 1 for before, after in zip(buckets, buckets[1:]))


def test_outlier_id_does_not_widen_history_lookup(
    spark, warehouse, many_tasks, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    warehouse.replace(
        "history", spark.range(100_000).selectExpr("nullif(id, 50) AS id")
    )
    ids = [(None,), (3,), (99_990,), (99_991,), (99_999,)]
    matched_df = filter_by_batch_ids(
        warehouse.read("history"), spark.createDataFrame(ids, "id long"), "id"
    )
    assert collect_sorted_rows(matched_df) == ids
    plan_above_scan, _, scan = get_executed_plan(matched_df).partition("FileScan")
    assert "Exchange" not in plan_above_scan and "LessThanOrEqual(id,3)" in scan


def test_scratch_folders_are_deleted_after_each_batch(spark, warehouse, tmp_path):
    scratch_folders = []

    def append_batch(draft, batch_df):
        scratch_folders.append(create_scratch_folder(spark, "batch"))
        assert [folder.exists() for folder in scratch_folders] == [False] * (
            len(scratch_folders) - 1
        ) + [True]
        draft.append("numbers", batch_df)

    spark.range(0, 3, 1, 3).write.parquet(str(tmp_path / "in"))
    stream_df = Inbox(str(tmp_path / "in"), 1).stream(spark, "id long")
    publish_batches(stream_df, warehouse, "numbers", append_batch).awaitTermination()
    assert len(scratch_folders) == 3 and not scratch_folders[-1].exists()


def test_stream_fails_to_start_when_checkpoint_is_missing(warehouse, tmp_path):
    with warehouse.draft() as draft:
        draft.progress["stream/raw"] = 3
    with pytest.raises(FileNotFoundError, match="is gone"):
        landing.land_stream(warehouse, "raw", Inbox(str(tmp_path)), "id bigint")
