"""Tests for physical plan scalability and recovery from lost shuffle output."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.identity.matching import customer_identity_clusters
from starloom.model.facts import Dimensions, numbered_order_lines, build_shop_sales
from starloom.model.shops import GOODS, MUSIC, ShopTables
from starloom.operators.joins import distinct_after_join, with_group_aggregates
from starloom.plans.dimension_upkeep import customer_address_history
from starloom.predictions.recommendations import recommend_tracks
from starloom.quality import reconciliation
from starloom.reports import customers, products, revenue
from starloom.sources.scratch import materialize
from tests.support import (
    assert_frames_equal,
    run_duckdb,
    get_executed_plan,
    losing_shuffle_output,
    get_reference_sql,
)


@pytest.fixture
def skew_at_small_sizes(many_tasks, configure):
    """Lower the AQE skew thresholds and allow only skew splits that need no extra shuffle."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def with_skewed_values(df, **values):
    """Set each named column to its hot value in about half the rows, spread across partitions."""
    df = df.repartition(8, F.xxhash64(*df.columns))
    for name, value in values.items():
        is_hot = F.xxhash64(F.lit(name), *df.columns) % 2 == 0
        df = df.withColumn(name, F.when(is_hot, value).otherwise(F.col(name)))
    return df


def get_skew_join_keys(df):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(df)))


@pytest.mark.parametrize(
    ("shop", "in_headers"),
    [(MUSIC, {"customerid": 1}), (GOODS, {"customerid": "A", "employeeid": 1})],
    ids=["music", "goods"],
)
def test_fact_joins_split_skewed_partitions(
    spark, medium_dir, skew_at_small_sizes, shop, in_headers
):
    source_tables = ShopTables.open(spark, medium_dir)
    skewed_tables = {
        shop.headers: with_skewed_values(source_tables[shop.headers], **in_headers),
        shop.lines: with_skewed_values(
            source_tables[shop.lines], **{shop.product_id: 1, shop.document_id: 1}
        ),
    }
    tables = ShopTables(
        spark, lambda name: skewed_tables.get(name, source_tables[name])
    )
    sales_df = build_shop_sales(tables, shop, Dimensions.unkeyed(tables, shop))
    assert get_skew_join_keys(sales_df) >= {"productid", "document_id", *in_headers}


def test_joins_adjacent_to_aggregations_split_skewed_partitions(
    spark, skew_at_small_sizes
):
    df = spark.range(40_000).selectExpr("id AS team", "hash(id) AS value")
    df = with_skewed_values(df, team=0)
    assert get_skew_join_keys(
        with_group_aggregates(df, ["team"], least=F.min("value"))
    ) == {"team"}
    joined_df = df.join(spark.range(40_000).selectExpr("id + 0 AS team"), "team")
    assert get_skew_join_keys(distinct_after_join(joined_df)) == {"team"}


def test_popular_tracks_join_splits_skewed_partitions(spark, skew_at_small_sizes):
    purchases_df = spark.range(20_000).selectExpr(
        "id AS customerid", "id % 50 AS trackid"
    )
    tracks_df = spark.range(50).selectExpr("id AS trackid", "id AS genreid")
    assert "chart" in get_skew_join_keys(recommend_tracks(purchases_df, tracks_df, k=1))


def test_calendar_coverage_filters_headers_before_any_shuffle(
    spark, medium_dir, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        reconciliation,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    plan = get_executed_plan(reconciliation.calendar_coverage(spark, medium_dir))
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "orderdate|invoicedate", plan
    )
    plan_nodes = [
        re.findall(r"Filter |Exchange", get_executed_plan(df))
        for df in materialized_dfs
    ]
    assert plan_nodes == [["Filter "], ["Filter "]]


def test_report_scans_prune_unused_columns(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(revenue.revenue_by_quarter(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "invoiceid:bigint,invoicedate:string",
        "invoiceid:bigint,unitprice:double,quantity:bigint",
        "orderid:bigint,orderdate:string",
        "orderid:bigint,unitprice:double,quantity:bigint",
    }
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("report", [products.top_products, customers.top_customers])
def test_top_n_reports_apply_partial_limit_before_shuffle(spark, small_dir, report):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_executed_plan(report(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", [numbered_order_lines, customer_address_history, customer_identity_clusters]
)
def test_ordered_and_iterative_jobs_recover_from_lost_shuffle_output(
    spark, medium_dir, many_tasks, job
):
    with losing_shuffle_output(spark):
        result = job(spark, medium_dir).toArrow()
    assert_frames_equal(result, run_duckdb(medium_dir, get_reference_sql(job)))
