"""Test sketches and samples against exact results computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

from starloom.model.shops import SHOPS
from starloom.quality.keys import JOIN_COLUMNS, approx_heavy_keys
from starloom.reports.orders import stratified_sales_sample
from starloom.reports.sketches import (
    PERCENTILES,
    approx_active_customers,
    approx_amount_quantiles,
)
from tests.support import (
    query_reference_rows,
    read_extracts,
    collect_sorted_rows,
    write_extracts,
)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    buyers = defaultdict(set)
    headers_sql = "SELECT sourcesystemkey, date::VARCHAR, buyer FROM all_headers"
    for source, day, buyer in query_reference_rows(data_dir, headers_sql):
        if day and buyer:
            for period in (day[:7], day[:4], "all"):
                buyers[source, period].add(buyer)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_active_customers(spark, data_dir))
    }
    assert estimates.keys() == buyers.keys()
    assert all(
        abs(estimates[key] - len(ids)) <= 0.05 * len(ids) for key, ids in buyers.items()
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    sales_sql = "SELECT sourcesystemkey, calendar_year, totalamount AS a FROM sales WHERE a NOTNULL"
    for source, year, amount in query_reference_rows(data_dir, sales_sql):
        amounts[source, year].append(amount)
    quantiles = collect_sorted_rows(approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (*key, p) for key in amounts for p in PERCENTILES
    ]
    for source, year, percentile, count, amount in quantiles:
        sorted_amounts = amounts[source, year]
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        rank_tolerance = 0.001 * count + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= percentile * count / 100
            <= max_rank + rank_tolerance
        )


def test_amount_quantiles_preserve_digits_beyond_double_precision(spark, tmp_path):
    order_line = {"orderid": 1, "quantity": 2_000_000_001, "unitprice": 12345.6789}
    extracts = {"goods_orders": [{"orderid": 1}], "goods_order_details": [order_line]}
    quantiles = approx_amount_quantiles(
        spark, write_extracts(tmp_path, extracts)
    ).collect()
    assert {row.amount for row in quantiles} == {Decimal("24691357812345.6789")}


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    tables = read_extracts(data_dir)
    heavy_hitters = collect_sorted_rows(approx_heavy_keys(spark, data_dir))
    for table, column in JOIN_COLUMNS:
        counts = Counter(
            str(row[column]) for row in tables[table] if row[column] is not None
        )
        total = counts.total()
        estimates = {
            row[2]: row[3:] for row in heavy_hitters if row[:2] == (table, column)
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(estimates)
        for value, (estimate, total_rows) in estimates.items():
            assert total_rows == total and counts[value] >= total / 200
            assert abs(estimate - counts[value]) <= total / 200


def test_sample_has_exact_sizes_values_and_weights(spark, data_dir):
    documents = query_reference_rows(
        data_dir,
        """SELECT sourcesystemkey, document_id, year(date), count(*), coalesce(sum(totalamount), 0)
           FROM sales GROUP BY ALL""",
    )
    stratum_sizes = Counter((source, year) for source, _, year, *_ in documents)
    sample = collect_sorted_rows(stratified_sales_sample(spark, data_dir))
    sample_sizes = Counter((source, year) for source, _, year, *_ in sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample) and {row[:5] for row in sample} <= set(
        documents
    )
    assert all(
        row[5] == stratum_sizes[row[0], row[2]] / sample_sizes[row[0], row[2]]
        for row in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir, tmp_path):
    tables = read_extracts(small_dir)
    reordered_dir = write_extracts(
        tmp_path, {name: rows[::-1] for name, rows in tables.items()}
    )
    sample = collect_sorted_rows(stratified_sales_sample(spark, small_dir))
    assert {row[0] for row in sample} == {shop.code for shop in SHOPS}
    assert collect_sorted_rows(stratified_sales_sample(spark, reordered_dir)) == sample
    assert (
        collect_sorted_rows(stratified_sales_sample(spark, small_dir, seed=1)) != sample
    )
