"""Tests for the cleaning, schema, join, key and ranking operators."""

import random
from datetime import datetime
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.operators import changes, cleaning, joins, keys, ranking, schemas, slices
from starloom.quality.keys import measure_lookup_fan_out
from tests.support import assert_contiguous_keys, collect_sorted_rows

SPEC = schemas.TableSpec(
    "stock", {"id": "int", "label": "varchar(3)", "note": "string"}, "id"
)


def test_normalize_columns_changes_only_case_and_spaces(spark):
    df = spark.range(1).selectExpr("1", "2", "3", "4")
    normalized_df = cleaning.normalize_columns(
        df.toDF("Unit Price", "CustomerID", " A  b-C.d", "É`x")
    )
    assert normalized_df.columns == ["unit_price", "customerid", "_a__b-c.d", "é`x"]
    assert cleaning.normalize_columns(normalized_df).columns == normalized_df.columns


def test_column_name_collision_error_reports_both_columns(spark):
    with pytest.raises(ValueError, match="'A B' and 'a_b'"):
        cleaning.normalize_columns(
            spark.range(1).selectExpr("1", "2").toDF("A B", "a_b")
        )


def test_coerce_timestamps_selects_string_columns_by_name_token(spark):
    df = spark.createDataFrame(
        [("2021-01-02", "2021-01-02", "kim", 86400)],
        ["due.date", "starttime", "updatedby", "leadtime"],
    )
    day = datetime(2021, 1, 2)
    assert collect_sorted_rows(cleaning.coerce_timestamps(df)) == [
        (day, day, None, 86400)
    ]
    assert collect_sorted_rows(cleaning.coerce_timestamps(df, ["date"])) == [
        (day, "2021-01-02", None, 86400)
    ]
    assert collect_sorted_rows(
        cleaning.coerce_timestamps(df, [])
    ) == collect_sorted_rows(df)


def test_extra_date_formats_and_epoch_parsing_are_opt_in(spark):
    df = spark.createDataFrame(
        [("01/02/2021", 4_102_444_800), ("x", 2**62)], ["date", "time"]
    )
    parsed_df = cleaning.coerce_timestamps(
        df, layouts=["MM/DD/YYYY"], epoch_unit="second"
    )
    assert collect_sorted_rows(parsed_df) == [
        (None, None),
        (datetime(2021, 1, 2), datetime(2100, 1, 1)),
    ]


def test_union_of_conformed_sources_keeps_duplicates(spark):
    first_df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x")], ["id", "label", "note"]
    )
    second_df = spark.createDataFrame([("b", 2)], ["name", "id"])
    union_df = schemas.union_all(
        [
            schemas.conform_to_schema(first_df, SPEC),
            schemas.conform_to_schema(second_df, SPEC, {"label": "name", "note": None}),
        ]
    )
    assert collect_sorted_rows(union_df) == [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "b", None),
    ]


def test_enforce_schema_casts_fills_missing_columns_and_rejects_invalid_input(spark):
    def enforce(*row, columns=("label", "id")):
        return schemas.enforce_schema(spark.createDataFrame([row], list(columns)), SPEC)

    assert enforce("a", 1).dtypes == [
        ("id", "int"),
        ("label", "string"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(enforce("abc  ", 2.7)) == [(3, "abc", None)]
    with pytest.raises(PySparkException, match="stock.label"):
        enforce("abcd", 1).collect()
    with pytest.raises(PySparkException, match="stock.id"):
        enforce("a", 3_000_000_000).collect()
    with pytest.raises(ValueError, match="no column colour"):
        enforce("a", 1, columns=("colour", "id"))


def test_lookups_keep_unmatched_rows_and_fan_out_on_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), ("x",), (None,)], "ref string")
    members = [(1, "a"), (2, "b"), (3, "b"), (4, None)]
    dimension_df = spark.createDataFrame(members, "key long, natural string")
    result_df = joins.lookup_key(df, dimension_df, "ref", "natural", "key")
    assert collect_sorted_rows(result_df) == [
        (None, None),
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("x", None),
    ]

    fan_out_df = measure_lookup_fan_out(
        df.union(df), F.col("ref"), dimension_df, "natural", "key"
    )
    assert collect_sorted_rows(fan_out_df)[1:] == [
        ("a", 2, 2, 1, 0),
        ("b", 2, 4, 2, 0),
        ("x", 2, 2, 0, 2),
    ]

    bridge_df = spark.createDataFrame(
        [("a", "b"), ("b", None), ("x", "?")], "ref string, to string"
    )
    result_df = joins.lookup_key_via(
        df, bridge_df, "ref", dimension_df, "to", "natural", "key"
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        ("a", 2),
        ("a", 3),
        ("b", None),
        ("x", None),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_surrogate_keys_are_independent_of_partitioning(
    spark, many_tasks, partitions
):
    values = [None, *[5] * 200, *range(300)]
    random.Random(partitions).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(
        partitions
    )
    keyed_df = keys.with_surrogate_key(
        df, "key", [F.asc_nulls_last("value")], start=2**40
    )
    assert collect_sorted_rows(keyed_df) == list(
        enumerate([*sorted([*[5] * 200, *range(300)]), None], 2**40)
    )


def test_union_assigns_sequential_keys_across_empty_partitions(spark):
    sparse_df = spark.range(0, 100, numPartitions=10).filter(
        "id BETWEEN 35 AND 44 OR id > 95"
    )
    source_dfs = [sparse_df, sparse_df.limit(0), spark.range(1000, 1005)]
    keyed_rows = collect_sorted_rows(keys.union_with_surrogate_key(source_dfs, "key"))
    assert keyed_rows == list(
        enumerate([*range(35, 45), *range(96, 100), *range(1000, 1005)], 1)
    )


def test_duplicate_rows_are_distributed_across_slices(spark, many_tasks):
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id < 10, id, 77) AS value"
    )
    sizes_df = (
        slices.materialize_slices(skewed_df, ["value"])
        .groupBy(slices.slice_id())
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) <= 2000


@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_validate_primary_key_rejects_duplicates_and_nulls(spark, kind):
    def validate(*values):
        df = spark.createDataFrame([(value,) for value in values], "id long")
        keys.validate_primary_key(df.select(F.col("id").cast(kind)), "id", "stock")

    validate()
    validate(*range(-130, 130))
    with pytest.raises(keys.PrimaryKeyError, match="stock.id.* 2 row.* -1"):
        validate(*range(-130, 130), -1)
    with pytest.raises(keys.PrimaryKeyError, match="None"):
        validate(1, None)


def test_composite_keys_are_compared_column_by_column(spark):
    rows = [
        ("a|b", "c", 1),
        ("a", "b|c", 1),
        ("x", "y", 1),
        ("x", "y", 2),
        ("x", None, 1),
    ]
    df = spark.createDataFrame(
        [*rows, (None, "y", 1)], "one string, two string, other int"
    )
    violations_df = keys.find_key_violations(df, ["one", "two"])
    assert collect_sorted_rows(violations_df) == [
        (None, "null", 2, 2),
        ("x|y", "duplicate", 2, 2),
    ]


@pytest.fixture
def grouped_values():
    rng = random.Random(3)
    return [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.randint(-5, 40))
        for n in range(600)
    ]


def test_positions_and_running_totals_span_slices(spark, many_tasks, grouped_values):
    df = spark.createDataFrame(grouped_values, "team string, id long, value long")
    ranked_df = ranking.with_group_position(
        df, ["team"], [F.desc("value"), "id"], "value"
    )
    expected = set()
    for team in ("a", "b", None):
        group_rows = sorted(
            (r for r in grouped_values if r[0] == team), key=lambda r: (-r[2], r[1])
        )
        totals = list(accumulate(value for *_, value in group_rows))
        for position, (row, total) in enumerate(zip(group_rows, totals), 1):
            expected.add((*row, position, len(group_rows), total, totals[-1]))
    assert set(collect_sorted_rows(ranked_df)) == expected


def test_exact_quantiles_are_order_statistics(spark, many_tasks, grouped_values):
    rows_with_null = [*grouped_values, ("a", 0, None)]
    df = spark.createDataFrame(rows_with_null, "team string, id long, value long")
    fractions = {"low": Fraction(1, 1000), "third": Fraction(1, 3), "top": Fraction(1)}
    expected = []
    for team in (None, "a", "b"):
        values = sorted(value for name, _, value in grouped_values if name == team)
        expected.append(
            (team, len(values), values[0], values[(len(values) - 1) // 3], values[-1])
        )
    assert (
        collect_sorted_rows(ranking.exact_quantiles(df, ["team"], "value", fractions))
        == expected
    )


@pytest.mark.parametrize("stickiness", [0.0, 0.9, 0.998])
def test_scd2_versions_span_slices(spark, many_tasks, stickiness):
    rng, place, events = random.Random(4), None, []
    for event_id in range(1500):
        if rng.random() >= stickiness:
            place = rng.choice(["here", "there", None])
        events.append(
            (
                rng.choice(["hot"] * 30 + ["cold", "rare"]),
                event_id // 3,
                event_id,
                place,
            )
        )

    expected = set()
    for key in ("hot", "cold", "rare"):
        key_events = (event for event in events if event[0] == key)
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.add((key, version, run[0][3], run[0][1], end_time, len(run)))

    rng.shuffle(events)
    df = spark.createDataFrame(events, "who string, at long, id long, place string")
    assert (
        set(
            collect_sorted_rows(
                changes.build_scd2_history(df, "who", "at", "id", ["place"])
            )
        )
        == expected
    )


def test_upsert_into_empty_dimension_starts_keys_at_one(spark):
    existing_df = spark.createDataFrame([], "key long, id string, city string")
    incoming_df = spark.createDataFrame(
        [("a", None), ("b", "Ys")], "id string, city string"
    )
    merged_rows = changes.upsert_dimension(
        existing_df, incoming_df, "id", "key"
    ).collect()
    assert_contiguous_keys([row.key for row in merged_rows])
    assert {row.action for row in merged_rows} == {"inserted"}
