"""Value-level tests for date parsing, monetary amounts, IDs and checked casts."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions import casts, dates, ids, money, text

NAN, INF = float("nan"), float("inf")


def evaluate_column_function(spark, function, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


VALID_DATE_STRINGS = {
    "2021-01-02": datetime(2021, 1, 2),
    "  2021-01-02 03:04  ": datetime(2021, 1, 2, 3, 4),
    "2021-01-02T03:04Z": datetime(2021, 1, 2, 3, 4),
    "2021-01-02T23:04:05-11:30": datetime(2021, 1, 2, 23, 4, 5),
    "2021-01-02 03:04:05.5": datetime(2021, 1, 2, 3, 4, 5, 500000),
    "2021-01-02 03:04:05.99999999999999999999+01:00": datetime(
        2021, 1, 2, 3, 4, 5, 999999
    ),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    "2020-02-29": datetime(2020, 2, 29),
    "1582-10-10": datetime(1582, 10, 10),
    "0001-01-01": datetime(1, 1, 1),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}

# Synthetic date strings that are deliberately invalid.
INVALID_DATE_STRINGS = [
    None,
    "",
    " ",
    "n/a",
    "2021",
    "2021-01",
    "2021-1-2",
    "2021-02-30",
    "1900-02-29",
    "2021-13-01",
    "0000-01-01",
    "+2021-01-02",
    "12021-01-02",
    "2021-01-02Z",
    "2021-01-02T",
    "2021-01-02 03",
    "2021-01-02  03:04",
    "2021-01-02t03:04",
    "2021-01-02 24:00",
    "2021-01-02 24:00:00",
    "2021-01-02 23:60:00",
    "2021-01-02 23:59:60",
    "2021-01-02 03:04.5",
    "2021-01-02 03:04:05.",
    "2021-01-02 03:04 Z",
    "2021-01-02 03:04+0100",
    "2021-01-02 03:04:05 UTC",
    "2021-01-02\n",
    "\t2021-01-02",
    "２０２１-01-02",
    "01/02/2021",
    "20210102",
]


def test_valid_date_strings_parse_without_timezone_conversion(spark):
    timestamps = list(VALID_DATE_STRINGS.values())
    assert (
        evaluate_column_function(spark, dates.parse_timestamp, VALID_DATE_STRINGS)
        == timestamps
    )
    assert evaluate_column_function(spark, dates.parse_day, VALID_DATE_STRINGS) == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize("parse", [dates.parse_timestamp, dates.parse_day])
def test_invalid_date_strings_parse_to_null(spark, parse):
    parsed = dict(
        zip(
            INVALID_DATE_STRINGS,
            evaluate_column_function(spark, parse, INVALID_DATE_STRINGS),
        )
    )
    assert parsed == dict.fromkeys(INVALID_DATE_STRINGS)


def test_custom_formats_require_exact_match_and_valid_date(spark):
    cases = {
        " 01/02/2021 ": date(2021, 1, 2),
        "20210102": date(2021, 1, 2),
        "31/12/2021": date(2021, 12, 31),
        "02/30/2021": None,
        "1/2/2021": None,
        "00000101": None,
        "2021-01-02": None,
    }
    formats = ["MM/DD/YYYY", "DD/MM/YYYY", "YYYYMMDD"]
    parsed = evaluate_column_function(
        spark, lambda value: dates.parse_date_formats(value, formats), cases
    )
    assert parsed == list(cases.values())


def test_date_parts_use_calendar_year_with_iso_week_and_weekday(spark):
    days = [date(2000, 1, 1), date(2000, 1, 2), date(2021, 1, 1), date(2024, 12, 30)]
    parts = evaluate_column_function(
        spark, lambda day: F.array(*dates.date_parts(day)), days, "date"
    )
    assert parts == [
        [2000, 1, 1, 52, 1, 6],
        [2000, 1, 1, 52, 2, 7],
        [2021, 1, 1, 53, 1, 5],
        [2024, 4, 12, 1, 30, 1],
    ]
    assert evaluate_column_function(
        spark, dates.date_key, [date(1, 2, 3), None], "date"
    ) == [10203, None]


def convert_to_prices(spark, values):
    return evaluate_column_function(
        spark, lambda _: money.to_price("value"), values, "double"
    )


def exact_price(number):
    return Decimal(repr(number)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def make_edge_case_prices():
    """Generate rounding ties, their adjacent doubles, and random values across magnitudes."""
    rng = random.Random(1)
    ties = [
        (rng.randrange(10 ** rng.randint(1, 14)) * 10 + 5) / 10**5 for _ in range(3000)
    ]
    adjacent_doubles = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, INF)
    ]
    random_prices = [rng.random() * 10 ** rng.randint(-6, 13) for _ in range(3000)]
    return [
        sign * price
        for price in [*ties, *adjacent_doubles, *random_prices, 0.0]
        for sign in (1, -1)
    ]


def test_prices_round_half_up_from_shortest_decimal_representation(spark):
    prices = make_edge_case_prices()
    assert convert_to_prices(spark, prices) == list(map(exact_price, prices))
    assert convert_to_prices(spark, [None, NAN]) == [None, None]


@pytest.mark.parametrize("price", [1e14, -1e300, INF])
def test_price_overflow_raises(spark, price):
    with pytest.raises(PySparkException, match="does not fit"):
        convert_to_prices(spark, [price])


def test_integer_sum_of_amounts_matches_decimal_sum(spark):
    rng = random.Random(2)
    order_lines = [(rng.randint(-50, 900), price) for price in make_edge_case_prices()]
    order_lines.append((2**31 - 1, 99_999_999_999_999.9))
    df = spark.createDataFrame(
        [*order_lines, (None, 1.0), (1, None)], "quantity long, price double"
    )
    df = df.withColumn("ticks", money.to_ticks("price"))
    total = money.sum_line_amounts("quantity", "ticks")
    expected = sum(quantity * exact_price(price) for quantity, price in order_lines)
    assert df.select(total).first()[0] == expected
    assert df.filter("quantity IS NULL").select(total).first()[0] == 0


def test_adds_and_strips_source_prefix(spark):
    from_longs = evaluate_column_function(
        spark, lambda v: ids.add_source_prefix("CHN", v), [3, None], "long"
    )
    assert from_longs == ["CHN_3", None]
    from_doubles = evaluate_column_function(
        spark, lambda v: ids.add_source_prefix("CHN", v, True), [3.0, 1e7], "double"
    )
    assert from_doubles == ["CHN_3", "CHN_10000000"]
    stripped = evaluate_column_function(
        spark, lambda v: ids.strip_source_prefix("NWD", v), ["NWD_a_b", "NWD_", "CHN_1"]
    )
    assert stripped == ["a_b", "", None]


@pytest.mark.parametrize(
    ("actual", "declared", "cases"),
    [
        ("string", "varchar(3)", {"abc": "abc", "é😀é": "é😀é", "a     ": "a  "}),
        ("string", "varchar(3)", {"abcd": None, "abc\t": None, " abc": None}),
        ("double", "int", {2.7: 3, 2.5: 2, 3e9: None, INF: None}),
        ("decimal(9,1)", "int", {Decimal("2.5"): 3}),
        ("bigint", "int", {2**31 - 1: 2**31 - 1, 2**31: None}),
        ("bigint", "varchar(2)", {12: "12", 123: None}),
    ],
)
def test_try_cast_follows_sql_assignment_semantics(spark, actual, declared, cases):
    cast_values = evaluate_column_function(
        spark,
        lambda value: casts.try_cast_to_type(value, actual, declared),
        cases,
        actual,
    )
    assert cast_values == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_reports_column_name_on_error_and_allows_missing_values(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})

    def cast(value):
        return casts.strict_cast(value, "double", "decimal(4,2)", "ledger.total")

    assert evaluate_column_function(spark, cast, [1.005, NAN, None], "double") == [
        Decimal("1.01"),
        None,
        None,
    ]
    for out_of_range_value in (100.0, INF):
        with pytest.raises(PySparkException, match="ledger.total"):
            evaluate_column_function(spark, cast, [out_of_range_value], "double")


def test_contact_keys_ignore_formatting_and_placeholders(spark):
    # Synthetic phone numbers and email addresses.
    phones = ["+1 (555) 010-0199", "0000001", "000-000-0000", "123456", "٥٥٥٠١٠٠", None]
    assert evaluate_column_function(spark, text.phone_key, phones) == [
        "15550100199",
        "0000001",
        *[None] * 4,
    ]
    assert evaluate_column_function(
        spark, text.email_key, [" É@X.example ", "none"]
    ) == ["é@x.example", None]
