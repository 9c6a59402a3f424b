"""Column expression tests. All malformed lines, numbers and timestamps are synthetic."""

import csv
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType
from dishlane.functions.numeric import clamp, label_ranges
from dishlane.functions.text import csv_fields, parse_value, strip_space
from dishlane.functions.times import days_until, parse_timestamp, utc_date, utc_month
from dishlane.operators.frames import create_literal_table


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_table(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression(F.col("v"))).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_clamp_preserves_null(spark):
    assert_expression_results(
        spark,
        lambda v: clamp(v, 13, 100),
        {5.0: 13.0, 50.0: 50.0, 200.0: 100.0, None: None},
        "double",
    )


def test_range_upper_bounds_are_inclusive(spark):
    ranges = [(25, "low"), (35, "high")]
    assert_expression_results(
        spark,
        lambda v: label_ranges(v, ranges),
        {25.0: "low", 25.5: "high", 36.0: None, None: None},
        "double",
    )


def test_strip_space_handles_unicode_and_preserves_inner_whitespace(spark):
    assert_expression_results(
        spark,
        strip_space,
        {"\t a  b\u00a0\u3000\n": "a  b", " ": "", "": "", None: None},
    )


def test_csv_fields(spark):
    long_escaped_field = 'x""' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '14" Pizza,x"y"': ['14" Pizza', 'x"y"'],
        '"ab"cd,e': ["abcd", "e"],
        '"a\rb","\u2028"': ["a\rb", "\u2028"],
        f'"{long_escaped_field}",1': ['x"' * 50_000, "1"],
        'a,"cut': None,
        '"ends in an escaped quote""': None,
        '"': None,
    }
    assert_expression_results(spark, csv_fields, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('ab,"é ', min_size=1, max_size=12), min_size=30, max_size=60))
def test_csv_fields_matches_stdlib_reader(spark, lines):
    for line, fields in zip(lines, evaluate(spark, csv_fields, lines)):
        # An unclosed quote makes csv.reader consume the next line as part of the same record.
        records = list(csv.reader([line, "next"]))
        assert fields == (records[0] if len(records) == 2 else None)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            StringType(),
            {
                "0119E80": "0119E80",
                " NA": " NA",
                "none": "none",
                "NA": None,
                "": None,
                "None": None,
            },
        ),
        (
            DoubleType(),
            {" -1.5e2 ": -150.0, ".5": 0.5, "+3.": 3.0}
            | dict.fromkeys(["NaN", "inf", "1d", "1.2.3"]),
        ),
        (
            IntegerType(),
            {
                "7.0": 7,
                " +7 ": 7,
                "1e3": 1000,
                "7.5": None,
                "3000000000": None,
                "1e-30": None,
            },
        ),
        (
            LongType(),
            {
                "9007199254740993.0": 9007199254740993,
                "9223372036854775808": None,
                "1e999999999": None,
            },
        ),
    ],
)
def test_parse_value(spark, data_type, cases):
    assert_expression_results(spark, lambda v: parse_value(v, data_type), cases)


def test_days_until_floors_elapsed_days_and_is_null_for_invalid_timestamps(spark):
    valid = {
        "2024-10-13 10:00:00": 1,
        "2024-10-14 00:00:00": 1,
        "2024-10-15 10:00:00": -1,
        "10/3/2024 9:16": 11,
    }
    invalid = [
        "2023-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ]
    invalid += [
        "14/31/2022 9:05",
        "2024-10-13",
        "2024-10-13T10:00:00",
        "2024-10-13 10:00:00\n",
        "junk",
        None,
    ]
    assert_expression_results(
        spark,
        lambda v: days_until(parse_timestamp(v), date(2024, 10, 15)),
        valid | dict.fromkeys(invalid),
    )


def test_dates_and_months_are_in_utc(spark):
    month_end = datetime(2024, 3, 31, 23, 59, 59, 999_999, timezone.utc)
    assert_expression_results(
        spark, utc_date, {month_end: date(2024, 3, 31), None: None}, "timestamp"
    )
    assert_expression_results(spark, utc_month, {month_end: "2024-03"}, "timestamp")
