"""Test parsing, rounding, date parts and seeded sampling. The malformed values are synthetic."""

import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions import clock, draws, values
from stationcast.functions.metrics import correlation, residual
from stationcast.functions.parsing import parse_decimal_comma, parse_timestamp
from stationcast.functions.sql_text import step_function
from stationcast.sources.tables import create_typed_df


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_typed_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_parses_numbers_with_decimal_comma_or_point(spark):
    cells = {
        "25,4": 25.4,
        ",2": 0.2,
        " 1e3 ": 1000.0,
        "-9999": -9999.0,
        "+7.": 7.0,
        "2,5E-1": 0.25,
    }
    assert evaluate(spark, parse_decimal_comma("x"), "x string", cells) == list(
        cells.values()
    )


def test_malformed_or_non_finite_numbers_parse_to_null(spark):
    cells = [None, "", " ", "abc", "NaN", "Infinity", "1e999"]
    cells += ["1d", "0x1p3", "1.013,2", "２５", "5\n"]
    assert set(evaluate(spark, parse_decimal_comma("x"), "x string", cells)) == {None}


def test_parses_both_timestamp_formats_as_utc(spark):
    cells = [("2020/02/29", "2300 UTC"), (" 2020-02-29 ", "23:00 ")]
    parsed = evaluate(spark, parse_timestamp("d", "t"), "d string, t string", cells)
    assert parsed == [datetime(2020, 2, 29, 23, tzinfo=UTC)] * 2


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    cells = [
        ("2020/02/30", "0300 UTC"),
        ("2020/02/01", "2400 UTC"),
        ("2020/02/01", "0300 utc"),
        ("2020/02/01", "03:00"),
        ("2020/02/01", None),
        ("0000/01/01", "0000 UTC"),
    ]
    assert set(
        evaluate(spark, parse_timestamp("d", "t"), "d string, t string", cells)
    ) == {None}


def test_parses_custom_timestamp_formats(spark):
    parsed = parse_timestamp("d", "t", ["dd.MM.yyyy HH'h'mm"])
    cells = [("31.12.2024", "07h05"), ("31x12x2024", "07h05")]
    expected = [datetime(2024, 12, 31, 7, 5, tzinfo=UTC), None]
    assert evaluate(spark, parsed, "d string, t string", cells) == expected


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2020, 2, 29, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 0, 1, tzinfo=UTC),
    ]

    def extract(expression):
        return evaluate(spark, expression, "ts timestamp", timestamps)

    assert extract(clock.hour_of_day("ts")) == [23, 23]
    assert extract(clock.month_of_year("ts")) == [2, 12]
    assert extract(clock.truncate_to_hour("ts")) == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]
    assert extract(clock.period_start("ts", "quarter")) == [
        date(2020, 1, 1),
        date(1969, 10, 1),
    ]
    assert extract(clock.within_months("ts", [date(1969, 12, 5)])) == [False, True]


def test_rounding_matches_python_near_ties(spark):
    numbers = [2.675, 0.125, 0.375, *(step / 200 for step in range(-4001, 8001, 2))]
    numbers += [
        math.nextafter(number, direction)
        for number in numbers
        for direction in (-99, 99)
    ]
    rounded = evaluate(spark, values.round_prediction("x"), "x double", numbers)
    assert rounded[:3] == [2.67, 0.12, 0.38]
    assert rounded == [round(number, 2) for number in numbers]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=50))
def test_rounding_matches_python_for_arbitrary_doubles(spark, numbers):
    rounded = evaluate(spark, values.round_prediction("x"), "x double", numbers)
    assert rounded == [round(number, 2) for number in numbers]


def test_null_handling_for_non_finite_and_sentinel_values(spark):
    numbers = [1.5, -9999.0, math.nan, math.inf, -math.inf, None]
    finite = evaluate(spark, values.finite_or_null("x"), "x double", numbers)
    valid = evaluate(spark, values.valid_measurement_or_null("x"), "x double", numbers)
    assert finite == [1.5, -9999.0, None, None, None, None]
    assert valid == [1.5, None, None, None, None, None]


def test_step_function_upper_bounds_are_inclusive(spark):
    bounds = sorted(random.Random(1).sample(range(100), 13))
    steps = evaluate(
        spark, step_function("x", bounds, range(14)), "x int", range(-1, 101)
    )
    assert steps == np.searchsorted(bounds, range(-1, 101)).tolist()


def test_residual_is_positive_for_underprediction(spark):
    assert evaluate(
        spark, residual("a", "b"), "a double, b double", [(27.0, 25.0)]
    ) == [2.0]


def test_correlation_with_a_constant_is_null(spark):
    rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]
    assert evaluate(spark, correlation("a", "b"), "a double, b double", rows) == [None]


def test_poisson_draws_have_mean_and_variance_one(spark):
    counts = spark.range(100_000).select(
        draws.unit_poisson("test", 1, ["id"]).alias("k")
    )
    assert tuple(counts.agg(F.avg("k"), F.var_pop("k")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )
