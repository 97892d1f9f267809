"""Compare column expressions with their plain Python equivalents."""

import hashlib
import math
import re
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallygrid.functions.clock import hour_number, utc_day
from tallygrid.functions.draws import deterministic_uniform, draw
from tallygrid.functions.geometry import cell_index, grid_side, is_valid_point
from tallygrid.functions.parsing import decimal_value, integer_value, numeric_order
from tests.comparison import frame

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
number_like = st.lists(
    st.text("0129+-.eE \t\nxf", max_size=6), min_size=60, max_size=200
)


def evaluate(spark, dtype, values, expr_fn):
    column = expr_fn(col("value"))
    return [
        row[0]
        for row in frame(spark, f"value {dtype}", zip(values)).select(column).collect()
    ]


@pytest.mark.parametrize("side", [0.1, 4.0, grid_side(1.0), grid_side(0.04)])
def test_cell_index_matches_floor_division_at_boundaries(spark, side):
    boundaries = [n * side for n in (*range(-300, 300), 28_000_001, -9_999_999)]
    values = [
        math.nextafter(v, toward)
        for v in boundaries
        for toward in (-math.inf, v, math.inf)
    ]
    values += [1.0, -0.0]
    assert evaluate(spark, "double", values, lambda v: cell_index(v, side)) == [
        value // side for value in values
    ]


def test_valid_points_require_finite_in_range_coordinates(spark):
    values = [0.0, -1e7, 1e7, math.nextafter(1e7, math.inf), math.inf, math.nan, None]
    positions = [pair for value in values for pair in [(value, 0.0), (0.0, value)]]
    results = (
        frame(spark, "x double, y double", positions).select(is_valid_point()).collect()
    )
    assert [row[0] for row in results] == [True] * 6 + [False] * 8


@fast_hypothesis_settings
@given(number_like)
def test_integer_parsing_matches_python(spark, texts):
    expected = [
        int(text) if re.fullmatch(r"[+-]?\d+", text.strip()) else None for text in texts
    ]
    assert evaluate(spark, "string", texts, integer_value) == expected


@fast_hypothesis_settings
@given(number_like)
def test_decimal_parsing_matches_python(spark, texts):
    def parse(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert evaluate(spark, "string", texts, decimal_value) == [
        parse(text) for text in texts
    ]


def test_integer_parsing_is_limited_to_64_bits(spark):
    texts = [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 5000 + "1"]
    assert evaluate(spark, "string", texts, integer_value) == [
        2**63 - 1,
        None,
        -(2**63),
        1,
    ]


def test_numeric_order(spark):
    expected = ["-1", "+9", "09", "9", "10", "", "9.0", "x"]
    items_df = frame(spark, "item string", zip(sorted(expected)))
    assert [
        row.item for row in items_df.orderBy(*numeric_order(col("item"))).collect()
    ] == expected


def test_deterministic_uniform_is_reproducible_outside_spark(spark):
    keys = [0, -5, 2**62]
    digests = [hashlib.md5(f"res:42:{key}".encode()).hexdigest() for key in keys]
    actual = evaluate(
        spark, "long", keys, lambda _: deterministic_uniform("value", "res")
    )
    assert actual == [int(digest[:13], 16) / 2**52 for digest in digests]


def test_fast_draws_are_uniform_and_independent_across_salts(spark):
    table = spark.range(50_000).select(draw("id", "a"), draw("id", "b")).toArrow()
    counts, _, _ = np.histogram2d(*table.columns, bins=5, range=[[0, 1], [0, 1]])
    assert np.abs(counts - 2000).max() < 5 * math.sqrt(2000)


def test_hours_and_days_ignore_the_session_time_zone(cramped):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1, 23, 30),
    ]
    timestamps = [timestamp.replace(tzinfo=timezone.utc) for timestamp in timestamps]
    assert evaluate(cramped, "timestamp", timestamps, hour_number) == [-1, 23]
    days = evaluate(cramped, "timestamp", timestamps, utc_day)
    assert days == [date(1969, 12, 31), date(1970, 1, 1)]
