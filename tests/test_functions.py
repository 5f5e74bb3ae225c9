from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from herdlake.functions import numbers, text
from herdlake.session import report_frame
from tests.compare import values


def evaluate_expression(spark, expression, data_type, inputs):
    df = report_frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return values(df.select(expression.alias("y")), "y")


def assert_expression_results(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, data_type, expected)))
        == expected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    cells=st.lists(
        st.text(text.WHITE_SPACE + "aZ0~!à界\x7f\x01", max_size=5), min_size=30
    )
)
def test_trim_whitespace_matches_python_strip(spark, cells):
    assert evaluate_expression(spark, text.trim_whitespace("x"), "string", cells) == [
        cell.strip() for cell in cells
    ]


def test_clean_text_converts_missing_value_markers_to_null(spark):
    expected = {
        "\tx\xa0": "x",
        " nan ": None,
        "None": None,
        "none": "none",
        " ": None,
        None: None,
    }
    assert_expression_results(spark, text.clean_text("x"), "string", expected)


def test_parse_year_accepts_only_whole_decimal_numbers(spark):
    valid = dict.fromkeys(
        ["2023", "2023.0", " 2023 ", "\t2023.00\xa0", "+2023", "02023"], 2023
    )
    invalid = [
        "FY21",
        "2019-20",
        "2022.5",
        "2x22",
        "2023d",
        "NaN",
        "",
        "99999999999",
        None,
    ]
    assert_expression_results(
        spark,
        text.parse_year("x"),
        "string",
        {**valid, "20.0": 20, **dict.fromkeys(invalid)},
    )


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, ".5": 0.5, "1.5E-3": 0.0015}
    invalid = ["N/A", "-", "NaN", "Infinity", "1,000", "1d", "0x10", None]
    assert_expression_results(
        spark, text.parse_number("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_flags_are_yes_no_or_null(spark):
    expected = {" yes ": "Yes", "NO": "No", "Yes (P)": None, "no way": None, None: None}
    assert_expression_results(spark, text.yes_or_no("x"), "string", expected)


def test_contains_text_is_case_insensitive_and_literal(spark):
    expected = {"x_mcv.1_y": True, "MCVx1": False, None: None}
    assert_expression_results(
        spark, text.contains_text(F.col("x"), "MCV.1"), "string", expected
    )


def test_format_percent_rounds_half_to_even(spark):
    expected = {86.5: "86%", 87.5: "88%", 0.2: "0%", None: "n/a"}
    assert_expression_results(
        spark, text.format_percent(F.col("x")), "double", expected
    )


def test_clamp_returns_null_for_missing_values(spark):
    expected = {
        -5.0: 0.0,
        50.0: 50.0,
        130.0: 100.0,
        math.inf: 100.0,
        math.nan: None,
        None: None,
    }
    assert_expression_results(
        spark, numbers.clamp(F.col("x"), 0.0, 100.0), "double", expected
    )


def test_round_to_bigint_rounds_half_away_from_zero(spark):
    expected = {0.5: 1, 2.5: 3, -2.5: -3, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    invalid = dict.fromkeys([2.0**63, -1e19, math.inf, math.nan, None])
    assert_expression_results(
        spark, numbers.round_to_bigint("x"), "double", expected | invalid
    )


def test_round_half_up_tolerates_floating_point_error(spark):
    expected = {
        83.475 - 80: 3.48,
        80 - 83.475: -3.48,
        3.4749: 3.47,
        0.0: 0.0,
        None: None,
    }
    assert_expression_results(
        spark, numbers.round_half_up(F.col("x"), 2), "double", expected
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 4), (3, None), (4, 8)], pytest.approx(1.0)),
        ([(0.1, y) for y in range(23)], None),
        ([(1, 5), (1, 6), (2, None)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_is_null_when_undefined(spark, points, expected):
    df = report_frame(spark, points, "x double, y double").repartition(3)
    assert df.agg(numbers.pearson_correlation("x", "y")).first()[0] == expected
