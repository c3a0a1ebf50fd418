from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemart.functions import exact, text
from quotemart.operators.calendar import build_date_attributes
from quotemart.schemas import PRICE
from tests.support import columns, price

PRICES = st.decimals("-99999999.9999", "99999999.9999", places=4)


def round_reference(value: Fraction, places: int) -> float:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(unscaled, value) / 10**places


def apply_column_function(spark, function, values):
    return [
        row[0]
        for row in columns(spark, x=values).select(function(F.col("x"))).collect()
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(PRICES, PRICES), min_size=30, max_size=60))
@example(
    [(price(6.4002), price(6.4)), (price(15.9998), price(16)), (price(1), price(0))]
)
@example([(price("-99999999.9999"), price("0.0001")), (price(-3.2002), price(-3.2))])
def test_percent_change_matches_rational_arithmetic(spark, pairs):
    new_prices, old_prices = zip(*pairs)
    result_df = columns(spark, new=new_prices, old=old_prices).select(
        exact.percent_change("new", "old", 4)
    )
    assert [row[0] for row in result_df.collect()] == [
        round_reference(100 * (Fraction(a) / Fraction(b) - 1), 4) if b else None
        for a, b in pairs
    ]


def test_integer_division_handles_all_sign_combinations(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-9, 10)
        for denominator in (-4, -3, 0, 3, 4)
    ]
    numerators, denominators = zip(*pairs)
    result_df = columns(spark, top=numerators, bottom=denominators).select(
        exact.rounding_div(F.col("top"), F.col("bottom")),
        exact.floor_div(F.col("top"), F.col("bottom")),
    )
    assert result_df.collect() == [
        (round_reference(Fraction(a, b), 0), a // b) if b else (None, None)
        for a, b in pairs
    ]


def test_exact_mean_rounds_half_away_from_zero(spark):
    assert apply_column_function(
        spark, lambda x: exact.exact_mean(x, 2), [1.0, 1.01, None]
    ) == [1.01]
    assert apply_column_function(
        spark, lambda x: exact.exact_mean(x, 2), [-1.0, -1.01]
    ) == [-1.01]


def test_rounded_ratio_is_exact_for_near_ties_beyond_double_precision(spark):
    scale = 10**18 + 3
    odd_multipliers = [1, -1, 3, -2_000_001, 10**12 + 1]
    pairs = [
        (multiplier * scale + offset, 2 * 10**6 * scale)
        for multiplier in odd_multipliers
        for offset in (-1, 0, 1)
    ]
    schema = "top decimal(31,0), bottom decimal(31,0)"
    df = spark.createDataFrame([tuple(map(Decimal, pair)) for pair in pairs], schema)
    result_df = df.select(exact.rounded_ratio(F.col("top"), F.col("bottom"), 6))
    assert [row[0] for row in result_df.collect()] == [
        round_reference(Fraction(*pair), 6) for pair in pairs
    ]


def test_rounded_ratio_does_not_overflow_on_large_values(spark):
    assert apply_column_function(
        spark, lambda x: exact.rounded_ratio(x, 1, 6), [2**62]
    ) == [float(2**62)]


def test_sample_deviation_is_zero_for_one_value_and_null_for_no_values(spark):
    assert apply_column_function(spark, exact.sample_deviation, [3.0, None]) == [0.0]
    assert apply_column_function(
        spark, lambda x: exact.sample_deviation(F.when(x < 0, x)), [3.0]
    ) == [None]


def test_round_double_does_not_return_negative_zero(spark):
    results = apply_column_function(
        spark, lambda x: exact.round_double(x, 1), [-0.01, -0.25, 0.25, 1e300]
    )
    assert list(map(repr, results)) == ["0.0", "-0.3", "0.3", "1e+300"]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.title_case,
            {"CO-OP D'OR": "Co-Op D'Or", " 21ST éLAN_ТОРГ ": " 21st Élan_Торг "}
            | {"": "", None: None},
        ),
        (
            text.parse_date,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-1-5", "2024-01-05\n", "0000-01-01", "2024", None]
            ),
        ),
        (
            text.parse_double,
            {"-.5e1": -5.0, "3.": 3.0}
            | dict.fromkeys(["12d", "NaN", "Infinity", "1e999", "", "."]),
        ),
        (
            text.parse_whole,
            {"1200.0": 1200, "1.2e3": 1200, "-9223372036854775808": -(2**63), "+7": 7}
            | dict.fromkeys(["12.5", "9223372036854775808", "1e19", "n/a", "1e-30"])
            | {"1." + "0" * 30 + "1": None},
        ),
        (
            lambda x: text.parse_decimal(x, PRICE),
            {
                "-1.00005": Decimal("-1.0001"),
                "1e-999999999": 0,
                "5e-5": Decimal("0.0001"),
            }
            | dict.fromkeys(["99999999.99995", "1e999999999", "1e99999999999", "12,5"]),
        ),
    ],
    ids=["title", "date", "double", "whole", "decimal"],
)
def test_text_conversion(spark, function, cases):
    assert apply_column_function(spark, function, list(cases)) == list(cases.values())


def test_date_attributes_use_iso_week_with_calendar_year(spark):
    dates_df = columns(spark, full_date=[date(2021, 1, 3), date(2024, 12, 31)])
    assert build_date_attributes(dates_df).drop("full_date").collect() == [
        (20210103, 3, "Domingo", 7, 53, 1, "Enero", 1, 2021, "N", "N"),
        (20241231, 31, "Martes", 2, 1, 12, "Diciembre", 4, 2024, "Y", "Y"),
    ]
    english_row = build_date_attributes(dates_df, "en").first()
    assert (english_row.day_name, english_row.month_name) == ("Sunday", "January")
