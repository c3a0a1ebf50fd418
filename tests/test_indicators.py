from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest

from quotemart.operators import indicators
from quotemart.operators.bars import deduplicate_bars
from quotemart.schemas import STAGED_PRICES
from tests.support import (
    make_bar,
    day,
    make_dataframe,
    price,
    quotes,
    to_sorted_rows,
    series,
)


def generate_random_closes(count: int) -> list[Decimal]:
    rng = random.Random(count)
    return [price(round(rng.uniform(-5, 500), 4)) for _ in range(count)]


def test_deduplication_keeps_first_complete_bar(spark):
    staged_rows = [
        make_bar("AAA", day(1), 9, volume=None),
        make_bar("AAA", day(1), 10),
        make_bar("AAA", day(1), 11),
        make_bar("aaa", day(1), 12),
        make_bar(None, day(1), 13),
        make_bar("AAA", None, 14),
    ]
    bars_df = deduplicate_bars(make_dataframe(spark, STAGED_PRICES, staged_rows))
    assert to_sorted_rows(bars_df, "symbol", "row_id", "close_price") == [
        ("AAA", 2, 10),
        ("aaa", 4, 12),
    ]


def test_warm_up_counts_bars_not_returns(spark):
    quotes_df = quotes(spark, series(range(1, 22)))
    rows = to_sorted_rows(quotes_df, "full_date", "sma_20", "volatility_20", "ema_20")
    assert [row[1:3] for row in rows] == [(None, None)] * 19 + [
        (10.5, 22.7452),
        (11.5, 22.3486),
    ]
    assert [row[3] for row in rows[:3]] == [price(1), price(1.0952), price(1.2766)]


def test_return_after_zero_close_is_null_and_excluded_from_volatility(spark):
    bars_df = make_dataframe(spark, STAGED_PRICES, series([0, 0, 0, 4, 5, 10]))
    result_df = indicators.with_indicators(bars_df, length=3)
    rows = to_sorted_rows(result_df, "trade_date", "daily_return_pct", "volatility_3")
    assert [row[1:] for row in rows] == [
        *[(None, None)] * 4,
        (25.0, 0.0),
        (100.0, 53.033),
    ]


@pytest.mark.parametrize(("span", "count"), [(20, 17_000), (2, 1_200), (200, 500)])
def test_ema_matches_decimal_recurrence_across_blocks(spark, span, count):
    closes = generate_random_closes(count)
    bars_df = make_dataframe(
        spark, STAGED_PRICES, series(closes) + series([5, 5], "OTHER")
    )
    alpha = Decimal(2) / (span + 1)
    expected = accumulate(closes, lambda ema, close: alpha * close + (1 - alpha) * ema)
    result_df = indicators.with_ema(bars_df, ["symbol"], "trade_date", span)
    assert [
        row[2]
        for row in to_sorted_rows(result_df, "symbol", "trade_date", f"ema_{span}")
    ] == [
        *map(price, expected),
        5,
        5,
    ]


@pytest.mark.parametrize("length", [1, 2, 16, 17, 252])
def test_rolling_extremes_match_brute_force(spark, length):
    closes = generate_random_closes(600)
    bars_df = make_dataframe(spark, STAGED_PRICES, series(closes))
    result_df = indicators.with_rolling_extremes(
        bars_df, indicators.symbol_window(), length
    )
    windows = [closes[max(0, end - length) : end] for end in range(1, len(closes) + 1)]
    assert [
        row[1:]
        for row in to_sorted_rows(result_df, "trade_date", "high_52w", "low_52w")
    ] == [(max(values), min(values)) for values in windows]
