from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from quotemart.jobs.profile import write_profile
from quotemart.operators import constraints, profiling, quality
from quotemart.schemas import DIM_COMPANY, STAGED_PRICES, Table
from quotemart.storage.store import Store
from tests.support import (
    make_bar,
    columns,
    day,
    make_dataframe,
    to_sorted_rows,
    run_sql,
    series,
    read_stored_rows,
    version,
)


def test_histogram_puts_maximum_in_separate_bin(spark):
    prices_df = make_dataframe(spark, STAGED_PRICES, [*series([1, 6, 11]), {}])
    histogram_df = profiling.equal_width_histogram(prices_df, "close_price")
    assert to_sorted_rows(histogram_df, "bin", "pct") == [
        (1, 25),
        (6, 25),
        (11, 25),
        (None, 25),
    ]


def test_histogram_of_constant_column_has_null_bin(spark):
    prices_df = make_dataframe(spark, STAGED_PRICES, series([4, 4]))
    assert to_sorted_rows(
        profiling.equal_width_histogram(prices_df, "close_price")
    ) == [(None, 4, 4, 2, 100)]


def test_log_histogram_bins_start_at_powers_of_ten(spark):
    volumes_df = columns(spark, volume=[None, -5, 0, 999, 1000, 10**18 - 1, 10**18])
    assert to_sorted_rows(
        profiling.log_histogram(volumes_df, "volume"), "log10_bin", "frequency"
    ) == [
        (2, 1),
        (3, 1),
        (17, 1),
        (18, 1),
        (None, 3),
    ]


def test_return_bins_have_exact_edges(spark):
    closes = [89.9999, 90, 99.9999, 100, 101, 109.9999, 110]
    bars_df = make_dataframe(
        spark, STAGED_PRICES, [row for x in closes for row in series([100, x], str(x))]
    )
    expected_bins = (0, 1, 10, 11, 12, 20, 21)
    assert to_sorted_rows(profiling.return_histogram(bars_df)) == [
        (bin_number, 1) for bin_number in expected_bins
    ]
    assert to_sorted_rows(profiling.return_histogram(bars_df, 0, 10, 2)) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_dimension_audit_finds_duplicate_keys_and_missing_values(spark):
    versions_df = make_dataframe(
        spark,
        DIM_COMPANY,
        [version(1, "AAA"), version(1, "BBB"), version(2, "CCC", sector=None)],
    )
    assert to_sorted_rows(constraints.find_version_violations(versions_df)) == [
        (1, "repeated_key", "AAA"),
        (1, "repeated_key", "BBB"),
        (2, "missing_value", "CCC"),
    ]


def test_missing_trading_days_exclude_weekends_and_holidays(spark):
    market_bars = [
        make_bar("MARKET", day(day_number), 1) for day_number in (3, 4, 5, 9, 10)
    ]
    halted_bars = [make_bar("AAA", day(day_number), 1) for day_number in (3, 6, 10)]
    gaps_df = quality.missing_trading_days(
        make_dataframe(spark, STAGED_PRICES, market_bars + halted_bars)
    )
    assert to_sorted_rows(gaps_df) == [
        ("AAA", day(4), day(5), 2),
        ("AAA", day(9), day(9), 1),
    ]
    assert dict(gaps_df.dtypes)["missing_days"] == "bigint"


def test_domain_check_ignores_nulls(spark):
    flags_df = columns(spark, flag=["Y", "N", "y", None])
    is_invalid = constraints.is_outside_domain("flag", constraints.FLAG_VALUES)
    assert to_sorted_rows(flags_df.filter(is_invalid)) == [("y",)]


@pytest.mark.parametrize("query", ["approx_numeric_profile"])
def test_approximate_percentiles_are_within_rank_tolerance(result, tables):
    prices = read_stored_rows(tables, STAGED_PRICES)
    estimates = to_sorted_rows(result)
    assert len(estimates) == 25
    for field, percentile, count, estimate in estimates:
        column = (row[field.lower()] for row in prices)
        values = sorted(float(value) for value in column if value is not None)
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("query", ["approx_key_cardinality"])
def test_approximate_cardinalities_are_close_to_exact_counts(result, tables):
    exact_counts = run_sql(
        tables,
        """SELECT coalesce(CAST(year(trade_date) AS VARCHAR), '(ALL)'), count(*),
                  count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
           FROM stg_daily_prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
           GROUP BY ROLLUP (year(trade_date)) HAVING count(*) > 0""",
    )
    for approx_row, exact_row in zip(
        to_sorted_rows(result), to_sorted_rows(exact_counts), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_write_profile_replaces_previous_profile(spark, odd_dir, empty_dir, tmp_path):
    write_profile(spark, odd_dir, str(tmp_path))
    old_store = Store(spark, str(tmp_path))
    write_profile(spark, empty_dir, str(tmp_path))
    new_store = Store(spark, str(tmp_path))
    assert len(new_store.table_names) == 12
    assert not any(
        old_store.read(Table(name)).isEmpty() for name in old_store.table_names
    )
    assert new_store.read(Table("duplicate_keys")).isEmpty()
