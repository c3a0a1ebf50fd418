"""Completeness and reconciliation checks for price data, and incremental download planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.dates import is_weekday
from quotemart.operators.indicators import symbol_window
from quotemart.storage.scratch import materialize


def pending_ranges(watchlist: DataFrame, history: DataFrame, today: date) -> DataFrame:
    """Return each watchlist symbol's last stored date, fetch mode and date to resume from."""
    last_date = F.col("last_date")
    last_dates_df = history.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date")
    )
    fetch_mode = (
        F.when(last_date.isNull(), "full")
        .when(last_date >= today, "none")
        .otherwise("resume")
    )
    return (
        watchlist.select("symbol")
        .distinct()
        .join(last_dates_df, "symbol", "left")
        .withColumns(
            {
                "fetch_mode": fetch_mode,
                "start_date": F.when(last_date < today, F.date_add(last_date, 1)),
            }
        )
    )


def _build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each bar date with running trading day counts and the previous and next trading day.

    The unpartitioned windows sort only distinct dates, so they do not grow with the symbol count.
    """
    trade_date = F.col("trade_date")
    trading_day = F.when(is_weekday(trade_date), trade_date)
    date_window = Window.orderBy(trade_date)
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(trade_date.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates_df = bars.select(trade_date).distinct()
    return dates_df.select(
        trade_date,
        F.count(trading_day).over(preceding_window).alias("days_before"),
        F.count(trading_day).over(date_window).alias("days_through"),
        F.max(trading_day).over(preceding_window).alias("last_open"),
        F.min(trading_day).over(following_window).alias("next_open"),
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between consecutive bars of each symbol.

    A trading day is a weekday on which any symbol has a bar, so holidays are never reported. Both
    ends of a gap are joined to a numbered calendar, which avoids generating a row per missing day.
    """
    trade_date = F.col("trade_date")
    calendar_df = materialize(_build_trading_calendar(bars), "trading-calendar")
    gap_starts_df = calendar_df.select(
        trade_date.alias("previous_date"),
        "days_through",
        F.col("next_open").alias("first_missing"),
    )
    gap_ends_df = calendar_df.select(
        trade_date, "days_before", F.col("last_open").alias("last_missing")
    )
    return (
        bars.select(
            "symbol",
            trade_date,
            F.lag(trade_date).over(symbol_window()).alias("previous_date"),
        )
        .filter(F.datediff(trade_date, "previous_date") > 1)
        .join(gap_starts_df, "previous_date")
        .join(gap_ends_df, "trade_date")
        .withColumn("missing_days", F.col("days_before") - F.col("days_through"))
        .filter(F.col("missing_days") > 0)
        .select("symbol", "first_missing", "last_missing", "missing_days")
    )


def reconcile_closes(cached_df: DataFrame, vendor_df: DataFrame) -> DataFrame:
    """Count the common, mismatched, vendor-only and cache-only days for each vendor symbol.

    Both inputs must have one ``close`` per symbol and trade date. Cache-only days are counted
    only within the vendor's date range for that symbol.
    """
    trade_date = F.col("trade_date")
    cached_close = F.col("cached_close")
    vendor_close = F.col("vendor_close")
    joined_df = cached_df.withColumnRenamed("close", "cached_close").join(
        vendor_df.withColumnRenamed("close", "vendor_close"),
        ["symbol", "trade_date"],
        "full",
    )
    vendor_date = F.when(vendor_close.isNotNull(), trade_date)
    window = Window.partitionBy("symbol")
    in_vendor_range = trade_date.between(
        F.min(vendor_date).over(window), F.max(vendor_date).over(window)
    )
    return (
        joined_df.withColumn("in_span", in_vendor_range)
        .filter("in_span")
        .groupBy("symbol")
        .agg(
            F.count_if(cached_close.isNotNull() & vendor_close.isNotNull()).alias(
                "common_days"
            ),
            F.count_if(cached_close != vendor_close).alias("differing_days"),
            F.count_if(cached_close.isNull()).alias("vendor_only_days"),
            F.count_if(vendor_close.isNull()).alias("cache_only_days"),
        )
    )
