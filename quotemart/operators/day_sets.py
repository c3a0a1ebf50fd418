"""Encode the days of a month as a bitmask, for jobs that only count or compare bar keys.

This deduplicates days implicitly and replaces about twenty daily rows with one monthly row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_DAYS_IN_MONTH = 31


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def day_bitmask_agg(day_of_month: Column) -> Column:
    """Aggregate days of the month into a bitmask."""
    return F.bit_or(_bit_mask(day_of_month - 1))


def first_date_in_bitmask(bitmask: Column) -> Column:
    """Return the earliest date set in ``bitmask`` for the row's ``month``, or null if it is empty."""
    return F.when(
        bitmask != 0, F.date_add("month", F.bit_count(bitmask.bitwiseAND(-bitmask) - 1))
    )


def build_traded_day_bitmasks(prices: DataFrame) -> DataFrame:
    """Return a bitmask of the ``days`` with a price, per symbol and ``month`` (its first date)."""
    grouped = prices.groupBy("symbol", F.trunc("trade_date", "month").alias("month"))
    return grouped.agg(day_bitmask_agg(F.dayofmonth("trade_date")).alias("days"))


def with_valid_days(
    monthly_bitmasks: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`build_traded_day_bitmasks` to overlapping company versions.

    Adds ``valid_days``, a bitmask of the traded days within each version's validity range.
    """
    month = F.col("month")
    start = F.col("valid_from")
    end = F.col("valid_to")
    versions = companies.select(
        F.col("symbol").alias("_symbol"), "company_key", start, end
    )
    overlaps = (
        (F.col("symbol") == F.col("_symbol"))
        & (start <= F.last_day(month))
        & (end >= month)
    )
    start_mask = -_bit_mask(F.greatest(F.datediff(start, month), F.lit(0)))
    end_mask = (
        _bit_mask(F.least(F.datediff(end, month) + 1, F.lit(_MAX_DAYS_IN_MONTH))) - 1
    )
    valid_days = F.col("days").bitwiseAND(start_mask).bitwiseAND(end_mask)
    valid_days = (
        F.when(F.col("company_key").isNotNull(), valid_days)
        .otherwise(0)
        .alias("valid_days")
    )
    return monthly_bitmasks.join(versions, overlaps, how).select(
        *monthly_bitmasks.columns, "company_key", valid_days
    )
