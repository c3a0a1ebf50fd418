"""Deduplicate staged prices into *bars*: one complete row per symbol and trade date.

Staging may hold any number of rows per symbol. After :func:`deduplicate_bars` a symbol has at most
one row per calendar day, about 250 a year, so windows partitioned by symbol stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.merge import all_not_null, any_of, deduplicate_by_key
from quotemart.operators.sizing import spread
from quotemart.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS


def is_complete() -> Column:
    """Return whether a staged row has a non-null symbol, date, OHLC prices and volume."""
    return all_not_null(BAR_COLUMNS)


def has_invalid_value() -> Column:
    """Return whether any price is non-positive or the volume is negative. Nulls are not flagged."""
    return any_of(F.col(name) <= 0 for name in PRICE_COLUMNS) | (F.col("volume") < 0)


def deduplicate_bars(prices: DataFrame, **aggregations: Column) -> DataFrame:
    """Keep the first complete row for each symbol and trade date, ignoring later revisions."""
    return deduplicate_by_key(
        prices.filter(is_complete()), BAR_KEY, "row_id", **aggregations
    )


def flag_first_deliveries(prices: DataFrame) -> DataFrame:
    """Return all complete rows, with ``is_bar`` marking those that :func:`deduplicate_bars` keeps.

    Callers that also need the duplicates get both in a single shuffle. Partitioning by symbol and
    month compresses well and still distributes a skewed symbol across many tasks.
    """
    complete = prices.filter(is_complete()).withColumn(
        "_month", F.trunc("trade_date", "month")
    )
    arrival_window = Window.partitionBy(*BAR_KEY, "_month").orderBy(
        F.asc_nulls_last("row_id")
    )
    repartitioned = spread(complete, prices.count(), "symbol", "_month")
    return repartitioned.withColumn(
        "is_bar", F.row_number().over(arrival_window) == 1
    ).drop("_month")
