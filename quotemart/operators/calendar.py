"""Build the date dimension, with one row per calendar day including weekends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.dates import calendar_columns
from quotemart.operators.merge import find_new_rows


def build_date_spine(prices: DataFrame) -> DataFrame:
    """Return every ``full_date`` from the first to the last trade date; empty if there are none."""
    days = F.sequence(F.min("trade_date"), F.max("trade_date"))
    return prices.agg(days.alias("days")).select(F.explode("days").alias("full_date"))


def build_date_attributes(dates: DataFrame, language: str = "es") -> DataFrame:
    """Build a dimension row for each ``full_date``, with day and month names in ``language``."""
    columns = calendar_columns(F.col("full_date"), language)
    return dates.select(*(column.alias(name) for name, column in columns.items()))


def find_missing_dates(
    dim_date: DataFrame, prices: DataFrame, language: str = "es"
) -> DataFrame:
    """Return the rows to add to ``dim_date`` so that it covers the date range of ``prices``."""
    return build_date_attributes(
        find_new_rows(build_date_spine(prices), dim_date, ["full_date"]), language
    )
