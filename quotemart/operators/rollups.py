"""Rollup and cube reports over quotes, with subtotals along the date and company hierarchies.

A rollup duplicates each input row once per level, so quotes are pre-aggregated to sums and counts
at the finest grain first. Means are computed from those sums and counts, never from other means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.exact import (
    BILLION,
    MILLION,
    mean_of_ticks,
    rounded_ratio,
    sum_ticks,
    to_wide_decimal,
)

TOTAL_LABEL = "(ALL)"


def _rollup_label(col: Column | str, total_label: str) -> Column:
    column = F.col(col) if isinstance(col, str) else col
    return F.coalesce(column.cast("string"), F.lit(total_label))


def is_total(col_name: str) -> Column:
    """Return the grouping flag: 1 on rows aggregated over the column, otherwise 0."""
    return F.grouping(col_name).cast("int")


def _rollup_level(*col_names: str) -> Column:
    return sum(is_total(col_name) for col_name in col_names)


def _partial_mean_aggs(col_name: str) -> tuple[Column, Column]:
    return sum_ticks(col_name).alias(f"{col_name}_ticks"), F.count(col_name).alias(
        f"{col_name}_count"
    )


def _merge_partial_means(col_name: str, scale: int) -> Column:
    return mean_of_ticks(F.sum(f"{col_name}_ticks"), F.sum(f"{col_name}_count"), scale)


def monthly_rollup(quotes: DataFrame) -> DataFrame:
    """Return the mean close and total volume by year, month and symbol, with subtotals."""
    levels = ("year_num", "month_num", "symbol")
    return (
        quotes.groupBy(*levels)
        .agg(
            *_partial_mean_aggs("close_price"),
            F.sum(to_wide_decimal("volume")).alias("volume"),
        )
        .rollup(*levels)
        .agg(
            is_total("year_num").alias("g_year"),
            is_total("month_num").alias("g_month"),
            is_total("symbol").alias("g_symbol"),
            _merge_partial_means("close_price", 2).alias("avg_close"),
            rounded_ratio(F.sum("volume"), MILLION, 2).alias("volume_millions"),
        )
        .select(
            "g_year",
            "g_month",
            "g_symbol",
            _rollup_label("year_num", TOTAL_LABEL).alias("year"),
            _rollup_label(
                F.lpad(F.col("month_num").cast("string"), 2, "0"), TOTAL_LABEL
            ).alias("month"),
            _rollup_label("symbol", TOTAL_LABEL).alias("symbol"),
            "avg_close",
            "volume_millions",
        )
    )


def volume_rollup(quotes: DataFrame) -> DataFrame:
    """Return the total volume and traded value by sector, symbol and year, with subtotals."""
    levels = ("sector", "symbol", "year_num")
    return (
        quotes.groupBy(*levels)
        .agg(
            F.sum(to_wide_decimal("volume")).alias("volume"),
            F.sum("traded_value").alias("value"),
        )
        .rollup(*levels)
        .agg(
            _rollup_level(*levels).alias("total_level"),
            rounded_ratio(F.sum("volume"), MILLION, 2).alias("volume_millions"),
            rounded_ratio(F.sum("value"), BILLION, 4).alias("traded_value_billions"),
        )
        .select(
            "total_level",
            _rollup_label("sector", "(TOTAL)").alias("sector"),
            _rollup_label("symbol", "(SECTOR)").alias("symbol"),
            _rollup_label("year_num", "(YEARS)").alias("year"),
            "volume_millions",
            "traded_value_billions",
        )
    )


def sector_year_cube(quotes: DataFrame) -> DataFrame:
    """Return a sector-by-year cube of mean price, return and volatility.

    Quotes with a null daily return are excluded.
    """
    return (
        quotes.filter(F.col("daily_return_pct").isNotNull())
        .groupBy("sector", "year_num")
        .agg(
            *_partial_mean_aggs("close_price"),
            *_partial_mean_aggs("daily_return_pct"),
            *_partial_mean_aggs("volatility_20"),
        )
        .cube("sector", "year_num")
        .agg(
            is_total("sector").alias("g_sector"),
            is_total("year_num").alias("g_year"),
            _merge_partial_means("close_price", 2).alias("avg_price"),
            _merge_partial_means("daily_return_pct", 4).alias("avg_return"),
            _merge_partial_means("volatility_20", 4).alias("avg_volatility"),
        )
        .select(
            "g_sector",
            "g_year",
            _rollup_label("sector", TOTAL_LABEL).alias("sector"),
            _rollup_label("year_num", TOTAL_LABEL).alias("year"),
            "avg_price",
            "avg_return",
            "avg_volatility",
        )
    )


def company_hierarchy_rollup(quotes: DataFrame) -> DataFrame:
    """Roll up quarterly traded value and mean return by sector, industry and sub-industry."""
    quarter_cols = ["year_num", "quarter_num"]
    hierarchy_cols = ["sector", "industry", "sub_industry"]
    grouping_sets = [
        quarter_cols + hierarchy_cols[:depth]
        for depth in range(len(hierarchy_cols) + 1)
    ]
    return (
        quotes.groupBy(*quarter_cols, *hierarchy_cols, "symbol")
        .agg(
            F.count("*").alias("facts"),
            F.sum("traded_value").alias("value"),
            *_partial_mean_aggs("daily_return_pct"),
        )
        .groupingSets(grouping_sets, *quarter_cols, *hierarchy_cols)
        .agg(
            _rollup_level(*hierarchy_cols).alias("total_level"),
            F.count_distinct("symbol").alias("symbols"),
            F.sum("facts").alias("fact_rows"),
            rounded_ratio(F.sum("value"), BILLION, 4).alias("traded_value_billions"),
            _merge_partial_means("daily_return_pct", 4).alias("avg_return"),
        )
        .select(
            *quarter_cols,
            "total_level",
            *hierarchy_cols,
            "symbols",
            "fact_rows",
            "traded_value_billions",
            "avg_return",
        )
    )
