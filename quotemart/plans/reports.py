"""Analytical reports over a loaded warehouse, or over staged prices and a company dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemart.jobs.reports import standard_reports, write_reports
from quotemart.operators import patterns, rollups, sectors, timeseries
from quotemart.operators.indicators import EMA, RETURN, SMA, VOLATILITY
from quotemart.plans.defaults import CHART_SYMBOL, CHART_YEARS
from quotemart.schemas import DIM_COMPANY, STAGED_OVERVIEWS
from quotemart.sources.tables import (
    read_all_quotes,
    read_current_quotes,
    read_bars_by_symbol,
    read_table,
)
from quotemart.storage.scratch import new_scratch_path


def analytics_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 21 standard reports, sorted, from a single snapshot and return their row counts."""
    reports = standard_reports(CHART_SYMBOL, CHART_YEARS)
    return write_reports(spark, data_dir, new_scratch_path(spark, "reports"), reports)


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's daily cumulative return since its first quote."""
    return timeseries.cumulative_return(read_all_quotes(spark, data_dir))


def sma_slice(
    spark: SparkSession,
    data_dir: str,
    symbol: str = CHART_SYMBOL,
    years: Sequence[int] = CHART_YEARS,
) -> DataFrame:
    """Return the daily 20-day SMA for one symbol in the given years, e.g. for charting."""
    return timeseries.sma_slice(read_all_quotes(spark, data_dir, SMA), symbol, years)


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean close and total volume by year, month and symbol."""
    return rollups.monthly_rollup(read_all_quotes(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual mean price and its year-over-year change."""
    return timeseries.year_over_year(read_all_quotes(spark, data_dir))


def best_worst_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current company's best and worst quarter by mean daily return."""
    return timeseries.best_worst_quarter(read_current_quotes(spark, data_dir, RETURN))


def rolling_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current company's 52-week high and low close and flag the days that hit them."""
    return timeseries.rolling_high_low(read_current_quotes(spark, data_dir))


def quarterly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each current company's quarters by mean 20-day volatility."""
    return timeseries.quarterly_volatility(
        read_current_quotes(spark, data_dir, VOLATILITY)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current company's maximum drawdown and the date it occurred."""
    return timeseries.max_drawdown(read_current_quotes(spark, data_dir))


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, return, volatility and traded value over each company's full history."""
    return timeseries.company_summary(
        read_all_quotes(spark, data_dir, RETURN, VOLATILITY)
    )


def latest_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current company's latest close, SMA, EMA, 52-week range and drawdown."""
    return timeseries.latest_screener(read_current_quotes(spark, data_dir, SMA, EMA))


def bullish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive rising closes for current companies."""
    return patterns.bullish_streaks(read_current_quotes(spark, data_dir))


def bearish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive falling closes for current companies."""
    return patterns.bearish_streaks(read_current_quotes(spark, data_dir))


def v_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find at least three falling closes immediately followed by at least three rising closes."""
    return patterns.v_recoveries(read_current_quotes(spark, data_dir))


def golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a current company's SMA crosses above its EMA."""
    return patterns.golden_cross(read_current_quotes(spark, data_dir, SMA, EMA))


def death_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a current company's SMA crosses below its EMA."""
    return patterns.death_cross(read_current_quotes(spark, data_dir, SMA, EMA))


def cross_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize golden and death crosses per sector, with their 20-day forward returns."""
    return patterns.cross_signal_outcomes(
        read_current_quotes(spark, data_dir, SMA, EMA)
    )


def gap_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a current company opened more than 2% above its previous close."""
    return patterns.gap_ups(read_current_quotes(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and traded value of current companies by sector, symbol and year."""
    return rollups.volume_rollup(read_current_quotes(spark, data_dir))


def sector_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sector-by-year cube of mean price, return and volatility for current companies."""
    return rollups.sector_year_cube(
        read_current_quotes(spark, data_dir, RETURN, VOLATILITY)
    )


def company_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly traded value and return by the company hierarchy as of each trade date."""
    return rollups.company_hierarchy_rollup(read_all_quotes(spark, data_dir, RETURN))


def return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current companies into quartiles and percentiles of mean daily return per year."""
    return sectors.return_quartiles(read_current_quotes(spark, data_dir, RETURN))


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current companies by total return within each sector, with their traded value share."""
    return sectors.sector_ranking(read_current_quotes(spark, data_dir))


def sector_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted mean return over each sector's last 60 quotes, ranked daily."""
    return sectors.sector_momentum(read_current_quotes(spark, data_dir, RETURN))


def sector_momentum_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by volume-weighted mean return over their last 60 trading days."""
    return sectors.sector_momentum_by_day(read_current_quotes(spark, data_dir, RETURN))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, 52-week extremes and advance-decline line per sector."""
    dim_company = read_table(spark, data_dir, DIM_COMPANY)
    return sectors.market_breadth(read_bars_by_symbol(spark, data_dir), dim_company)


def sector_index(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Compute a daily price index per sector, weighted by the staged extract's market caps."""
    overviews = read_table(spark, staging or data_dir, STAGED_OVERVIEWS)
    dim_company = read_table(spark, data_dir, DIM_COMPANY)
    return sectors.sector_index(
        read_bars_by_symbol(spark, data_dir), overviews, dim_company
    )
