"""Data profiling queries on the staging tables, before any cleaning or loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.jobs.profile import StagingProfile, write_profile
from quotemart.operators import profiling
from quotemart.operators.ordering import with_position
from quotemart.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, STAGED_PRICES
from quotemart.sources.tables import read_table
from quotemart.storage.scratch import new_scratch_path
from quotemart.storage.store import Store


def _build_staging_profile(spark: SparkSession, data_dir: str) -> StagingProfile:
    return StagingProfile(Store(spark, data_dir))


def staging_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all distributions and checks, and return the key, range and cardinality metrics."""
    return write_profile(spark, data_dir, new_scratch_path(spark, "profile"))


def scan_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged prices with row numbers for pagination, by date descending with nulls first."""
    prices = read_table(spark, data_dir, STAGED_PRICES).drop("load_ts")
    numbered_prices = with_position(
        prices, [F.desc_nulls_first("trade_date"), "row_id"]
    )
    return numbered_prices.select(
        "row_id", F.col("position").alias("row_no"), *BAR_COLUMNS, "source_name"
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages per price symbol and company sector, exchange and industry."""
    return _build_staging_profile(spark, data_dir).value_frequencies()


def joined_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of staged price rows by sector, joined from the company extract."""
    return _build_staging_profile(spark, data_dir).joined_frequencies()


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact min, max, mean, median, stddev and null count for price and volume columns."""
    return _build_staging_profile(spark, data_dir).numeric_profile()


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of prices and volume in one pass."""
    return profiling.approx_numeric_profile(
        read_table(spark, data_dir, STAGED_PRICES), BAR_VALUE_COLUMNS
    )


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean close, date range and row count for each staged symbol."""
    return _build_staging_profile(spark, data_dir).group_profile()


def equal_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket staged close prices into ten equal-width bins between their minimum and maximum."""
    return _build_staging_profile(spark, data_dir).close_histogram()


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket staged volumes into log10 bins."""
    return _build_staging_profile(spark, data_dir).volume_histogram()


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket daily returns into 1% bins from -10% to +10%, plus one bin for each tail."""
    return _build_staging_profile(spark, data_dir).return_histogram()


def candidate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check (symbol, trade_date) as a key: count rows and distinct, null and duplicate keys."""
    return _build_staging_profile(spark, data_dir).candidate_key()


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and keys per year as a cheap measure of duplication."""
    return profiling.approx_key_cardinality(read_table(spark, data_dir, STAGED_PRICES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (symbol, trade_date) keys in the staged prices."""
    return _build_staging_profile(spark, data_dir).duplicate_keys()


def column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct symbols in the company extract and the index components."""
    return _build_staging_profile(spark, data_dir).symbol_uniqueness()


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that have staged prices but no matching row in the company extract."""
    return _build_staging_profile(spark, data_dir).orphan_symbols()


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows with a non-positive price or a negative volume."""
    return _build_staging_profile(spark, data_dir).invalid_values()


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's row count to the weekdays it spans to detect gaps and duplicates."""
    return _build_staging_profile(spark, data_dir).calendar_coverage()


def time_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct years, quarters, months and days in the staged prices."""
    return _build_staging_profile(spark, data_dir).time_cardinality()


def hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged companies by sector and industry, with subtotals."""
    return _build_staging_profile(spark, data_dir).hierarchy_counts()
