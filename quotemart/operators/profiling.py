"""Data profiling for any table: distributions, statistics and key checks for staged data.

All rows are counted, including duplicate and incomplete ones, and strings are compared exactly.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.exact import (
    TICKS_PER_UNIT,
    floor_div,
    percent_share,
    truncating_div,
    round_double,
    rounded_ratio,
    sample_deviation,
    to_ticks,
    to_wide_decimal,
)
from quotemart.operators.indicators import symbol_window
from quotemart.operators.medians import MedianSearchRange, find_middle_values
from quotemart.operators.merge import all_not_null
from quotemart.operators.rollups import TOTAL_LABEL, is_total
from quotemart.schemas import PRICE

PERCENTILES = (1, 25, 50, 75, 99)


def _with_percent_of_total(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each group's percentage of the total. Only suitable for a small, fixed number of groups."""
    collected_df = df.agg(
        F.collect_list(F.struct("*")).alias("all"), F.sum(count_col).alias("total")
    )
    return collected_df.select(F.inline("all"), "total").select(
        *df.columns, percent_share(F.col(count_col), F.col("total")).alias(output_col)
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of rows for each value of each string column, including null."""
    total_rows = df.agg(F.count("*")).scalar()
    return (
        df.unpivot([], list(columns), "field", "field_value")
        .groupBy("field", "field_value")
        .agg(F.count("*").alias("abs_freq"))
        .withColumn("freq_pct", percent_share(F.col("abs_freq"), total_rows))
    )


def joined_frequencies(
    df: DataFrame, lookup_df: DataFrame, join_key: str, column: str
) -> DataFrame:
    """Return the distribution of an inner join's rows over a ``column`` of ``lookup_df``.

    Multiplies the per-key row counts of both sides to avoid computing the row-level join.
    """
    left_counts = df.groupBy(join_key).agg(F.count("*").alias("left_rows"))
    right_counts = lookup_df.groupBy(join_key, column).agg(
        F.count("*").alias("right_rows")
    )
    pair_count = F.sum(F.col("left_rows") * F.col("right_rows"))
    counts_df = (
        left_counts.join(right_counts, join_key)
        .groupBy(column)
        .agg(pair_count.alias("pairs"))
    )
    total_pairs = counts_df.agg(F.sum("pairs")).scalar()
    return counts_df.withColumn("pct", percent_share(F.col("pairs"), total_pairs))


def _compute_field_stats(df: DataFrame) -> DataFrame:
    """Compute min, max, sum, standard deviation and counts of each integer column in one pass."""
    stats_structs = (
        F.struct(
            F.lit(name).alias("field"),
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.sum(to_wide_decimal(name)).alias("total"),
            sample_deviation(name).alias("deviation"),
            F.count(name).alias("filled"),
        )
        for name in df.columns
    )
    stats_df = df.agg(F.array(*stats_structs).alias("fields"), F.count("*").alias("n"))
    return stats_df.select(F.inline("fields"), "n")


def numeric_profile(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Compute exact summary statistics and null counts for price and integer columns.

    ``scales`` maps each column to the decimal places of its mean, median and standard deviation.
    """
    price_cols = [name for name in scales if df.schema[name].dataType == PRICE]
    integer_exprs = {
        name: to_ticks(name) if name in price_cols else F.col(name).cast("long")
        for name in scales
    }
    integer_df = df.withColumns(integer_exprs).select(*scales)
    stats_table = _compute_field_stats(integer_df).toArrow()
    search_ranges = {
        stats["field"]: MedianSearchRange.of_column(
            stats["low"], stats["high"], stats["filled"]
        )
        for stats in stats_table.to_pylist()
        if stats["filled"]
    }
    stats_df = df.sparkSession.createDataFrame(stats_table)
    middle_values = find_middle_values(integer_df, search_ranges)

    def lookup_by_field(values: Mapping[str, object], value_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")[
            F.col("field")
        ]

    divisor = F.when(F.col("field").isin(price_cols), TICKS_PER_UNIT).otherwise(1)
    scale = lookup_by_field(scales, "int")
    middle_sum = lookup_by_field(
        {name: sum(pair) for name, pair in middle_values.items()}, "decimal(20,0)"
    )
    return stats_df.select(
        F.upper("field").alias("field"),
        (F.col("low") / divisor).alias("minimum"),
        (F.col("high") / divisor).alias("maximum"),
        rounded_ratio(F.col("total"), F.col("filled") * divisor, scale).alias(
            "average"
        ),
        rounded_ratio(middle_sum, divisor * 2, scale).alias("median"),
        round_double(F.col("deviation") / divisor, scale).alias("std_dev"),
        "n",
        (F.col("n") - F.col("filled")).alias("null_count"),
    )


def approx_numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of each column in one pass using a mergeable sketch.

    Each estimate is a value from the column, with a rank error of at most ``relative_error``
    times the count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(name.upper()).alias("field"),
            F.count(name).alias("n"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, round(1 / relative_error)
            ).alias("estimates"),
        )
        for name in columns
    )
    return (
        df.agg(F.array(*sketches).alias("fields"))
        .select(F.inline("fields"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent_point")
        )
        .select(
            "field", "percent_point", "n", F.get("estimates", "index").alias("estimate")
        )
    )


def group_profile(prices: DataFrame, group_col: str = "symbol") -> DataFrame:
    """Return the min, max and mean close, date range and row count per ``group_col``."""
    return prices.groupBy(group_col).agg(
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        rounded_ratio(F.sum("close_price"), F.count("close_price"), 2).alias(
            "avg_close"
        ),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("trading_days"),
    )


def equal_width_histogram(df: DataFrame, column: str, num_bins: int = 10) -> DataFrame:
    """Build a histogram of a price column with equal-width bins between its min and max.

    Bins include only their lower edge, so the maximum falls into bin ``num_bins + 1``. Nulls, and
    all rows of a constant column, get a null bin.
    """
    min_ticks, max_ticks = (
        df.agg(to_ticks(agg_func(column))).scalar() for agg_func in (F.min, F.max)
    )
    bin_number = (
        truncating_div((to_ticks(column) - min_ticks) * num_bins, max_ticks - min_ticks)
        + 1
    )
    histogram_df = (
        df.withColumn("bin", bin_number.cast("int"))
        .groupBy("bin")
        .agg(
            F.min(column).alias("from_value"),
            F.max(column).alias("to_value"),
            F.count("*").alias("frequency"),
        )
    )
    return _with_percent_of_total(histogram_df, "frequency", "pct")


def log_histogram(df: DataFrame, column: str) -> DataFrame:
    """Build a log10 histogram of an integer column. Null and non-positive values get a null bin."""
    # Count digits because a floating-point log10 assigns the wrong bin near powers of ten.
    exponent = F.when(F.col(column) > 0, F.length(F.col(column).cast("string")) - 1)
    histogram_df = (
        df.groupBy(exponent.alias("log10_bin"))
        .count()
        .select(
            "log10_bin",
            F.pow(10.0, "log10_bin").alias("from_value"),
            F.pow(10.0, F.col("log10_bin") + 1).alias("to_value"),
            F.col("count").alias("frequency"),
        )
    )
    return _with_percent_of_total(histogram_df, "frequency", "pct")


def return_histogram(
    bars: DataFrame, min_pct: int = -10, max_pct: int = 10, num_bins: int = 20
) -> DataFrame:
    """Build a histogram of unrounded daily returns from ``min_pct`` to ``max_pct`` percent.

    Bins have equal width and exact edges. Bin 0 holds returns below ``min_pct``, and bin
    ``num_bins + 1`` holds returns at or above ``max_pct``.
    """
    close = F.col("close")
    prev_close = F.col("previous")
    scaled_offset = (close - prev_close) * 100 - prev_close * min_pct
    bin_number = (
        floor_div(scaled_offset * num_bins, prev_close * (max_pct - min_pct)) + 1
    )
    return (
        bars.withColumn("close", to_ticks("close_price"))
        .withColumn("previous", F.lag(close).over(symbol_window()))
        .filter(prev_close != 0)
        .groupBy(
            F.least(F.greatest(bin_number, F.lit(0)), F.lit(num_bins + 1))
            .cast("int")
            .alias("bin")
        )
        .agg(F.count("*").alias("frequency"))
    )


def candidate_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of counts showing whether ``key_cols`` is a candidate key. Null counts as a value."""
    occurrences, zero = F.col("count"), F.lit(0)
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.coalesce(F.sum(occurrences), zero).alias("total_rows"),
            F.count("*").alias("distinct_combinations"),
            F.coalesce(F.sum(F.when(~all_not_null(key_cols), occurrences)), zero).alias(
                "null_keys"
            ),
            F.count_if(occurrences > 1).alias("duplicated_keys"),
        )
    )


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``occurrences``."""
    counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("occurrences"))
    return counts_df.filter(F.col("occurrences") > 1)


def column_uniqueness(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the total row count and the column's distinct non-null count."""
    return df.agg(
        F.count("*").alias("total"), F.count_distinct(column).alias("distinct_values")
    )


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Return the distinct keys in ``child_df`` with no match in ``parent_df``. Null never matches."""
    return (
        child_df.select(join_key)
        .distinct()
        .join(parent_df.select(join_key).distinct(), join_key, "left_anti")
    )


def invalid_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row with a violation count per rule. A rule's condition is true for invalid rows."""
    return df.agg(
        *(F.count_if(is_invalid).alias(name) for name, is_invalid in rules.items())
    )


def calendar_coverage(prices: DataFrame) -> DataFrame:
    """Return each symbol's ratio of rows to the estimated weekdays in its date range.

    A ratio below 1 suggests gaps, and a ratio above 1 suggests duplicates.
    """
    row_count = F.count("*")
    span_days = F.datediff(F.max("trade_date"), F.min("trade_date"))
    return prices.groupBy("symbol").agg(
        row_count.alias("days"),
        span_days.alias("calendar_day_range"),
        rounded_ratio(row_count * 7, span_days.cast("long") * 5, 4).alias(
            "approx_coverage"
        ),
    )


def time_cardinality(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the number of distinct years, quarters, months and days in a date column."""
    period_counts = (
        F.count_distinct(F.trunc(date_col, unit)).alias(f"{unit}s")
        for unit in ("year", "quarter", "month")
    )
    return (
        df.select(date_col)
        .distinct()
        .agg(*period_counts, F.count(date_col).alias("days"))
    )


def approx_key_cardinality(prices: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct symbols and (symbol, date) keys, per year and overall.

    Only HyperLogLog sketches are shuffled. The default precision has a standard error of 0.8%.
    """
    columns_by_metric = {
        "approx_symbols": ["symbol"],
        "approx_keys": ["symbol", "trade_date"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), precision_bits).alias(name)
        for name, columns in columns_by_metric.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    )
    return (
        prices.filter(all_not_null(["symbol", "trade_date"]))
        .groupBy(F.year("trade_date").alias("year"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .rollup("year")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .withColumn(
            "year", F.coalesce(F.col("year").cast("string"), F.lit(TOTAL_LABEL))
        )
    )


def hierarchy_counts(
    df: DataFrame, levels: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Roll up row counts over ``levels``. The ``g_<level>`` flags distinguish subtotals from nulls."""
    grouping_flags = {f"g_{level}": is_total(level) for level in levels}
    counts_df = df.rollup(*levels).agg(
        *(flag.alias(name) for name, flag in grouping_flags.items()),
        F.count("*").alias(count_col),
    )
    return counts_df.select(*grouping_flags, *levels, count_col)
