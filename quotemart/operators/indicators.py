"""Technical indicators over time series with one row per date.

All window frames count rows, not days. Every indicator is a window expression with the same
ordering, so they share one shuffle, run in the JVM, and are pruned from plans that don't use them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemart.functions.exact import (
    rounding_div,
    percent_change,
    ticks_to_price,
    truncating_div,
    round_double,
    to_ticks,
)
from quotemart.schemas import MONEY

TRADING_DAYS_PER_MONTH = 20
TRADING_DAYS_PER_YEAR = 252

# Stored indicators. The first three are computed per symbol, the EMA per company version.
RETURN = "daily_return_pct"
SMA = "sma_20"
VOLATILITY = "volatility_20"
EMA = "ema_20"
BAR_INDICATORS = (RETURN, SMA, VOLATILITY)
INDICATORS = (*BAR_INDICATORS, EMA)
UNROUNDED_EMA = "ema_unrounded"

# Upper bound on the natural log of the ratio between weights within one EMA block.
_BLOCK_LOG_RANGE = 400


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_indicators(bars: DataFrame, length: int = TRADING_DAYS_PER_MONTH) -> DataFrame:
    """Add the trailing per-symbol indicators, each rounded to 4 decimal places.

    - ``daily_return_pct``: change from the previous close; null if that is missing or zero.
    - ``sma_<length>``: mean of the last ``length`` closes.
    - ``volatility_<length>``: sample standard deviation of those bars' unrounded returns, or 0 if
      there is only one return.

    The last two are null until the symbol has ``length`` bars. The warm-up counts bars, not
    returns, so the first volatility uses one return fewer than later ones.
    """
    window = symbol_window()
    frame = window.rowsBetween(1 - length, 0)
    close = to_ticks("close_price")
    prev_close = to_ticks("_previous")
    is_warmed_up = F.col("_bars") >= length
    sma = ticks_to_price(rounding_div(F.col("_total"), length))
    volatility = F.when(F.col("_changes") == 1, 0.0).otherwise(
        round_double(F.col("_deviation"), 4)
    )
    lookback_columns = {
        "_previous": F.lag("close_price").over(window),
        "_bars": F.row_number().over(window),
    }
    rolling_aggs = {
        "_total": F.sum(close).over(frame),
        "_changes": F.count("_change").over(frame),
        "_deviation": F.stddev_samp("_change").over(frame),
    }
    return (
        bars.withColumns(lookback_columns)
        .withColumn("_change", F.try_divide((close - prev_close) * 100, prev_close))
        .withColumns(rolling_aggs)
        .select(
            *bars.columns,
            percent_change("close_price", "_previous", 4).alias(RETURN),
            F.when(is_warmed_up, sma).alias(f"sma_{length}"),
            F.when(is_warmed_up, volatility).alias(f"volatility_{length}"),
        )
    )


def with_bar_measures(bars: DataFrame) -> DataFrame:
    """Add ``traded_value`` (close times volume, to 2 decimal places) and ``intraday_range``."""
    return bars.withColumns(
        {
            "traded_value": (F.col("close_price") * F.col("volume")).cast(MONEY),
            "intraday_range": F.col("high_price") - F.col("low_price"),
        }
    )


def with_ema(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    span: int = TRADING_DAYS_PER_MONTH,
    seed: Column | None = None,
) -> DataFrame:
    """Set ``ema_unrounded`` to the EMA of the closes, and ``ema_<span>`` to it at 4 decimal places.

    On the first row of a series the EMA is ``seed`` if there is one, otherwise the close. After
    that, ``e[t] = a * close[t] + (1 - a) * e[t-1]``, with ``a = 2 / (span + 1)``.

    Unrolled, the recurrence is a running sum of closes divided by ``(1-a)**t``, multiplied by
    ``(1-a)**t`` again. That power would underflow a double in a long series, so it resets in each
    block of rows, and each block adds the decayed final value of the previous block. Older blocks
    have decayed by ``exp(-400)``, far below the floating-point precision of the recurrence itself.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_rows = int(_BLOCK_LOG_RANGE / -math.log(decay))
    index = F.col("_index")
    decay_factor = F.col("_faded")
    block_ema = F.col("_own")
    index_in_block = index % block_rows
    close = F.col("close_price").cast("double")

    block_window = Window.partitionBy(*partition_by, "_block").orderBy(order_by)
    term = (
        F.when(index == 0, F.coalesce(F.lit(seed), close)).otherwise(close * alpha)
        / decay_factor
    )
    block_sum = F.sum(term).over(block_window.rowsBetween(Window.unboundedPreceding, 0))

    series_window = Window.partitionBy(*partition_by).orderBy("_block", order_by)
    block_end = F.last(
        F.when(index_in_block == block_rows - 1, block_ema), ignorenulls=True
    )
    prev_block_ema = block_end.over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    )
    return (
        df.withColumn("_index", row_number - 1)
        .withColumns(
            {
                "_block": truncating_div(index, block_rows),
                "_faded": F.pow(F.lit(decay), index_in_block),
            }
        )
        .withColumn("_own", block_sum * decay_factor)
        .withColumn(
            UNROUNDED_EMA,
            block_ema + F.coalesce(prev_block_ema, F.lit(0.0)) * decay_factor * decay,
        )
        .withColumn(f"ema_{span}", ticks_to_price(to_ticks(UNROUNDED_EMA)))
        .drop("_index", "_block", "_faded", "_own")
    )


def with_rolling_extremes(
    df: DataFrame, window: WindowSpec, length: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add ``high_52w`` and ``low_52w``: the max and min close over up to ``length`` trailing rows.

    Spark recomputes a sliding frame for every row. Aggregating over short frames first, then
    combining the few that cover the full frame, costs only ``2*sqrt(length)`` steps per row.
    """
    short_length = math.isqrt(length)
    lags = sorted(
        {
            *range(short_length, length - short_length, short_length),
            length - short_length,
        }
    )
    frame = window.rowsBetween(1 - short_length, 0)

    def get_subframe_values(name: str) -> list[Column]:
        return [F.col(name), *(F.lag(name, lag).over(window) for lag in lags)]

    return df.withColumns(
        {
            "high_52w": F.max("close_price").over(frame),
            "low_52w": F.min("close_price").over(frame),
        }
    ).withColumns(
        {
            "high_52w": F.greatest(*get_subframe_values("high_52w")),
            "low_52w": F.least(*get_subframe_values("low_52w")),
        }
    )
