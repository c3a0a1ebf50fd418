"""Streaming alerts for golden crosses, death crosses and gap-ups.

Alerts are never retracted, so each symbol's series is append-only: a bar that is not newer than all
previously received bars is dropped. The state kept per symbol is its most recent closes and the
unrounded EMA at the earliest of them. It lives in a table rather than a keyed state store, so that
duplicates are reduced before the shuffle and the batch indicator functions can be reused unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from quotemart.operators.bars import deduplicate_bars
from quotemart.operators.indicators import (
    TRADING_DAYS_PER_MONTH,
    UNROUNDED_EMA,
    symbol_window,
    with_ema,
    with_indicators,
)
from quotemart.operators.merge import union_by_name
from quotemart.operators.patterns import cross_signal, is_gap_up
from quotemart.schemas import (
    DATE,
    DOUBLE,
    PRICE,
    STAGED_PRICES,
    TEXT,
    Table,
    build_schema,
)
from quotemart.session import run_concurrently
from quotemart.storage.scratch import materialize
from quotemart.storage.store import Store
from quotemart.streaming.arrivals import FileStreamSource, start_merge_stream

ALERTS = Table(
    "alerts",
    build_schema(
        symbol=TEXT,
        trade_date=DATE,
        signal=TEXT,
        close_price=PRICE,
        sma_20=PRICE,
        ema_20=PRICE,
    ),
)
AVERAGES = Table(
    "running_averages",
    build_schema(
        symbol=TEXT,
        ema_unrounded=DOUBLE,
        recent=ArrayType(build_schema(trade_date=DATE, close_price=PRICE)),
    ),
    key=("symbol",),
)


def _combine_state_with_new_bars(prices: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union the stored closes of each symbol in the batch with its new, in-order bars.

    Only the new bars have a ``row_id``.
    """
    later_dates_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"), F.asc_nulls_first("row_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bars_df = deduplicate_bars(prices).select(
        "row_id", "symbol", "trade_date", "open_price", "close_price"
    )
    matched_state_df = state_df.join(
        prices.select("symbol").distinct(), "symbol", "left_semi"
    )
    # Bars from state arrived before every bar in the batch, so they sort first.
    arrival_order = F.struct(F.col("row_id").isNotNull(), "row_id")
    is_out_of_order = F.min(arrival_order).over(later_dates_window) < arrival_order
    return (
        union_by_name(
            [
                matched_state_df.select("symbol", UNROUNDED_EMA, F.inline("recent")),
                bars_df,
            ]
        )
        .withColumn("overtaken", F.coalesce(is_out_of_order, F.lit(False)))
        .filter(~F.col("overtaken"))
    )


def _with_signals(series_df: DataFrame) -> DataFrame:
    ema_df = with_ema(series_df, ["symbol"], "trade_date", seed=F.col(UNROUNDED_EMA))
    spread = F.col("sma_20") - F.col("ema_20")
    window = symbol_window()
    gap_up = is_gap_up(F.col("open_price"), F.col("previous_close"))
    signals = F.array(
        cross_signal(spread, F.col("previous_spread")), F.when(gap_up, "gap_up")
    )
    window_columns = {
        "previous_spread": F.lag(spread).over(window),
        "previous_close": F.lag("close_price").over(window),
        "is_recent": F.lead("trade_date", TRADING_DAYS_PER_MONTH).over(window).isNull(),
    }
    new_bar_signals = F.when(F.col("row_id").isNotNull(), F.array_compact(signals))
    return ema_df.withColumns(window_columns).withColumn("signals", new_bar_signals)


def raise_alerts(store: Store, prices: DataFrame) -> None:
    """Append the alerts for one micro-batch and upsert the state of its symbols."""
    series_df = _with_signals(
        with_indicators(_combine_state_with_new_bars(prices, store.read(AVERAGES)))
    )
    columns = ("symbol", "trade_date", "close_price", "sma_20", "ema_20", UNROUNDED_EMA)
    relevant_df = series_df.filter(F.col("is_recent") | (F.size("signals") > 0))
    relevant_df = materialize(
        relevant_df.select(*columns, "signals", "is_recent"), "signals"
    )
    alerts_df = relevant_df.withColumn("signal", F.explode("signals"))
    state_df = (
        relevant_df.filter("is_recent")
        .groupBy("symbol")
        .agg(
            F.min_by(UNROUNDED_EMA, "trade_date").alias(UNROUNDED_EMA),
            F.sort_array(F.collect_list(F.struct("trade_date", "close_price"))).alias(
                "recent"
            ),
        )
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.append_batch(ALERTS, alerts_df),
            lambda: store.upsert(AVERAGES, state_df),
        ],
    )


def start(spark: SparkSession, inbox: FileStreamSource, root: str) -> StreamingQuery:
    """Start the query that appends alerts exactly once to the Parquet folder ``<root>/alerts``."""
    return start_merge_stream(
        inbox.rows(spark, STAGED_PRICES), inbox, root, "alerts", raise_alerts
    )
