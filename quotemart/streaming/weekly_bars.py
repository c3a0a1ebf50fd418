"""Streaming aggregation of daily bars into weekly bars per symbol, handling late and duplicate data.

Each stored week has a bitmask of the days it includes. That is enough to drop duplicates and merge
late-arriving days, so neither daily history nor a watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.functions.dates import week_start
from quotemart.operators.bars import deduplicate_bars
from quotemart.schemas import (
    BAR_TYPES,
    BAR_VALUE_COLUMNS,
    DATE,
    INT,
    LONG,
    STAGED_PRICES,
    TEXT,
    Table,
    build_schema,
)
from quotemart.storage.store import Store, get_partition_values
from quotemart.streaming.arrivals import FileStreamSource, start_merge_stream

WEEKLY_BARS = Table(
    "weekly_bars",
    build_schema(
        symbol=TEXT,
        week_start=DATE,
        **BAR_TYPES,
        trading_days=LONG,
        day_bits=INT,
        year_num=INT,
    ),
    key=("symbol", "week_start"),
    partition="year_num",
)


def aggregate_changed_weeks(bars: DataFrame, weeks: DataFrame) -> DataFrame:
    """Aggregate the ISO weeks that gain a day from ``bars``, merged with the existing ``weeks``."""
    key_cols = list(WEEKLY_BARS.key)
    trade_date = F.col("trade_date")
    day_bit = F.col("bit")
    old_cols = {name: F.col(f"old_{name}") for name in (*BAR_VALUE_COLUMNS, "day_bits")}
    existing_df = weeks.select(
        *key_cols, *(F.col(name).alias(f"old_{name}") for name in old_cols)
    )
    old_mask = F.coalesce(old_cols["day_bits"], F.lit(0))
    new_open = F.when(
        old_mask.bitwiseAND(F.min(day_bit) - 1) == 0, F.min_by("open_price", day_bit)
    )
    new_close = F.when(F.max(day_bit) > old_mask, F.max_by("close_price", day_bit))
    derived_cols = {
        "trading_days": F.bit_count("day_bits").cast("long"),
        "is_stored": old_mask > 0,
        "year_num": F.year("week_start"),
    }
    return (
        bars.withColumns(
            {
                "week_start": week_start(trade_date),
                "bit": (2 ** F.weekday(trade_date)).cast("int"),
            }
        )
        .join(existing_df, key_cols, "left")
        .filter(old_mask.bitwiseAND(day_bit) == 0)
        .groupBy(*key_cols, *old_cols.values())
        .agg(
            F.coalesce(new_open, old_cols["open_price"]).alias("open_price"),
            F.greatest(F.max("high_price"), old_cols["high_price"]).alias("high_price"),
            F.least(F.min("low_price"), old_cols["low_price"]).alias("low_price"),
            F.coalesce(new_close, old_cols["close_price"]).alias("close_price"),
            (F.sum("volume") + F.coalesce(old_cols["volume"], F.lit(0))).alias(
                "volume"
            ),
            old_mask.bitwiseOR(F.bit_or(day_bit)).alias("day_bits"),
        )
        .withColumns(derived_cols)
        .select(*WEEKLY_BARS.columns, "is_stored")
    )


def merge_days(store: Store, prices: DataFrame) -> None:
    """Merge one micro-batch of prices into the weekly bars table."""
    years_df = prices.select(F.year(week_start(F.col("trade_date"))).alias("year_num"))
    weeks = store.read_partitions(
        WEEKLY_BARS, get_partition_values(WEEKLY_BARS, years_df)
    )
    changes_df = aggregate_changed_weeks(deduplicate_bars(prices), weeks)
    store.upsert(WEEKLY_BARS, changes_df, updates="is_stored")


def start(spark: SparkSession, inbox: FileStreamSource, root: str) -> StreamingQuery:
    """Start the query that maintains the weekly bars at ``root``."""
    return start_merge_stream(
        inbox.rows(spark, STAGED_PRICES), inbox, root, "weeks", merge_days
    )
