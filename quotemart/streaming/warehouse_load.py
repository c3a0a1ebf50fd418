"""Streaming version of the daily load: updates the price history, date dimension and fact tables.

There is no watermark, because bars must be loaded no matter how late they arrive. The price history
acts as the state: it is used to deduplicate incoming bars and provides the indicators' lookback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.jobs.fact_updates import SYMBOL_YEAR, update_facts
from quotemart.jobs.warehouse import extend_calendar, verify_integrity
from quotemart.operators.bars import deduplicate_bars, is_complete
from quotemart.operators.merge import deduplicate_by_key
from quotemart.schemas import (
    BAR_KEY,
    DIM_COMPANY,
    DIM_DATE,
    INCOMPLETE_PRICES,
    INT,
    LONG,
    PRICE_HISTORY,
    STAGED_PRICES,
    TEXT,
    Table,
    build_schema,
)
from quotemart.session import run_concurrently
from quotemart.sources.tables import load_quotes
from quotemart.storage.store import Store, get_partition_values
from quotemart.streaming.arrivals import FileStreamSource, start_merge_stream

BARS_PER_YEAR = Table(
    "bars_per_year", build_schema(symbol=TEXT, year_num=INT, bars=LONG)
)

_HIGHEST_KEY_NOTE = "streamed_company_key"
_LOAD_NOTE = "streamed_after_load"


def _append_new_bars(warehouse: Store, bars: DataFrame) -> DataFrame:
    """Append the bars that are not yet in the price history and return them."""
    bars = bars.withColumn("year_num", F.year("trade_date"))
    counts_df = warehouse.read(BARS_PER_YEAR)
    overlap_df = (
        bars.select(*SYMBOL_YEAR).distinct().join(counts_df, SYMBOL_YEAR, "left_semi")
    )
    existing_df = warehouse.read_partitions(
        PRICE_HISTORY, get_partition_values(PRICE_HISTORY, overlap_df)
    )
    # Bar keys are never null, and a plain equi-join reuses the shuffle from deduplication.
    new_bars_df = bars.join(existing_df, list(BAR_KEY), "left_anti")
    appended_df = warehouse.append(PRICE_HISTORY, new_bars_df, rebalance=False)
    counts_df = counts_df.unionByName(
        appended_df.select(*SYMBOL_YEAR, F.lit(1).alias("bars"))
    )
    warehouse.replace(
        BARS_PER_YEAR, counts_df.groupBy(*SYMBOL_YEAR).agg(F.sum("bars").alias("bars"))
    )
    return appended_df


def _sync_history_with_batch_loads(warehouse: Store) -> None:
    """Backfill the price history if a batch load has run since the last micro-batch."""
    if warehouse.notes.get("last_load") != warehouse.notes.get(_LOAD_NOTE):
        quotes_df = load_quotes(warehouse).withColumnRenamed("full_date", "trade_date")
        _append_new_bars(
            warehouse, deduplicate_by_key(quotes_df, BAR_KEY, "company_key")
        )
        warehouse.notes[_LOAD_NOTE] = warehouse.notes["last_load"]
        # Reset the high-water mark: the load may have been a rebuild, which reassigns company keys.
        warehouse.notes.pop(_HIGHEST_KEY_NOTE, None)


def _find_pending_versions(warehouse: Store) -> DataFrame:
    """Return company versions added since the last micro-batch and advance the high-water mark.

    Bars that arrived before these late-arriving dimension rows can now be loaded.
    """
    versions_df = warehouse.read(DIM_COMPANY)
    high_water_mark = warehouse.notes.get(_HIGHEST_KEY_NOTE)
    warehouse.notes[_HIGHEST_KEY_NOTE] = versions_df.agg(F.max("company_key")).first()[
        0
    ]
    return (
        versions_df
        if high_water_mark is None
        else versions_df.filter(F.col("company_key") > high_water_mark)
    )


def _update_facts(warehouse: Store, new_bars_df: DataFrame) -> None:
    new_versions_df = _find_pending_versions(warehouse).select("symbol", "valid_from")
    update_facts(
        warehouse,
        warehouse.read(DIM_COMPANY),
        news=new_bars_df.select(*BAR_KEY).union(new_versions_df),
        bar_counts=warehouse.read(BARS_PER_YEAR),
        bars_of_years=lambda years: warehouse.read_partitions(PRICE_HISTORY, years),
    )


def merge_prices(warehouse: Store, prices: DataFrame) -> None:
    """Load and verify one micro-batch of prices. On a duplicate key, the existing bar is kept."""
    _sync_history_with_batch_loads(warehouse)
    # Include existing dates so that gaps between batches, such as weekends, are also filled.
    existing_dates_df = warehouse.read(DIM_DATE).select(
        F.col("full_date").alias("trade_date")
    )
    dates_df = existing_dates_df.unionByName(prices.select("trade_date"))
    run_concurrently(
        warehouse.spark,
        [
            lambda: _update_facts(
                warehouse, _append_new_bars(warehouse, deduplicate_bars(prices))
            ),
            lambda: extend_calendar(warehouse, dates_df),
            lambda: warehouse.append(INCOMPLETE_PRICES, prices.filter(~is_complete())),
        ],
    )
    verify_integrity(warehouse)


def start(spark: SparkSession, inbox: FileStreamSource, root: str) -> StreamingQuery:
    """Start loading prices into the warehouse at ``root``, using its stored company dimension."""
    return start_merge_stream(
        inbox.rows(spark, STAGED_PRICES), inbox, root, "prices", merge_prices
    )
