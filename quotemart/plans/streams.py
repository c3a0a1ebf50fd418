"""Replay a stored table through each streaming job in arrival order and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.jobs.warehouse import create_warehouse
from quotemart.operators.companies import TRACKED_COLUMNS
from quotemart.schemas import (
    DIM_COMPANY,
    FACTS,
    OVERVIEW_SNAPSHOTS,
    STAGED_PRICES,
    Table,
)
from quotemart.sources.tables import read_table, read_tables
from quotemart.storage.scratch import new_scratch_path
from quotemart.storage.store import Store
from quotemart.streaming import (
    company_versions,
    load_monitor,
    signal_alerts,
    warehouse_load,
    weekly_bars,
)
from quotemart.streaming.arrivals import StreamStarter, replay


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table, start: StreamStarter
) -> Store:
    return replay(
        read_table(spark, data_dir, table), start, new_scratch_path(spark, "stream")
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all prices in micro-batches against a static company dimension and return the facts."""
    prices, dim_company = read_tables(spark, data_dir, STAGED_PRICES, DIM_COMPANY)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    create_warehouse(spark, warehouse_dir, dim_company)
    facts = replay(prices, warehouse_load.start, warehouse_dir).read(FACTS)
    return facts.select(
        "date_key",
        "company_key",
        "close_price",
        "volume",
        "traded_value",
        "ema_20",
        "sma_20",
    )


def stream_company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all overview snapshots and return the resulting SCD Type 2 company versions."""
    store = _replay_table(spark, data_dir, OVERVIEW_SNAPSHOTS, company_versions.start)
    opened_by = F.col("company_key").alias("opened_by")
    return store.read(DIM_COMPANY).select(
        opened_by, "symbol", *TRACKED_COLUMNS, "valid_from", "valid_to", "is_current"
    )


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all prices and return the golden cross, death cross and gap-up alerts emitted."""
    store = _replay_table(spark, data_dir, STAGED_PRICES, signal_alerts.start)
    return store.read(signal_alerts.ALERTS)


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all prices and return weekly OHLCV bars per symbol."""
    store = _replay_table(spark, data_dir, STAGED_PRICES, weekly_bars.start)
    return store.read(weekly_bars.WEEKLY_BARS).drop("day_bits", "year_num")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete, invalid and backdated rows per load date and source."""
    store = _replay_table(spark, data_dir, STAGED_PRICES, load_monitor.start)
    return store.read(load_monitor.LOAD_QUALITY)
