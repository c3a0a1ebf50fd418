"""Warehouse loads and their individual steps, each run against an isolated scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.jobs import warehouse as jobs
from quotemart.jobs.chain import PipelineLayout, run_pipeline
from quotemart.operators import companies, facts
from quotemart.operators.bars import deduplicate_bars
from quotemart.operators.indicators import (
    BAR_INDICATORS,
    with_bar_measures,
    with_indicators,
)
from quotemart.operators.sizing import broadcast_if_small
from quotemart.plans.defaults import CUTOFF, RUN_DATE
from quotemart.schemas import (
    BAR_KEY,
    DATE,
    DIM_COMPANY,
    DIM_DATE,
    DOUBLE,
    FACTS,
    OVERVIEW_SNAPSHOTS,
    PRICE,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    TEXT,
    Table,
    build_schema,
)
from quotemart.sources.tables import (
    read_all_quotes,
    load_quotes,
    read_bars,
    read_bars_by_symbol,
    read_prices,
    read_table,
    read_tables,
)
from quotemart.storage.scratch import new_scratch_path
from quotemart.storage.store import Store, create_scratch_store

STORED_INDICATORS = Table(
    "bar_indicators",
    build_schema(
        symbol=TEXT,
        trade_date=DATE,
        daily_return_pct=DOUBLE,
        sma_20=PRICE,
        volatility_20=DOUBLE,
    ),
    key=BAR_KEY,
)


def _filter_loaded_before(prices: DataFrame, cutoff: date) -> DataFrame:
    return prices.filter(F.col("load_ts") < F.lit(cutoff).cast("timestamp_ntz"))


def _with_stored_key(versions: DataFrame, existing_dim: DataFrame) -> DataFrame:
    """Add ``stored_key``: the version's surrogate key if it is in ``existing_dim``, else null."""
    stored_keys = existing_dim.select(F.col("company_key").alias("stored_key"))
    return versions.join(
        stored_keys, F.col("company_key") == F.col("stored_key"), "left"
    )


def _versions_with_fact_totals(warehouse: Store) -> DataFrame:
    """Return each company version with its fact count, date range, latest values and volume."""
    totals = (
        load_quotes(warehouse)
        .groupBy("company_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.max_by("close_price", "full_date").alias("last_close"),
            F.max_by("ema_20", "full_date").alias("last_ema_20"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return (
        warehouse.read(DIM_COMPANY)
        .join(totals, "company_key", "left")
        .fillna({"fact_rows": 0})
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a full rebuild of the star schema from staging and return its facts."""
    root = new_scratch_path(spark, "warehouse")
    jobs.load_warehouse(spark, data_dir, root, run_date, rebuild=True)
    facts_df, versions = read_tables(spark, root, FACTS, DIM_COMPANY)
    versions = broadcast_if_small(versions, versions.count())
    facts_with_symbol = facts_df.join(versions, "company_key").select(
        "symbol", *FACTS.columns
    )
    return facts_with_symbol.drop("ema_unrounded", "load_no", "year_num")


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load against the existing company dimension and aggregate facts per version."""
    root = new_scratch_path(spark, "warehouse")
    existing_dim = read_table(spark, data_dir, DIM_COMPANY)
    jobs.create_warehouse(spark, root, existing_dim)
    jobs.load_warehouse(spark, data_dir, root, run_date)
    return _with_stored_key(
        _versions_with_fact_totals(Store(spark, root)), existing_dim
    ).select(
        "symbol",
        "stored_key",
        "valid_from",
        "valid_to",
        "is_current",
        "fact_rows",
        "last_date",
        "last_ema_20",
    )


def sources_to_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the pipeline from landed sources to a new warehouse and aggregate facts per company."""
    layout = PipelineLayout.under(new_scratch_path(spark, "chain"))
    run_pipeline(spark, data_dir, layout, run_date, rebuild=True)
    return _versions_with_fact_totals(Store(spark, layout.warehouse)).select(
        "symbol", "fact_rows", "first_date", "last_date", "last_close", "total_volume"
    )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Merge the prices loaded before ``cutoff``, then all prices, and return the facts."""
    prices, versions = read_tables(spark, data_dir, STAGED_PRICES, DIM_COMPANY)
    warehouse = create_scratch_store(spark, "warehouse")
    for batch in (_filter_loaded_before(prices, cutoff), prices):
        jobs.merge_facts(warehouse, deduplicate_bars(batch), versions)
        warehouse.publish()
    return warehouse.read(FACTS).select(
        "date_key",
        "company_key",
        "load_no",
        "close_price",
        "daily_return_pct",
        "sma_20",
        "ema_20",
    )


def ema_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts without their EMA, backfill it with an update, and return the result."""
    versions = read_table(spark, data_dir, DIM_COMPANY)
    warehouse = create_scratch_store(spark, "warehouse")
    quotes = facts.derive_quotes(
        read_bars_by_symbol(spark, data_dir), versions, BAR_INDICATORS
    )
    warehouse.replace(FACTS, facts.as_facts(quotes, load_no=1), rebalance=False)
    jobs.restate_ema(warehouse)
    warehouse.publish()
    return warehouse.read(FACTS).select(
        "date_key", "company_key", "close_price", "ema_20"
    )


def dim_date_extend(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Extend the date dimension for the prices loaded before ``cutoff``, then for all prices."""
    prices = read_table(spark, data_dir, STAGED_PRICES)
    warehouse = create_scratch_store(spark, "warehouse")
    for batch in (_filter_loaded_before(prices, cutoff), prices):
        jobs.extend_calendar(warehouse, batch)
        warehouse.publish()
    return warehouse.read(DIM_DATE).withColumnRenamed("load_no", "run_no")


def conform_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform today's company extract to the dimension, with one standardized row per symbol."""
    overviews, components = read_tables(
        spark, data_dir, STAGED_OVERVIEWS, STAGED_COMPONENTS
    )
    return companies.conform_companies(overviews, components)


def company_scd2_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge today's extract into the SCD2 dimension: expire changed versions, insert new ones."""
    root = new_scratch_path(spark, "warehouse")
    existing_dim = read_table(spark, data_dir, DIM_COMPANY)
    jobs.create_warehouse(spark, root, existing_dim)
    merged_dim = jobs.load_companies(spark, data_dir, root, run_date)
    attributes = (name for name in DIM_COMPANY.columns if name != "symbol")
    return _with_stored_key(merged_dim, existing_dim).select(
        "symbol", "stored_key", *attributes
    )


def company_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new company dimension from historical snapshots and return its history."""
    snapshots = read_table(spark, data_dir, OVERVIEW_SNAPSHOTS)
    return jobs.backfill_companies(
        spark, snapshots, new_scratch_path(spark, "warehouse")
    )


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, SMA, volatility, traded value and range per bar, even without a company."""
    enriched_bars = with_bar_measures(
        with_indicators(read_bars_by_symbol(spark, data_dir))
    )
    return enriched_bars.select(
        *STORED_INDICATORS.columns, "traded_value", "intraday_range"
    )


def stale_indicator_repair(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return old and restated values of pre-``cutoff`` indicators made stale by late bars."""
    bars = read_bars(spark, data_dir)
    store = create_scratch_store(spark, "indicators")
    store.replace(
        STORED_INDICATORS, with_indicators(_filter_loaded_before(bars, cutoff))
    )
    repairs = jobs.repair_measures(store, STORED_INDICATORS, with_indicators(bars))
    store.publish()
    return repairs.select(
        *BAR_KEY,
        F.col("old_daily_return_pct").alias("old_return_pct"),
        F.col("daily_return_pct").alias("new_return_pct"),
        "old_sma_20",
        F.col("sma_20").alias("new_sma_20"),
        "old_volatility_20",
        F.col("volatility_20").alias("new_volatility_20"),
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load row counts, reconciling every staged row that does not become a fact."""
    return facts.compute_load_counts(
        read_prices(spark, data_dir), read_table(spark, data_dir, DIM_COMPANY)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily quote with its date attributes and point-in-time company attributes."""
    return read_all_quotes(spark, data_dir).select(
        "date_key",
        "company_key",
        "full_date",
        "year_num",
        "quarter_num",
        "month_num",
        "week_of_year",
        "symbol",
        "company_name",
        "sector",
        "industry",
        "sub_industry",
        "is_current",
        "close_price",
        "volume",
    )
