"""Read tables with their declared schemas, from a published store or from plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators.bars import deduplicate_bars
from quotemart.operators.companies import is_current
from quotemart.operators.facts import derive_quotes, star_join
from quotemart.operators.indicators import INDICATORS
from quotemart.operators.merge import deduplicate_by_key, union_by_name
from quotemart.operators.sizing import spread, repartition_if_large
from quotemart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    INCOMPLETE_PRICES,
    PRICE_HISTORY,
    STAGED_PRICES,
    STAGING_TABLES,
    UNUSED_PRICES,
    WAREHOUSE_TABLES,
    Table,
)
from quotemart.storage import folders
from quotemart.storage.store import Store


def _parquet_path(store: Store, table: Table) -> str:
    return f"{store.root}/{table.name}.parquet"


def has_table(store: Store, table: Table) -> bool:
    return store.has(table) or folders.exists(store.spark, _parquet_path(store, table))


def load_table(store: Store, table: Table) -> DataFrame:
    """Read a published table, falling back to ``<name>.parquet`` under the store's root."""
    if store.has(table):
        return store.read(table)
    return store.spark.read.schema(table.schema).parquet(_parquet_path(store, table))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return load_table(Store(spark, folder), table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a consistent snapshot of ``folder``."""
    store = Store(spark, folder)
    return [load_table(store, table) for table in tables]


def _reconstruct_staged_prices(warehouse: Store) -> DataFrame:
    """Reconstruct staged prices from a warehouse's facts, price history and quarantined rows.

    Bars get the minimum ``row_id`` so that they still take precedence over their duplicates.
    """
    unused_prices = warehouse.read(UNUSED_PRICES)
    is_unmatched = F.col("reason") == "no_company"
    loaded_bars = load_quotes(warehouse).withColumnRenamed("full_date", "trade_date")
    sources = enumerate(
        [loaded_bars, warehouse.read(PRICE_HISTORY), unused_prices.filter(is_unmatched)]
    )
    ranked_bars = union_by_name(
        df.select(*BAR_COLUMNS, F.lit(rank).alias("rank")) for rank, df in sources
    )
    bars = deduplicate_by_key(ranked_bars, BAR_KEY, "rank").withColumn(
        "row_id", F.lit(-(2**63))
    )
    rejected_dfs = unused_prices.filter(~is_unmatched), warehouse.read(
        INCOMPLETE_PRICES
    )
    return union_by_name([*rejected_dfs, bars]).select(*STAGED_PRICES.columns)


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's staged prices, or reconstruct them if it only holds a loaded warehouse."""
    store = Store(spark, folder)
    if store.has(FACTS) and not has_table(store, STAGED_PRICES):
        return _reconstruct_staged_prices(store)
    return load_table(store, STAGED_PRICES)


def _bars(prices: DataFrame, row_count: int) -> DataFrame:
    return deduplicate_bars(repartition_if_large(prices, row_count, *BAR_KEY))


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's prices as bars, keeping the first complete row per symbol and date."""
    prices = read_prices(spark, folder)
    return _bars(prices, prices.count())


def _partition_bars_by_symbol(prices: DataFrame) -> DataFrame:
    row_count = prices.count()
    return spread(_bars(prices, row_count), row_count, "symbol")


def read_bars_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_bars`, but repartitioned by symbol into partitions of bounded size."""
    return _partition_bars_by_symbol(read_prices(spark, folder))


def load_quotes(
    store: Store, indicators: Sequence[str] = INDICATORS, current_only: bool = False
) -> DataFrame:
    """Read a loaded warehouse's quotes, or derive them from staged prices and a company dimension.

    The result includes at least the given ``indicators``. With ``current_only``, quotes that belong
    to expired company versions are excluded.
    """
    companies = load_table(store, DIM_COMPANY)
    if current_only:
        companies = companies.filter(is_current())
    if store.has(FACTS):
        return star_join(store.read(FACTS), companies, store.read(DIM_DATE))
    prices = load_table(store, STAGED_PRICES)
    bars = (
        _partition_bars_by_symbol(prices)
        if indicators
        else _bars(prices, prices.count())
    )
    return derive_quotes(bars, companies, indicators)


def read_all_quotes(spark: SparkSession, folder: str, *indicators: str) -> DataFrame:
    """Read the quotes of all company versions in a folder, with at least the given indicators."""
    return load_quotes(Store(spark, folder), indicators)


def read_current_quotes(
    spark: SparkSession, folder: str, *indicators: str
) -> DataFrame:
    """Like :func:`read_all_quotes`, but for current company versions only."""
    return load_quotes(Store(spark, folder), indicators, current_only=True)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register a folder's Parquet tables, including rejects and reports, as temporary views."""
    store = Store(spark, folder)
    declared_tables = {
        table.name: table for table in (*STAGING_TABLES, *WAREHOUSE_TABLES)
    }
    for table in declared_tables.values():
        if has_table(store, table):
            load_table(store, table).createOrReplaceTempView(table.name)
    for table in store.parquet_tables():
        if table.name not in declared_tables:
            store.read(table).createOrReplaceTempView(table.name)
