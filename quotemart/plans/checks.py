"""Data quality checks. Each reports violations, so valid data yields no rows or only informational ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.jobs.audit import check_precision
from quotemart.jobs.warehouse import merge_facts
from quotemart.operators import constraints, quality
from quotemart.operators.merge import union_by_name
from quotemart.schemas import (
    API_RESPONSES,
    DIM_COMPANY,
    FACTS,
    PRICE_FILES,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    STAGING_TABLES,
    Table,
)
from quotemart.sources import price_text
from quotemart.sources.tables import (
    read_bars,
    read_bars_by_symbol,
    read_table,
    read_tables,
)
from quotemart.storage.store import Store, create_scratch_store


def _read_with_table_name(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return read_table(spark, data_dir, table).withColumn(
        "table_name", F.lit(table.name)
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged nulls that would violate a NOT NULL constraint in the warehouse."""
    violation_dfs = (
        constraints.find_missing_values(
            _read_with_table_name(spark, data_dir, table), table.required
        )
        for table in (STAGED_PRICES, STAGED_OVERVIEWS)
    )
    return union_by_name(violation_dfs).select("table_name", "row_id", "column_name")


def check_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings and volumes that exceed their column's declared size."""
    violation_dfs = (
        constraints.oversized_values(
            _read_with_table_name(spark, data_dir, table), table.sizes
        )
        for table in STAGING_TABLES
    )
    return union_by_name(violation_dfs).select(
        "table_name", "row_id", "symbol", "column_name", "actual_size", "size_limit"
    )


def check_fact_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each derived measure in the fact table is to its column's precision limit."""
    warehouse = Store(spark, data_dir)
    audit_store = create_scratch_store(spark, "audit")
    if not warehouse.has(FACTS):
        warehouse = create_scratch_store(spark, "warehouse")
        merge_facts(
            warehouse,
            read_bars(spark, data_dir),
            read_table(spark, data_dir, DIM_COMPANY),
        )
    summary_df = check_precision(warehouse.read(FACTS), audit_store)
    audit_store.publish()
    return summary_df


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars without exactly one valid company version, which a load would silently drop or duplicate."""
    dim_company_df = read_table(spark, data_dir, DIM_COMPANY)
    return constraints.find_unresolved_bars(
        read_bars_by_symbol(spark, data_dir), dim_company_df
    )


def check_company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company versions with invalid flags or keys, or with overlaps or gaps in validity."""
    return constraints.find_version_violations(read_table(spark, data_dir, DIM_COMPANY))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's missing trading days as date ranges to backfill."""
    return quality.missing_trading_days(read_bars(spark, data_dir))


def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cached closing prices with a second vendor's, per symbol."""
    files_df, responses_df = read_tables(spark, data_dir, PRICE_FILES, API_RESPONSES)
    cached_df = price_text.parse_price_files(files_df)
    vendor_df = price_text.parse_price_payloads(responses_df)
    return quality.reconcile_closes(
        price_text.get_first_closes(cached_df, "line_no"),
        price_text.get_first_closes(vendor_df, "response_id", "line_no"),
    )
