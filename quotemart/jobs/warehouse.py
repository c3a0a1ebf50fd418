"""Load staging data into the warehouse's date dimension, company dimension and fact table.

Each step modifies the given store and leaves publishing to the caller, so a load becomes visible
atomically, and only after :func:`verify_integrity` passes. Every step is idempotent.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.jobs.fact_updates import update_facts
from quotemart.operators import companies, facts
from quotemart.operators.bars import flag_first_deliveries
from quotemart.operators.calendar import find_missing_dates
from quotemart.operators.constraints import find_star_schema_violations
from quotemart.operators.indicators import BAR_INDICATORS
from quotemart.operators.merge import find_new_rows, find_changed_rows, union_by_name
from quotemart.operators.sizing import broadcast_if_small, spread
from quotemart.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    PRICE_HISTORY,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGING_TABLES,
    UNUSED_PRICES,
    WAREHOUSE_TABLES,
    Table,
)
from quotemart.session import run_concurrently
from quotemart.sources.tables import read_bars, read_tables
from quotemart.storage.scratch import COMPACT_SERIES, materialize, scratch_scope
from quotemart.storage.store import Store

UNUSED_OVERVIEWS = Table("unused_overviews")
REPAIRS = Table("repaired_indicators")


class IntegrityError(RuntimeError):
    """A load violates integrity constraints. ``violations`` counts offending keys per rule."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"the load was not published: {violations}")
        self.violations = violations


@dataclass(frozen=True)
class LoadReport:
    """Row counts after a load."""

    stage_rows: int
    fact_rows: int
    dim_company_rows: int
    dim_date_rows: int


def create_warehouse(
    spark: SparkSession, root: str, dim_company: DataFrame | None = None
) -> None:
    """Create and publish missing star schema tables, optionally seeding the company dimension."""
    warehouse = Store(spark, root)
    warehouse.create(*WAREHOUSE_TABLES)
    if dim_company is not None:
        if warehouse.paths(DIM_COMPANY):
            raise ValueError(f"{root} has a company dimension already")
        warehouse.replace(DIM_COMPANY, dim_company)
        verify_integrity(warehouse)
    warehouse.publish()


def extend_calendar(warehouse: Store, prices: DataFrame) -> None:
    """Add missing dates to the date dimension so that it covers ``prices``."""
    dim_date = warehouse.read(DIM_DATE)
    new_dates = find_missing_dates(dim_date, prices).withColumn(
        "load_no", F.lit(warehouse.next_version)
    )
    # A century is only 36,525 rows, so a full rewrite is cheaper than adding a small file per load.
    warehouse.replace(DIM_DATE, dim_date.unionByName(new_dates).hint("rebalance"))


def merge_companies(
    warehouse: Store, overviews: DataFrame, components: DataFrame, run_date: date
) -> DataFrame:
    """Merge a company extract into the SCD Type 2 dimension and return the stored result."""
    source = materialize(
        companies.conform_companies(overviews, components), "companies"
    )
    warehouse.replace(UNUSED_OVERVIEWS, companies.unused_overviews(overviews))
    merged = companies.apply_scd2_extract(warehouse.read(DIM_COMPANY), source, run_date)
    return warehouse.replace(DIM_COMPANY, merged)


def merge_facts(warehouse: Store, bars: DataFrame, dim_company: DataFrame) -> None:
    """Insert new facts from ``bars``, which must hold full histories, and update every EMA.

    After the initial load, only keys are compared across the full history. Indicators and averages
    are computed from each symbol's first new bar onward.
    """
    if not warehouse.paths(FACTS):
        quotes = facts.derive_quotes(spread(bars, bars.count(), "symbol"), dim_company)
        warehouse.replace(
            FACTS, facts.as_facts(quotes, warehouse.next_version), rebalance=False
        )
        return
    bar_years = materialize(
        facts.find_unloaded_years(bars, dim_company, warehouse.read(FACTS)), "bar-years"
    )
    bars_with_year = bars.withColumn("year_num", F.year("trade_date"))
    update_facts(
        warehouse,
        dim_company,
        news=bar_years.filter(F.col("trade_date").isNotNull()),
        bar_counts=bar_years.drop("trade_date"),
        bars_of_years=lambda years: bars_with_year.filter(
            F.col("year_num").isin(years)
        ),
    )


def restate_ema(warehouse: Store) -> None:
    """Recompute the EMA of all stored facts, leaving other columns unchanged."""
    stored_facts = warehouse.read(FACTS)
    corrections = facts.compute_ema_corrections(
        spread(stored_facts, stored_facts.count(), "company_key")
    )
    warehouse.upsert_runs(FACTS, corrections, facts.RUN)


def repair_measures(store: Store, table: Table, recomputed_df: DataFrame) -> DataFrame:
    """Update the returns, SMAs and volatilities in ``table`` that differ from ``recomputed_df``.

    The repaired rows, including their ``old_`` values, are saved for auditing and returned.
    """
    changed_df = find_changed_rows(
        store.read(table), recomputed_df, table.key, BAR_INDICATORS
    )
    repairs = store.replace(REPAIRS, changed_df)
    store.upsert(table, repairs)
    return repairs


def verify_integrity(warehouse: Store) -> None:
    """Raise :class:`IntegrityError` if a not-null, unique or foreign key constraint is violated.

    In the fact table, only unpublished rows and stored rows sharing their keys are checked. The
    rest were validated when published, and loads never delete dimension rows. Invalid flags and
    out-of-range measures do not fail a load; :mod:`quotemart.jobs.audit` reports them.
    """
    dimensions = warehouse.read(DIM_COMPANY), warehouse.read(DIM_DATE)
    violations_df = find_star_schema_violations(
        warehouse.read_changed(FACTS), *dimensions
    )
    rule = F.concat_ws(": ", "table_name", "problem")
    if violation_counts := dict(
        violations_df.filter("problem != 'bad_flag'").groupBy(rule).count().collect()
    ):
        raise IntegrityError(violation_counts)


def load_warehouse(
    spark: SparkSession,
    staging_root: str,
    root: str,
    run_date: date,
    rebuild: bool = False,
) -> LoadReport:
    """Load staging, which must hold each symbol's full history, into the warehouse at ``root``.

    With ``rebuild``, the load starts from empty tables and company surrogate keys restart at 1.
    """
    prices, overviews, components = read_tables(spark, staging_root, *STAGING_TABLES)
    warehouse = Store(spark, root)
    if rebuild:
        warehouse.start_over()
    warehouse.create(*WAREHOUSE_TABLES)
    with scratch_scope(spark):
        deliveries, dim_company, _ = run_concurrently(
            spark,
            [
                lambda: materialize(
                    flag_first_deliveries(prices), "deliveries", **COMPACT_SERIES
                ),
                lambda: merge_companies(warehouse, overviews, components, run_date),
                lambda: extend_calendar(warehouse, prices),
            ],
        )
        bars = deliveries.filter("is_bar").drop("is_bar")
        company_lookup = broadcast_if_small(dim_company, dim_company.count())
        unused_df = facts.unused_prices(prices, deliveries, company_lookup)
        run_concurrently(
            spark,
            [
                lambda: merge_facts(warehouse, bars, dim_company),
                lambda: warehouse.replace(UNUSED_PRICES, unused_df),
            ],
        )
    dfs_to_count = (
        prices,
        warehouse.read(FACTS),
        dim_company,
        warehouse.read(DIM_DATE),
    )
    _, *counts = run_concurrently(
        spark, [lambda: verify_integrity(warehouse), *(df.count for df in dfs_to_count)]
    )
    report = LoadReport(*counts)
    load_metadata = {
        "load_no": warehouse.next_version,
        "run_date": run_date.isoformat(),
    }
    warehouse.notes["last_load"] = load_metadata | asdict(report)
    warehouse.publish()
    return report


def load_companies(
    spark: SparkSession, staging_root: str, root: str, run_date: date
) -> DataFrame:
    """Load only the company extract, e.g. when prices are streamed. Returns the new dimension."""
    overviews, components = read_tables(
        spark, staging_root, STAGED_OVERVIEWS, STAGED_COMPONENTS
    )
    warehouse = Store(spark, root)
    with scratch_scope(spark):
        dim_company = merge_companies(warehouse, overviews, components, run_date)
    verify_integrity(warehouse)
    warehouse.publish()
    return dim_company


def repair_warehouse(
    spark: SparkSession, staging_root: str | None, root: str
) -> DataFrame:
    """Recompute stored indicators made stale by late-arriving bars. Returns the repaired facts.

    Uses the bars streamed into the warehouse, plus any additional ones in ``staging_root``.
    """
    warehouse = Store(spark, root)
    bars = warehouse.read(PRICE_HISTORY)
    if staging_root:
        bars = union_by_name(
            [
                bars,
                find_new_rows(read_bars(spark, staging_root), bars, PRICE_HISTORY.key),
            ]
        )
    elif not warehouse.has(PRICE_HISTORY):
        raise ValueError(
            f"{root} has no streamed history, so a repair needs its staging tables"
        )
    recomputed_df = facts.derive_quotes(
        bars, warehouse.read(DIM_COMPANY), BAR_INDICATORS
    )
    repairs = repair_measures(warehouse, FACTS, recomputed_df)
    verify_integrity(warehouse)
    warehouse.publish()
    return repairs


def backfill_companies(
    spark: SparkSession, snapshots: DataFrame, root: str
) -> DataFrame:
    """Create a warehouse with company history built from dated snapshots. Returns that history."""
    history = materialize(
        companies.build_versions_from_snapshots(snapshots), "company-history"
    )
    dim_company = companies.assign_surrogate_keys(history, ["symbol", "version_no"])
    create_warehouse(
        spark, root, dim_company.withColumn("sub_industry", F.lit(None).cast("string"))
    )
    return history
