from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemart.jobs import audit, chain, warehouse
from quotemart.operators import companies, facts
from quotemart.operators.constraints import find_version_violations
from quotemart.operators.indicators import BAR_INDICATORS
from quotemart.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    EARLIEST_DATE,
    FACTS,
    LATEST_DATE,
    OVERVIEW_SNAPSHOTS,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    WAREHOUSE_TABLES,
)
from quotemart.sources.tables import load_quotes, read_table
from quotemart.storage.scratch import new_scratch_path
from quotemart.storage.store import Store
from tests.support import (
    make_bar,
    day,
    group_files_by_value,
    make_dataframe,
    overview,
    to_sorted_rows,
    series,
    version,
    write_tables,
)

CLOSES = [10 + n * n % 13 for n in range(80)]
PRICE_HISTORY = series(CLOSES, first_day=-9)
LATE_BAR = PRICE_HISTORY[30]
CHANGE_DATE = day(61)


def content(store: Store) -> list[list[tuple]]:
    return [to_sorted_rows(store.read(table)) for table in WAREHOUSE_TABLES]


def write_staging_tables(directory, prices, overviews) -> str:
    tables = {STAGED_PRICES: prices, STAGED_OVERVIEWS: overviews, STAGED_COMPONENTS: []}
    return write_tables(directory, tables)


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> dict[str, Store]:
    """Return a snapshot of the warehouse after each load, repair and rebuild step. The second load
    includes a late-arriving bar, revised volumes, new bars and a sector change."""
    base_dir = tmp_path_factory.mktemp("story")
    root = str(base_dir / "warehouse")
    on_time_bars = [
        row
        for row in PRICE_HISTORY
        if row is not LATE_BAR and row["trade_date"] < CHANGE_DATE
    ]
    invalid_bars = [
        make_bar("AAA", day(1), 99),
        make_bar("AAA", None, 1),
        make_bar("UNKNOWN", day(1), 1),
    ]
    extract = [
        overview("AAA"),
        overview("AAA", sector="LATER"),
        overview("BBB", sector=None),
    ]
    first_staging = write_staging_tables(
        base_dir / "first", on_time_bars + invalid_bars, extract
    )
    revised_bars = [row | {"volume": 999} for row in PRICE_HISTORY]
    second_staging = write_staging_tables(
        base_dir / "second", revised_bars, [overview("AAA", sector="UTILITIES")]
    )
    steps = {
        "first": lambda: warehouse.load_warehouse(spark, first_staging, root, day(60)),
        "second": lambda: warehouse.load_warehouse(
            spark, second_staging, root, CHANGE_DATE
        ),
        "repeated": lambda: warehouse.load_warehouse(
            spark, second_staging, root, day(75)
        ),
        "repaired": lambda: warehouse.repair_warehouse(spark, second_staging, root),
        "repaired again": lambda: warehouse.repair_warehouse(
            spark, second_staging, root
        ),
        "rebuilt": lambda: warehouse.load_warehouse(
            spark, second_staging, root, day(75), rebuild=True
        ),
    }
    snapshots = {}
    for name, run_step in steps.items():
        run_step()
        snapshots[name] = Store(spark, root)
    return snapshots


def test_load_reports_row_counts_and_quarantines_unused_rows(story):
    store = story["first"]
    assert store.notes["last_load"] == {
        "load_no": 1,
        "run_date": "2024-02-29",
        "stage_rows": 72,
        "fact_rows": 69,
        "dim_company_rows": 1,
        "dim_date_rows": 70,
    }
    assert to_sorted_rows(store.read(warehouse.UNUSED_PRICES), "row_id", "reason") == [
        (70, "repeated"),
        (71, "incomplete"),
        (72, "no_company"),
    ]
    unused_df = store.read(warehouse.UNUSED_OVERVIEWS)
    assert to_sorted_rows(unused_df, "row_id", "reason") == [
        (2, "repeated"),
        (3, "incomplete"),
    ]


def test_sector_change_creates_scd2_version_and_resets_ema(story):
    versions_df = story["second"].read(DIM_COMPANY)
    assert to_sorted_rows(
        versions_df, "company_key", "sector", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Energy", EARLIEST_DATE, date(2024, 2, 29), "N"),
        (2, "Utilities", date(2024, 3, 1), LATEST_DATE, "Y"),
    ]
    (first_quote,) = (
        load_quotes(story["second"]).filter(F.col("full_date") == CHANGE_DATE).collect()
    )
    assert (first_quote.company_key, first_quote.ema_20) == (2, first_quote.close_price)
    assert None not in (first_quote.daily_return_pct, first_quote.sma_20)


def test_late_bar_updates_only_ema_columns_of_existing_facts(story):
    before_df = story["first"].read(FACTS)
    after_df = story["second"].read(FACTS)
    non_ema_columns = [name for name in FACTS.columns if not name.startswith("ema")]
    assert to_sorted_rows(
        after_df.filter("load_no = 1"), *non_ema_columns
    ) == to_sorted_rows(before_df, *non_ema_columns)
    assert after_df.count() == len(PRICE_HISTORY)
    ema_rows = to_sorted_rows(after_df, "date_key", "ema_20")
    assert (
        ema_rows[:70]
        == to_sorted_rows(story["rebuilt"].read(FACTS), "date_key", "ema_20")[:70]
    )


def test_unchanged_year_partitions_are_not_rewritten(story):
    unchanged_paths = set(story["first"].paths(FACTS)) & set(
        story["second"].paths(FACTS)
    )
    assert [path.rpartition("/")[2] for path in unchanged_paths] == ["year_num=2023"]


def test_load_is_idempotent(story):
    assert content(story["repeated"]) == content(story["second"])
    assert story["repeated"].paths(FACTS) == story["second"].paths(FACTS)


def test_repair_updates_only_facts_invalidated_by_late_bar(story):
    columns = ("date_key", *BAR_INDICATORS)
    stale, repaired, rebuilt = (
        to_sorted_rows(story[step].read(FACTS), *columns)
        for step in ("second", "repaired", "rebuilt")
    )
    assert repaired == rebuilt
    assert (
        story["repaired"].read(warehouse.REPAIRS).count()
        == len(set(stale) - set(rebuilt))
        > 0
    )
    assert story["repaired again"].read(warehouse.REPAIRS).isEmpty()


def test_rebuild_resets_surrogate_keys_and_applies_revised_values(story):
    versions_df = story["rebuilt"].read(DIM_COMPANY)
    assert to_sorted_rows(versions_df, "company_key", "sector") == [(1, "Utilities")]
    assert set(to_sorted_rows(story["rebuilt"].read(FACTS), "volume")) == {(999,)}


def test_load_with_integrity_violations_is_not_published(spark, tmp_path, monkeypatch):
    staging = write_staging_tables(tmp_path / "in", series([1, 2]), [overview("AAA")])
    root = str(tmp_path / "out")
    warehouse.load_warehouse(spark, staging, root, day(2))
    before = content(Store(spark, root))
    original_as_facts = facts.as_facts

    def build_invalid_facts(*args):
        valid_df = original_as_facts(*args)
        orphan_df = valid_df.withColumns(
            {"company_key": F.lit(9).cast("long"), "date_key": F.lit(1)}
        )
        return valid_df.withColumn("volume", F.lit(None).cast("long")).unionByName(
            orphan_df
        )

    monkeypatch.setattr(facts, "as_facts", build_invalid_facts)
    with pytest.raises(warehouse.IntegrityError) as exc_info:
        warehouse.load_warehouse(spark, staging, root, day(2), rebuild=True)
    assert exc_info.value.violations == {
        "fact_daily_quote: missing_value": 2,
        "fact_daily_quote: repeated_key": 1,
        "fact_daily_quote: unknown_company": 1,
        "fact_daily_quote: unknown_date": 1,
    }
    assert content(Store(spark, root)) == before


def test_late_bar_load_and_repair_skip_unaffected_files_and_clean_up_scratch(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxRecordsPerFile", 40)
    *on_time_bars, late_bar = (
        series(CLOSES[:40])
        + series(CLOSES[:39], "BBB", 2)
        + [make_bar("BBB", day(1), 5)]
    )
    extract = [overview("AAA"), overview("BBB")]
    root = str(tmp_path / "warehouse")
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    scratch_before = set(scratch_dir.iterdir())
    warehouse.load_warehouse(
        spark,
        write_staging_tables(tmp_path / "first", on_time_bars, extract),
        root,
        day(50),
    )
    files_before = group_files_by_value("company_key", read_table(spark, root, FACTS))
    second_staging = write_staging_tables(
        tmp_path / "second", [*on_time_bars, late_bar], extract
    )
    warehouse.load_warehouse(spark, second_staging, root, day(51))
    assert not warehouse.repair_warehouse(spark, second_staging, root).isEmpty()
    files_after = group_files_by_value("company_key", read_table(spark, root, FACTS))
    assert files_after[1] == files_before[1] and not set(files_after[2]) & set(
        files_before[2]
    )
    assert set(scratch_dir.iterdir()) == scratch_before


def test_create_warehouse_allows_overlapping_versions_but_rejects_duplicate_keys(
    spark, tmp_path
):
    def create_from_versions(*versions: dict) -> None:
        warehouse.create_warehouse(
            spark, str(tmp_path), make_dataframe(spark, DIM_COMPANY, versions)
        )

    with pytest.raises(warehouse.IntegrityError, match="dim_company: repeated_key"):
        create_from_versions(version(1, "AAA"), version(1, "BBB"))
    create_from_versions(version(1, "AAA"), version(2, "AAA", is_current="?"))


def test_audit_detects_violations_injected_into_published_warehouse(
    spark, story, tmp_path
):
    valid_store = story["first"]
    invalid_store = Store(spark, str(tmp_path / "faulty"))
    date_rows, company_rows, fact_rows = (
        valid_store.read(table).toArrow().to_pylist() for table in WAREHOUSE_TABLES
    )
    first_fact, first_date_row = (
        min(rows, key=lambda row: row["date_key"]) for rows in (fact_rows, date_rows)
    )
    date_rows += [first_date_row | {"date_key": 1}]
    company_rows += [version(7, "BBB", is_current="y"), version(7, "CCC", sector=None)]
    fact_rows += [
        first_fact | {"daily_return_pct": -1e6, "volatility_20": 999_999.9999},
        first_fact | {"company_key": 8, "date_key": 2, "traded_value": Decimal(10**18)},
        first_fact | {"company_key": None, "traded_value": Decimal(10**20 - 1) / 100},
    ]
    for table, rows in zip(WAREHOUSE_TABLES, (date_rows, company_rows, fact_rows)):
        invalid_store.replace(table, make_dataframe(spark, table, rows))
    invalid_store.publish()

    assert audit.audit_warehouse(spark, valid_store.root).isEmpty()
    audit.write_audit(spark, invalid_store.root, str(tmp_path / "audit"))
    audit_store = Store(spark, str(tmp_path / "audit"))
    first_date_key = first_fact["date_key"]
    assert to_sorted_rows(audit_store.read(audit.CONSTRAINT_VIOLATIONS)) == [
        (DIM_COMPANY.name, "bad_flag", None, 7, 1),
        (DIM_COMPANY.name, "missing_value", None, 7, 1),
        (DIM_COMPANY.name, "repeated_key", None, 7, 2),
        (DIM_DATE.name, "repeated_key", 1, None, 1),
        (DIM_DATE.name, "repeated_key", first_date_key, None, 1),
        (FACTS.name, "missing_value", first_date_key, None, 1),
        (FACTS.name, "repeated_key", first_date_key, 1, 2),
        (FACTS.name, "unknown_company", 2, 8, 1),
        (FACTS.name, "unknown_date", 2, 8, 1),
    ]
    assert to_sorted_rows(audit_store.read(audit.OVERSIZED_MEASURES)) == [
        (1, first_date_key, "daily_return_pct", -1e6),
        (8, 2, "traded_value", 1e18),
    ]


def merge_extract_into_dimension(spark, dimension, extract, run_date):
    source_df = companies.conform_companies(
        make_dataframe(spark, STAGED_OVERVIEWS, extract),
        make_dataframe(spark, STAGED_COMPONENTS, []),
    )
    merged_df = companies.apply_scd2_extract(
        make_dataframe(spark, DIM_COMPANY, dimension), source_df, run_date
    )
    return merged_df.toArrow().sort_by("company_key").to_pylist()


def test_scd2_merge_ignores_untracked_changes_and_missing_companies(spark):
    dimension = [version(5, "AAA", exchange="OLD"), version(6, "GONE")]
    merged_rows = merge_extract_into_dimension(
        spark, dimension, [overview("AAA", exchange="new", sector="eNeRgY")], day(9)
    )
    assert (
        merged_rows
        == make_dataframe(spark, DIM_COMPANY, dimension).toArrow().to_pylist()
    )


def test_two_same_day_changes_create_version_with_empty_validity_range(spark):
    dimension = [version(5, "AAA")]
    for industry in ("OIL", None):
        dimension = merge_extract_into_dimension(
            spark, dimension, [overview("AAA", industry=industry)], day(9)
        )
    assert [
        (row["company_key"], row["valid_from"], row["valid_to"]) for row in dimension
    ] == [
        (5, EARLIEST_DATE, day(8)),
        (6, day(9), day(8)),
        (7, day(9), LATEST_DATE),
    ]


def test_backfill_builds_valid_dimension_and_does_not_overwrite_existing(
    spark, odd_dir, tmp_path
):
    snapshots_df = read_table(spark, odd_dir, OVERVIEW_SNAPSHOTS)
    history_df = warehouse.backfill_companies(spark, snapshots_df, str(tmp_path))
    dimension_df = read_table(spark, str(tmp_path), DIM_COMPANY)
    assert to_sorted_rows(dimension_df, "company_key") == [
        (key + 1,) for key in range(history_df.count())
    ]
    assert find_version_violations(dimension_df).isEmpty()
    with pytest.raises(ValueError, match="already"):
        warehouse.backfill_companies(spark, snapshots_df, str(tmp_path))


def test_pipeline_interrupted_before_each_publish_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    baseline, interrupted = (
        chain.PipelineLayout.under(str(tmp_path / name)) for name in ("smooth", "bumpy")
    )
    chain.run_pipeline(spark, odd_dir, baseline, day(900))

    original_publish = Store.publish
    roots_to_fail = [interrupted.exports, interrupted.staging, interrupted.warehouse]

    def fail_first_publish(store):
        if store.root in roots_to_fail:
            roots_to_fail.remove(store.root)
            raise InterruptedError
        original_publish(store)

    monkeypatch.setattr(Store, "publish", fail_first_publish)
    while roots_to_fail:
        with pytest.raises(InterruptedError):
            chain.run_pipeline(spark, odd_dir, interrupted, day(900))
    report = chain.run_pipeline(spark, odd_dir, interrupted, day(900))
    assert report.fact_rows > 0
    assert content(Store(spark, interrupted.warehouse)) == content(
        Store(spark, baseline.warehouse)
    )
