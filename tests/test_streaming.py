from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotemart.jobs.warehouse import (
    IntegrityError,
    create_warehouse,
    load_warehouse,
    repair_warehouse,
)
from quotemart.plans import streams_sql
from quotemart.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    OVERVIEW_SNAPSHOTS,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
)
from quotemart.sources.tables import read_table
from quotemart.storage.store import Store
from quotemart.streaming import (
    company_versions,
    load_monitor,
    signal_alerts,
    warehouse_load,
    weekly_bars,
)
from quotemart.streaming.arrivals import FileStreamSource, replay
from tests.support import (
    make_arrow_table,
    make_bar,
    day,
    group_files_by_value,
    make_dataframe,
    overview,
    quotes,
    to_sorted_rows,
    run_sql,
    series,
    version,
    write_tables,
)


@pytest.mark.parametrize("query", ["stream_warehouse_load"])
def test_streamed_facts_match_batch_load(result, tables):
    streamed = to_sorted_rows(result)
    expected = to_sorted_rows(run_sql(tables, streams_sql.FACTS_WITH_ARRIVAL_ORDER))
    for fact, (*values, sma, arrived_in_order) in zip(streamed, expected, strict=True):
        assert fact[:-1] == tuple(values)
        assert fact[-1] == sma or not arrived_in_order


MEASURES = ("date_key", "daily_return_pct", "sma_20", "ema_20", "volatility_20")
INITIAL_PRICES = [*series(range(10, 35)), {}]
INCREMENTAL_PRICES = [
    *series([5, 40, 41], first_day=29),
    make_bar("AAA", day(3), 77),
    {},
]
INITIAL_EXTRACTS = [overview("AAA", snapshot_date=day(1), sector=name) for name in "AB"]
INCREMENTAL_EXTRACTS = [
    overview("AAA", snapshot_date=day(2), sector=name) for name in "BAB"
]

STREAMS = {
    "warehouse": (
        warehouse_load,
        [FACTS, DIM_DATE, warehouse_load.INCOMPLETE_PRICES],
        [28, 31, 2],
    ),
    "alerts": (signal_alerts, [signal_alerts.ALERTS, signal_alerts.AVERAGES], [28, 1]),
    "weeks": (weekly_bars, [weekly_bars.WEEKLY_BARS], [5]),
    "monitor": (load_monitor, [load_monitor.LOAD_QUALITY], [1]),
    "companies": (company_versions, [DIM_COMPANY], [4]),
}


@pytest.mark.parametrize("kind", STREAMS)
def test_exactly_once_despite_failures_before_and_after_publish(
    spark, tmp_path, monkeypatch, kind
):
    stream, tables, expected_counts = STREAMS[kind]
    source = STAGED_PRICES
    initial_rows = INITIAL_PRICES
    incremental_rows = INCREMENTAL_PRICES
    if stream is company_versions:
        source = OVERVIEW_SNAPSHOTS
        initial_rows = INITIAL_EXTRACTS
        incremental_rows = INCREMENTAL_EXTRACTS
    input_table = make_arrow_table(source, initial_rows + incremental_rows)
    baseline_root = str(tmp_path / "smooth")
    interrupted_root = str(tmp_path / "bumpy")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    if stream is warehouse_load:
        for root in (baseline_root, interrupted_root):
            create_warehouse(
                spark, root, make_dataframe(spark, DIM_COMPANY, [version(1, "AAA")])
            )

    def run_stream(root: str) -> None:
        stream.start(spark, FileStreamSource(str(input_dir)), root).awaitTermination()

    def fail_before_publish(store):
        raise InterruptedError

    def fail_after_publish(store, publish=Store.publish):
        publish(store)
        raise InterruptedError

    pq.write_table(input_table[: len(initial_rows)], input_dir / "first.parquet")
    for failing_publish in (fail_before_publish, fail_after_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "publish", failing_publish)
            run_stream(interrupted_root)
    pq.write_table(input_table[len(initial_rows) :], input_dir / "later.parquet")
    run_stream(interrupted_root)
    run_stream(baseline_root)

    def read_outputs(root: str) -> list:
        store = Store(spark, root)
        internal_columns = ("load_no", "ema_unrounded")
        return [
            to_sorted_rows(store.read(table).drop(*internal_columns))
            for table in tables
        ]

    assert read_outputs(interrupted_root) == read_outputs(baseline_root)
    assert [len(rows) for rows in read_outputs(interrupted_root)] == expected_counts
    if stream is signal_alerts:
        arrow_table = pq.read_table(
            f"{interrupted_root}/alerts", columns=signal_alerts.ALERTS.columns
        )
        assert to_sorted_rows(arrow_table) == read_outputs(baseline_root)[0]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "weeks")
    for name, age_in_days in (("fresh", 0), ("held-up", 400)):
        batch_dir = write_tables(input_dir / name, {STAGED_PRICES: series([1], name)})
        mtime = time.time() - age_in_days * 86_400
        os.utime(f"{batch_dir}/{STAGED_PRICES.name}.parquet", (mtime, mtime))
        weekly_bars.start(
            spark, FileStreamSource(str(input_dir)), root
        ).awaitTermination()
    weekly_df = Store(spark, root).read(weekly_bars.WEEKLY_BARS)
    assert to_sorted_rows(weekly_df, "symbol") == [("fresh",), ("held-up",)]


def test_alerts_do_not_depend_on_batch_count(spark, odd_dir, tmp_path):
    prices_df = read_table(spark, odd_dir, STAGED_PRICES)
    store = replay(prices_df, signal_alerts.start, str(tmp_path), deliveries=7)
    assert store.version == 7
    expected = run_sql(odd_dir, streams_sql.STREAM_SIGNAL_ALERTS)
    assert to_sorted_rows(store.read(signal_alerts.ALERTS)) == to_sorted_rows(expected)


@pytest.mark.parametrize("chunk_ids", [1, 30_000, 10**9])
def test_company_versions_do_not_depend_on_chunk_size(
    spark, odd_dir, tmp_path, chunk_ids
):
    extracts_df = read_table(spark, odd_dir, OVERVIEW_SNAPSHOTS)
    store = Store(spark, str(tmp_path))
    in_first_batch = F.col("row_id") < 1_000_000
    for batch_df in (
        extracts_df.filter(in_first_batch),
        extracts_df.filter(~in_first_batch),
    ):
        company_versions.merge_extracts(store, batch_df, chunk_ids)
    expected = run_sql(odd_dir, streams_sql.STREAM_COMPANY_VERSIONS)
    stored_df = store.read(DIM_COMPANY).withColumnRenamed("company_key", "opened_by")
    assert to_sorted_rows(stored_df, *expected.column_names) == to_sorted_rows(expected)


def test_company_stream_rejects_dimension_with_batch_load_keys(spark, tmp_path):
    create_warehouse(
        spark, str(tmp_path), make_dataframe(spark, DIM_COMPANY, [version(1, "AAA")])
    )
    with pytest.raises(ValueError, match="batch load"):
        company_versions.start(
            spark, FileStreamSource(str(tmp_path / "inbox")), str(tmp_path)
        )


def test_late_arriving_days_merge_into_existing_weekly_bar(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for close_by_day in ({3: 30}, {1: 10, 3: 99}, {7: 70}, {2: 5}):
        batch = [
            make_bar("AAA", day(day_number), close)
            for day_number, close in close_by_day.items()
        ]
        weekly_bars.merge_days(store, make_dataframe(spark, STAGED_PRICES, batch))
    weekly_df = store.read(weekly_bars.WEEKLY_BARS).drop("day_bits", "year_num")
    assert to_sorted_rows(weekly_df) == [("AAA", day(1), 10, 70, 5, 70, 400, 4)]


def test_stream_continues_from_batch_load(spark, tmp_path):
    history = series(range(10, 40))
    root = str(tmp_path / "warehouse")
    staging = {
        STAGED_PRICES: history[:25],
        STAGED_OVERVIEWS: [overview("AAA")],
        STAGED_COMPONENTS: [],
    }
    load_warehouse(spark, write_tables(tmp_path / "staging", staging), root, day(25))
    store = Store(spark, root)
    warehouse_load.merge_prices(
        store, make_dataframe(spark, STAGED_PRICES, history[23:])
    )
    assert to_sorted_rows(store.read(FACTS), *MEASURES) == to_sorted_rows(
        quotes(spark, history), *MEASURES
    )


def test_batch_reads_only_required_year_partitions(spark, tmp_path, monkeypatch):
    history = [
        *series(range(10, 40), first_day=-1000),
        *series(range(50, 80), first_day=-700),
        *series([7, 8, 9], first_day=-300),
        *series([20, 21], first_day=5),
    ]
    create_warehouse(
        spark, str(tmp_path), make_dataframe(spark, DIM_COMPANY, [version(1, "AAA")])
    )
    store = Store(spark, str(tmp_path))
    warehouse_load.merge_prices(
        store, make_dataframe(spark, STAGED_PRICES, history[:-1])
    )
    store.publish()

    years_read = set()
    read_partitions = store.read_partitions

    def spy_read_partitions(table, years):
        years_read.update(years)
        return read_partitions(table, years)

    monkeypatch.setattr(store, "read_partitions", spy_read_partitions)
    warehouse_load.merge_prices(
        store, make_dataframe(spark, STAGED_PRICES, history[-1:])
    )
    assert years_read == {2022, 2023, 2024}
    assert to_sorted_rows(store.read(FACTS), *MEASURES) == to_sorted_rows(
        quotes(spark, history), *MEASURES
    )


def test_streamed_warehouse_is_repaired_from_stored_history(spark, tmp_path):
    history = series(10 + n * n % 13 for n in range(50))
    root = str(tmp_path)
    create_warehouse(
        spark, root, make_dataframe(spark, DIM_COMPANY, [version(1, "AAA")])
    )
    with pytest.raises(ValueError, match="staging"):
        repair_warehouse(spark, None, root)
    store = Store(spark, root)
    for batch in (history[:22] + history[23:], [history[22]]):
        warehouse_load.merge_prices(store, make_dataframe(spark, STAGED_PRICES, batch))
        store.publish()
    assert repair_warehouse(spark, None, root).count() == 20
    repaired_df = read_table(spark, root, FACTS)
    assert to_sorted_rows(repaired_df, *MEASURES) == to_sorted_rows(
        quotes(spark, history), *MEASURES
    )


def test_early_arriving_facts_are_loaded_once_company_exists(spark, tmp_path):
    history = series(range(10, 40))
    store = Store(spark, str(tmp_path))
    for versions, batch in (([version(1, "BBB")], history), ([version(2, "AAA")], [])):
        store.append(DIM_COMPANY, make_dataframe(spark, DIM_COMPANY, versions))
        warehouse_load.merge_prices(store, make_dataframe(spark, STAGED_PRICES, batch))
        store.publish()
    assert to_sorted_rows(store.read(FACTS), *MEASURES) == to_sorted_rows(
        quotes(spark, history), *MEASURES
    )


def test_batch_producing_duplicate_key_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(
        DIM_COMPANY,
        make_dataframe(spark, DIM_COMPANY, [version(1, "AAA"), version(1, "BBB")]),
    )
    store.publish()
    prices_df = make_dataframe(spark, STAGED_PRICES, series([1]) + series([2], "BBB"))
    with pytest.raises(IntegrityError, match="fact_daily_quote: repeated_key"):
        warehouse_load.merge_prices(store, prices_df)


def test_late_arriving_day_does_not_rewrite_files_of_other_symbols(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxRecordsPerFile", 1)
    store = Store(spark, str(tmp_path))
    weekly_bars.merge_days(
        store, make_dataframe(spark, STAGED_PRICES, series([1]) + series([2], "BBB"))
    )
    files_before = group_files_by_value("symbol", store.read(weekly_bars.WEEKLY_BARS))
    weekly_bars.merge_days(
        store, make_dataframe(spark, STAGED_PRICES, [make_bar("AAA", day(2), 3)])
    )
    files_after = group_files_by_value("symbol", store.read(weekly_bars.WEEKLY_BARS))
    assert (
        files_after["BBB"] == files_before["BBB"]
        and files_after["AAA"] != files_before["AAA"]
    )
