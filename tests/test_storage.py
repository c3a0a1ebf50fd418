from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemart.schemas import INT, TEXT, Table, build_schema
from quotemart.session import run_concurrently
from quotemart.storage import scratch
from quotemart.storage.store import Store
from tests.support import columns, make_dataframe, to_sorted_rows

SCHEMA = build_schema(name=TEXT, value=INT, year=INT)
UNPARTITIONED_TABLE = Table("plain", SCHEMA, key=("name", "year"))
PARTITIONED_TABLE = Table("yearly", SCHEMA, key=("name", "year"), partition="year")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a root"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, UNPARTITIONED_TABLE, [dict(zip(SCHEMA.names, row)) for row in values]
    )


def test_changes_become_visible_atomically_on_publish(reopen, rows):
    writer = reopen()
    writer.replace(UNPARTITIONED_TABLE, rows(("a", 1, 2024)))
    writer.append(PARTITIONED_TABLE, rows(("a", 1, 2024)))
    assert writer.read(UNPARTITIONED_TABLE).count() == 1
    assert reopen().table_names == []
    assert (
        reopen().read(PARTITIONED_TABLE).dtypes == writer.read(PARTITIONED_TABLE).dtypes
    )
    writer.publish()
    assert (
        to_sorted_rows(reopen().read(UNPARTITIONED_TABLE))
        == to_sorted_rows(reopen().read(PARTITIONED_TABLE))
        == [("a", 1, 2024)]
    )


def test_reader_has_snapshot_isolation(reopen, rows):
    writer = reopen()
    writer.replace(UNPARTITIONED_TABLE, rows(("old", 1, 2024)))
    writer.publish()
    reader = reopen()
    writer.replace(UNPARTITIONED_TABLE, rows(("new", 2, 2024)))
    writer.publish()
    assert to_sorted_rows(reader.read(UNPARTITIONED_TABLE)) == [("old", 1, 2024)]
    assert reopen().unused_folders() == reader.paths(UNPARTITIONED_TABLE)


def test_unused_folders_lists_only_store_managed_paths(reopen, rows):
    store = reopen()
    store.replace(PARTITIONED_TABLE, rows(("a", 1, 2024)))
    Path(store.root, PARTITIONED_TABLE.name, "notes.txt").write_text("kept by hand")
    assert reopen().unused_folders() == [
        str(Path(*store.paths(PARTITIONED_TABLE)).parent)
    ]


def test_conflicting_publish_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_uses_null_safe_key_matching(reopen, rows, table):
    store = reopen()
    store.upsert(
        table, rows(("a", 1, 2023), ("a", 2, 2024), ("b", 3, 2024), (None, 4, 2024))
    )
    store.upsert(table, rows(("a", 20, 2024), (None, 40, 2024), ("c", 5, 2025)))
    store.upsert(table, rows())
    assert to_sorted_rows(store.read(table), "value") == [
        (1,),
        (3,),
        (5,),
        (20,),
        (40,),
    ]


def test_upsert_preserves_unaffected_partitions(reopen, rows):
    store = reopen()
    store.replace(
        PARTITIONED_TABLE, rows(("a", 1, 2023), ("a", 2, 2024), ("b", 3, 2024))
    )
    store.publish()
    old_path_2023, old_path_2024 = store.paths(PARTITIONED_TABLE)
    store.upsert(PARTITIONED_TABLE, rows(("a", 20, 2024)))
    assert to_sorted_rows(store.read_changed(PARTITIONED_TABLE)) == [
        ("a", 20, 2024),
        ("b", 3, 2024),
    ]
    store.publish()
    assert old_path_2023 in store.paths(PARTITIONED_TABLE)
    assert store.unused_folders() == [old_path_2024]
    assert store.read_changed(PARTITIONED_TABLE).isEmpty()


def test_upsert_does_not_rewrite_insert_only_partitions(reopen, rows):
    store = reopen()
    store.replace(PARTITIONED_TABLE, rows(("a", 1, 2023), ("a", 2, 2024)))
    old_path_2023, old_path_2024 = store.paths(PARTITIONED_TABLE)
    changes_df = rows(("b", 3, 2023), ("a", 20, 2024)).withColumn(
        "is_known", F.col("name") == "a"
    )
    store.upsert(PARTITIONED_TABLE, changes_df, updates="is_known")
    assert {old_path_2023, old_path_2024} & set(store.paths(PARTITIONED_TABLE)) == {
        old_path_2023
    }
    assert to_sorted_rows(store.read(PARTITIONED_TABLE), "value") == [(1,), (3,), (20,)]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_rewrites_only_files_with_matching_keys(reopen, rows, settings, table):
    settings("spark.sql.files.maxRecordsPerFile", 2)
    store = reopen()
    store.replace(table, rows(*((name, 0, 2024) for name in "abcdef")).coalesce(1))
    store.publish()
    original_files = sorted(store.read(table).inputFiles())
    for name in "cf":
        store.upsert(table, rows((name, 1, 2024)))
        store.publish()
    assert set(original_files) & set(reopen().read(table).inputFiles()) == {
        original_files[0]
    }
    assert to_sorted_rows(reopen().read(table), "name", "value") == [
        *zip("abcdef", [0, 0, 1, 0, 0, 1])
    ]
    unused_names = [Path(path).name for path in store.unused_folders()]
    assert unused_names == [Path(file).name for file in original_files[1:]]


def test_read_changed_includes_existing_rows_with_matching_keys(reopen, rows):
    store = reopen()
    store.append(PARTITIONED_TABLE, rows(("a", 1, 2024), ("b", 2, 2024)))
    store.publish()
    store.append(PARTITIONED_TABLE, rows(("a", 3, 2024), ("c", 4, 2024)))
    assert to_sorted_rows(store.read_changed(PARTITIONED_TABLE), "value") == [
        (1,),
        (3,),
        (4,),
    ]


def test_direct_parquet_read_sees_each_batch_exactly_once(reopen, rows):
    for batch_id in range(35):
        if batch_id % 10 == 0:
            reopen().append_batch(
                UNPARTITIONED_TABLE, rows(("stopped", batch_id, 2024))
            )
        store = reopen()
        store.append_batch(UNPARTITIONED_TABLE, rows(("replayed", batch_id, 2024)))
        store.publish()
    arrow_table = pq.read_table(Path(store.root, UNPARTITIONED_TABLE.name))
    assert (
        to_sorted_rows(arrow_table, "value")
        == to_sorted_rows(store.read(UNPARTITIONED_TABLE), "value")
        == [*zip(range(35))]
    )


def test_small_appends_are_compacted(reopen, rows, monkeypatch):
    monkeypatch.setattr("quotemart.storage.store.MAX_FOLDERS", 3)
    store = reopen()
    for value in range(4):
        assert (
            store.append(PARTITIONED_TABLE, rows((str(value), value, 2024))).count()
            == 1
        )
    assert len(store.paths(PARTITIONED_TABLE)) == 2
    assert to_sorted_rows(store.read(PARTITIONED_TABLE), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_reading_unknown_table_without_schema_raises(reopen):
    with pytest.raises(LookupError):
        reopen().read(Table("never_written"))


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(columns(spark, x=[1]), "example")
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        file = scratch.materialize(columns(spark, x=[1]), "example").inputFiles()[0]
        return Path(file.removeprefix("file:"))

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists()
    assert write_scratch_file().exists()


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        scratch, "_application_folder", lambda spark, shared_dir: shared_dir
    )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    assert scratch.new_scratch_path(spark, "example").startswith(warehouse_dir)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "example")


@pytest.mark.parametrize("lookup_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_upsert_runs_replaces_only_rows_within_key_ranges(
    spark, reopen, monkeypatch, lookup_rows
):
    monkeypatch.setattr("quotemart.operators.sizing.LOOKUP_ROWS", lookup_rows)
    existing_df = columns(
        spark, name=[*"aaaab"], at=[1, 3, 4, 5, 1], mark=["old"] * 5, year=[1] * 5
    )
    updates_df = columns(
        spark, name=[*"aaaa"], at=[1, 2, 3, 5], mark=["new"] * 4, year=[1] * 4
    )
    store = reopen()
    table = Table("marks", existing_df.schema, key=("name", "at"), partition="year")
    store.replace(table, existing_df)
    run_id = F.when(F.col("at") == 5, 1).when(F.col("at") != 2, 0)
    store.upsert_runs(table, updates_df.withColumn("run", run_id), "run")
    unchanged_rows = [("a", 4, "old", 1), ("b", 1, "old", 1)]
    assert to_sorted_rows(store.read(table)) == sorted(
        to_sorted_rows(updates_df) + unchanged_rows
    )
