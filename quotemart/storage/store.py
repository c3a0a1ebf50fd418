"""A versioned table store with atomic multi-table commits.

Parquet has no transactions, and an overwrite deletes the old data before the new data is durable.
Every write therefore goes to a new folder, and a commit atomically renames a small manifest into
place that lists the folders of each table::

    <root>/<table>/load=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_versions/0000000007.json

Files are never overwritten or deleted, so an interrupted job leaves the previous version readable
and readers get snapshot isolation. Each root supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from quotemart.operators.merge import null_safe_join
from quotemart.operators.sizing import broadcast_if_small
from quotemart.schemas import Table
from quotemart.storage import folders
from quotemart.storage.scratch import COMPACT_SERIES, new_scratch_path

log = logging.getLogger(__name__)

# A partition that reaches this many folders is compacted into one by the next write.
MAX_FOLDERS = 30

# Joins existing rows to the updates that replace them, using the given join type.
ReplacedRowsFn = Callable[[DataFrame, str], DataFrame]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def get_partition_values(table: Table, df: DataFrame) -> list[int]:
    """Return the distinct values of the table's partition column in ``df``, such as years."""
    return df.agg(F.collect_set(table.partition)).first()[0]


def _partition_names(table: Table, values: Collection[int]) -> set[str]:
    return {f"{table.partition}={value}" for value in values}


def _get_part_partition(part: str) -> str:
    """Return the partition name of a part, or an empty string if it is unpartitioned.

    A *part* is a table folder, ``load=<id>[/<partition>=<value>]``, or a single file in one.
    """
    return _get_part_folder(part).partition("/")[2]


def _get_part_folder(part: str) -> str:
    return part.rpartition("/")[0] if part.endswith(".parquet") else part


class Store:
    """A snapshot of the latest published version at a root, plus this instance's pending changes.

    ``notes`` holds small metadata values, such as row counts, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._parts: dict[str, list[str]] = {}
        if manifest_files := folders.list_names(spark, f"{self.root}/_versions"):
            self.version = int(manifest_files[-1].removesuffix(".json"))
            manifest = json.loads(
                folders.read_text(spark, self._version_file(self.version))
            )
            self.notes = manifest["notes"]
            self._parts = manifest["tables"]
        self._published = dict(self._parts)

    @property
    def next_version(self) -> int:
        return self.version + 1

    @property
    def table_names(self) -> list[str]:
        return sorted(self._parts)

    def parquet_tables(self) -> list[Table]:
        """Return a ``Table`` definition, without a schema, for each table with Parquet files."""
        tables = []
        for name, part in (
            (name, parts[0]) for name, parts in self._parts.items() if parts
        ):
            table = Table(
                name, partition=_get_part_partition(part).partition("=")[0] or None
            )
            if folders.count_glob_matches(
                self.spark, self._path(table, part), "*.parquet"
            ):
                tables.append(table)
        return tables

    def has(self, table: Table) -> bool:
        return table.name in self._parts

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the folders and individual files that make up the table."""
        return [self._path(table, part) for part in self._parts_of(table)]

    def read(self, table: Table) -> DataFrame:
        """Read the table. The result is empty if it has a declared schema but was never written."""
        return self._scan(table, self._parts_of(table))

    def read_partitions(self, table: Table, values: Collection[int]) -> DataFrame:
        """Read the given partitions, pruning all others before file listing."""
        return self._scan(table, self._parts_in(table, _partition_names(table, values)))

    def read_changed(self, table: Table) -> DataFrame:
        """Read the rows written since the last version, plus existing rows with the same keys."""
        published_parts = set(self._published.get(table.name, []))
        new_parts = [
            part for part in self._parts_of(table) if part not in published_parts
        ]
        new_df = self._scan(table, new_parts)
        old_parts = published_parts.intersection(
            self._parts_in(table, set(map(_get_part_partition, new_parts)))
        )
        matched_df = self._scan(table, sorted(old_parts)).join(
            new_df, list(table.key), "left_semi"
        )
        return new_df.unionByName(matched_df)

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        for table in tables:
            self._parts.setdefault(table.name, [])

    def start_over(self) -> None:
        """Drop all tables from the next version."""
        self._parts = {}

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage.

        With ``rebalance=False``, each task writes its own file per partition. This avoids a shuffle
        when the input partitions are already well sized.
        """
        self._parts[table.name] = self._write(table, df, rebalance=rebalance)
        return self._scan(table, self._parts[table.name], table.schema or df.schema)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append ``df`` to a table with a declared schema and return the written rows."""
        self._rewrite(table, self._scattered(table))
        new_parts = self._write(table, df, rebalance=rebalance)
        self._parts[table.name] = self._parts_of(table) + new_parts
        return self._scan(table, new_parts)

    def append_batch(self, table: Table, df: DataFrame) -> None:
        """Append a micro-batch to a table that consumers read as a plain Parquet folder.

        The batch appears atomically as ``batch=<number>`` and is never rewritten. Retries are
        idempotent: a folder already written by an interrupted run is kept.
        """
        part = f"batch={len(self._parts_of(table)):010d}"
        if not folders.exists(self.spark, self._path(table, part)):
            staging_path = f"{self.root}/_drafts/{self._new_part()}"
            df.select(*table.columns).write.parquet(staging_path)
            folders.make_dirs(self.spark, f"{self.root}/{table.name}")
            folders.move(self.spark, staging_path, self._path(table, part))
        self._parts[table.name] = [*self._parts_of(table), part]

    def upsert(self, table: Table, df: DataFrame, updates: str | None = None) -> None:
        """Upsert ``df`` into the table, replacing existing rows with the same key.

        Only files that contain a matching key are rewritten. If ``updates`` names a boolean column
        of ``df`` that flags the updated rows, insert-only partitions are not scanned for matches.
        """
        if updates and table.partition and self.paths(table):
            write_schema = StructType(
                [*table.schema, StructField(updates, BooleanType())]
            )
            new_parts = self._write(table, df, write_schema)
            updates_df = self._scan(table, new_parts, write_schema).filter(updates)
            affected_partitions = _partition_names(
                table, get_partition_values(table, updates_df)
            )
        else:
            new_parts = self._write(table, df)
            updates_df = self._scan(table, new_parts)
            affected_partitions = set(map(_get_part_partition, new_parts))

        def join_updates(existing_df: DataFrame, how: str) -> DataFrame:
            return null_safe_join(
                existing_df, updates_df.select(*table.key), table.key, how
            )

        stale_files = self._files_with(table, affected_partitions, join_updates)
        self._single_out(table, stale_files)
        self._rewrite(table, stale_files | self._scattered(table), join_updates)
        self._parts[table.name] = self._parts_of(table) + new_parts

    def upsert_runs(self, table: Table, df: DataFrame, run_col: str) -> None:
        """Like :meth:`upsert`, for a partitioned table of series ordered by the last key column.

        Rows of a series with the same ``run_col`` value replace a contiguous range of existing
        rows; rows where it is null are inserts. The bounds of each range determine which existing
        rows to keep, so those rows need no shuffle. ``df`` is not rebalanced either.
        """
        *series_cols, order_col = table.key
        write_schema = StructType([*table.schema, df.schema[run_col]])
        new_parts = self._write(table, df, write_schema, rebalance=False)
        updates_df = self._scan(table, new_parts, write_schema).filter(
            F.col(run_col).isNotNull()
        )
        affected_partitions = _partition_names(
            table, get_partition_values(table, updates_df)
        )
        bounds = F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
        aliased_cols = (F.col(name).alias(f"_{name}") for name in series_cols)
        ranges_df = updates_df.groupBy(*aliased_cols, run_col).agg(*bounds)
        ranges_df = broadcast_if_small(
            ranges_df.drop(run_col), ranges_df.count() if affected_partitions else 0
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in series_cols
        ]
        join_conditions.append(
            F.col(order_col).between(F.col("_first"), F.col("_last"))
        )

        def join_updates(existing_df: DataFrame, how: str) -> DataFrame:
            return existing_df.join(ranges_df, join_conditions, how)

        stale_files = self._files_with(table, affected_partitions, join_updates)
        self._single_out(table, stale_files)
        parts_to_compact = self._scattered(table)
        self._rewrite(
            table, stale_files - parts_to_compact, join_updates, rebalance=False
        )
        self._rewrite(table, parts_to_compact, join_updates)
        self._parts[table.name] = self._parts_of(table) + new_parts

    def new_folder(self, table: Table, keep_stored: bool = False) -> str:
        """Register a new table folder and return its path, for the caller to write another format.

        The folder replaces the table's existing parts unless ``keep_stored`` is set.
        """
        part = self._new_part()
        retained_parts = self._parts_of(table) if keep_stored else []
        self._parts[table.name] = [*retained_parts, part]
        return self._path(table, part)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published since this snapshot."""
        staging_path = f"{self.root}/_versions/_{uuid4().hex}"
        manifest = {"tables": self._parts, "notes": self.notes}
        folders.write_text(
            self.spark, staging_path, json.dumps(manifest, indent=1, sort_keys=True)
        )
        folders.move(self.spark, staging_path, self._version_file(self.next_version))
        self.version += 1
        self._published = dict(self._parts)
        log.info("published version %d of %s", self.version, self.root)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders and files from old versions and failed runs, for retention."""
        referenced_paths = {
            f"{name}/{part}" for name, parts in self._parts.items() for part in parts
        }
        ancestor_paths = {
            str(folder)
            for part in referenced_paths
            for folder in PurePosixPath(part).parents
        }
        pending_paths = folders.glob_paths(self.spark, self.root, "*/load=v*")
        unused_paths = []
        while pending_paths:
            entry = pending_paths.pop()
            if entry in ancestor_paths:
                names = folders.list_names(self.spark, f"{self.root}/{entry}")
                pending_paths += [f"{entry}/{name}" for name in names]
            elif entry not in referenced_paths:
                unused_paths.append(f"{self.root}/{entry}")
        return sorted(unused_paths)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _path(self, table: Table, part: str) -> str:
        return f"{self.root}/{table.name}/{part}"

    def _new_part(self) -> str:
        return f"load=v{self.next_version}-{uuid4().hex[:12]}"

    def _parts_of(self, table: Table) -> list[str]:
        return self._parts.get(table.name, [])

    def _parts_in(self, table: Table, partitions: Collection[str]) -> list[str]:
        return [
            part
            for part in self._parts_of(table)
            if _get_part_partition(part) in partitions
        ]

    def _scattered(self, table: Table) -> set[str]:
        """Return the parts of partitions that have reached ``MAX_FOLDERS`` and need compaction."""
        folder_counts = Counter(
            map(_get_part_partition, set(map(_get_part_folder, self._parts_of(table))))
        )
        fragmented_partitions = {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS
        }
        return set(self._parts_in(table, fragmented_partitions))

    def _files_with(
        self, table: Table, partitions: set[str], join_updates: ReplacedRowsFn
    ) -> set[str]:
        """Find the files in ``partitions`` with rows to replace, reading only the key columns."""
        if not (parts := self._parts_in(table, partitions)):
            return set()
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -3 if table.partition else -2
        )
        existing_df = self._scan(table, parts).select(
            *table.key, relative_path.alias("file")
        )
        matched_df = join_updates(existing_df, "left_semi")
        return {row.file for row in matched_df.select("file").distinct().collect()}

    def _single_out(self, table: Table, files: set[str]) -> None:
        """Expand the folders of ``files`` into per-file parts, so other files need no rewrite."""
        folders_to_expand = set(map(_get_part_folder, files))
        parts = []
        for part in self._parts_of(table):
            if part in folders_to_expand:
                names = folders.list_names(self.spark, self._path(table, part))
                parts += [f"{part}/{name}" for name in names]
            else:
                parts.append(part)
        self._parts[table.name] = parts

    def _rewrite(
        self,
        table: Table,
        old_parts: set[str],
        join_updates: ReplacedRowsFn | None = None,
        rebalance: bool = True,
    ) -> None:
        """Rewrite ``old_parts`` as one folder per partition, dropping rows that match an update."""
        if old_parts:
            df = self._scan(table, sorted(old_parts))
            if join_updates:
                df = join_updates(df, "left_anti")
            new_parts = self._write(table, df, rebalance=rebalance)
            self._parts[table.name] = [
                p for p in self._parts[table.name] if p not in old_parts
            ] + new_parts

    def _write(
        self,
        table: Table,
        df: DataFrame,
        schema: StructType | None = None,
        rebalance: bool = True,
    ) -> list[str]:
        part = self._new_part()
        folder = self._path(table, part)
        if schema := schema or table.schema:
            df = df.select(*schema.names)
        if not table.partition:
            df.write.parquet(folder)
            return [part]
        # Rebalancing yields well-sized files by coalescing small partitions and splitting large ones.
        balanced_df = df.hint("rebalance", table.partition) if rebalance else df
        sorted_df = balanced_df.sortWithinPartitions(table.partition, *table.key)
        sorted_df.write.options(**COMPACT_SERIES).partitionBy(table.partition).parquet(
            folder
        )
        return [f"{part}/{name}" for name in folders.list_names(self.spark, folder)]

    def _scan(
        self, table: Table, parts: list[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or table.schema
        if not parts:
            if schema is None:
                raise LookupError(f"{self.root} has no table {table.name}")
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        paths = [self._path(table, part) for part in parts]
        if not table.partition:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", f"{self.root}/{table.name}")
            .parquet(*paths)
            .drop("load")
        )


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty temporary store in scratch storage."""
    return Store(spark, new_scratch_path(spark, purpose))
