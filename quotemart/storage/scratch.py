"""Scratch storage for intermediate tables, in the shared folder set by ``spark.checkpoint.dir``.

If that is unset, falls back to the Spark SQL warehouse, provided that all executors can access it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemart.storage import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet options for large tables.
COMPACT = {"compression": "zstd"}
# Prices rarely repeat but consecutive values are close, so use delta over dictionary encoding.
COMPACT_SERIES = COMPACT | {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _shared_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = folders.qualify_path(
        spark, spark.conf.get("spark.sql.warehouse.dir")
    )
    if warehouse_dir.startswith("file:") and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/_scratch"


@cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    return folders.make_temp_dir(spark, shared, "quotemart")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    parent = _current_scope.get() or _application_folder(
        spark, _shared_scratch_root(spark)
    )
    return f"{parent}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch tables on exit, so streaming jobs do not accumulate them."""
    with folders.temporary(
        spark, _application_folder(spark, _shared_scratch_root(spark))
    ) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        # When contexts overlap, only the one that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates lineage and survives executor loss. Unlike an RDD checkpoint, the table is
    compressed, supports column pruning, and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
