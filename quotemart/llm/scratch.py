"""Scratch tables for steps whose shuffles are as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemart.storage.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet settings for megabyte-sized rows: small row groups and a size check after each row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def materialize_to_scratch(
    df: DataFrame, purpose: str, compression: str = "zstd"
) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and let Spark delete its upstream shuffle files.

    Otherwise those files would fill the executors' disks until the next garbage collection, even
    though they are never read again.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            path, compression=compression
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
