"""Partition sizing and broadcast decisions based on row counts.

Spark sizes shuffle partitions by compressed bytes, up to the session's configured partition count.
Prices compress well, and each window or aggregation in a task buffers its own uncompressed copy, so
a task can use gigabytes of memory. Scaling the partition count with the rows keeps tasks small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 500_000
LOOKUP_ROWS = 2_000_000
_FEWEST_TASK_ROWS = 50_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that targets at most ``TASK_ROWS`` rows per task.

    The count is rounded up toward a multiple of the core count, as far as the row count justifies.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(rows / TASK_ROWS)
    core_aligned_tasks = num_cores * math.ceil(min_tasks / num_cores)
    return max(2, min_tasks, min(core_aligned_tasks, rows // _FEWEST_TASK_ROWS))


def spread(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by ``key``, sized for about ``row_count`` rows. The key must not be skewed."""
    return rows.repartition(estimate_task_count(rows.sparkSession, row_count), *key)


def repartition_if_large(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition a large input before aggregating by a mostly unique ``key``.

    Inputs that fit in one wave of tasks are unchanged, so partial aggregation removes duplicates
    before the aggregation's own shuffle. For larger inputs, repartitioning sends a key's duplicates
    to one task, which aggregates them incrementally. More shuffle partitions than cores don't help:
    Spark coalesces them, and splits input files, to about one task per core.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return (
        spread(rows, row_count, *key) if row_count > parallelism * TASK_ROWS else rows
    )


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Send ``count`` narrow rows to every executor if they fit, to spare wide rows a shuffle."""
    return F.broadcast(lookup_df) if row_count <= LOOKUP_ROWS else lookup_df
