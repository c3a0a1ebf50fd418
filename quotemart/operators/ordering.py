"""Row numbers, ranks and sliding sums within groups of any size.

A window function sorts each window partition in a single task. That is fine for one symbol's bars,
which are bounded by the calendar, but not for a sector, a year or a whole table. These operators
split the sort order into range partitions (*slices*), compute within each one, and add an offset
for the preceding ones. Only one summary row per partition and group is ever sorted by a single
task, and only rows at a partition boundary or in a tie are shuffled a second time.

Range boundaries are sampled, so the partitioned rows are materialized to scratch storage before
they are reused. Calling these operators therefore triggers a Spark job.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemart.functions.exact import truncating_div
from quotemart.operators.merge import null_safe_join, union_by_name
from quotemart.operators.neighbours import possible_ties, sum_along_batches
from quotemart.storage.scratch import materialize

SortOrder = Sequence[Column | str]

CHUNK_ROWS = 16_384


def _with_global_offsets(partitioned: DataFrame) -> DataFrame:
    """Add offsets for ungrouped data. There is one per partition, inlined as a plan literal."""
    offsets, total = {}, 0
    partition_stats = partitioned.groupBy("_slice").agg(F.count("*"), F.max("_place"))
    for partition_id, row_count, max_row_id in sorted(partition_stats.collect()):
        total += row_count
        offsets[partition_id] = total - max_row_id
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = F.get(F.from_json(F.lit(offsets_json), "array<long>"), "_slice")
    return partitioned.withColumns(
        {"_offset": offset, "group_size": F.lit(total).cast("long")}
    )


def _with_group_offsets(partitioned: DataFrame, group_by: Sequence[str]) -> DataFrame:
    join_key = [*group_by, "_slice"]
    row_count = F.count("*")
    running_window = Window.partitionBy(*group_by).orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partitioned.groupBy(*join_key).agg(
        (F.sum(row_count).over(running_window) - F.max("_place")).alias("_offset"),
        F.sum(row_count).over(full_window).alias("group_size"),
    )
    # Materializing gives the offsets a known size, so Spark can broadcast them when they are small.
    return null_safe_join(partitioned, materialize(offsets, "offsets"), join_key)


def _range_partition_and_sort(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return partitioned.withColumns(id_columns)


def _materialize_with_position(
    partitioned: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    materialized = materialize(partitioned, "slices")
    with_offsets = (
        _with_group_offsets(materialized, group_by)
        if group_by
        else _with_global_offsets(materialized)
    )
    return with_offsets.withColumn("position", F.col("_place") + F.col("_offset"))


def with_position(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order_by`` must be unique within each group.
    """
    positioned = _materialize_with_position(
        _range_partition_and_sort(df, order_by, group_by), group_by
    )
    return positioned.select(*df.columns, "position", "group_size")


def _sort_nulls_largest(value_col: str, descending: bool) -> Column:
    return F.desc_nulls_first(value_col) if descending else F.asc_nulls_last(value_col)


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``position``, ``group_size``, and the range of positions tied on ``value_col``.

    ``rank`` is the first of those positions and ``last_rank`` the last. Null sorts as the largest
    value. ``tie_breakers`` make the order total, which also spreads a skewed value over many
    partitions.
    """
    key = [*group_by, value_col]
    order_by = [_sort_nulls_largest(value_col, descending), *tie_breakers]
    positioned = _materialize_with_position(
        _range_partition_and_sort(df, order_by, group_by), group_by
    )
    ties = (
        possible_ties(positioned.select(*key, "position", "_place"), key, "_place")
        .groupBy(*key)
        .agg(F.min("position").alias("rank"), F.max("position").alias("last_rank"))
        .filter(F.col("rank") < F.col("last_rank"))
    )
    rank_columns = (
        F.coalesce(name, "position").alias(name) for name in ("rank", "last_rank")
    )
    ranked = null_safe_join(positioned, materialize(ties, "ties"), key, "left")
    return ranked.select(*df.columns, "position", "group_size", *rank_columns)


def with_dense_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Add ``dense_rank``, the rank of ``value_col`` among the distinct values in its group."""
    distinct_values = df.select(*group_by, value_col).distinct()
    ranks = with_position(
        distinct_values, [_sort_nulls_largest(value_col, descending)], group_by
    )
    ranks = ranks.select(*group_by, value_col, F.col("position").alias("dense_rank"))
    return null_safe_join(df, ranks, [*group_by, value_col])


def ntile_from_position(position: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute ``ntile`` from a position: ``num_tiles`` near-equal buckets, larger ones first."""
    base_size = truncating_div(group_size, num_tiles)
    num_large_tiles = group_size % num_tiles
    in_large_tile = position <= num_large_tiles * (base_size + 1)
    index = F.when(
        in_large_tile, truncating_div(position - 1, base_size + 1)
    ).otherwise(truncating_div(position - 1 - num_large_tiles, base_size))
    return (index + 1).cast("int")


def with_trailing_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    length: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add the sums of exact, non-null ``amounts`` over the trailing ``length`` rows of each group.

    A group's first ``length - 1`` rows have no full frame and are dropped. Frames are summed within
    the sorted partitions. Frames that cross a boundary are recomputed from the rows around it, in
    chunks of ``chunk_rows`` positions that each get a copy of the rows immediately before them.
    """
    sum_schema = df.agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    ).schema
    widened = {
        f"_sum_{name}": value.cast(sum_schema[name].dataType)
        for name, value in amounts.items()
    }
    partitioned = _range_partition_and_sort(df, order_by, group_by).withColumns(widened)
    positioned = _materialize_with_position(
        sum_along_batches(partitioned, list(widened), length), group_by
    )
    interior_sums = positioned.filter("NOT _head").withColumns(
        dict(zip(amounts, map(F.col, widened)))
    )

    chunk_rows = max(chunk_rows, length)
    position = F.col("position")
    chunk_id = truncating_div(position, chunk_rows)
    target_chunk_ids = F.sequence(
        chunk_id, truncating_div(position + (length - 1), chunk_rows)
    )
    boundary_rows = positioned.filter("_head OR _tail").withColumn(
        "_stretch", F.explode(target_chunk_ids)
    )
    chunk_window = Window.partitionBy(*group_by, "_stretch").orderBy(position)
    recomputed = with_sliding_sums(boundary_rows, chunk_window, amounts, length)
    boundary_sums = recomputed.filter(F.col("_head") & (F.col("_stretch") == chunk_id))
    full_frames = union_by_name([interior_sums, boundary_sums]).filter(
        position >= length
    )
    return full_frames.select(*dict.fromkeys([*df.columns, *amounts]))


def with_sliding_sums(
    df: DataFrame, window: WindowSpec, amounts: Mapping[str, Column], length: int
) -> DataFrame:
    """Add sliding sums over a bounded ``window`` as differences of running sums, O(1) per row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in amounts.items()}
    )
    return running_sums.withColumns(
        {name: F.col(name) - F.lag(name, length, 0).over(window) for name in amounts}
    )
