"""Streaming SCD Type 2 load of the company dimension, applying extracts row by row.

A version's surrogate key is the ``row_id`` of the row that created it. That ID is unique and known
in advance, so keys do not depend on batch boundaries or on a sequence counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from quotemart.functions.exact import truncating_div
from quotemart.operators.companies import (
    TRACKED_COLUMNS,
    is_current,
    has_required_fields,
    standardize_extract,
    validity_end_columns,
)
from quotemart.operators.merge import union_by_name
from quotemart.schemas import (
    DATE,
    DIM_COMPANY,
    EARLIEST_DATE,
    OVERVIEW_SNAPSHOTS,
    Table,
)
from quotemart.storage.scratch import materialize
from quotemart.storage.store import Store
from quotemart.streaming.arrivals import FileStreamSource, start_merge_stream

# On a current version, ``confirmed_on`` is the date of the latest extract seen for its symbol.
COMPANY_VERSIONS = Table(
    DIM_COMPANY.name,
    StructType([*DIM_COMPANY.schema, StructField("confirmed_on", DATE)]),
    key=DIM_COMPANY.key,
)

CHUNK_IDS = 2**16

_STREAM = "companies"


def _drop_out_of_order_rows(rows: DataFrame, current_df: DataFrame) -> DataFrame:
    """Drop rows that arrived after a row with a later snapshot date for the same symbol.

    Adds ``confirmed_on``, the symbol's latest snapshot date, to each remaining row.
    """
    snapshot_date = F.col("snapshot_date")
    cutoff_row_id = F.col("overtaken_by")
    latest_first_window = Window.partitionBy("symbol").orderBy(snapshot_date.desc())
    later_dates_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    eligible_dates_df = (
        rows.groupBy("symbol", snapshot_date)
        .agg(
            F.min(F.min("row_id")).over(later_dates_window).alias("overtaken_by"),
            F.first(snapshot_date).over(latest_first_window).alias("confirmed_on"),
        )
        .join(
            current_df.select("symbol", F.col("confirmed_on").alias("seen")),
            "symbol",
            "left",
        )
        .filter(snapshot_date >= F.coalesce("seen", snapshot_date))
    )
    is_in_order = cutoff_row_id.isNull() | (F.col("row_id") < cutoff_row_id)
    joined_df = rows.join(eligible_dates_df, ["symbol", "snapshot_date"])
    return joined_df.filter(is_in_order).select(*rows.columns, "confirmed_on")


def _changes(snapshots_df: DataFrame, chunk_ids: int) -> DataFrame:
    """Return rows whose tracked columns differ from the symbol's previous row, with ``next_start``.

    To handle skewed symbols, rows are first compared within chunks of adjacent keys. Only the first
    and last change of each chunk then go through a window over the whole symbol.
    """
    attributes = F.struct(*TRACKED_COLUMNS)
    valid_from = F.col("valid_from")
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("company_key")
    chunk_changes_df = (
        snapshots_df.withColumn(
            "chunk", truncating_div(F.col("company_key"), chunk_ids)
        )
        .withColumn("before", F.lag(attributes).over(chunk_window))
        .filter(~attributes.eqNullSafe(F.col("before")))
        .withColumn("next_start", F.lead(valid_from).over(chunk_window))
    )
    chunk_changes_df = materialize(chunk_changes_df, "company-changes")
    is_chunk_start = F.col("before").isNull()
    is_chunk_boundary = is_chunk_start | F.col("next_start").isNull()

    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("company_key"))
    previous_attributes = F.col("previous")
    is_initial_version = previous_attributes.isNull() & ~F.col("is_stored")
    is_unchanged = is_chunk_start & attributes.eqNullSafe(previous_attributes)
    change_date = F.when(is_unchanged, F.col("next_start")).otherwise(valid_from)
    later_rows_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change_date = F.last(change_date, ignorenulls=True).over(later_rows_window)
    boundary_changes_df = (
        chunk_changes_df.filter(is_chunk_boundary)
        .withColumn("previous", F.lead(attributes).over(latest_first_window))
        .withColumn("next_start", F.coalesce("next_start", next_change_date))
        .filter(~is_unchanged)
        .withColumn(
            "valid_from",
            F.when(is_initial_version, F.lit(EARLIEST_DATE)).otherwise(valid_from),
        )
    )
    return union_by_name(
        [chunk_changes_df.filter(~is_chunk_boundary), boundary_changes_df]
    )


def merge_extracts(
    store: Store, extracts: DataFrame, chunk_ids: int = CHUNK_IDS
) -> None:
    """Merge one micro-batch of extract rows into the dimension, in arrival order."""
    current_df = store.read(COMPANY_VERSIONS).filter(is_current())
    rows = _drop_out_of_order_rows(
        standardize_extract(extracts.filter(has_required_fields())), current_df
    )
    rows = materialize(rows, "extracts")
    matched_df = current_df.drop("confirmed_on").join(
        rows.select("symbol", "confirmed_on").distinct(), "symbol"
    )
    incoming_df = rows.withColumnsRenamed(
        {"row_id": "company_key", "snapshot_date": "valid_from"}
    )
    snapshots_df = union_by_name([matched_df, incoming_df]).withColumn(
        "is_stored", F.col("is_current").isNotNull()
    )
    versions_df = _changes(snapshots_df, chunk_ids).withColumns(
        validity_end_columns(F.col("next_start"))
    )
    store.upsert(COMPANY_VERSIONS, versions_df)


def start(spark: SparkSession, inbox: FileStreamSource, root: str) -> StreamingQuery:
    """Start the query that maintains the dimension at ``root``. It must be the only writer."""
    store = Store(spark, root)
    if store.paths(COMPANY_VERSIONS) and _STREAM not in store.notes:
        raise ValueError(
            f"{root} has company keys from a batch load, which row ids could repeat"
        )
    extracts = inbox.rows(spark, OVERVIEW_SNAPSHOTS)
    return start_merge_stream(extracts, inbox, root, _STREAM, merge_extracts)
