"""Shared streaming utilities: a file source, exactly-once batch commits and archive replay."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.schemas import Table
from quotemart.storage import folders
from quotemart.storage.scratch import COMPACT_SERIES, new_scratch_path, scratch_scope
from quotemart.storage.store import Store

REPLAY_BATCH_COUNT = 3

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source folder in which Parquet files arrive in ``row_id`` order.

    ``interval`` is the trigger interval, such as ``"5 minutes"``. If it is unset, the query
    processes all available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def rows(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


StreamStarter = Callable[[SparkSession, FileStreamSource, str], StreamingQuery]


def start_merge_stream(
    stream_df: DataFrame,
    source: FileStreamSource,
    root: str,
    name: str,
    merge_fn: Callable[[Store, DataFrame], None],
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the store at ``root`` as one version.

    The batch ID is committed atomically with the batch's changes. Spark may reprocess the last
    batch after a restart, and the stored ID makes that retry idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, root)
        commit_marker = [
            spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            batch_id,
        ]
        if store.notes.get(name) == commit_marker:
            # Already committed, but a stateful query only saves its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            merge_fn(store, batch_df)
        store.notes[name] = commit_marker
        store.publish()

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    archive_df: DataFrame,
    start_stream: StreamStarter,
    root: str,
    deliveries: int = REPLAY_BATCH_COUNT,
) -> Store:
    """Replay archived rows through a streaming query into a new store and return that store.

    Rows are split into batches in ``row_id`` order, and the query is restarted for each batch.
    """
    spark = archive_df.sparkSession
    work_dir = new_scratch_path(spark, "replay")
    quantiles = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        archive_df.agg(F.percentile_approx("row_id", quantiles or [1.0], 100)).first()[
            0
        ]
        or []
    )
    batch_index = sum(
        ((F.col("row_id") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    batched_df = archive_df.withColumn(
        "delivery", F.lpad(batch_index.cast("string"), 6, "0")
    )
    batched_df.write.options(**COMPACT_SERIES).partitionBy("delivery").parquet(
        f"{work_dir}/waiting"
    )

    source = FileStreamSource(f"{work_dir}/inbox")
    folders.make_dirs(spark, source.folder)
    for index, name in enumerate(folders.list_names(spark, f"{work_dir}/waiting")):
        folders.move(spark, f"{work_dir}/waiting/{name}", f"{source.folder}/{index}")
        start_stream(spark, source, root).awaitTermination()
    return Store(spark, root)
