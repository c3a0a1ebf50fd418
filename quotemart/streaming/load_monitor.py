"""Streaming data quality metrics for incoming prices, per load date and source.

State is one row per date and source, so it can be kept indefinitely and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.operators.bars import has_invalid_value, is_complete
from quotemart.schemas import DATE, LONG, STAGED_PRICES, TEXT, Table, build_schema
from quotemart.storage.store import Store
from quotemart.streaming.arrivals import FileStreamSource, start_merge_stream

LOAD_QUALITY = Table(
    "load_quality",
    build_schema(
        load_date=DATE,
        source_name=TEXT,
        row_count=LONG,
        incomplete_rows=LONG,
        non_positive_rows=LONG,
        backdated_rows=LONG,
        newest_trade_date=DATE,
    ),
    key=("load_date", "source_name"),
)


def load_quality(prices_df: DataFrame) -> DataFrame:
    """Compute quality metrics for streaming or batch prices. A row can count in several metrics."""
    return (
        prices_df.withColumn("load_date", F.to_date("load_ts"))
        .groupBy(*LOAD_QUALITY.key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_complete()).alias("incomplete_rows"),
            F.count_if(has_invalid_value()).alias("non_positive_rows"),
            F.count_if(F.col("trade_date") < F.col("load_date")).alias(
                "backdated_rows"
            ),
            F.max("trade_date").alias("newest_trade_date"),
        )
    )


def _upsert_load_metrics(store: Store, changed: DataFrame) -> None:
    store.upsert(LOAD_QUALITY, changed)


def start(spark: SparkSession, inbox: FileStreamSource, root: str) -> StreamingQuery:
    """Start the query that maintains the metrics at ``root``. Prices may arrive in any order."""
    metrics_df = load_quality(inbox.rows(spark, STAGED_PRICES))
    return start_merge_stream(metrics_df, inbox, root, "quality", _upsert_load_metrics)
