"""Pack tokenized documents into as few training sequences as possible.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows. A single global
bin-packing plan is built from it, and each piece is assigned a slot by its rank among pieces of the
same length. Packing efficiency is therefore independent of the number of executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.exact import truncating_div
from quotemart.llm.arrays import to_binary_array, counts_to_run_ids, concat_ranges
from quotemart.llm.bin_plan import Placement, plan_bins
from quotemart.llm.texts import column, select_valid_utf8_texts
from quotemart.llm.tokenizing import Encoder
from quotemart.operators.ordering import with_position
from quotemart.storage.scratch import materialize

SEQUENCE_TOKENS = 1024


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` and split them into ``capacity``-token pieces; only the first may be short.

    Returns one row per piece with ``doc_id``, its index ``piece``, its ``start`` offset in the
    document, its ``length`` and its token ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields one piece containing only the end token. Rows with a null or duplicate id
    are included. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in encoder.encode(batches):
            piece_counts = -(-token_counts // capacity)
            doc_indices = counts_to_run_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths).cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_valid_utf8_texts(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in ``doc_id``, ``piece`` order, so the result is deterministic. Existing
    ``sequence_id`` and ``offset`` columns are replaced and all others pass through. Raises an error
    if a length is null or outside the range 1 to ``capacity``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    row = F.struct(*map(column, passthrough_cols)).alias("row")
    size = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size")
    rows = materialize(pieces.select(size, "doc_id", "piece", row), "pieces")
    histogram = dict(rows.groupBy("size").count().collect())

    rank_offsets, total = {}, 0
    for length in sorted(histogram):
        rank_offsets[length], total = total, total + histogram[length]
    plan = np.array(plan_bins(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_columns = dict(zip(Placement._fields, plan.T))
    plan_columns["first_rank"] += np.array(
        [rank_offsets[length] for length in plan_columns["length"]], np.int64
    )
    placements = pieces.sparkSession.createDataFrame(pa.table(plan_columns))

    rank = F.col("position") - 1 - F.col("first_rank")
    per_bin = F.col("per_bin")
    join_condition = (
        (F.col("size") == F.col("length"))
        & (rank >= 0)
        & (rank < per_bin * F.col("bins"))
    )
    # Safe to broadcast: the plan has only a few rows per length, regardless of the piece count.
    assigned = with_position(rows, ["size", "doc_id", "piece"]).join(
        F.broadcast(placements), join_condition
    )
    return assigned.select(
        "row.*",
        (F.col("first_bin") + truncating_div(rank, per_bin)).alias("sequence_id"),
        (F.col("offset") + rank % per_bin * F.col("size")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
