"""Read and write a corpus's token ids as entropy-coded files, in ascending ``doc_id`` order.

A token folder holds two Parquet tables, so Spark's own writers can commit them on any file system:

``blocks/shard=NNNNNN/``
    One row per block of whole documents: ``start``, the block's global token offset; ``doc_ids``
    and ``lengths``; ``first_doc_id`` and ``last_doc_id``, used for data skipping; and ``coded``,
    the rANS block with its checkpoints and checksums (see :mod:`quotemart.llm.rans`).
``frequencies/``
    The ``frequency`` of each ``token``, computed over the whole corpus and shared by all blocks.
    It is written last, so a folder without it is incomplete.

Blocks can be decoded independently, so any number of tasks can read a folder in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.arrays import (
    to_binary_array,
    to_list_array,
    numbers,
    counts_to_offsets,
)
from quotemart.llm.rans import RansCoder, normalize_frequencies
from quotemart.llm.scratch import LARGE_ROW_PARQUET_OPTIONS, materialize_to_scratch
from quotemart.llm.texts import select_valid_utf8_texts
from quotemart.llm.tokenizing import EncodedBatch, Encoder
from quotemart.storage.scratch import scratch_scope

BLOCK_TOKENS = 1 << 20

_FREQUENCY_SCHEMA = "token long, frequency long"
_ENCODED_BLOCK_SCHEMA = (
    "shard int, start long, doc_ids array<long>, lengths array<long>, coded binary"
)
_RAW_BLOCK_SCHEMA = """shard int, start long, size long, doc_ids array<long>, lengths array<long>,
    ids binary, tokens array<long>, counts array<long>"""


def _group_into_blocks(
    batches: Iterable[EncodedBatch], block_tokens: int
) -> Iterator[EncodedBatch]:
    """Group whole documents into blocks, flushing each block once it reaches ``block_tokens``."""
    buffer, remaining = [], block_tokens

    def concat_buffer() -> EncodedBatch:
        doc_ids, ids, lengths = zip(*buffer)
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    for doc_ids, ids, lengths in batches:
        while len(lengths):
            ends = np.cumsum(lengths)
            n_docs = min(int(np.searchsorted(ends, remaining)) + 1, len(lengths))
            size = int(ends[n_docs - 1])
            buffer.append((doc_ids[:n_docs], ids[:size], lengths[:n_docs]))
            doc_ids, ids, lengths, remaining = (
                doc_ids[n_docs:],
                ids[size:],
                lengths[n_docs:],
                remaining - size,
            )
            if remaining <= 0:
                yield concat_buffer()
                buffer, remaining = [], block_tokens
    if buffer:
        yield concat_buffer()


def _build_raw_blocks(
    docs: DataFrame, encoder: Encoder, block_tokens: int
) -> DataFrame:
    """Tokenize ``docs`` into ordered blocks with token counts; ``start`` is relative to the shard."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for doc_ids, ids, lengths in _group_into_blocks(
            encoder.encode(batches), block_tokens
        ):
            counts = np.bincount(ids)
            tokens = np.flatnonzero(counts)
            downcast_ids = ids.astype(np.min_scalar_type(tokens[-1]))
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "start": [start],
                    "size": [len(ids)],
                    "doc_ids": to_list_array(doc_ids, [len(lengths)]),
                    "lengths": [lengths],
                    "ids": to_binary_array(downcast_ids, [len(ids)]).cast(pa.binary()),
                    "tokens": [tokens],
                    "counts": [counts[tokens]],
                }
            )
            start += len(ids)

    sort_key = F.asc_nulls_last("doc_id")
    sorted_df = (
        select_valid_utf8_texts(docs)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    return sorted_df.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA)


def _build_coder(frequencies: pa.Table) -> RansCoder:
    return RansCoder(numbers(frequencies["token"]), numbers(frequencies["frequency"]))


def _build_frequency_table(blocks: DataFrame) -> pa.Table:
    """Collect normalized token frequencies, with at most one row per vocabulary entry."""
    token_counts = blocks.select(F.inline(F.arrays_zip("tokens", "counts")))
    totals = (
        token_counts.groupBy("tokens")
        .agg(F.sum("counts").alias("total"))
        .toArrow()
        .sort_by("tokens")
    )
    frequencies = normalize_frequencies(numbers(totals["total"]))
    return pa.table({"token": totals["tokens"], "frequency": frequencies})


def _encode_blocks(blocks: DataFrame, coder: RansCoder) -> DataFrame:
    shard_sizes = sorted(blocks.groupBy("shard").sum("size").collect())
    offsets = counts_to_offsets([size for _, size in shard_sizes]).tolist()
    shard_starts = {shard: start for (shard, _), start in zip(shard_sizes, offsets)}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            shard, start, size, ids = (
                block[name][0].as_py() for name in ("shard", "start", "size", "ids")
            )
            yield pa.record_batch(
                {
                    "shard": block["shard"],
                    "start": [shard_starts[shard] + start],
                    "doc_ids": block["doc_ids"],
                    "lengths": block["lengths"],
                    "coded": [coder.encode(np.frombuffer(ids, f"u{len(ids) // size}"))],
                }
            )

    return blocks.drop("tokens", "counts").mapInArrow(encode, _ENCODED_BLOCK_SCHEMA)


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenize ``docs`` once and write the ids to ``folder``, which must not contain token files.

    A null or empty text is encoded as just the end-of-text token. Every row is written: rows with
    the same ``doc_id`` are ordered by text, and null ids sort last. Documents are never split, so a
    block can exceed ``block_tokens`` by up to the length of its last document. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        blocks = materialize_to_scratch(
            _build_raw_blocks(docs, encoder, block_tokens), "token-blocks", "none"
        )
        frequencies = _build_frequency_table(blocks)
        metadata_cols = {
            "shard": F.format_string("%06d", "shard"),
            "first_doc_id": F.array_min("doc_ids"),
            "last_doc_id": F.array_max("doc_ids"),
        }
        encoded_df = _encode_blocks(blocks, _build_coder(frequencies)).withColumns(
            metadata_cols
        )
        writer = encoded_df.sortWithinPartitions("shard", "start").write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        )
        writer.parquet(f"{folder}/blocks", partitionBy="shard", compression="none")
    frequencies_df = spark.createDataFrame(frequencies, _FREQUENCY_SCHEMA)
    frequencies_df.coalesce(1).write.parquet(f"{folder}/frequencies")


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document.

    ``doc_id_range`` filters to an inclusive range of document ids, and only blocks that overlap it
    are decoded. A checksum mismatch in any decoded block fails the job.
    """
    coder = _build_coder(
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{folder}/frequencies").toArrow()
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, encoded in zip(*batch.columns):
                lengths = numbers(sizes.values)
                ids = coder.decode(encoded.as_py())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + counts_to_offsets(lengths)[:-1],
                        "n_tokens": lengths,
                        "ids": to_binary_array(ids, lengths).cast(pa.binary()),
                    }
                )

    schema = f"{_ENCODED_BLOCK_SCHEMA}, first_doc_id long, last_doc_id long"
    blocks = spark.read.schema(schema).parquet(f"{folder}/blocks")
    doc_filter = F.lit(True)
    if doc_id_range:
        low, high = doc_id_range
        blocks = blocks.filter(
            (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
        )
        doc_filter = F.col("doc_id").between(low, high)
    documents = blocks.select("start", "doc_ids", "lengths", "coded").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.filter(doc_filter)
