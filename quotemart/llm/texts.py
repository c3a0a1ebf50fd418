"""Vectorized word splitting and hashing for batches of texts stored in a single byte array.

A *word* is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Null texts are treated as empty throughout this subpackage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_binary_buffers,
    numbers,
    sliding_uint64,
    counts_to_offsets,
    counts_to_run_ids,
    slice_by_budget,
    concat_ranges,
    mix64,
    whole,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Spans = tuple[np.ndarray, np.ndarray]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only a long ``doc_id``, a non-null ``text`` and ``extra_cols``, to avoid name clashes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def select_valid_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like :func:`select_id_and_text`, but replace invalid UTF-8 sequences with U+FFFD."""
    return select_id_and_text(docs, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the memory needed to process them."""
    for batch in batches:
        for rows in slice_by_budget(
            numbers(pc.binary_length(batch["text"])), chunk_bytes
        ):
            yield batch[rows]


def mask_to_spans(mask: np.ndarray) -> Spans:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix64(combined)


class TextBatch:
    """Texts concatenated in ``data``, each ending in a line feed so words never span two texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.array = whole(texts).cast(pa.large_binary())
        empty, line_feed = (pa.scalar(part, pa.large_binary()) for part in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(self.array, empty, line_feed)
        self.data, self.offsets = get_binary_buffers(terminated)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1

    def __len__(self) -> int:
        return len(self.array)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` in each text. Positions must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.starts, dtype=np.uint32
        ).astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        uint64s = sliding_uint64(self.data)
        sizes = ends - starts
        hashes = mix64(
            uint64s[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        counts = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(1, counts)
        parts = (
            uint64s[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
        )
        parts = mix64(parts + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(parts, counts_to_offsets(counts)[:-1])
        return mix64(hashes)

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)

    @cached_property
    def word_spans(self) -> Spans:
        return mask_to_spans(self.in_word)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return self.count_per_text(self.word_spans[0])

    @cached_property
    def word_owners(self) -> np.ndarray:
        return counts_to_run_ids(self.word_counts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.word_spans)

    def words(self) -> pa.LargeBinaryArray:
        starts, ends = self.word_spans
        return to_binary_array(self.data[self.in_word], ends - starts)

    def select(self, mask: np.ndarray) -> TextBatch:
        """Return the texts selected by ``mask``, reusing cached word hashes if available."""
        selection = type(self)(self.array.filter(mask))
        if "word_hashes" in vars(self):
            selection.word_counts = self.word_counts[mask]
            selection.word_hashes = self.word_hashes[mask[self.word_owners]]
        return selection
