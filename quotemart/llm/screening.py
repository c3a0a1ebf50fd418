"""Bitmap pre-filter for separating a small subset of documents without shuffling the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 21


def split_by_bitmap_filter(
    df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` is definitely not in ``ids_df``, and possible matches.

    The ids are hashed into a broadcast bitmap of at most ``BITMAP_WORDS`` longs, so only the
    possible matches need an exact join. False positives are rare up to tens of millions of ids.
    Beyond that the bitmap saturates, and the possible matches approach the full input.
    """
    id_hash = F.xxhash64("doc_id")
    word_idx = F.pmod(F.shiftright(id_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = ids_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_idx == F.col("_word"), "left")
    is_absent = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) == 0
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (is_absent, ~is_absent)
    )
