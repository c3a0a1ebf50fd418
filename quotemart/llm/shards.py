"""Corpus-wide counts of high-cardinality keys (roughly one key per word).

Documents are hash-partitioned by id into *shards* of a few megabytes, and keys into the same number
of *buckets*. Each shard pre-aggregates its keys and emits each once with a local count, so a key
that occurs in every document costs its bucket six bytes per shard. All data from one shard to one
bucket is shuffled as a single row of arrays. Results identify keys by their index within the shard,
which recomputes its keys to look them up.

Every pass groups the same DataFrame by shard, so Spark shuffles the texts once and reuses the
exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.llm.arrays import (
    to_list_array,
    find_equal_runs,
    flatten_lists,
    list_sizes,
    numbers,
    counts_to_run_ids,
    concat_ranges,
)

SHARD_BYTES = 4 << 20

# Per-shard key counts saturate at the int16 maximum, and global counts at the int32 maximum.
MOST_PER_SHARD, MOST_IN_ALL = 2**15 - 1, 2**31 - 1

KeyCountFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
ShardMapFn = Callable[[pa.Table, pa.Table], pa.Table]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket 64-bit keys by their upper 32 bits, so that sorted keys map to sorted buckets."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def unpack_global_counts(repeated_counts: pa.Table, num_keys: int) -> np.ndarray:
    """Return each shard key's global count from its :meth:`ShardedCorpus.repeated_keys` rows."""
    totals = np.ones(num_keys, np.int32)
    totals[flatten_lists(repeated_counts["places"])] = flatten_lists(
        repeated_counts["totals"]
    )
    return totals


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort rows deterministically, so passes and retries agree regardless of shuffle order."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _aggregate_key_counts(parcels: pa.Table) -> pa.Table:
    sizes = list_sizes(parcels["keys"])
    _, group_ids = np.unique(flatten_lists(parcels["keys"]), return_inverse=True)
    totals = np.minimum(
        np.bincount(group_ids, flatten_lists(parcels["counts"])), MOST_IN_ALL
    )[group_ids]
    is_repeated = totals > 1
    source_rows = counts_to_run_ids(sizes)[is_repeated]
    run_starts, run_lengths = find_equal_runs(source_rows)
    key_indices = concat_ranges(numbers(parcels["first_place"]), sizes)[is_repeated]
    return pa.table(
        {
            "shard": numbers(parcels["sender"])[source_rows[run_starts]],
            "places": to_list_array(key_indices.astype(np.int32), run_lengths),
            "totals": to_list_array(totals[is_repeated].astype(np.int32), run_lengths),
        }
    )


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus of ``rows`` with ``doc_id`` and ``text``, partitioned into ``count`` shards."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedCorpus:
        total_bytes = (
            df.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 0
        )
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = max(-(-total_bytes // shard_bytes), shuffle_partitions)
        shard_id = F.pmod(
            F.xxhash64("doc_id", F.octet_length("text")), F.lit(num_shards)
        ).cast("int")
        return cls(df.withColumn("shard", shard_id), num_shards)

    def repeated_keys(self, count_keys: KeyCountFn) -> DataFrame:
        """Return each ``shard``'s repeated keys as indices (``places``) and global ``totals``.

        ``count_keys`` returns a shard's distinct 64-bit keys in ascending order, and their counts.
        Only the lower 32 bits of a key are shuffled, so about one key in ten thousand collides and
        is counted together with another. Collisions never cause a repeated key to be missed, and
        all shards get the same total for a key.
        """
        num_buckets = self.count

        def emit_partial_counts(shard: pa.Table) -> pa.Table:
            keys, counts = count_keys(_sort_shard(shard))
            bucket_ids = assign_buckets(keys, num_buckets)
            run_starts, run_lengths = find_equal_runs(bucket_ids)
            return pa.table(
                {
                    "bucket": bucket_ids[run_starts],
                    "sender": np.full(
                        len(run_starts), shard["shard"][0].as_py(), np.int32
                    ),
                    "first_place": run_starts,
                    "keys": to_list_array(keys.astype(np.int32), run_lengths),
                    "counts": to_list_array(
                        np.minimum(counts, MOST_PER_SHARD).astype(np.int16), run_lengths
                    ),
                }
            )

        partial_counts_df = self.rows.groupBy("shard").applyInArrow(
            emit_partial_counts,
            "bucket int, sender int, first_place long, keys array<int>, counts array<short>",
        )
        return partial_counts_df.groupBy("bucket").applyInArrow(
            _aggregate_key_counts, "shard int, places array<int>, totals array<int>"
        )

    def revisit(
        self, results_df: DataFrame, map_fn: ShardMapFn, schema: StructType | str
    ) -> DataFrame:
        """Cogroup each shard with its rows of ``results_df`` and apply ``map_fn`` to the pair.

        The shard's rows are sorted by ascending id, with nulls last.
        """

        def map_sorted_shard(shard: pa.Table, shard_results: pa.Table) -> pa.Table:
            return map_fn(_sort_shard(shard), shard_results)

        cogrouped = self.rows.groupBy("shard").cogroup(results_df.groupBy("shard"))
        return cogrouped.applyInArrow(map_sorted_shard, schema)
