"""Pairwise comparison within arbitrarily large candidate groups, using tasks of bounded size.

Group members already known to match form a *cluster* (the ``clan`` column) and are not compared
with each other. A group too large for one task is split into blocks, with its largest cluster in
dedicated blocks. A *tile* is a pair of blocks to compare. Blocks of the largest cluster are never
paired with each other, so the cost of a group of near-duplicates is proportional to its size times
the number of blocks outside that cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import numbers
from quotemart.operators.merge import prepare_skew_join_lookup

TILE_KEY = ("group", "low_block", "high_block")


def assign_to_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate ``members`` (``group``, ``id``, ``clan``, ``weight``, ...) to each of their tiles.

    Any two members of the same group but different clusters are paired in exactly one tile (see
    :func:`split_tile_blocks`). Each block has a total weight of about ``capacity``. Groups with a
    single cluster produce no rows.
    """
    cluster_weights = members.groupBy("group", "clan").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = cluster_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), F.max(F.struct("weight", "clan")).alias("main")
    )
    total = F.col("total")
    main_weight = F.col("main.weight")
    multi_cluster_df = members.join(
        prepare_skew_join_lookup(group_stats.filter(total > main_weight)), "group"
    )

    n_main_blocks = F.when(total > capacity, F.ceil(main_weight / capacity)).otherwise(
        0
    )
    n_other_blocks = F.ceil((total - main_weight) / capacity)
    in_main = (n_main_blocks > 0) & (F.col("clan") == F.col("main.clan"))
    id_hash = F.xxhash64("id")
    block = F.when(in_main, n_other_blocks + F.pmod(id_hash, n_main_blocks)).otherwise(
        F.pmod(id_hash, n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    paired_block = F.explode(paired_blocks).alias("other")
    replicated_df = multi_cluster_df.select(
        *members.columns, block.alias("block"), paired_block
    )
    return replicated_df.select(
        *members.columns,
        "block",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean matrix of the pairs to compare."""
    blocks = numbers(tile["block"])
    clusters = numbers(tile["clan"])
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    compare = np.less if low == high else np.not_equal
    return left, right, compare(clusters[left, None], clusters[right])


def find_min_linked_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, given edges between a tile's rows.

    One edge from each row to that id yields the same components as the tile's full edge list.
    """
    distinct, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(distinct))
    left = nodes[left]
    right = nodes[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return distinct[roots[nodes]]
