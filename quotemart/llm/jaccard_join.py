"""An exact Jaccard self-join of word shingle sets, using prefix filtering and tries.

1. Shingles are counted across the corpus to give a global order, rarest first. Documents with too
   many unique shingles to match any other are pruned, and identical sets are deduplicated.
2. Two similar sets must share a shingle in their *prefixes*, the rarest few shingles of each. Each
   prefix shingle maps to a candidate group keyed by the minimum id of the documents containing it,
   so a set lands in only a few groups even though near duplicates share many shingles.
3. The sets in each group are indexed in a trie and then probed against it.

Shingles are represented by 58-bit hashes. The probability of a hash collision between two
1,000-word documents is about 1e-11; the join is otherwise exact.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.arrays import (
    to_list_array,
    find_equal_runs,
    flatten_lists,
    list_sizes,
    numbers,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from quotemart.llm.scratch import materialize_to_scratch
from quotemart.llm.screening import split_by_bitmap_filter
from quotemart.llm.set_trie import SetTrie
from quotemart.llm.shards import SHARD_BYTES, ShardedCorpus, unpack_global_counts
from quotemart.llm.texts import TextBatch, column, select_id_and_text, window_hashes
from quotemart.llm.tiles import (
    TILE_KEY,
    assign_to_tiles,
    find_min_linked_ids,
    split_tile_blocks,
)
from quotemart.operators.components import connected_components
from quotemart.operators.merge import prepare_skew_join_lookup, union_by_name
from quotemart.storage.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_WEIGHT = 1 << 18

# Fixed overhead added to each set's shingle count. Also caps the number of small sets per block.
_SET_WEIGHT = 512
_HASH_BITS = 58
_NUM_SALTS = 256


def _build_shingle_sets(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, and the count per text."""
    texts = TextBatch(pc.ascii_lower(shard["text"]))
    word_counts = texts.word_counts
    starts = counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = texts.word_hashes
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct = np.ones(len(shingles) + 1, bool)
    distinct[1:-1] = shingles[1:] != shingles[:-1]
    distinct[offsets] = True
    distinct = np.flatnonzero(distinct[:-1])
    return shingles[distinct], np.diff(np.searchsorted(distinct, offsets))


def _order_shingles_by_frequency(
    shard: pa.Table, global_counts: pa.Table, width: int, percent: int
) -> pa.Table:
    """Return the sorted shared shingles, and their digest, for each text with enough to match.

    The top bits of each shingle encode its log frequency, so ascending order is rarest first.
    """
    shingles, sizes = _build_shingle_sets(shard, width)
    order = np.argsort(shingles)
    _, local_counts = find_equal_runs(shingles[order])
    doc_freqs = np.empty(len(shingles), np.int32)
    doc_freqs[order] = np.repeat(
        unpack_global_counts(global_counts, len(local_counts)), local_counts
    )

    doc_indices = counts_to_run_ids(sizes)
    shared_counts = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sizes))
    is_candidate = (100 * shared_counts >= percent * sizes) & numbers(
        shard["doc_id"].is_valid()
    )
    keep_mask = (doc_freqs > 1) & is_candidate[doc_indices]
    counts = shared_counts * is_candidate
    log_freqs = np.minimum(2 * np.log2(doc_freqs[keep_mask]), 31).astype(np.uint64)
    ranked = (log_freqs << _HASH_BITS | shingles[keep_mask] >> 64 - _HASH_BITS).view(
        np.int64
    )
    digests = []
    for doc_shingles in np.split(ranked, counts_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
        digests.append(
            blake2b(doc_shingles, digest_size=16).digest()
            if len(doc_shingles)
            else None
        )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": sizes,
            "n_shared": counts,
            "digest": pa.array(digests, pa.binary()),
            "shingles": to_list_array(ranked, counts),
        }
    )


def _find_similar_pairs_in_tile(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index pairs that meet the similarity threshold, and their intersection sizes.

    The trie is built most frequent shingle first, so that near duplicates share the longest paths.
    """
    left, right, pair_mask = split_tile_blocks(tile)
    results = [np.zeros((3, 0), np.int64)]
    if pair_mask.any():
        universe, ranks = np.unique(
            -flatten_lists(tile["shingles"]), return_inverse=True
        )
        split_points = counts_to_offsets(list_sizes(tile["shingles"]))[1:-1]
        sets = [doc_ranks[::-1] for doc_ranks in np.split(ranks, split_points)]
        sizes = numbers(tile["n_shingles"])
        trie = SetTrie([sets[row] for row in left], sizes[left])
        matches = trie.join(
            [sets[row] for row in right], sizes[right], len(universe), percent
        )
        for build_index, probe_indices, overlaps in matches:
            pairs = np.stack(
                [
                    np.full(len(probe_indices), left[build_index]),
                    right[probe_indices],
                    overlaps,
                ]
            )
            results.append(pairs[:, pair_mask[build_index, probe_indices]])
    return tuple(np.concatenate(results, axis=1))


class JaccardJoin:
    """Self-join of ``docs`` on shingle sets that satisfy ``100 * intersection >= percent * union``.

    A document's set holds its distinct ``width``-word shingles after ASCII lowercasing. A shorter
    text forms a single shingle. Null or blank texts have no shingles and never match, nor do rows
    with a null id. Rows sharing an id are treated as one document with the union of their matches.
    Columns other than ``doc_id`` and ``text`` are ignored.

    The constructor eagerly counts shingles and builds the candidate groups. ``shard_bytes`` and
    ``block_weight`` control task size and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        shard_bytes: int = SHARD_BYTES,
        block_weight: int = BLOCK_WEIGHT,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )

        def count_shingles(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(_build_shingle_sets(shard, width)[0], return_counts=True)

        def order_shingles(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
            return _order_shingles_by_frequency(shard, global_counts, width, percent)

        shards = ShardedCorpus.deal(select_id_and_text(docs), shard_bytes)
        schema = "doc_id long, n_shingles long, n_shared long, digest binary, shingles array<long>"
        self._percent = percent
        self._block_weight = block_weight
        self._sets = materialize_to_scratch(
            shards.revisit(
                shards.repeated_keys(count_shingles), order_shingles, schema
            ),
            "shingles",
        )
        self._distinct = materialize_to_scratch(self._distinct_sets(), "distinct-sets")
        self._members = materialize(self._group_members(), "group-members")

    def _keyed_sets(self) -> DataFrame:
        """Return candidate sets with a dedup key. Only sets with no unique shingle can be equal."""
        unique_set_id = F.when(F.col("n_shared") < F.col("n_shingles"), F.col("doc_id"))
        key = F.struct("digest", "n_shingles", unique_set_id.alias("own"))
        return self._sets.filter("n_shared > 0").withColumn("key", key)

    def _distinct_sets(self) -> DataFrame:
        return (
            self._keyed_sets()
            .groupBy("key")
            .agg(F.min("doc_id").alias("id"), F.any_value("shingles").alias("shingles"))
            .withColumn("n_shingles", F.col("key.n_shingles"))
        )

    def _group_members(self) -> DataFrame:
        min_overlap = F.expr(f"(n_shingles * {self._percent} + 99) div 100")
        prefix = F.slice(
            "shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int")
        )
        weight = (F.size("shingles") + _SET_WEIGHT).alias("weight")
        postings = self._distinct.select(
            "id", weight, F.explode(prefix).alias("shingle")
        )
        groups = (
            postings.groupBy("shingle")
            .agg(F.min("id").alias("group"), F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        grouped = postings.join(prepare_skew_join_lookup(groups), "shingle")
        return grouped.select("group", "id", "weight").distinct()

    def _with_sets(self, tiles: DataFrame) -> DataFrame:
        assignments = tiles.select(*TILE_KEY, "block", "clan", "id")
        return assignments.join(self._distinct.drop("key"), "id")

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        percent = self._percent

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            ids = numbers(tile["id"])
            min_ids = find_min_linked_ids(
                ids, *_find_similar_pairs_in_tile(tile, percent)[:2]
            )
            return pa.table({"source": ids, "target": min_ids}).filter(ids != min_ids)

        return (
            self._with_sets(tiles)
            .groupBy(*TILE_KEY)
            .applyInArrow(find_spanning_edges, "source long, target long")
        )

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to ``original_id``, the lowest id with an identical set."""
        originals = self._distinct.select("key", F.col("id").alias("original_id"))
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALTS)).alias("salt")
        salted_docs = self._keyed_sets().select("key", salt, "doc_id")
        salted_originals = prepare_skew_join_lookup(
            salted_docs.select("key", "salt").distinct().join(originals, "key")
        )
        joined = salted_docs.join(salted_originals, ["key", "salt"])
        return joined.filter("doc_id != original_id").select("doc_id", "original_id")

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct sets: ``doc_a`` < ``doc_b``, ``intersection``, ``union``.

        Each set is represented by its lowest id; :meth:`copies` lists the other ids. The output can
        be quadratic in the size of a near-duplicate cluster, which :meth:`components` avoids.
        """
        percent = self._percent

        def find_pairs(tile: pa.Table) -> pa.Table:
            ids = numbers(tile["id"])
            sizes = numbers(tile["n_shingles"])
            left, right, overlaps = _find_similar_pairs_in_tile(tile, percent)
            return pa.table(
                {
                    "doc_a": np.minimum(ids[left], ids[right]),
                    "doc_b": np.maximum(ids[left], ids[right]),
                    "intersection": overlaps,
                    "union": sizes[left] + sizes[right] - overlaps,
                }
            )

        tiles = assign_to_tiles(
            self._members.withColumn("clan", F.col("id")), self._block_weight
        )
        schema = "doc_a long, doc_b long, intersection long, union long"
        return (
            self._with_sets(tiles)
            .groupBy(*TILE_KEY)
            .applyInArrow(find_pairs, schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id) per row.

        Groups too large for one task are first hash-partitioned into blocks twice, with different
        seeds. Self-joining each block takes linear work overall and already connects clusters of
        near duplicates. Only members that are still disconnected are then compared across blocks,
        which ensures that no component is split.
        """
        block_counts = self._members.groupBy("group").agg(
            F.ceil(F.sum("weight") / self._block_weight).alias("blocks")
        )
        members = self._members.join(prepare_skew_join_lookup(block_counts), "group")
        block_ids = (
            F.pmod(F.xxhash64("id", F.lit(seed)), "blocks") for seed in range(2)
        )
        blocks = members.withColumn(
            "block", F.explode(F.array_distinct(F.array(*block_ids)))
        )
        self_join_cols = {
            "low_block": F.col("block"),
            "high_block": F.col("block"),
            "clan": F.col("id"),
        }
        labels = connected_components(
            self._spanning_links(blocks.withColumns(self_join_cols))
        )

        large_groups = members.filter("blocks > 1").join(
            labels, F.col("id") == F.col("node"), "left"
        )
        large_groups = large_groups.select(
            "group", "id", "weight", F.coalesce("component", "id").alias("clan")
        )
        tiles = assign_to_tiles(materialize(large_groups, "clans"), self._block_weight)
        cross_block_edges = self._spanning_links(tiles)
        labels = connected_components(
            cross_block_edges.union(labels).union(self.copies())
        )

        labeled = self._sets.join(labels, F.col("doc_id") == F.col("node"), "left")
        component = F.coalesce("component", "doc_id").alias("component_id")
        return labeled.select("doc_id", "n_shingles", component)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest ``doc_id`` of each component with all its columns.

    Unmatched rows are kept, including those with a null id or text. When several rows share an id,
    the one whose text sorts last is kept.
    """
    components = JaccardJoin(docs, width, percent).components()
    duplicates = components.groupBy("doc_id", "component_id").count()
    duplicates = materialize(
        duplicates.filter("doc_id != component_id OR count > 1"), "losers"
    )
    rows = select_id_and_text(
        docs, F.struct(*map(column, docs.columns)).alias("row")
    ).drop("text")
    unique_rows, candidates = split_by_bitmap_filter(
        rows.filter("doc_id IS NOT NULL"), duplicates
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    deduplicated = (
        candidates.join(
            duplicates.filter("doc_id != component_id"), "doc_id", "left_anti"
        )
        .withColumn("place", F.row_number().over(id_window))
        .filter("place = 1")
    )
    return union_by_name(
        [unique_rows, deduplicated, rows.filter("doc_id IS NULL")]
    ).select("row.*")
