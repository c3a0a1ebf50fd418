"""Near-duplicate detection for embeddings, using binary codes and multi-index hashing.

1. Deduplicate identical vectors and encode each by iterative quantisation, fitted on a sample.
2. Use each substring of the code as the key of one hash table. Only codes are shuffled into the
   tables. A pair within the Hamming radius is a candidate in the first table where it collides.
3. Join the candidates back to their vectors and verify cosine similarity in double precision.

Pairs are never materialised as rows: each task emits a link count and one spanning edge per vector.
Dense clusters large enough to appear in the sample skip pairwise comparison among their members.
These lie within half the threshold angle of one centroid, which guarantees that any two link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_sizes,
    numbers,
    counts_to_run_ids,
    slice_by_budget,
    concat_ranges,
)
from quotemart.llm.binary_codes import Quantiser, fit_quantiser, normalize_rows
from quotemart.llm.tiles import (
    TILE_KEY,
    assign_to_tiles,
    find_min_linked_ids,
    split_tile_blocks,
)
from quotemart.operators.components import connected_components
from quotemart.operators.merge import prepare_skew_join_lookup
from quotemart.storage.scratch import materialize

MIN_COSINE = 0.95
MISS_RATE = 0.005
SAMPLE_ROWS = 4_096
BLOCK_ROWS = 1_024

_BUCKET_ROWS, _FEWEST_BITS = 128, 8
_MIN_CLUSTER_SIZE = 16
_VALUES_PER_BATCH = 1 << 19


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return unit vectors of size ``dimension``, zero-padding shorter ones and wrapping longer."""
    sizes = list_sizes(vectors)
    values = flatten_lists(vectors).astype(np.float64)
    if (sizes != dimension).any():
        flat_indices = (
            counts_to_run_ids(sizes) * dimension + concat_ranges(0, sizes) % dimension
        )
        values = np.bincount(flat_indices, values, len(sizes) * dimension)
    return normalize_rows(values.reshape(-1, dimension))


def _find_dense_clusters(
    unit_vectors: np.ndarray, cluster_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense cluster centroids, and the sample with clusters replaced by centroids."""
    adjacency = np.vstack(
        [
            unit_vectors[i : i + 256] @ unit_vectors.T >= cluster_cosine
            for i in range(0, len(unit_vectors), 256)
        ]
    )
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = [unit_vectors[:0]]
    for seed_index in np.flatnonzero(adjacency.sum(axis=1) >= _MIN_CLUSTER_SIZE):
        members = adjacency[seed_index] & unassigned
        if members.sum() >= _MIN_CLUSTER_SIZE:
            centroids.append(
                normalize_rows(unit_vectors[members].mean(axis=0, keepdims=True))
            )
            unassigned &= ~members & (unit_vectors @ centroids[-1][0] < cluster_cosine)
    return np.vstack(centroids), np.vstack([unit_vectors[unassigned], *centroids])


def _encode_vectors(
    distinct_df: DataFrame,
    quantiser: Quantiser,
    centroids: np.ndarray,
    cluster_cosine: float,
) -> DataFrame:
    """Compute each vector's binary ``code`` and dense cluster id (``crowd``, null if none)."""
    dimension = len(quantiser.mean)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_budget(
                list_sizes(batch["vector"]) + dimension, _VALUES_PER_BATCH
            ):
                vectors = batch["vector"][row_slice]
                unit_vectors = _to_unit_vectors(vectors, dimension)
                in_cluster = (unit_vectors @ centroids.T >= cluster_cosine) & (
                    list_sizes(vectors) == dimension
                )[:, None]
                cluster_ids = np.column_stack(
                    [in_cluster, np.ones(len(unit_vectors), bool)]
                ).argmax(axis=1)
                codes = quantiser.encode(unit_vectors)
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "copies": batch["copies"][row_slice],
                        "crowd": pa.array(
                            cluster_ids, mask=cluster_ids == len(centroids)
                        ),
                        "code": to_list_array(
                            codes.ravel(), np.full(len(codes), quantiser.tables)
                        ),
                    }
                )

    schema = "id long, copies long, crowd long, code array<int>"
    return distinct_df.select("id", "copies", "vector").mapInArrow(
        encode_batches, schema
    )


def _find_candidate_pairs(
    tile: pa.Table, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of its candidate pairs.

    Candidates are within Hamming distance ``radius`` and do not collide in an earlier hash table.
    """
    left, right, pair_mask = split_tile_blocks(tile)
    codes = flatten_lists(tile["code"]).reshape(len(tile), -1).T
    table_index = tile["group"][0].as_py() >> 32
    distances = np.zeros(pair_mask.shape, np.uint16)
    for i, (left_substrings, right_substrings) in enumerate(
        zip(codes[:, left], codes[:, right])
    ):
        differing_bits = np.bitwise_count(left_substrings[:, None] ^ right_substrings)
        distances += differing_bits
        if i < table_index:
            pair_mask &= differing_bits > 0
    return left, right, pair_mask & (distances <= radius)


def _retrieve_candidates(
    codes_df: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return the rows that belong to a candidate pair, for every tile of every hash table."""
    substrings_df = codes_df.select(
        "id", "clan", "code", F.posexplode("code").alias("table", "substring")
    )
    bucket_key = F.shiftleft(F.col("table").cast("long"), 32) + F.col("substring")
    bucketed_df = substrings_df.select(
        bucket_key.alias("group"), "id", "clan", "code", F.lit(1).alias("weight")
    )
    tiles_df = assign_to_tiles(bucketed_df, block_rows).drop("weight")

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, radius)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    return tiles_df.groupBy(*TILE_KEY).applyInArrow(filter_candidates, tiles_df.schema)


def _rerank_candidates(
    candidates_df: DataFrame, radius: int, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    For each linked vector in a tile, returns its ``links`` count and the lowest id reachable from
    it (``target``).
    """

    def rerank_tile(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, radius)
        ids = numbers(tile["id"])
        copies = numbers(tile["copies"])
        sizes = list_sizes(tile["vector"])
        is_linked = np.zeros_like(is_candidate)
        for size in np.unique(sizes):
            left_mask = sizes[left] == size
            right_mask = sizes[right] == size
            left_vectors = _to_unit_vectors(tile["vector"].take(left[left_mask]), size)
            right_vectors = _to_unit_vectors(
                tile["vector"].take(right[right_mask]), size
            )
            is_linked[np.ix_(left_mask, right_mask)] = (
                left_vectors @ right_vectors.T >= min_cosine
            )
        is_linked &= is_candidate
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        rows, columns = np.nonzero(is_linked)
        min_ids = find_min_linked_ids(ids, left[rows], right[columns])
        return pa.table({"id": ids, "links": link_counts, "target": min_ids}).filter(
            link_counts > 0
        )

    return candidates_df.groupBy(*TILE_KEY).applyInArrow(
        rerank_tile, "id long, links long, target long"
    )


def _find_links(
    distinct_df: DataFrame,
    min_cosine: float,
    miss_rate: float,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return near-duplicate links between distinct vectors as ``id``, ``links`` and ``target``."""
    sample = (
        distinct_df.orderBy("fingerprint")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return distinct_df.selectExpr("id", "copies AS links", "id AS target")
    sizes = list_sizes(sample)
    dimension = int(np.bincount(sizes).argmax())
    cluster_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    centroids, training_vectors = _find_dense_clusters(
        _to_unit_vectors(sample.filter(sizes == dimension), dimension), cluster_cosine
    )
    bits = max(_FEWEST_BITS, math.ceil(math.log2(distinct_df.count() / _BUCKET_ROWS)))
    quantiser = fit_quantiser(training_vectors, bits, min_cosine, miss_rate, seed=0)

    codes_df = materialize(
        _encode_vectors(distinct_df, quantiser, centroids, cluster_cosine), "codes"
    )
    clusters_df = codes_df.groupBy("crowd").agg(
        F.min("id").alias("first"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer clusters than sample rows.
    codes_df = codes_df.join(F.broadcast(clusters_df), "crowd", "left")
    cluster_links_df = codes_df.filter("first IS NOT NULL").selectExpr(
        "id", "size - copies AS links", "first AS target"
    )
    labelled_df = codes_df.withColumn("clan", F.coalesce("first", "id"))
    vectors_df = distinct_df.drop("fingerprint")
    candidates_df = _retrieve_candidates(
        labelled_df, quantiser.radius, block_rows
    ).join(vectors_df, "id")
    return materialize(
        _rerank_candidates(candidates_df, quantiser.radius, min_cosine).union(
            cluster_links_df
        ),
        "links",
    )


def link_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``) with cosine similarity >= ``min_cosine``.

    Returns one row per id with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (whether that is its
    own id). Pairs below the threshold are never linked, and about ``miss_rate`` of those exactly at
    it are missed. The quantiser is fitted on at most ``sample_rows`` vectors, but every vector is
    indexed, and substring length grows with the number of vectors.

    Null ids are never linked, nor are vectors that are null, empty or all zero, or contain null or
    non-finite values. Vectors of different lengths are never linked to each other. For duplicate
    ids, the greatest vector is used. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine must be in (0, 1] and miss_rate in (0, 1)")
    grouped_by_id = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    hash_cols = (
        F.xxhash64(F.lit(name), "vector").alias(name) for name in ("high", "low")
    )
    vectors_df = grouped_by_id.agg(F.max("embedding").alias("vector"))
    vectors_df = materialize(
        vectors_df.withColumn("fingerprint", F.when(is_valid, F.struct(*hash_cols))),
        "vectors",
    )
    valid_df = vectors_df.filter(F.col("fingerprint").isNotNull())
    distinct_df = valid_df.groupBy("fingerprint").agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")

    links_df = _find_links(distinct_df, min_cosine, miss_rate, sample_rows, block_rows)
    components_df = connected_components(links_df.selectExpr("id AS source", "target"))
    results_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )
    linked_df = valid_df.join(prepare_skew_join_lookup(results_df), "fingerprint").drop(
        "fingerprint", "vector"
    )
    invalid_df = vectors_df.filter(F.col("fingerprint").isNull()).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return linked_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
