from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quotemart.llm import queries
from quotemart.llm.binary_codes import fit_quantiser, learn_rotation, normalize_rows
from quotemart.llm.embedding_dedup import link_near_duplicates
from tests.llm.corpus import connected_components, collect_sorted_tuples

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embedding_table(vectors):
    return pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)}, SCHEMA)


def brute_force_dedup(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_rotation_reduces_quantisation_loss_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(
        rng.standard_normal((2_000, 16)) * np.geomspace(3, 0.3, 16) + 1
    )
    centred = unit_vectors - unit_vectors.mean(axis=0)
    rotation = learn_rotation(centred, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(centred @ rotation).sum() > 1.1 * np.abs(centred).sum()
    quantiser = fit_quantiser(unit_vectors, 8, 0.95, 0.01, seed=0)
    bit_means = (
        quantiser.encode(unit_vectors)[:, :, None] >> np.arange(quantiser.bits) & 1
    ).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


def test_query_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(
        rng.standard_normal((1_500, 64)) * np.geomspace(2, 0.5, 64) + 0.5
    )
    neighbours = [
        make_vectors_at_cosine(rng, unit_vectors[:1_000], 0.9501),
        make_vectors_at_cosine(rng, unit_vectors[1_000:], 0.9499),
    ]
    vectors = (
        np.vstack([unit_vectors, *neighbours]) * rng.uniform(0.01, 99, (3_000, 1))
    ).astype(np.float32)
    pq.write_table(make_embedding_table(vectors), tmp_path / "embeddings.parquet")
    actual = np.array(
        collect_sorted_tuples(queries.embedding_near_dedup(spark, str(tmp_path)), "*")
    )
    expected = np.array(brute_force_dedup(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.98 * expected[:, 1].sum() >= 0.98 * 2_000


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((300, 32)))
    large_cluster = make_vectors_at_cosine(
        rng,
        np.repeat(unit_vectors[:1], 200, axis=0),
        rng.uniform(0.97, 1, (200, 1)) ** 0.5,
    )
    tight_cluster = make_vectors_at_cosine(
        rng, np.repeat(unit_vectors[1:2], 40, axis=0), 0.999
    )
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    parts = [
        unit_vectors,
        large_cluster,
        tight_cluster,
        chain,
        large_cluster[:9],
        np.repeat(chain[:1], 100, axis=0),
    ]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)
    df = spark.createDataFrame(make_embedding_table(vectors))
    result_df = link_near_duplicates(df, miss_rate=1e-7, block_rows=48)
    assert collect_sorted_tuples(result_df, "*") == brute_force_dedup(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors * 2)] + [
        (None, [1.0, 2.0])
    ]
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-310, 2e-310]),
    ]
    rows += [(30, [1.0, 2.0, 0.0]), (31, [2.0, 4.0, 0.0]), (40, [-1.0, -2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = link_near_duplicates(
        df.selectExpr("*", "1 AS vector", "2 AS id", "3 AS kept")
    )
    assert collect_sorted_tuples(result_df, "*") == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
        *((n, 1, 30, n == 30) for n in (30, 31)),
        (40, 0, 40, True),
        (None, 0, None, True),
    ]
    assert link_near_duplicates(df.limit(0)).isEmpty()
