"""Binary codes learned by iterative quantisation, split into substrings for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MAX_COMPONENTS = 128
_ITERATIONS = 30
_MIN_CODE_BITS = 128
_MAX_TABLES = 128
_MAX_BITS = 31


class Quantiser(NamedTuple):
    """An encoder for binary codes made of ``tables`` substrings of ``bits`` bits each.

    Two codes are considered near if their Hamming distance is at most ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one row of integer substrings."""
        signs = (unit_vectors - self.mean) @ self.projection > 0
        substrings = signs.reshape(len(unit_vectors), self.tables, self.bits)
        return (substrings @ (1 << np.arange(self.bits))).astype(np.int32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = np.ldexp(vectors, -np.frexp(max_abs)[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    num_components = projected.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((num_components, num_components)))[0]
    for _ in range(_ITERATIONS):
        signs = np.sign(projected @ rotation)
        # The regularisation term preserves directions that a small sample leaves unconstrained.
        u, _, vt = np.linalg.svd(projected.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _sample_neighbours_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random neighbour of each vector with a cosine similarity of exactly ``cosine``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def fit_quantiser(
    unit_vectors: np.ndarray, bits: int, cosine: float, miss_rate: float, seed: int
) -> Quantiser:
    """Fit a quantiser to sample unit vectors, targeting ``miss_rate`` for pairs at ``cosine``.

    More similar pairs are missed far less often. The bit-flip probability at that similarity is
    estimated on vectors not used to fit the rotation, and determines the number of tables.
    Substrings get fewer than ``bits`` bits if too many tables would be needed. Codes longer than
    one rotation provides are built by concatenating several rotations.
    """
    rng, (num_samples, dimension) = np.random.default_rng(seed), unit_vectors.shape
    mean = unit_vectors.sum(axis=0) / (num_samples + 16)
    centred = unit_vectors - mean
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]

    def fit_hyperplanes() -> np.ndarray:
        return principal_axes @ learn_rotation(centred @ principal_axes, rng)

    # Random linear combinations of sample rows have the sample's covariance, but are not aligned
    # with the hypercube vertices that the rotation was fitted to.
    combinations = (
        rng.standard_normal((2000, num_samples)) @ centred / math.sqrt(num_samples)
    )
    probes = normalize_rows(
        mean + combinations + 1e-3 * rng.standard_normal((2000, dimension))
    )
    hyperplanes = fit_hyperplanes()
    neighbours = _sample_neighbours_at_cosine(probes, cosine, rng)
    flip_rate = np.mean(
        ((probes - mean) @ hyperplanes > 0) != ((neighbours - mean) @ hyperplanes > 0)
    )
    flip_prob = min(max(1.05 * flip_rate, math.acos(cosine) / math.pi, 0.01), 0.5)

    def count_required_tables(substring_bits: int) -> int:
        return math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - flip_prob) ** substring_bits))
        )

    bits = min(bits, _MAX_BITS)
    while bits > 1 and count_required_tables(bits) > _MAX_TABLES:
        bits -= 1
    num_tables = max(count_required_tables(bits), -(-_MIN_CODE_BITS // bits))
    code_length = num_tables * bits
    while hyperplanes.shape[1] < code_length:
        hyperplanes = np.hstack([hyperplanes, fit_hyperplanes()])
    radius = math.ceil(
        code_length * flip_prob
        + 5 * math.sqrt(code_length * flip_prob * (1 - flip_prob))
    )
    return Quantiser(mean, hyperplanes[:, :code_length], num_tables, bits, radius)
