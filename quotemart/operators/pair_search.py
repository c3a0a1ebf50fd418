"""Locality-sensitive hashing (LSH) search for correlated pairs when all-pairs is too expensive.

Correlation is the cosine similarity of two centered series, and a random hyperplane separates two
series with probability equal to their angle over pi (Charikar, "Similarity Estimation Techniques
from Rounding Algorithms", 2002). Series on the same side of several hyperplanes share a bucket.
A 256-bit signature filters out most chance collisions. The remaining candidates are scored
exactly, so the search can have false negatives but no false positives.

Stocks move with their market, so a roughly constant fraction of all pairs are candidates, far more
than qualify. Candidates are therefore never shuffled. Each pair of blocks within a year goes to one
task, which probes one block's buckets with the other's series and scores the candidates locally.

Each quarter is hashed independently: symbols that overlap for only part of a year still share most
of a quarter, and an outlier day outside the overlap cannot prevent them from matching.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemart.operators.correlation import (
    MIN_SHARED_DAYS,
    STRONG_CORRELATION,
    in_symbol_order,
)
from quotemart.operators.pair_tiles import (
    Block,
    Strip,
    correlate,
    map_block_pairs,
    pack_series,
)
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

TARGET_BUCKET_SIZE = 128

_QUARTERS = 4
_QUARTER_DAYS = 92
_MIN_HASH_BITS = 4
_SIGNATURE_WORDS = 4
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
_NO_BUCKET = -1
# Allowed probability that a pair exactly at the threshold shares no bucket in a given quarter.
_MISS_RATE = 0.02


def _separation_probability(threshold: float) -> float:
    """Return the probability that a hyperplane separates two series correlated at ``threshold``."""
    return math.acos(min(threshold, 0.99)) / math.pi


@dataclass(frozen=True)
class LshParams:
    """LSH parameters: ``tables`` hash tables per quarter, each using ``bits`` hyperplanes."""

    bits: int
    tables: int

    @classmethod
    def for_market(
        cls, num_symbols: int, bucket_size: int, threshold: float
    ) -> LshParams:
        bits = max(_MIN_HASH_BITS, math.ceil(math.log2(num_symbols / bucket_size)))
        collision_probability = (1 - _separation_probability(threshold)) ** bits
        return cls(
            bits, math.ceil(math.log(_MISS_RATE) / math.log(1 - collision_probability))
        )

    @property
    def copies(self) -> int:
        """The number of buckets each series is assigned to."""
        return _QUARTERS * self.tables


class _HashedSeries(NamedTuple):
    """One row per series: returns aligned to the year, and per-quarter signatures and buckets."""

    symbols: np.ndarray
    returns: np.ndarray
    known: np.ndarray
    signatures: np.ndarray
    buckets: np.ndarray


def _center_returns(returns: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    totals, counts = (
        array.sum(axis=-1, keepdims=True)
        for array in (returns * valid_mask, valid_mask)
    )
    return (returns - totals / counts.clip(min=1)) * valid_mask


def _hash_series(
    strip: Strip, params_by_year: dict[int, LshParams], hyperplanes: np.ndarray
) -> _HashedSeries:
    """Compute LSH signatures and buckets. A quarter with zero variance gets no bucket."""
    year = strip.series["year_num"][0].as_py()
    bits = params_by_year[year].bits
    tables = params_by_year[year].tables
    calendar = np.datetime64(f"{year:04d}-01-01").astype(int) + np.arange(
        _QUARTERS * _QUARTER_DAYS
    )
    returns, valid_mask = strip.on(calendar)
    centered = _center_returns(
        *(
            array.reshape(-1, _QUARTERS, _QUARTER_DAYS)
            for array in (returns, valid_mask)
        )
    )
    sign_bits = (
        centered.swapaxes(0, 1) @ hyperplanes[:, :, : _SIGNATURE_BITS + tables * bits]
        > 0
    )
    signatures, keys = np.dsplit(sign_bits.swapaxes(0, 1), [_SIGNATURE_BITS])
    keys = keys.reshape(-1, _QUARTERS, tables, bits) @ (1 << np.arange(bits))
    buckets = (keys * tables + np.arange(tables)) * _QUARTERS + np.arange(_QUARTERS)[
        :, None
    ]
    buckets[~centered.any(axis=2)] = _NO_BUCKET
    return _HashedSeries(
        strip.series["symbol"].to_numpy(),
        returns,
        valid_mask > 0,
        np.ascontiguousarray(np.packbits(signatures, axis=2)).view(np.uint64),
        buckets.reshape(len(returns), -1),
    )


class _BucketIndex:
    """An inverted index from LSH bucket to the series of one block."""

    def __init__(self, hashed_strips: Iterator[_HashedSeries], threshold: float):
        self.series = _HashedSeries(*map(np.concatenate, zip(*hashed_strips)))
        order = np.argsort(self.series.buckets, axis=None)
        self._buckets = self.series.buckets.ravel()[order]
        rows = order // self.series.buckets.shape[1]
        self._cells = self._buckets % _QUARTERS * len(self.series.symbols) + rows
        self._signatures = self.series.signatures.swapaxes(0, 1).copy()
        expected_distance = _SIGNATURE_BITS * _separation_probability(threshold)
        self._farthest = expected_distance + 3 * expected_distance**0.5

    def candidates(self, probes: _HashedSeries) -> Iterator[np.ndarray]:
        """For each probe, yield the rows that share a bucket and are within the Hamming cutoff."""
        starts = np.searchsorted(self._buckets, probes.buckets.clip(min=0))
        stops = np.searchsorted(self._buckets, probes.buckets, side="right")
        for signatures, *bounds in zip(
            probes.signatures, starts.tolist(), stops.tolist()
        ):
            collisions = np.zeros((_QUARTERS, len(self.series.symbols)), dtype=bool)
            collisions.ravel()[
                np.concatenate(
                    [self._cells[start:stop] for start, stop in zip(*bounds)]
                )
            ] = True
            candidate_rows = []
            for quarter, rows in enumerate(map(np.flatnonzero, collisions)):
                differing_bits = (
                    self._signatures[quarter].take(rows, axis=0) ^ signatures[quarter]
                )
                hamming_distance = sum(np.bitwise_count(differing_bits).T, np.uint16(0))
                candidate_rows.append(rows[hamming_distance <= self._farthest])
            yield np.unique(np.concatenate(candidate_rows))


def _find_correlated_pairs(
    probes: _HashedSeries,
    index: _BucketIndex,
    self_join_offset: int | None,
    threshold: float,
    min_days: int,
) -> Iterator[pa.Table]:
    """Score each probe's candidates and yield the pairs that meet ``threshold`` and ``min_days``.

    In a self-join the probes are themselves in the index, starting at row ``self_join_offset``.
    Each is then compared only with later rows, which avoids self-pairs and duplicates.
    """
    indexed_series = index.series
    for probe_row, rows in enumerate(index.candidates(probes)):
        if self_join_offset is not None:
            rows = rows[rows > self_join_offset + probe_row]
        if not len(rows):
            continue
        x = probes.returns[[probe_row]], probes.known[[probe_row]].astype(float)
        y = indexed_series.returns[rows], indexed_series.known[rows].astype(float)
        (common_days,), (correlation,) = correlate(*x, *y, min_days)
        is_match = (common_days >= min_days) & (correlation >= threshold)
        if is_match.any():
            yield pa.table(
                {
                    "symbol_a": probes.symbols[[probe_row]].repeat(is_match.sum()),
                    "symbol_b": indexed_series.symbols[rows[is_match]],
                    "common_days": common_days[is_match].astype(np.int64),
                    "correlation": correlation[is_match],
                }
            )


def approx_correlated_pairs(
    quotes: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
    bucket_size: int = TARGET_BUCKET_SIZE,
) -> DataFrame:
    """Find nearly all symbol pairs whose returns correlate at ``threshold`` or more within a year.

    Every year is hashed, using enough bits to keep about ``bucket_size`` series per bucket.
    """
    series = pack_series(quotes, ["year_num", "symbol"], min_days)
    params_by_year = {
        year: LshParams.for_market(num_symbols, bucket_size, threshold)
        for year, num_symbols in series.groupBy("year_num").count().collect()
    }
    max_hash_bits = max(
        (params.tables * params.bits for params in params_by_year.values()), default=0
    )

    def search_block_pair(left: Block, right: Block | None) -> Iterator[pa.Table]:
        if not left or right == []:
            return
        shape = _QUARTERS, _QUARTER_DAYS, _SIGNATURE_BITS + max_hash_bits
        hyperplanes = np.random.default_rng(0).standard_normal(shape)
        hashed_strips = (
            _hash_series(strip, params_by_year, hyperplanes)
            for strip in map(Strip.open, right or left)
        )
        index = _BucketIndex(hashed_strips, threshold)
        row_offset = 0
        for strip in map(Strip.open, left):
            probes = _hash_series(strip, params_by_year, hyperplanes)
            year = strip.series["year_num"][0]
            self_join_offset = None if right else row_offset
            for pairs in _find_correlated_pairs(
                probes, index, self_join_offset, threshold, min_days
            ):
                yield pairs.add_column(0, "year_num", pa.repeat(year, len(pairs)))
            row_offset += len(strip.series)

    schema = "year_num int, symbol_a string, symbol_b string, common_days long, correlation double"
    return in_symbol_order(
        map_block_pairs(series, ["year_num"], search_block_pair, schema)
    )
