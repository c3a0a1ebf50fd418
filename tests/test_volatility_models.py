from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemart.operators import volatility
from quotemart.schemas import STAGED_PRICES
from tests.support import columns, day, make_dataframe, series


def brute_force_three_means_cost(values: np.ndarray) -> float:
    """Return the minimum k-means cost (k=3) over all three-way splits of the sorted values."""
    sorted_values = np.sort(values - values.mean())
    prefix_sums, prefix_squares = (
        np.concatenate([[0], np.cumsum(sorted_values**power)]) for power in (1, 2)
    )

    def segment_cost(start, end):
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
        )

    first_split, second_split = np.triu_indices(len(values) - 1, 1) + np.array(1)
    return (
        segment_cost(0, first_split)
        + segment_cost(first_split, second_split)
        + segment_cost(second_split, len(values))
    ).min()


@pytest.mark.parametrize(
    ("values", "centres"),
    [
        ([2.5, 2.5], [2.5]),
        ([0.1, 0.7, 0.1], [0.1, 0.7]),
        ([1.0, 1.0 + 1e-9, 30.0], [1.0, 1.0 + 1e-9, 30.0]),
        ([0.0] * 500 + [1.0] * 500 + [100.0, 102.0], [0.0, 1.0, 101.0]),
    ],
    ids=["one value", "two values", "close values", "few outliers"],
)
def test_kmeans_centroids_for_edge_cases(spark, values, centres):
    assert (
        volatility.fit_kmeans_centroids(columns(spark, x=values), F.col("x"), 3)
        == centres
    )


def test_kmeans_centroids_do_not_depend_on_partitioning(spark):
    df = columns(spark, x=np.random.default_rng(1).normal(size=3000))
    first, second = (
        volatility.fit_kmeans_centroids(df.repartition(n), F.col("x"), 3)
        for n in (1, 7)
    )
    assert first == second


def test_forecast_falls_back_to_current_volatility_without_training_labels(spark):
    bars_df = make_dataframe(
        spark, STAGED_PRICES, series(10 + n * n % 7 for n in range(70))
    )
    rows = volatility.volatility_forecast(bars_df, cutoff=day(40)).collect()
    assert len(rows) == 11
    assert all(row.forecast == row.volatility_20 for row in rows)
