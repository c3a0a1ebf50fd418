from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemart.operators import pair_search
from quotemart.operators.components import connected_components
from tests.support import columns, to_sorted_rows


def make_quotes_from_returns(spark, returns: np.ndarray):
    """Build one year of weekday quotes, with one symbol per row of ``returns``, skipping NaNs."""
    symbol_indices, day_indices = np.nonzero(~np.isnan(returns))
    weekdays = [
        date(2024, 1, 1) + timedelta(weeks=n // 5, days=n % 5) for n in range(260)
    ]
    quotes_df = columns(
        spark,
        company_key=symbol_indices,
        full_date=np.array(weekdays, dtype="datetime64[D]")[day_indices],
        daily_return_pct=returns[symbol_indices, day_indices],
    )
    return quotes_df.withColumns(
        {"symbol": F.format_string("S%05d", "company_key"), "year_num": F.lit(2024)}
    )


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 400)
    chain_nodes = nodes[:150]
    star_nodes = nodes[150:300]
    pair_nodes = nodes[300:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes * 2),
    ]
    edges += zip(pair_nodes[::2], pair_nodes[1::2])
    components = [chain_nodes, star_nodes, *zip(pair_nodes[::2], pair_nodes[1::2])]
    source, target = zip(*edges)
    assert to_sorted_rows(
        connected_components(columns(spark, source=source, target=target))
    ) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_lsh_collision_rate_decreases_as_symbol_count_grows():
    def estimate_collision_rate(num_symbols: int) -> float:
        lsh_params = pair_search.LshParams.for_market(
            num_symbols, pair_search.TARGET_BUCKET_SIZE, 0.8
        )
        return lsh_params.copies / 2**lsh_params.bits

    assert estimate_collision_rate(10**6) < 0.04
    assert estimate_collision_rate(10**8) < 0.002


def test_pair_search_does_not_shuffle_candidates_below_threshold(
    spark, settings, shuffled_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = np.random.default_rng(6)
    returns = (rng.normal(size=250) + 0.75 * rng.normal(size=(600, 250))).round(4)
    returns[1] = returns[0]
    quotes_df = make_quotes_from_returns(spark, returns)
    pairs = []
    total_bytes = shuffled_bytes(
        lambda: pairs.extend(
            to_sorted_rows(pair_search.approx_correlated_pairs(quotes_df))
        )
    )
    assert pairs == [(2024, "S00000", "S00001", 250, 1.0)]
    assert total_bytes < 60 * returns.size
