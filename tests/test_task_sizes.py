"""Test that task count scales with data volume while task size stays bounded."""

from __future__ import annotations

import re

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from quotemart.operators import facts, sizing
from quotemart.plans.catalog import discover_queries
from quotemart.schemas import DIM_COMPANY, STAGED_OVERVIEWS, STAGED_PRICES
from quotemart.sources.tables import read_bars
from quotemart.storage.scratch import materialize
from tests.support import (
    day,
    make_dataframe,
    to_sorted_rows,
    series,
    version,
    write_tables,
)

DUPLICATE_PRICE_QUERIES = [
    "cross_signal_outcomes",
    "death_cross",
    "golden_cross",
]


def explain_and_materialize(df, purpose):
    df.explain()
    return materialize(df, purpose)


def test_load_counts_avoid_shuffling_one_row_per_bar(spark, settings, shuffled_bytes):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    prices_df = make_dataframe(
        spark, STAGED_PRICES, series([1] * 20_000) + series([2] * 7)
    )
    validity_periods = [
        (day(10), day(31)),
        (day(31), day(61)),
        (day(70), day(65)),
        (day(101), day(30_000)),
    ]
    versions = [
        version(key, "AAA", valid_from=start, valid_to=end)
        for key, (start, end) in enumerate(validity_periods)
    ]
    counts_df = facts.compute_load_counts(
        prices_df, make_dataframe(spark, DIM_COMPANY, versions)
    )
    rows = []
    shuffle_size = shuffled_bytes(lambda: rows.extend(to_sorted_rows(counts_df)))
    assert rows == [(20_007, 22 + 31 + 19_900, 4, 20_000, 0, 7, 9 + 39, 1)]
    assert shuffle_size < 3 * 20_000


@pytest.fixture(scope="module")
def swinging_market(tmp_path_factory) -> str:
    """Write 20 symbols with 120 closes each that repeatedly cross their moving averages.

    Each symbol also has 30 revised rows that duplicate existing trade dates.
    """
    symbols = [f"S{index}" for index in range(20)]
    prices = []
    for index, symbol in enumerate(symbols):
        prices += series(
            [50 + abs((step + index) % 30 - 15) for step in range(120)], symbol
        )
        prices += series([1] * 30, symbol, first_day=40)
    versions = [version(*entry, industry="Oil") for entry in enumerate(symbols)]
    tables = {STAGED_PRICES: prices, DIM_COMPANY: versions}
    return write_tables(tmp_path_factory.mktemp("swinging"), tables)


@pytest.mark.parametrize("name", DUPLICATE_PRICE_QUERIES)
def test_deduplication_task_count_scales_with_row_count(
    spark, swinging_market, settings, monkeypatch, capsys, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    baseline = to_sorted_rows(discover_queries()[name](spark, swinging_market))
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    result = discover_queries()[name](spark, swinging_market)
    result.explain()
    symbol_exchange_pattern = (
        r"Exchange hashpartitioning\(\w*symbol#\d+, (?:trade_date#\d+, )?(\d+)\)"
    )
    assert re.findall(symbol_exchange_pattern, capsys.readouterr().out) == ["15"] * 3
    assert baseline
    assert to_sorted_rows(result) == baseline


@pytest.fixture
def more_partitions_than_cores(settings, monkeypatch):
    settings("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)


def test_bars_per_task_are_bounded_with_excess_shuffle_partitions(
    spark, swinging_market, more_partitions_than_cores, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    partition_ids_df = read_bars(spark, swinging_market).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        size
        for (size,) in to_sorted_rows(partition_ids_df.groupBy("task").count(), "count")
    ]
    assert sum(partition_sizes) == 20 * 120
    assert max(partition_sizes) <= 200


@pytest.mark.parametrize("name", DUPLICATE_PRICE_QUERIES)
def test_crossover_queries_keep_task_count_with_excess_shuffle_partitions(
    spark,
    swinging_market,
    more_partitions_than_cores,
    settings,
    monkeypatch,
    capsys,
    name,
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    baseline = to_sorted_rows(discover_queries()[name](spark, swinging_market))
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    result = discover_queries()[name](spark, swinging_market)
    result.explain()
    symbol_exchange_pattern = (
        r"Exchange hashpartitioning\(\w*symbol#\d+, (?:trade_date#\d+, )?(\d+)\)"
    )
    assert re.findall(symbol_exchange_pattern, capsys.readouterr().out) == ["15"] * 3
    assert baseline
    assert to_sorted_rows(result) == baseline
