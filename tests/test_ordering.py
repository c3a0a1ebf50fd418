"""Test that the distributed ordering operators match window functions for any partitioning."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemart.operators import ordering
from quotemart.operators.medians import MedianSearchRange, find_middle_values
from tests.support import columns, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where most rows share one group and about half share one value."""
    rng = random.Random(1)
    size = 600
    return columns(
        spark,
        id=range(size),
        team=[rng.choice(["big"] * 8 + ["small", None]) for _ in range(size - 1)]
        + ["alone"],
        value=[
            rng.choice([0, 0, 0, None, rng.randint(-9, 9), rng.random()])
            for _ in range(size)
        ],
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_with_position_matches_row_number(lopsided, group):
    result = ordering.with_position(lopsided, [F.desc("value"), "id"], group)
    window = Window.partitionBy(*group)
    expected = lopsided.select(
        "*",
        F.row_number().over(window.orderBy(F.desc("value"), "id")),
        F.count("*").over(window),
    )
    assert to_sorted_rows(result) == to_sorted_rows(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_treat_null_as_largest_value(lopsided, descending):
    order = F.desc_nulls_first("value") if descending else F.asc_nulls_last("value")
    window = Window.partitionBy("team").orderBy(order)
    ranked_df = ordering.with_rank(lopsided, ["team"], "value", ["id"], descending)
    assert to_sorted_rows(ranked_df, "id", "rank", "last_rank") == to_sorted_rows(
        lopsided.select("id", F.rank().over(window), F.count("*").over(window))
    )
    dense_ranked_df = ordering.with_dense_rank(lopsided, ["team"], "value", descending)
    assert to_sorted_rows(dense_ranked_df, "id", "dense_rank") == to_sorted_rows(
        lopsided.select("id", F.dense_rank().over(window))
    )


def test_ntile_from_position_matches_ntile(spark):
    size, position = zip(
        *((size, n) for size in range(1, 14) for n in range(1, size + 1))
    )
    positions_df = columns(spark, size=size, position=position)
    ntile = F.ntile(4).over(Window.partitionBy("size").orderBy("position"))
    computed = ordering.ntile_from_position(F.col("position"), F.col("size"), 4)
    assert to_sorted_rows(positions_df.select("*", computed)) == to_sorted_rows(
        positions_df.select("*", ntile)
    )


@pytest.mark.parametrize(
    ("length", "stretch_rows"), [(7, 7), (7, 50), (1, 3), (60, 10)]
)
def test_trailing_sums_span_chunk_boundaries(lopsided, length, stretch_rows):
    amounts_df = lopsided.select("id", "team", (F.col("id") % 11 - 5).alias("amount"))
    sum_columns = {"amount": F.col("amount")}
    result = ordering.with_trailing_sums(
        amounts_df, ["team"], ["id"], sum_columns, length, stretch_rows
    )
    trailing_window = (
        Window.partitionBy("team").orderBy("id").rowsBetween(1 - length, 0)
    )
    expected = amounts_df.withColumns(
        {
            "amount": F.sum("amount").over(trailing_window),
            "rows": F.count("*").over(trailing_window),
        }
    )
    assert to_sorted_rows(result) == to_sorted_rows(
        expected.filter(F.col("rows") == length).drop("rows")
    )


@pytest.mark.parametrize("batch_rows", [3, 16])
def test_trailing_sums_of_wide_decimals_are_exact_across_batches(
    spark, settings, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(2)
    values = [rng.randint(-(10**36), 10**36) >> rng.randrange(120) for _ in range(300)]
    df = spark.createDataFrame(
        enumerate(map(Decimal, values)), "id long, value decimal(38,0)"
    )
    result = ordering.with_trailing_sums(
        df, [], ["id"], {"total": F.col("value")}, 5, 20
    )
    assert {row.id: int(row.total) for row in result.collect()} == {
        end: sum(values[end - 4 : end + 1]) for end in range(4, 300)
    }


@pytest.mark.parametrize("size", [200, 201])
def test_middle_values_match_low_and_high_medians(spark, size):
    rng = random.Random(size)
    int64_bounds = [-(2**63), 2**63 - 1]
    values = {
        "spread": [rng.randint(*int64_bounds) for _ in range(size)],
        "crowded": int64_bounds + [rng.randint(-40, 40) for _ in range(size - 2)],
        "two_camps": [n % 2 * 10**12 for n in range(size)],
        "constant": [7] * size,
        "single": [-3] + [None] * (size - 1),
    }
    non_null_values = {
        name: [x for x in column if x is not None] for name, column in values.items()
    }
    search_ranges = {
        name: MedianSearchRange.of_column(min(xs), max(xs), len(xs))
        for name, xs in non_null_values.items()
    }
    assert find_middle_values(columns(spark, **values), search_ranges) == {
        name: (statistics.median_low(column), statistics.median_high(column))
        for name, column in non_null_values.items()
    }
