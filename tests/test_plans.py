"""Test the physical plan properties that queries need to scale to a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quotemart.jobs.warehouse import load_warehouse
from quotemart.operators.merge import prepare_skew_join_lookup
from quotemart.plans import reports
from quotemart.plans.catalog import discover_queries
from tests.support import to_sorted_rows

PER_COMPANY_QUERIES = [
    "cumulative_return",
    "year_over_year",
    "best_worst_quarter",
    "rolling_high_low",
    "quarterly_volatility",
    "max_drawdown",
    "company_summary",
    "latest_screener",
    "bullish_streaks",
    "v_recoveries",
    "golden_cross",
    "gap_ups",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_COMPANY_QUERIES)
def test_prices_are_pre_aggregated_then_shuffled_once(
    spark, odd_dir, settings, plan_of, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, trade_date.*\n.*HashAggregate", plan
    )
    dedup_shuffles = 1
    bar_shuffles = 1
    company_shuffles = 1
    assert plan.count("Exchange") == dedup_shuffles + bar_shuffles + company_shuffles


def test_skewed_key_is_split_when_joined_to_its_aggregate(spark, settings, plan_of):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", F.expr("if(id % 9 > 0, -1, id)")
    )
    joined_df = skewed_df.join(
        prepare_skew_join_lookup(skewed_df.groupBy("key").count()), "key"
    )
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in plan_of(joined_df)


def test_unused_indicators_and_columns_are_pruned(spark, odd_dir, plan_of):
    plan = plan_of(reports.monthly_rollup(spark, odd_dir), "formatted")
    assert not re.search("Window|source_name|company_name", plan)


def test_symbol_filter_is_pushed_down_to_staging_scan(spark, odd_dir, plan_of):
    plan = plan_of(reports.sma_slice(spark, odd_dir), "formatted")
    assert len(re.findall(r"PushedFilters.*EqualTo\(symbol,OMNIQX\)", plan)) == 2


@pytest.mark.parametrize("name", ["company_summary", "dim_date_extend"])
def test_results_do_not_depend_on_session_settings(spark, odd_dir, settings, name):
    baseline = to_sorted_rows(discover_queries()[name](spark, odd_dir))
    settings("spark.sql.session.timeZone", "Pacific/Auckland")
    settings("spark.sql.ansi.enabled", False)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 3)
    assert to_sorted_rows(discover_queries()[name](spark, odd_dir)) == baseline
