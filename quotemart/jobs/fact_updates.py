"""Incremental fact table updates, shared by batch and streaming loads.

Each symbol is recomputed only from its earliest new bar (``since``), using a lookback of twenty
bars and one fact. Bar counts per symbol and year identify the partitions that cover the lookback,
so older years are pruned, and only files containing a changed EMA are rewritten. Bars and facts
are filtered at the scan, shuffled once by symbol, and written without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.dates import date_key
from quotemart.operators import facts
from quotemart.operators.indicators import (
    BAR_INDICATORS,
    TRADING_DAYS_PER_MONTH,
    UNROUNDED_EMA,
)
from quotemart.operators.sizing import broadcast_if_small, spread
from quotemart.schemas import FACTS
from quotemart.storage.scratch import materialize
from quotemart.storage.store import Store

SYMBOL_YEAR = ["symbol", "year_num"]


def _get_years_to_read(bar_counts: DataFrame, news: DataFrame) -> DataFrame:
    """Return the years to read per symbol, with the date ``since`` which its facts may change."""
    later_years_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("year_num"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bar_count = F.when(F.col("year_num") < F.year("since"), F.col("bars"))
    return (
        bar_counts.join(
            news.groupBy("symbol").agg(F.min("trade_date").alias("since")), "symbol"
        )
        .withColumn(
            "found",
            F.coalesce(F.sum(prior_bar_count).over(later_years_window), F.lit(0)),
        )
        .filter(F.col("found") < TRADING_DAYS_PER_MONTH)
        .select(*SYMBOL_YEAR, "since")
    )


def _filter_by_bounds(
    df: DataFrame, key_col: str, bounds_df: DataFrame, key_count: int, predicate: Column
) -> DataFrame:
    """Semi-join to ``bounds_df`` on ``key_col`` and ``predicate``, broadcasting if keys are few."""
    lookup_df = broadcast_if_small(
        bounds_df.withColumnRenamed(key_col, "_series"), key_count
    )
    return df.join(
        lookup_df, (F.col(key_col) == F.col("_series")) & predicate, "left_semi"
    )


def _get_tail_with_lookback(
    df: DataFrame,
    key_col: str,
    time_col: str,
    starts_df: DataFrame,
    key_count: int,
    lookback: int,
) -> DataFrame:
    """Return each key's rows from its ``since`` in ``starts_df``, plus ``lookback`` prior periods.

    The start of the lookback is computed from the key and time columns alone. Spark also applies
    the rank limit before the shuffle, so older history is dropped on the map side.
    """
    is_before_start = (F.col(time_col) < F.col("since")) & (
        F.col("year_num") >= F.col("first_year")
    )
    recency_rank = F.dense_rank().over(
        Window.partitionBy(key_col).orderBy(F.desc(time_col))
    )
    lower_bounds_df = (
        _filter_by_bounds(df, key_col, starts_df, key_count, is_before_start)
        .select(key_col, time_col, recency_rank.alias("age"))
        .filter(F.col("age") <= lookback)
        .drop("age")
        .union(starts_df.select(key_col, "since"))
        .groupBy(key_col)
        .agg(F.min(time_col).alias("beginning"))
    )
    return _filter_by_bounds(
        df, key_col, lower_bounds_df, key_count, F.col(time_col) >= F.col("beginning")
    )


def update_facts(
    warehouse: Store,
    versions_df: DataFrame,
    news: DataFrame,
    bar_counts: DataFrame,
    bars_of_years: Callable[[list[int]], DataFrame],
) -> None:
    """Upsert facts from each symbol's earliest new bar: insert new rows and correct stored EMAs.

    ``news`` holds the ``symbol`` and ``trade_date`` of the new bars. ``bar_counts`` holds the number
    of ``bars`` per symbol and ``year_num``. ``bars_of_years`` returns those bars for the given
    years, including their ``year_num`` column.
    """
    symbol_years_df = materialize(_get_years_to_read(bar_counts, news), "years-to-read")
    years, symbol_count = symbol_years_df.agg(
        F.collect_set("year_num"), F.count_distinct("symbol")
    ).first()
    warehouse.create(FACTS)
    if not years:
        return
    since = F.col("since")
    history_df = bars_of_years(years)
    starts_df = symbol_years_df.groupBy("symbol", "since").agg(
        F.min("year_num").alias("first_year")
    )
    affected_df = versions_df.join(starts_df, "symbol")
    key_count = affected_df.count()
    estimated_rows = _filter_by_bounds(
        history_df, "symbol", starts_df, symbol_count, F.col("trade_date") >= since
    ).count()
    estimated_rows += TRADING_DAYS_PER_MONTH * symbol_count

    bars_df = _get_tail_with_lookback(
        history_df,
        "symbol",
        "trade_date",
        starts_df,
        symbol_count,
        TRADING_DAYS_PER_MONTH,
    )
    bars_df = spread(bars_df, estimated_rows, "symbol")
    quotes_df = facts.derive_quotes(
        bars_df, broadcast_if_small(affected_df, key_count), BAR_INDICATORS
    )
    recomputed_df = quotes_df.filter(F.col("full_date") >= since)
    incoming_df = facts.as_facts(recomputed_df, warehouse.next_version, "symbol")

    keys_df = affected_df.select(
        *facts.VERSION, "first_year", date_key(since).alias("since")
    )
    stored_df = warehouse.read_partitions(FACTS, years)
    recent_df = _get_tail_with_lookback(
        stored_df, "company_key", "date_key", keys_df, key_count, 1
    )
    recent_df = spread(
        recent_df.join(broadcast_if_small(keys_df, key_count), "company_key"),
        estimated_rows,
        "symbol",
    )
    seed_ema = F.when(F.col("date_key") < since, F.col(UNROUNDED_EMA))
    warehouse.upsert_runs(
        FACTS, facts.compute_fact_changes(recent_df, incoming_df, seed_ema), facts.RUN
    )
