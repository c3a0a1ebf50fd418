"""Daily facts, and the denormalized *quotes* view that all reports read.

A quote is a fact joined with its calendar attributes and its company version. The view can be
built from stored tables (:func:`star_join`) or directly from bars (:func:`derive_quotes`).
No join here uses a broadcast hint: the company dimension grows with the market, so Spark
broadcasts it only while it is under the session's size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemart.functions.dates import calendar_columns, date_key
from quotemart.operators.bars import is_complete
from quotemart.operators.day_sets import (
    day_bitmask_agg,
    first_date_in_bitmask,
    build_traded_day_bitmasks,
    with_valid_days,
)
from quotemart.operators.indicators import (
    EMA,
    INDICATORS,
    UNROUNDED_EMA,
    with_bar_measures,
    with_ema,
    with_indicators,
)
from quotemart.operators.merge import combine_single_rows, union_by_name
from quotemart.schemas import FACTS, PRICE

# The company key determines the symbol. Including both lets a window reuse a shuffle by symbol.
VERSION = ("symbol", "company_key")
RUN = "run"

# Approximate relative floating-point error when the same EMA is resumed from a different fact.
_FLOAT_NOISE = 1e-14


def version_window() -> WindowSpec:
    """Return a window partitioned by company version and ordered by date."""
    return Window.partitionBy(*VERSION).orderBy("full_date")


def join_valid_versions(
    bars: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each bar to every version of its symbol that is valid on its trade date."""
    versions = companies.withColumnRenamed("symbol", "_version_symbol")
    is_valid = F.col("trade_date").between(F.col("valid_from"), F.col("valid_to"))
    joined = bars.join(
        versions, (F.col("symbol") == F.col("_version_symbol")) & is_valid, how
    )
    return joined.drop("_version_symbol")


def derive_quotes(
    bars: DataFrame, companies: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return the quotes that loading ``bars`` into an empty warehouse would give, without writing.

    Return, SMA and volatility are computed before the join and span a symbol's versions. The EMA
    is computed after the join and restarts with each version.
    """
    bars = bars.drop("row_id", "load_ts", "source_name")
    joined = join_valid_versions(
        with_indicators(bars) if indicators else bars, companies
    )
    if EMA in indicators:
        joined = with_ema(joined, VERSION, "trade_date")
    with_calendar = joined.withColumns(calendar_columns(F.col("trade_date"))).drop(
        "trade_date"
    )
    return with_bar_measures(with_calendar)


def as_facts(quotes: DataFrame, load_no: int, *others: str) -> DataFrame:
    """Project quotes to the fact schema plus the ``others`` columns. A missing EMA is null."""
    if EMA not in quotes.columns:
        null_ema = {
            EMA: F.lit(None).cast(PRICE),
            UNROUNDED_EMA: F.lit(None).cast("double"),
        }
        quotes = quotes.withColumns(null_ema)
    return quotes.withColumn("load_no", F.lit(load_no)).select(*FACTS.columns, *others)


def _get_version_columns(facts: DataFrame) -> list[str]:
    return [name for name in VERSION if name in facts.columns]


def compute_ema_corrections(facts: DataFrame, seed: Column | None = None) -> DataFrame:
    """Return the facts whose EMA is missing or stale, with the recomputed value.

    ``facts`` must hold all facts of a version, or all facts starting at one whose EMA is given by
    ``seed``. Corrections to consecutive facts of a version share the same ``run`` value.
    """
    old_ema = {"_old": F.col(EMA), "_old_unrounded": F.col(UNROUNDED_EMA)}
    recomputed = with_ema(
        facts.withColumns(old_ema), _get_version_columns(facts), "date_key", seed=seed
    )
    abs_diff = F.abs(F.col(UNROUNDED_EMA) - F.col("_old_unrounded"))
    exceeds_tolerance = abs_diff > _FLOAT_NOISE * (1 + F.abs(UNROUNDED_EMA))
    is_stale = F.coalesce(exceeds_tolerance, F.lit(False)) | ~F.col(EMA).eqNullSafe(
        F.col("_old")
    )
    run_id = F.count_if(~is_stale).over(
        Window.partitionBy(*_get_version_columns(facts)).orderBy("date_key")
    )
    return (
        recomputed.withColumn(RUN, run_id).filter(is_stale).select(*facts.columns, RUN)
    )


def compute_fact_changes(
    stored: DataFrame, incoming: DataFrame, seed: Column | None = None
) -> DataFrame:
    """Return the rows to upsert: new facts, and stored facts whose EMA a late bar has changed.

    Only the updated facts have a ``run``, and only their EMA is ever corrected. ``incoming`` facts
    have no EMA yet. If both inputs are co-partitioned by ``symbol``, no shuffle is needed.
    """
    is_stored = F.col("is_stored")
    day = F.col("date_key")
    sources = (stored, True), (incoming, False)
    combined = union_by_name(
        df.withColumn("is_stored", F.lit(flag)) for df, flag in sources
    )
    window = Window.partitionBy(*_get_version_columns(combined)).orderBy(day)
    has_stored_fact = F.max(F.when(is_stored, day)).over(window).eqNullSafe(day)
    merged = (
        combined.withColumn("_taken", has_stored_fact)
        .filter(is_stored | ~F.col("_taken"))
        .drop("_taken")
    )
    return compute_ema_corrections(merged, seed).withColumn(
        RUN, F.when(is_stored, F.col(RUN))
    )


def unused_prices(
    prices: DataFrame, deliveries: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the staged rows that produce no fact, each with its rejection ``reason``.

    ``deliveries`` holds the complete rows of ``prices``, with ``is_bar`` flagging the first
    occurrence of each bar.
    """
    rejected_by_reason = {
        "incomplete": prices.filter(~is_complete()),
        "repeated": deliveries.filter("NOT is_bar"),
        "no_company": join_valid_versions(
            deliveries.filter("is_bar"), companies, "left_anti"
        ),
    }
    return union_by_name(
        df.select(*prices.columns, F.lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )


def find_unloaded_years(
    bars: DataFrame, companies: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the ``bars`` count and the earliest ``trade_date`` to load, per symbol and year.

    A date needs loading if it has a bar with no matching fact, or a ``stored`` fact with no EMA.
    Only keys are compared, using one bitmask per month.
    """
    monthly_masks = build_traded_day_bitmasks(bars)
    year = F.year("month").alias("year_num")
    day_of_month = F.pmod("date_key", F.lit(100))
    month_key = (F.col("date_key") - day_of_month + 1).alias("month_key")
    stored_masks = stored.groupBy("company_key", month_key).agg(
        day_bitmask_agg(day_of_month).alias("present")
    )
    missing_days = F.col("valid_days").bitwiseAND(
        F.bitwise_not(F.coalesce("present", F.lit(0)))
    )
    missing_facts = (
        with_valid_days(monthly_masks, companies)
        .withColumn("month_key", date_key(F.col("month")))
        .join(stored_masks, ["company_key", "month_key"], "left")
        .select("symbol", year, first_date_in_bitmask(missing_days).alias("trade_date"))
    )
    first_null_ema_key = F.min(
        F.when(F.col(UNROUNDED_EMA).isNull(), F.col("date_key"))
    ).cast("string")
    missing_emas = stored.groupBy("company_key", "year_num").agg(
        F.to_date(first_null_ema_key, "yyyyMMdd").alias("trade_date")
    )
    bar_counts = monthly_masks.select("symbol", year, F.bit_count("days").alias("bars"))
    return (
        union_by_name(
            [
                bar_counts,
                missing_facts,
                missing_emas.join(companies.select(*VERSION), "company_key"),
            ]
        )
        .groupBy("symbol", "year_num")
        .agg(F.sum("bars").alias("bars"), F.min("trade_date").alias("trade_date"))
        .fillna({"bars": 0})
    )


def compute_load_counts(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row of post-load table sizes and counts that reconcile staged rows with facts."""
    span_days = F.datediff(F.max("trade_date"), F.min("trade_date")) + 1
    stage_counts = prices.agg(
        F.count("*").alias("stage_rows"),
        F.zeroifnull(span_days).cast("long").alias("dim_date_rows"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
    )
    fact_counts = (
        with_valid_days(
            build_traded_day_bitmasks(prices.filter(is_complete())), companies, "left"
        )
        .groupBy("symbol", "month", F.bit_count("days").alias("bars"))
        .agg(
            F.sum(F.bit_count("valid_days")).alias("fact_rows"),
            F.bit_count(F.bit_or("valid_days")).alias("matched"),
        )
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("bars", "fact_rows", "matched")
            )
        )
    )
    company_counts = companies.agg(F.count("*").alias("dim_company_rows"))
    return combine_single_rows(stage_counts, fact_counts, company_counts).select(
        "stage_rows",
        "fact_rows",
        "dim_company_rows",
        "dim_date_rows",
        "incomplete_rows",
        F.expr("stage_rows - incomplete_rows - bars").alias("repeated_rows"),
        F.expr("bars - matched").alias("unmatched_bars"),
        F.expr("fact_rows - matched").alias("extra_facts"),
    )


def star_join(facts: DataFrame, companies: DataFrame, dates: DataFrame) -> DataFrame:
    """Build quotes from stored tables. ``year_num`` comes from the facts to allow file pruning."""
    calendar = dates.drop("year_num", "load_no")
    return (
        facts.drop("load_no").join(calendar, "date_key").join(companies, "company_key")
    )
