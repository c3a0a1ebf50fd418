"""The standard analytical reports, all computed from a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators import correlation, patterns, rollups, sectors, timeseries
from quotemart.operators.companies import is_current
from quotemart.operators.merge import union_by_name
from quotemart.operators.sizing import estimate_task_count
from quotemart.schemas import FACTS, Table
from quotemart.session import run_concurrently
from quotemart.sources.tables import load_quotes
from quotemart.storage.scratch import (
    COMPACT,
    materialize,
    released_shuffles,
    scratch_scope,
)
from quotemart.storage.store import Store

_MIN_ROWS_PER_PASS = 4_000_000
_MAX_PASSES = 8


@dataclass(frozen=True)
class Report:
    """A report definition: an operator on quotes, its sort order and the company versions it reads.

    A report that can be much larger than its input also sets ``level``, a low-cardinality, non-null
    numeric column that ascends with the sort order. It is then sorted one level range at a time.
    """

    operator: Callable[[DataFrame], DataFrame]
    order: Sequence[Column | str]
    current_only: bool = True
    level: Column | None = None


def standard_reports(
    chart_symbol: str, chart_years: Sequence[int]
) -> dict[str, Report]:
    """Return the report definitions by name, slowest first. Subtotals sort after detail rows."""
    daily_order = ("symbol", "full_date")
    level = F.col("total_level")
    sma_chart = partial(timeseries.sma_slice, symbol=chart_symbol, years=chart_years)
    return {
        "sector_momentum": Report(
            sectors.sector_momentum, ["sector", "full_date", "symbol"]
        ),
        "return_correlation": Report(
            correlation.return_correlation,
            [F.abs("correlation").desc_nulls_first(), "symbol_a", "symbol_b"],
            level=-F.coalesce(F.abs("correlation"), F.lit(2.0)),
        ),
        "return_quartiles": Report(
            sectors.return_quartiles,
            ["year_num", F.desc("quartile"), F.desc("avg_return")],
        ),
        "sector_ranking": Report(
            sectors.sector_ranking, ["sector", "sector_rank", "symbol"]
        ),
        "cumulative_return": Report(
            timeseries.cumulative_return, daily_order, current_only=False
        ),
        "sma_slice": Report(sma_chart, daily_order, current_only=False),
        "monthly_rollup": Report(
            rollups.monthly_rollup,
            ["g_year", "year", "g_month", "month", "g_symbol", "symbol"],
            current_only=False,
        ),
        "year_over_year": Report(
            timeseries.year_over_year, ["symbol", "year_num"], current_only=False
        ),
        "company_summary": Report(
            timeseries.company_summary, ["sector", "symbol"], current_only=False
        ),
        "best_worst_quarter": Report(
            timeseries.best_worst_quarter, ["symbol", "quarter"]
        ),
        "rolling_high_low": Report(timeseries.rolling_high_low, daily_order),
        "quarterly_volatility": Report(
            timeseries.quarterly_volatility, ["symbol", "year_num", "quarter_num"]
        ),
        "max_drawdown": Report(
            timeseries.max_drawdown, ["max_drawdown_pct", "symbol", "max_drawdown_date"]
        ),
        "bullish_streaks": Report(patterns.bullish_streaks, ["symbol", "start_date"]),
        "bearish_streaks": Report(patterns.bearish_streaks, ["symbol", "start_date"]),
        "v_recoveries": Report(patterns.v_recoveries, ["symbol", "decline_start"]),
        "golden_cross": Report(patterns.golden_cross, ["symbol", "cross_date"]),
        "death_cross": Report(patterns.death_cross, ["symbol", "cross_date"]),
        "gap_ups": Report(patterns.gap_ups, ["symbol", "gap_date"]),
        "volume_rollup": Report(
            rollups.volume_rollup,
            [level == 3, "sector", level == 2, "symbol", level, "year"],
        ),
        "sector_year_cube": Report(
            rollups.sector_year_cube, ["g_sector", "sector", "g_year", "year"]
        ),
    }


def _split_into_passes(df: DataFrame, level: Column) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows and row count of each level range, in order. Empty input yields one pass."""
    level_counts = sorted(df.groupBy(level).count().collect())
    target_rows = max(
        _MIN_ROWS_PER_PASS, sum(count for _, count in level_counts) / _MAX_PASSES
    )
    remaining_df, rows_in_pass = df, 0
    for value, count in level_counts:
        if rows_in_pass >= target_rows:
            yield remaining_df.filter(level < value), rows_in_pass
            remaining_df = df.filter(level >= value)
            rows_in_pass = 0
        rows_in_pass += count
    yield remaining_df, rows_in_pass


def _write_in_passes(
    output: Store, table: Table, df: DataFrame, report: Report
) -> DataFrame:
    """Sort and write in passes, since shuffle data takes many times the space of stored data."""
    materialized_df = materialize(df, table.name, **COMPACT)
    output_dir = output.new_folder(table)
    for pass_no, (pass_df, row_count) in enumerate(
        _split_into_passes(materialized_df, report.level)
    ):
        partitioned_df = pass_df.repartitionByRange(
            estimate_task_count(output.spark, row_count), *report.order
        )
        writer = partitioned_df.sortWithinPartitions(*report.order).write.options(
            **COMPACT
        )
        writer.option("mapreduce.output.basename", f"part-{pass_no:02d}").parquet(
            output_dir, "append"
        )
    return output.read(table)


def write_reports(
    spark: SparkSession,
    warehouse_root: str,
    output_root: str,
    reports: dict[str, Report],
) -> DataFrame:
    """Publish each report as a table and return the row counts.

    Reading a table's files in name order gives its rows in the report's sort order.
    """
    source = Store(spark, warehouse_root)
    output = Store(spark, output_root)

    def write_report(quotes: DataFrame, name: str, report: Report) -> DataFrame:
        report_df = report.operator(
            quotes.filter(is_current()) if report.current_only else quotes
        )
        if report.level is None:
            written_df = output.replace(Table(name), report_df.orderBy(*report.order))
        else:
            written_df = _write_in_passes(output, Table(name), report_df, report)
        return written_df.agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    with scratch_scope(spark), released_shuffles(spark):
        quotes = load_quotes(source)
        if not source.has(FACTS):
            quotes = materialize(quotes, "quotes", **COMPACT)
        counts = run_concurrently(
            spark, [partial(write_report, quotes, *entry) for entry in reports.items()]
        )
    output.notes["warehouse_version"] = source.version
    output.publish()
    return union_by_name(counts)
