"""The standard profile of the three staging tables, to be read before they are loaded."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators import profiling
from quotemart.operators.bars import deduplicate_bars, has_invalid_value
from quotemart.operators.merge import combine_single_rows
from quotemart.schemas import (
    BAR_KEY,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    Table,
)
from quotemart.session import run_concurrently
from quotemart.sources.tables import load_table
from quotemart.storage.store import Store

# Decimal places of the mean, median and deviation of each numeric field.
PROFILE_PLACES = {
    "open_price": 4,
    "high_price": 5,
    "low_price": 5,
    "close_price": 5,
    "volume": 2,
}


@dataclass
class StagingProfile:
    """The parts of the profile: which operator is applied to which staged columns."""

    staging: Store

    @cached_property
    def prices(self) -> DataFrame:
        return load_table(self.staging, STAGED_PRICES)

    @cached_property
    def overviews(self) -> DataFrame:
        return load_table(self.staging, STAGED_OVERVIEWS)

    @cached_property
    def components(self) -> DataFrame:
        return load_table(self.staging, STAGED_COMPONENTS)

    def value_frequencies(self) -> DataFrame:
        of_prices = profiling.value_frequencies(self.prices, ["symbol"])
        descriptive = ["sector", "exchange", "industry"]
        return of_prices.unionByName(
            profiling.value_frequencies(self.overviews, descriptive)
        )

    def joined_frequencies(self) -> DataFrame:
        pairs = profiling.joined_frequencies(
            self.prices, self.overviews, "symbol", "sector"
        )
        return pairs.withColumnRenamed("pairs", "price_rows")

    def numeric_profile(self) -> DataFrame:
        return profiling.numeric_profile(self.prices, PROFILE_PLACES)

    def group_profile(self) -> DataFrame:
        return profiling.group_profile(self.prices)

    def close_histogram(self) -> DataFrame:
        return profiling.equal_width_histogram(self.prices, "close_price")

    def volume_histogram(self) -> DataFrame:
        return profiling.log_histogram(self.prices, "volume")

    def return_histogram(self) -> DataFrame:
        return profiling.return_histogram(deduplicate_bars(self.prices))

    def duplicate_keys(self) -> DataFrame:
        return profiling.duplicate_keys(self.prices, BAR_KEY)

    def orphan_symbols(self) -> DataFrame:
        return profiling.orphan_keys(self.prices, self.overviews, "symbol")

    def calendar_coverage(self) -> DataFrame:
        return profiling.calendar_coverage(self.prices)

    def hierarchy_counts(self) -> DataFrame:
        return profiling.hierarchy_counts(
            self.overviews, ["sector", "industry"], "companies"
        )

    def candidate_key(self) -> DataFrame:
        return profiling.candidate_key(self.prices, BAR_KEY)

    def invalid_values(self) -> DataFrame:
        rules = {"non_positive_values": has_invalid_value()}
        return profiling.invalid_values(self.prices, rules)

    def time_cardinality(self) -> DataFrame:
        return profiling.time_cardinality(self.prices, "trade_date")

    def symbol_uniqueness(self) -> DataFrame:
        tables = {"overview": self.overviews, "components": self.components}
        counts = (
            profiling.column_uniqueness(rows, "symbol").toDF(
                f"{name}_total", f"{name}_distinct"
            )
            for name, rows in tables.items()
        )
        return combine_single_rows(*counts)

    def summary(self) -> DataFrame:
        return combine_single_rows(
            self.candidate_key(),
            self.orphan_symbols().groupBy().count().toDF("orphan_symbols"),
            self.invalid_values(),
            self.time_cardinality(),
            self.symbol_uniqueness(),
        )


def write_profile(spark: SparkSession, staging: str, output_root: str) -> DataFrame:
    """Publish each part of the profile as a table, in place of the last. Returns the summary."""
    profile = StagingProfile(Store(spark, staging))
    output = Store(spark, output_root)
    parts_and_orders = {
        profile.summary: [],
        profile.numeric_profile: [],
        profile.return_histogram: ["bin"],
        profile.duplicate_keys: [],
        profile.value_frequencies: ["field", F.desc("abs_freq")],
        profile.joined_frequencies: [F.desc("price_rows")],
        profile.group_profile: [F.asc_nulls_last("symbol")],
        profile.close_histogram: [F.asc_nulls_last("bin")],
        profile.volume_histogram: [F.asc_nulls_last("log10_bin")],
        profile.orphan_symbols: [],
        profile.calendar_coverage: [F.asc_nulls_last("approx_coverage")],
        profile.hierarchy_counts: ["g_sector", "sector", "g_industry", "industry"],
    }

    def write(part: Callable[[], DataFrame], order: list[Column | str]) -> DataFrame:
        return output.replace(
            Table(part.__name__), part().orderBy(*order) if order else part()
        )

    writes = [partial(write, *entry) for entry in parts_and_orders.items()]
    summary, *_ = run_concurrently(spark, writes)
    output.publish()
    return summary
