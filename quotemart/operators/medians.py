"""Exact medians over entire tables, without a global sort.

The built-in ``median`` collects every distinct value in one task's memory. Here each pass over the
table builds a histogram of bounded size, and the next pass narrows the search to the bin containing
the median. Prices and volumes take two passes; any 64-bit column takes at most four.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.merge import any_of

_BIN_BITS = 16


@dataclass(frozen=True)
class MedianSearchRange:
    """A range of a column's values, and the ranks of its two middle values within that range."""

    low: int
    high: int
    lower_rank: int
    upper_rank: int

    @classmethod
    def of_column(cls, low: int, high: int, count: int) -> MedianSearchRange:
        """Create the initial search range from a column's min, max and non-null count."""
        return cls(low, high, (count + 1) // 2, count // 2 + 1)

    def covers(self, value: Column) -> Column:
        return value.between(self.low, self.high)

    def cell(self, value: Column) -> Column:
        """Return a struct of the histogram bin and the value. The bin is null outside the range."""
        shift = max(0, (self.high - self.low).bit_length() - _BIN_BITS)
        bin_id = F.when(self.covers(value), F.shiftright(value, shift))
        return F.struct(bin_id.alias("bin"), value.alias("value"))


def _find_median_bins(
    df: DataFrame, search_ranges: Mapping[str, MedianSearchRange]
) -> DataFrame:
    """Return the one or two ``bins`` that contain each column's middle values.

    ``place`` is the column's index in ``search_ranges``.
    """
    binned_values = F.array(
        *(
            search_range.cell(F.col(name))
            for name, search_range in search_ranges.items()
        )
    )
    ranks = F.lit(
        [
            [search_range.lower_rank, search_range.upper_rank]
            for search_range in search_ranges.values()
        ]
    )
    bin_size = F.count("*")
    preceding_count = F.col("before")
    target_ranks = F.get(ranks, "place")
    return (
        df.filter(
            any_of(
                search_range.covers(F.col(name))
                for name, search_range in search_ranges.items()
            )
        )
        .select(F.posexplode(binned_values).alias("place", "cell"))
        .select("place", "cell.*")
        .filter(F.col("bin").isNotNull())
        .groupBy("place", "bin")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            bin_size.alias("size"),
            (
                F.sum(bin_size).over(Window.partitionBy("place").orderBy("bin"))
                - bin_size
            ).alias("before"),
        )
        .filter(
            (preceding_count + F.col("size") >= target_ranks[0])
            & (preceding_count < target_ranks[1])
        )
        .groupBy("place")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("low", "high", preceding_count))
            ).alias("bins")
        )
    )


def find_middle_values(
    df: DataFrame, search_ranges: Mapping[str, MedianSearchRange]
) -> dict[str, tuple[int, int]]:
    """Return the two middle values of each integer column in ``search_ranges``.

    The median is their mean. For an odd count the two values are equal.
    """
    middle_values = {}
    while search_ranges:
        current_ranges = list(search_ranges.items())
        median_bins = _find_median_bins(df, search_ranges).collect()
        search_ranges = {}
        for column_index, bins in median_bins:
            (name, search_range), (low, high, preceding_count) = (
                current_ranges[column_index],
                bins[0],
            )
            if len(bins) == 2 or low == high:
                middle_values[name] = (high, bins[-1].low)
            else:
                ranks = (
                    search_range.lower_rank - preceding_count,
                    search_range.upper_rank - preceding_count,
                )
                search_ranges[name] = MedianSearchRange(low, high, *ranks)
    return middle_values
