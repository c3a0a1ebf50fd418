"""Key-based operations that emulate ``MERGE``, and other helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prepare_skew_join_lookup(totals: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to potentially skewed data.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come
    directly from a shuffle, and an aggregate that is already partitioned by the key does not.
    """
    return totals.hint("rebalance")


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str, **totals: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. That value must be unique.

    Partial aggregation removes duplicates before the shuffle, however many of them a key has.
    ``totals`` are additional aggregates computed over all rows of each key.
    """
    first_values = (
        F.min_by(name, order_by).alias(name) for name in rows.columns if name not in key
    )
    extra_aggs = (total.alias(name) for name, total in totals.items())
    return (
        rows.groupBy(*key)
        .agg(*first_values, *extra_aggs)
        .select(*rows.columns, *totals)
    )


def find_new_rows(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored``, as in an insert-only merge."""
    return null_safe_join(rows, stored.select(*key), key, "left_anti")


def find_changed_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``columns`` differ in ``incoming``, as in an update-only merge.

    The result holds the incoming values, with the previous ones in ``old_<column>``.
    """
    old = stored.withColumnsRenamed({name: f"old_{name}" for name in columns})
    joined = old.join(incoming.select(*key, *columns), list(key))
    return joined.filter(
        any_of(~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in columns)
    )
