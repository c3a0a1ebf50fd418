"""Integrity constraints, written as queries that return violations since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotemart.operators.companies import is_current
from quotemart.operators.facts import join_valid_versions
from quotemart.operators.merge import (
    all_not_null,
    any_of,
    prepare_skew_join_lookup,
    union_by_name,
)
from quotemart.operators.profiling import duplicate_keys
from quotemart.schemas import BAR_KEY, DIM_COMPANY, DIM_DATE, FACTS, Table

FLAG_VALUES = ("Y", "N")


def _explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits the name of each true condition as a row."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.explode(F.array_compact(F.array(*names)))


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by ``column_name``."""
    null_checks = {name: F.col(name).isNull() for name in required_columns}
    return df.filter(~all_not_null(required_columns)).withColumn(
        "column_name", _explode_true_conditions(null_checks)
    )


def is_outside_domain(column: str, allowed_values: Sequence[object]) -> Column:
    """Return whether a column is non-null and not in ``allowed_values``."""
    return ~F.col(column).isin(*allowed_values)


def oversized_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each row once per column over its limit (characters for strings, digits for integers)."""

    def value_length(name: str) -> Column:
        if isinstance(df.schema[name].dataType, StringType):
            return F.length(name)
        return F.length(F.col(name).cast("string")) - (F.col(name) < 0).cast("int")

    size_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            value_length(name).alias("actual_size"),
            F.lit(limit).alias("size_limit"),
        )
        for name, limit in limits.items()
    )
    return (
        df.filter(any_of(value_length(name) > limit for name, limit in limits.items()))
        .select("*", F.inline(F.array(*size_structs)))
        .filter(F.col("actual_size") > F.col("size_limit"))
    )


def _exceeds_precision(name: str, integer_digits: int) -> Column:
    return F.abs(name) >= 10**integer_digits


def oversized_measures(
    df: DataFrame, key_columns: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """Return the key, ``measure`` and ``value`` of each number exceeding its integer digit limit."""
    overflow_checks = {
        name: _exceeds_precision(name, digits) for name, digits in limits.items()
    }
    value = F.coalesce(
        *(F.when(F.col("measure") == name, F.col(name)) for name in limits)
    )
    violations = df.filter(any_of(overflow_checks.values())).withColumn(
        "measure", _explode_true_conditions(overflow_checks)
    )
    return violations.select(
        *key_columns, "measure", value.cast("double").alias("value")
    )


def measure_precision(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Profile each measure against its integer digit limit in a single pass."""
    measure_stats = (
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(digits).alias("whole_digits"),
            F.count(name).alias("checked_values"),
            F.count_if(_exceeds_precision(name, digits)).alias("oversized_values"),
            F.max(F.abs(name)).cast("double").alias("largest_size"),
        )
        for name, digits in limits.items()
    )
    return df.agg(F.array(*measure_stats).alias("measures")).select(
        F.inline("measures")
    )


def _count_violations_per_key(
    table: Table, df: DataFrame, **checks: Column
) -> DataFrame:
    """For each key of a table, count the total ``rows`` and the rows that fail each check."""
    is_duplicate_key = all_not_null(table.key) & (F.count("*") > 1)
    counts = {
        "missing_value": ~all_not_null(table.required),
        "repeated_key": F.lit(False),
    } | checks
    counts = {problem: F.count_if(condition) for problem, condition in counts.items()}
    counts["repeated_key"] = F.when(is_duplicate_key, F.count("*")).otherwise(
        counts["repeated_key"]
    )
    count_columns = (count.alias(problem) for problem, count in counts.items())
    return df.groupBy(*table.key).agg(F.count("*").alias("rows"), *count_columns)


def find_star_schema_violations(
    facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return a ``row_count`` per ``table_name``, ``problem``, ``date_key`` and ``company_key``.

    The problems are ``missing_value``, ``repeated_key`` (including duplicate dates in the date
    dimension), ``unknown_date`` and ``unknown_company`` for facts, and ``bad_flag`` for company
    versions. A row can have several. Facts are scanned once and aggregated by key before any join.
    """
    fact_keys = _count_violations_per_key(FACTS, facts)
    for dim_name, table, dim_df in (
        ("date", DIM_DATE, dates),
        ("company", DIM_COMPANY, companies),
    ):
        (key,) = table.key
        dim_keys = prepare_skew_join_lookup(
            dim_df.select(key, F.lit(True).alias("known")).distinct()
        )
        orphan_count = F.when(
            F.col(key).isNotNull() & F.col("known").isNull(), F.col("rows")
        )
        joined = fact_keys.join(dim_keys, key, "left")
        fact_keys = joined.withColumn(f"unknown_{dim_name}", orphan_count).drop("known")
    flagged_dates = dates.join(
        duplicate_keys(dates, ["full_date"]), "full_date", "left"
    )
    counts_by_table = {
        FACTS: fact_keys,
        DIM_DATE: _count_violations_per_key(
            DIM_DATE, flagged_dates, repeated_key=F.col("occurrences").isNotNull()
        ),
        DIM_COMPANY: _count_violations_per_key(
            DIM_COMPANY,
            companies,
            bad_flag=is_outside_domain("is_current", FLAG_VALUES),
        ),
    }

    def unpivot_violations(table: Table, counts: DataFrame) -> DataFrame:
        problems = [name for name in counts.columns if name not in (*table.key, "rows")]
        unpivoted = counts.unpivot(list(table.key), problems, "problem", "row_count")
        return unpivoted.filter("row_count > 0").withColumn(
            "table_name", F.lit(table.name)
        )

    violations = union_by_name(
        unpivot_violations(*entry) for entry in counts_by_table.items()
    )
    return violations.select(
        "table_name", "problem", "date_key", "company_key", "row_count"
    )


def find_unresolved_bars(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return bars without exactly one valid company version, which a load would drop or duplicate."""
    version_count = F.col("valid_versions")
    known_symbols = companies.select("symbol", F.lit(True).alias("known")).distinct()
    problem = (
        F.when(version_count > 1, "several_versions")
        .when(F.col("known"), "no_valid_version")
        .otherwise("unknown_symbol")
    )
    return (
        join_valid_versions(bars, companies, "left")
        .groupBy(*BAR_KEY, "row_id")
        .agg(F.count("company_key").alias("valid_versions"))
        .filter(version_count != 1)
        .join(known_symbols, "symbol", "left")
        .select(*BAR_KEY, "row_id", version_count, problem.alias("problem"))
    )


def find_version_violations(companies: DataFrame) -> DataFrame:
    """Return one row per company version and ``problem``.

    Versions are compared in start date and key order, excluding inverted ranges. They are first
    aggregated to one row per symbol and start date, so the number of dates bounds the window size.
    """
    key = F.col("company_key")
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid_range = start <= end
    symbol_window = Window.partitionBy("symbol")
    preceding_window = symbol_window.orderBy(start).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats_by_start = companies.groupBy("symbol", "valid_from").agg(
        F.min(F.when(is_valid_range, key)).alias("first_key"),
        F.max(F.max(F.when(is_valid_range, end)))
        .over(preceding_window)
        .alias("covered_until"),
        F.sum(F.count_if(is_current())).over(symbol_window).alias("current_versions"),
        F.max(F.max(key)).over(symbol_window).alias("highest_key"),
    )
    covered_until = F.col("covered_until")
    is_first_key = key == F.col("first_key")
    checks = {
        "missing_value": ~all_not_null(DIM_COMPANY.required),
        "repeated_key": F.col("occurrences").isNotNull(),
        "bad_flag": is_outside_domain("is_current", FLAG_VALUES),
        "inverted": end < start,
        "several_current": is_current() & (F.col("current_versions") > 1),
        "no_current": (F.col("current_versions") == 0) & (key == F.col("highest_key")),
        "overlap": is_valid_range & (~is_first_key | (start <= covered_until)),
        "gap": is_valid_range & is_first_key & (F.datediff(start, covered_until) > 1),
    }
    return (
        companies.join(
            duplicate_keys(companies, DIM_COMPANY.key), "company_key", "left"
        )
        .join(stats_by_start, ["symbol", "valid_from"], "left")
        .select(key, _explode_true_conditions(checks).alias("problem"), "symbol")
    )
