"""Read-only data quality checks on a published star schema, using only its stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators import constraints
from quotemart.schemas import DIM_COMPANY, DIM_DATE, FACTS, MAX_INTEGER_DIGITS, Table
from quotemart.session import run_concurrently
from quotemart.sources.tables import read_tables
from quotemart.storage.store import Store

CONSTRAINT_VIOLATIONS = Table("broken_constraints")
MEASURE_PRECISION = Table("measure_precision")
OVERSIZED_MEASURES = Table("oversized_measures")


def audit_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Return all violations reported by :func:`constraints.find_star_schema_violations`."""
    return constraints.find_star_schema_violations(
        *read_tables(spark, root, FACTS, DIM_COMPANY, DIM_DATE)
    )


def check_precision(facts_df: DataFrame, output: Store) -> DataFrame:
    """Write the values that exceed their column's precision, and return a summary per measure."""
    oversized_df = constraints.oversized_measures(
        facts_df, FACTS.key, MAX_INTEGER_DIGITS
    )
    summary_df = constraints.measure_precision(facts_df, MAX_INTEGER_DIGITS)
    write_tasks = [
        lambda: output.replace(MEASURE_PRECISION, summary_df),
        lambda: output.replace(OVERSIZED_MEASURES, oversized_df),
    ]
    return run_concurrently(output.spark, write_tasks)[0]


def write_audit(spark: SparkSession, root: str, output_root: str) -> dict[str, int]:
    """Publish the constraint and precision audits of one snapshot; return each violation count."""
    facts_df, companies_df, dates_df = read_tables(
        spark, root, FACTS, DIM_COMPANY, DIM_DATE
    )
    output = Store(spark, output_root)
    output.replace(
        CONSTRAINT_VIOLATIONS,
        constraints.find_star_schema_violations(facts_df, companies_df, dates_df),
    )
    check_precision(facts_df, output)
    output.publish()
    return {
        table.name: output.read(table).count()
        for table in (CONSTRAINT_VIOLATIONS, OVERSIZED_MEASURES)
    }
