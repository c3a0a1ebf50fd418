"""Maintain the company dimension as an SCD Type 2 table, with one row per company *version*.

A change of name, sector or industry expires the current version and inserts a new one. Exchange,
country and sub-industry are only updated with such a change. Both validity bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.dates import to_yn_flag
from quotemart.functions.text import title_case
from quotemart.operators.merge import find_new_rows, all_not_null, deduplicate_by_key
from quotemart.operators.ordering import with_position
from quotemart.schemas import EARLIEST_DATE, LATEST_DATE, STAGED_OVERVIEWS

TRACKED_COLUMNS = ("company_name", "sector", "industry")
DEFAULT_COUNTRY = "USA"


def has_required_fields() -> Column:
    """Return whether an extract row has all the fields required for a company version."""
    return all_not_null(STAGED_OVERVIEWS.required)


def is_current() -> Column:
    return F.col("is_current") == "Y"


def standardize_extract(extract: DataFrame) -> DataFrame:
    """Normalize an extract to the dimension's format so case-only changes create no new version."""
    return extract.withColumns(
        {
            **{name: title_case(F.col(name)) for name in TRACKED_COLUMNS},
            "exchange": F.upper("exchange"),
            "country": F.coalesce("country", F.lit(DEFAULT_COUNTRY)),
        }
    )


def conform_companies(overviews: DataFrame, components: DataFrame) -> DataFrame:
    """Return one standardized row per symbol, based on its first complete extract row.

    The sub-industry comes from the index constituents; if there are several, the minimum is used.
    """
    companies = standardize_extract(
        deduplicate_by_key(
            overviews.filter(has_required_fields()), ["symbol"], "row_id"
        )
    )
    sub_industries = components.groupBy("symbol").agg(
        F.min("gics_sub_industry").alias("sub_industry")
    )
    return companies.join(sub_industries, "symbol", "left").select(
        "symbol",
        "company_name",
        "exchange",
        "sector",
        "industry",
        "sub_industry",
        "country",
    )


def unused_overviews(overviews: DataFrame) -> DataFrame:
    """Return the extract rows that :func:`conform_companies` drops, each with a ``reason``."""
    used_ids = (
        overviews.filter(has_required_fields())
        .groupBy("symbol")
        .agg(F.min("row_id").alias("row_id"))
    )
    reason = F.when(has_required_fields(), "repeated").otherwise("incomplete")
    return find_new_rows(overviews, used_ids, ["row_id"]).withColumn("reason", reason)


def expire_changed_versions(
    dimension: DataFrame,
    source: DataFrame,
    run_date: date,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Expire current versions that differ from ``source``, as of the day before ``run_date``."""
    incoming = source.select("symbol", F.struct(*tracked_columns).alias("_incoming"))
    has_changed = is_current() & (F.col("_incoming") != F.struct(*tracked_columns))
    expiry_date = F.lit(run_date - timedelta(days=1))
    return (
        dimension.join(incoming, "symbol", "left")
        .withColumns(
            {
                "valid_to": F.when(has_changed, expiry_date).otherwise(
                    F.col("valid_to")
                ),
                "is_current": F.when(has_changed, "N").otherwise(F.col("is_current")),
            }
        )
        .select(*dimension.columns)
    )


def build_new_versions(
    dimension: DataFrame, source: DataFrame, run_date: date
) -> DataFrame:
    """Build a current version, without a surrogate key, for each source symbol that lacks one.

    A symbol's first version is valid from ``EARLIEST_DATE`` so that all historical rows join to it.
    """
    existing_symbols = dimension.groupBy("symbol").agg(
        F.bool_or(is_current()).alias("_has_current")
    )
    is_new_symbol = F.col("_has_current").isNull()
    return (
        source.join(existing_symbols, "symbol", "left")
        .filter(is_new_symbol | ~F.col("_has_current"))
        .select(
            *source.columns,
            F.when(is_new_symbol, F.lit(EARLIEST_DATE))
            .otherwise(F.lit(run_date))
            .alias("valid_from"),
            F.lit(LATEST_DATE).alias("valid_to"),
            F.lit("Y").alias("is_current"),
        )
    )


def assign_surrogate_keys(
    versions: DataFrame, order_by: Sequence[str], dimension: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive ``company_key`` values, starting after the maximum in ``dimension``."""
    key = F.col("position")
    if dimension is not None:
        key += F.coalesce(dimension.agg(F.max("company_key")).scalar(), F.lit(0))
    return with_position(versions, order_by).select(
        key.alias("company_key"), *versions.columns
    )


def apply_scd2_extract(
    dimension: DataFrame,
    source: DataFrame,
    run_date: date,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge a conformed extract into the dimension. Symbols missing from it remain current."""
    existing_versions = expire_changed_versions(
        dimension, source, run_date, tracked_columns
    )
    new_versions = assign_surrogate_keys(
        build_new_versions(existing_versions, source, run_date), ["symbol"], dimension
    )
    return existing_versions.unionByName(new_versions, allowMissingColumns=True)


def validity_end_columns(next_start: Column) -> dict[str, Column]:
    """Derive ``valid_to`` and ``is_current`` from the next version's start date (null if none)."""
    return {
        "valid_to": F.coalesce(F.date_sub(next_start, 1), F.lit(LATEST_DATE)),
        "is_current": to_yn_flag(next_start.isNull()),
    }


def build_versions_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build the full version history from dated snapshots, numbered per symbol by ``version_no``.

    Only the first complete row per symbol and date is used, which also bounds the window size.
    """
    daily = deduplicate_by_key(
        snapshots.filter(has_required_fields()), ["symbol", "snapshot_date"], "row_id"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    attributes = F.struct(*TRACKED_COLUMNS)
    valid_from = F.when(F.col("version_no") == 1, F.lit(EARLIEST_DATE)).otherwise(
        F.col("snapshot_date")
    )
    return (
        standardize_extract(daily)
        .withColumn(
            "_unchanged", attributes.eqNullSafe(F.lag(attributes).over(symbol_window))
        )
        .filter(~F.col("_unchanged"))
        .withColumns(
            {
                "version_no": F.row_number().over(symbol_window),
                "_next_start": F.lead("snapshot_date").over(symbol_window),
            }
        )
        .withColumns(
            {"valid_from": valid_from, **validity_end_columns(F.col("_next_start"))}
        )
        .select(
            "symbol",
            "version_no",
            "company_name",
            "exchange",
            "sector",
            "industry",
            "country",
            "valid_from",
            "valid_to",
            "is_current",
        )
    )
