"""Extract landed price downloads, API responses and index pages into the three staging CSVs.

Prices and companies also accumulate in a cache, so only new data has to be fetched. Each step
writes to the ``cache`` and ``output`` stores passed to it; the caller is responsible for publishing
them. Invalid records go to ``rejected_*`` tables, and symbols with no data to ``symbols_without_*``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators.merge import (
    find_new_rows,
    prepare_skew_join_lookup,
    deduplicate_by_key,
    union_by_name,
)
from quotemart.operators.profiling import orphan_keys
from quotemart.schemas import (
    API_RESPONSES,
    BAR_COLUMNS,
    DATE,
    DOUBLE,
    INDEX_PAGES,
    PRICE_COLUMNS,
    PRICE_DOWNLOADS,
    PRICE_FILES,
    TEXT,
    WATCHLIST,
    Table,
    build_schema,
)
from quotemart.session import run_concurrently
from quotemart.sources import exports, price_text
from quotemart.sources.index_pages import index_members, parse_pages
from quotemart.sources.overviews import OVERVIEW_SCHEMA, parse_overviews
from quotemart.sources.rejects import filter_accepted, rejected
from quotemart.sources.tables import has_table, load_table
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.store import Store, empty_dataframe

log = logging.getLogger(__name__)

STORED_OVERVIEWS = Table("overviews_json")
REJECTED_LINES = Table("rejected_lines")
REJECTED_DOWNLOADS = Table("rejected_downloads")
REJECTED_RESPONSES = Table("rejected_responses")
REJECTED_PAGES = Table("rejected_pages")
REJECTED_PAYLOADS = Table("rejected_payloads")
SYMBOLS_WITHOUT_PRICES = Table("symbols_without_prices")
SYMBOLS_WITHOUT_COMPANY = Table("symbols_without_company")
VENDOR_BARS = Table("vendor_bars")
ADJUSTMENTS = Table(
    "applied_adjustments",
    build_schema(symbol=TEXT, anchor_date=DATE, downloaded_close=DOUBLE, factor=DOUBLE),
    key=("symbol", "anchor_date", "downloaded_close"),
)


def _distinct_symbols(df: DataFrame) -> DataFrame:
    return prepare_skew_join_lookup(df.select("symbol").distinct())


def _report_missing_symbols(
    output: Store, table: Table, expected_df: DataFrame, actual_df: DataFrame
) -> None:
    """Record watchlist symbols that have no data, logging an error without failing the job."""
    missing_count = output.replace(
        table, orphan_keys(expected_df, actual_df, "symbol")
    ).count()
    output.notes[table.name] = missing_count
    if missing_count:
        log.error(
            "%d %s, listed in %s",
            missing_count,
            table.name.replace("_", " "),
            output.root,
        )


def price_files(cache: Store, archive_df: DataFrame | None = None) -> DataFrame:
    """Return all price files with their ``symbol`` and an ``origin`` rank (lowest takes priority).

    The priority order is published files, then raw ``prices_<symbol>.csv`` files in the cache
    directory, then the files in ``archive_df``. Landed files are re-read on every run, so they can
    be added or appended to at any time. Published files are stored as rows of a Parquet table,
    because millions of small files cannot be listed quickly or replaced atomically.
    """
    raw_files_df = price_text.read_price_files(cache.spark, cache.root)
    source_dfs = [cache.read(PRICE_FILES), raw_files_df]
    if archive_df is not None:
        hashed_dfs = (
            df.withColumn("digest", F.xxhash64("content"))
            for df in (archive_df, raw_files_df)
        )
        source_dfs.append(
            find_new_rows(*hashed_dfs, ["file_name", "digest"]).drop("digest")
        )
    ranked_dfs = (
        df.withColumn("origin", F.lit(origin)) for origin, df in enumerate(source_dfs)
    )
    return price_text.with_symbol(union_by_name(ranked_dfs))


def _get_files_excluding_symbols(
    files_df: DataFrame, symbols_df: DataFrame
) -> DataFrame:
    """Return the highest-priority file, unmodified, for each symbol not in ``symbols_df``."""
    remaining_df = files_df.join(symbols_df, "symbol", "left_anti").select(
        *PRICE_FILES.columns, "origin"
    )
    return deduplicate_by_key(remaining_df, PRICE_FILES.key, "origin").drop("origin")


def extract_prices(
    watchlist_df: DataFrame,
    files_df: DataFrame,
    downloads_df: DataFrame,
    cache: Store,
    output: Store,
) -> DataFrame:
    """Merge :func:`price_files` and downloads for watchlist symbols; export and return the bars."""
    symbols_df = _distinct_symbols(watchlist_df)
    lines_df = price_text.parse_price_files(
        files_df.join(symbols_df, "symbol", "left_semi"), "origin"
    )
    normalized_df = price_text.normalize_bars(
        downloads_df.join(symbols_df, "symbol", "left_semi")
    )
    merged_df = materialize(
        price_text.merge_price_history(lines_df, filter_accepted(normalized_df)),
        "price-history",
    )
    bars_df = filter_accepted(merged_df).select(*BAR_COLUMNS)

    new_cache_df = price_text.render_price_files(bars_df).unionByName(
        _get_files_excluding_symbols(files_df, symbols_df)
    )
    rejected_lines_df = rejected(merged_df).select(
        "symbol", "line_no", "line", "reason"
    )
    run_concurrently(
        cache.spark,
        [
            lambda: cache.replace(PRICE_FILES, new_cache_df),
            lambda: exports.write_export(output, exports.PRICES, bars_df),
            lambda: output.replace(REJECTED_LINES, rejected_lines_df),
            lambda: output.replace(REJECTED_DOWNLOADS, rejected(normalized_df)),
            lambda: _report_missing_symbols(
                output, SYMBOLS_WITHOUT_PRICES, symbols_df, bars_df
            ),
        ],
    )
    return bars_df


def rebase_prices(
    files_df: DataFrame, downloads_df: DataFrame, cache: Store
) -> DataFrame:
    """Apply vendor adjustments to the cached price history and return the restated bars.

    Each adjustment is logged in the same cache version as its result, so it is applied exactly
    once, even if rounding the factor leaves the cached and downloaded closes slightly different.
    """
    valid_downloads_df = filter_accepted(price_text.normalize_bars(downloads_df))
    lines_df = price_text.parse_price_files(
        files_df.join(_distinct_symbols(downloads_df), "symbol"), "origin"
    )
    bars_df = filter_accepted(price_text.merge_price_history(lines_df)).select(
        *BAR_COLUMNS
    )
    bars_df = materialize(bars_df, "price-history")
    factors_df = price_text.compute_adjustment_factors(bars_df, valid_downloads_df)
    applied_df = cache.append(
        ADJUSTMENTS, find_new_rows(factors_df, cache.read(ADJUSTMENTS), ADJUSTMENTS.key)
    )

    adjusted_cols = {name: F.col(name) * F.col("factor") for name in PRICE_COLUMNS}
    restated_df = bars_df.join(applied_df, "symbol").withColumns(adjusted_cols)
    restated_files_df = price_text.render_price_files(restated_df)
    cache.replace(
        PRICE_FILES,
        restated_files_df.unionByName(
            _get_files_excluding_symbols(files_df, applied_df)
        ),
    )
    return restated_df


def read_cached_overviews(cache: Store) -> DataFrame:
    """Read the cached company overviews, which are stored as JSON Lines."""
    if paths := cache.paths(STORED_OVERVIEWS):
        return cache.spark.read.schema(OVERVIEW_SCHEMA).json(paths)
    return empty_dataframe(cache.spark, OVERVIEW_SCHEMA)


def extract_overviews(
    watchlist_df: DataFrame, responses_df: DataFrame, cache: Store, output: Store
) -> DataFrame:
    """Permanently cache each watchlist company's first valid overview; export and return them."""
    key_cols = ["requested_symbol"]
    symbols_df = _distinct_symbols(watchlist_df)
    parsed_df = parse_overviews(responses_df.join(symbols_df, "symbol", "left_semi"))
    parsed_df = materialize(parsed_df, "overviews")
    first_valid_df = deduplicate_by_key(
        filter_accepted(parsed_df).drop("body"), key_cols, "response_id"
    )
    new_overviews_df = find_new_rows(
        first_valid_df, read_cached_overviews(cache), key_cols
    )
    new_overviews_df.write.json(cache.new_folder(STORED_OVERVIEWS, keep_stored=True))

    companies_df = read_cached_overviews(cache).join(
        symbols_df.toDF(*key_cols), key_cols, "left_semi"
    )
    matched_symbols_df = companies_df.select(F.col("requested_symbol").alias("symbol"))
    rejected_responses_df = rejected(parsed_df).select(
        "response_id", *key_cols, "body", "reason"
    )
    run_concurrently(
        cache.spark,
        [
            lambda: exports.write_export(output, exports.OVERVIEWS, companies_df),
            lambda: output.replace(REJECTED_RESPONSES, rejected_responses_df),
            lambda: _report_missing_symbols(
                output, SYMBOLS_WITHOUT_COMPANY, symbols_df, matched_symbols_df
            ),
        ],
    )
    return companies_df


def extract_components(pages_df: DataFrame, output: Store) -> DataFrame:
    """Parse the index constituents from the pages, then export and return them."""
    parsed_df = materialize(parse_pages(pages_df), "index-pages")
    members_df = materialize(index_members(filter_accepted(parsed_df)), "index-members")
    run_concurrently(
        output.spark,
        [
            lambda: exports.write_export(output, exports.COMPONENTS, members_df),
            lambda: output.replace(
                REJECTED_PAGES, rejected(parsed_df).select("page_id", "reason")
            ),
        ],
    )
    return members_df


def extract_vendor_bars(responses_df: DataFrame, output: Store) -> DataFrame:
    """Write and return a second vendor's recent bars, for reconciliation against the cache."""
    lines_df = price_text.parse_price_payloads(responses_df)
    id_cols = ("response_id", "line_no", "symbol")
    bars_df = filter_accepted(lines_df).select(*id_cols, *price_text.LINE_SCHEMA.names)
    rejected_lines_df = rejected(lines_df).select(*id_cols, "line", "reason")
    stored_df, _ = run_concurrently(
        output.spark,
        [
            lambda: output.replace(VENDOR_BARS, bars_df),
            lambda: output.replace(REJECTED_PAYLOADS, rejected_lines_df),
        ],
    )
    return stored_df


def _get_landed_price_files(landing: Store, cache: Store) -> DataFrame:
    archive_df = (
        load_table(landing, PRICE_FILES) if has_table(landing, PRICE_FILES) else None
    )
    return price_files(cache, archive_df)


def run_extraction(
    spark: SparkSession, landing_root: str, cache_root: str, output_root: str
) -> None:
    """Extract all three sources from the tables in ``landing_root``.

    The cache is published first. A run that fails before the exports are published is safe to
    retry, because cached rows take precedence over landed rows.
    """
    landing, cache, output = (
        Store(spark, root) for root in (landing_root, cache_root, output_root)
    )
    source_tables = (WATCHLIST, PRICE_DOWNLOADS, API_RESPONSES, INDEX_PAGES)
    watchlist_df, downloads_df, responses_df, pages_df = (
        load_table(landing, table) for table in source_tables
    )
    files_df = _get_landed_price_files(landing, cache)
    steps = [
        lambda: extract_prices(watchlist_df, files_df, downloads_df, cache, output),
        lambda: extract_overviews(watchlist_df, responses_df, cache, output),
        lambda: extract_components(pages_df, output),
    ]
    with scratch_scope(spark):
        run_concurrently(spark, steps)
    cache.publish()
    output.publish()


def run_rebase(spark: SparkSession, landing_root: str, cache_root: str) -> DataFrame:
    """Run :func:`rebase_prices` on the landed downloads and publish. Call before extraction."""
    landing = Store(spark, landing_root)
    cache = Store(spark, cache_root)
    downloads_df = load_table(landing, PRICE_DOWNLOADS)
    restated_df = rebase_prices(
        _get_landed_price_files(landing, cache), downloads_df, cache
    )
    cache.publish()
    return restated_df


def count_exported_records(spark: SparkSession, output_root: str) -> DataFrame:
    """Count the records in each staging CSV as the staging load reads them, excluding headers."""
    data_row_count = (F.count("*") - F.count_distinct("file")).alias("row_count")
    files_by_export = exports.read_exports(spark, output_root)
    record_dfs = run_concurrently(
        spark, [files.records for files in files_by_export.values()]
    )
    return union_by_name(
        df.agg(F.lit(export.kind).alias("kind"), data_row_count)
        for export, df in zip(files_by_export, record_dfs)
    )
