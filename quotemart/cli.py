"""Command-line interface. Run with ``python -m quotemart <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.jobs import (
    audit,
    chain,
    extraction,
    profile,
    reports,
    staging,
    warehouse,
)
from quotemart.plans.catalog import discover_queries
from quotemart.session import build_session
from quotemart.sources.database import Database
from quotemart.sources.exports import read_exports
from quotemart.sources.tables import register_views
from quotemart.storage.store import Store
from quotemart.streaming import (
    company_versions,
    load_monitor,
    signal_alerts,
    warehouse_load,
    weekly_bars,
)
from quotemart.streaming.arrivals import FileStreamSource

Arguments = argparse.Namespace

STREAMS = {
    "warehouse": warehouse_load.start,
    "companies": company_versions.start,
    "alerts": signal_alerts.start,
    "weekly-bars": weekly_bars.start,
    "monitor": load_monitor.start,
}


def _run_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract landed source data into the three staging CSVs."""
    extraction.run_extraction(spark, args.landing, args.cache, args.exports)
    extraction.count_exported_records(spark, args.exports).show()


def _run_rebase(spark: SparkSession, args: Arguments) -> None:
    """Apply vendor adjustments to the cached price history; run this before extract."""
    restated_df = extraction.run_rebase(spark, args.landing, args.cache)
    print(f"restated bars: {restated_df.count()}")


def _load_staging(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the staging tables with the typed contents of the staging CSVs."""
    audit_metadata = staging.Audit(args.source_name)
    print(
        *staging.load_staging(spark, args.exports, args.staging, audit_metadata),
        sep="\n",
    )


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Load the staging CSVs into the JDBC database that spark.quotemart.jdbc.url names."""
    files = read_exports(spark, args.exports)
    reject_store = Store(spark, args.rejects)
    print(
        *staging.load_database(files, Database.of_session(spark), reject_store),
        sep="\n",
    )


def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load staging into the star schema."""
    print(
        warehouse.load_warehouse(
            spark, args.staging, args.warehouse, args.date, args.rebuild
        )
    )


def _load_companies(spark: SparkSession, args: Arguments) -> None:
    """Load only the company extract, for a warehouse whose prices are streamed."""
    versions_df = warehouse.load_companies(
        spark, args.staging, args.warehouse, args.date
    )
    print(f"company versions: {versions_df.count()}")


def _run_repair(spark: SparkSession, args: Arguments) -> None:
    """Recompute stored indicators invalidated by late-arriving bars."""
    repaired_df = warehouse.repair_warehouse(spark, args.staging, args.warehouse)
    print(f"repaired facts: {repaired_df.count()}")


def _run_audit(spark: SparkSession, args: Arguments) -> None:
    """Validate a published warehouse against its constraints and column precision limits."""
    print(audit.write_audit(spark, args.warehouse, args.output))


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Extract, stage and load, with a subfolder of the home folder for each stage."""
    layout = chain.PipelineLayout.under(args.home)
    print(chain.run_pipeline(spark, args.landing, layout, args.date, args.rebuild))


def _run_profile(spark: SparkSession, args: Arguments) -> None:
    """Write the data profile of the staging tables."""
    profile.write_profile(spark, args.staging, args.output).show(vertical=True)


def _run_reports(spark: SparkSession, args: Arguments) -> None:
    """Write the standard analytical reports."""
    report_specs = reports.standard_reports(args.chart_symbol, args.chart_years)
    reports.write_reports(spark, args.warehouse, args.output, report_specs).show(
        len(report_specs), False
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Process the Parquet files that arrive in an inbox."""
    source = FileStreamSource(args.inbox, args.files_per_batch, args.interval)
    STREAMS[args.kind](spark, source, args.output).awaitTermination()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run one named query."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args.output)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement against the tables in a folder."""
    register_views(spark, args.tables)
    _write_or_show(spark.sql(args.statement), args.output)


def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List the folders under a published root that its latest version no longer references."""
    print(*Store(spark, args.root).unused_folders(), sep="\n")


def _format_query_list() -> str:
    lines = (
        f"  {name}: {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    return "\n".join(["queries:", *lines])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quotemart", description="A warehouse of daily equity prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    add_job("extract", _run_extract, "landing", "cache", "exports")
    add_job("rebase", _run_rebase, "landing", "cache")
    staging_cmd = add_job("load-staging", _load_staging, "exports", "staging")
    staging_cmd.add_argument("--source-name", default=staging.DEFAULT_SOURCE_NAME)
    add_job("load-database", _load_database, "exports", "rejects")
    companies_cmd = add_job("load-companies", _load_companies, "staging", "warehouse")
    full_load_cmds = (
        add_job("load-warehouse", _load_warehouse, "staging", "warehouse"),
        add_job("run-all", _run_all, "landing", "home"),
    )
    for cmd in (companies_cmd, *full_load_cmds):
        cmd.add_argument(
            "--date", type=date.fromisoformat, default=date.today(), help="run date"
        )
    for cmd in full_load_cmds:
        cmd.add_argument(
            "--rebuild", action="store_true", help="start from empty tables"
        )
    repair_cmd = add_job("repair", _run_repair, "warehouse")
    repair_cmd.add_argument(
        "--staging", metavar="FOLDER", help="needed unless all bars were streamed"
    )
    add_job("audit", _run_audit, "warehouse", "output")
    add_job("profile", _run_profile, "staging", "output")

    report_cmd = add_job("report", _run_reports, "warehouse", "output")
    report_cmd.add_argument("--chart-symbol", required=True)
    report_cmd.add_argument("--chart-years", required=True, type=int, nargs="+")

    stream_cmd = add_job("stream", _run_stream, "inbox", "output")
    stream_cmd.add_argument("kind", choices=STREAMS)
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--interval", help="keep running, such as every '5 minutes'"
    )

    query_cmd = add_job("query", _run_query, "tables")
    sql_cmd = add_job("sql", _sql, "tables")
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.epilog, query_cmd.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    sql_cmd.add_argument("statement")
    for cmd in (query_cmd, sql_cmd):
        cmd.add_argument(
            "--output", metavar="FOLDER", help="write Parquet instead of printing"
        )
    add_job("unused-folders", _list_unused_folders, "root")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(), args)
