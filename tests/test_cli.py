from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemart.cli import main
from quotemart.plans.catalog import discover_queries
from quotemart.plans.warehouse_sql import SOURCES_TO_WAREHOUSE
from quotemart.schemas import STAGED_PRICES
from tests.support import run_sql, series, write_tables


def test_end_to_end_from_landing_to_query_results(spark, odd_dir, tmp_path, capsys):
    home_dir, warehouse_dir, result_dir = (
        str(tmp_path / name) for name in ("", "warehouse", "result")
    )
    companies = run_sql(odd_dir, SOURCES_TO_WAREHOUSE).to_pandas()
    fact_count = int(companies["fact_rows"].sum())
    total_volume = int(companies["total_volume"].sum())

    main(["run-all", "--landing", odd_dir, "--home", home_dir, "--date", "2026-06-30"])
    assert f"fact_rows={fact_count}," in capsys.readouterr().out

    main(
        [
            "sql",
            "--tables",
            warehouse_dir,
            "SELECT sum(volume) AS v FROM fact_daily_quote",
        ]
    )
    assert f"|{total_volume}|" in capsys.readouterr().out

    main(
        [
            "sql",
            "--tables",
            f"{home_dir}/exports",
            "SELECT * FROM symbols_without_company",
        ]
    )
    assert "|NOTHING|" in capsys.readouterr().out

    main(
        [
            "query",
            "cumulative_return",
            "--tables",
            warehouse_dir,
            "--output",
            result_dir,
        ]
    )
    assert pq.read_table(result_dir).num_rows == fact_count


def test_stream_processes_available_files_and_stops(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "in", {STAGED_PRICES: series(range(9))})
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream",
            "weekly-bars",
            "--inbox",
            input_dir,
            "--output",
            output_dir,
            "--files-per-batch",
            "1",
        ]
    )
    main(
        [
            "sql",
            "--tables",
            output_dir,
            "SELECT year_num, trading_days AS n FROM weekly_bars",
        ]
    )
    assert sorted(re.findall(r"2024 *\|(\d)", capsys.readouterr().out)) == ["2", "7"]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__[:20]}" in help_text
        for name, query in discover_queries().items()
    )


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        discover_queries()
    )
