"""Extraction tests using the synthetic, deliberately corrupted sources in ``tests.odd_market``."""

from __future__ import annotations

import csv
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import quote

import pytest

from quotemart.jobs import extraction
from quotemart.schemas import (
    API_RESPONSES,
    INDEX_PAGES,
    PRICE_DOWNLOADS,
    PRICE_FILES,
    WATCHLIST,
    Table,
)
from quotemart.sources import price_text
from quotemart.sources.tables import read_table
from quotemart.storage.store import Store
from tests.support import (
    make_dataframe,
    sort_rows,
    to_sorted_rows,
    read_stored_rows,
    write_tables,
)


class FirstTableParser(HTMLParser):
    """Extract cell text from a page's first table using the standard library HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.rows = []
        self.tables = 0
        self.in_table = False
        self.in_cell = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
            self.in_table = self.tables == 1
        elif self.in_table and tag == "tr":
            self.rows.append([])
        elif self.in_table and tag == "td":
            self.rows[-1].append("")
            self.in_cell = True
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.in_table &= tag != "table"
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def parse_expected_members(tables_dir: str) -> list[tuple]:
    members = []
    for page in read_stored_rows(tables_dir, INDEX_PAGES):
        rows = [row for row in FirstTableParser(page["html"] or "").rows if row]
        if all(len(row) == 8 for row in rows):
            members += [
                (
                    page["page_id"],
                    row_number,
                    *(" ".join(cell.split()) or None for cell in row),
                )
                for row_number, row in enumerate(rows, 1)
            ]
    return sort_rows(members)


def write_price_files(tables_dir: str, output_dir: Path) -> str:
    output_dir.mkdir()
    for file in read_stored_rows(tables_dir, PRICE_FILES):
        (output_dir / quote(file["file_name"], safe="")).write_bytes(
            file["content"].encode()
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def two_runs(spark, odd_dir, tmp_path_factory) -> list[tuple[Store, Store]]:
    """Run extraction twice and return the cache and output stores after each run.

    The cache starts as a plain directory of price files.
    """
    base_dir = tmp_path_factory.mktemp("extraction")
    cache_dir = write_price_files(odd_dir, base_dir / "cache")
    output_dir = str(base_dir / "output")
    states = []
    for _ in range(2):
        extraction.run_extraction(spark, odd_dir, cache_dir, output_dir)
        states.append((Store(spark, cache_dir), Store(spark, output_dir)))
    return states


def test_cache_is_rewritten_newest_first_and_keeps_files_not_on_watchlist(two_runs):
    files = dict(two_runs[0][0].read(PRICE_FILES).collect())
    assert files["prices_NEW.csv"] == (
        "timestamp,open,high,low,close,volume\n"
        "2026-06-30,,,,,5\n"
        "2026-06-29,,,,,5\n"
        "2026-06-26,12.34565,12.34565,12.34565,12.34565,5\n"
    )
    assert files["prices_aaa.csv"] == "h\n2026-06-29,1,1,1,1,1\n"
    assert "prices_UNWATCHED.csv" not in files


def test_invalid_records_are_rejected_with_reason(two_runs):
    output_store = two_runs[0][1]

    def count_reasons(table: Table) -> Counter:
        return Counter(row.reason for row in output_store.read(table).collect())

    assert count_reasons(extraction.REJECTED_LINES) == {
        "bad_date": 4,
        "wrong_field_count": 2,
    }
    assert count_reasons(extraction.REJECTED_DOWNLOADS) == {"bad_date": 2}
    assert count_reasons(extraction.REJECTED_PAGES) == {
        "no_html": 1,
        "no_table": 2,
        "wrong_cell_count": 1,
    }
    assert count_reasons(extraction.REJECTED_RESPONSES) == {
        "no_body": 1,
        "no_symbol": 3,
        "not_a_json_object": 9,
    }
    without_prices_df = output_store.read(extraction.SYMBOLS_WITHOUT_PRICES)
    assert to_sorted_rows(without_prices_df) == [("BLANK",), ("HEADER",), ("NOTHING",)]
    assert to_sorted_rows(output_store.read(extraction.SYMBOLS_WITHOUT_COMPANY)) == [
        ("NOTHING",)
    ]
    assert output_store.notes == {
        "symbols_without_prices": 3,
        "symbols_without_company": 1,
    }


def test_cached_company_is_not_refreshed(spark, two_runs, tmp_path):
    response = {
        "endpoint": "overview",
        "symbol": "NEW",
        "body": '{"Symbol": "NEW", "Name": "X"}',
    }
    companies_df = extraction.extract_overviews(
        make_dataframe(spark, WATCHLIST, [{"symbol": "NEW"}]),
        make_dataframe(spark, API_RESPONSES, [response]),
        Store(spark, two_runs[0][0].root),
        Store(spark, str(tmp_path)),
    )
    assert to_sorted_rows(companies_df, "symbol", "company_name") == [("NEW", "ACME")]


def test_invalid_vendor_payloads_are_rejected(spark, odd_dir, tmp_path):
    output_store = Store(spark, str(tmp_path))
    extraction.extract_vendor_bars(
        read_table(spark, odd_dir, API_RESPONSES), output_store
    )
    assert Counter(
        row.reason for row in output_store.read(extraction.REJECTED_PAYLOADS).collect()
    ) == {
        "error_response": 1,
        "no_body": 1,
        "bad_date": 4,
        "wrong_field_count": 2,
    }


def make_price_file(symbol: str, closes: dict[int, float]) -> dict:
    lines = (f"2026-06-{day:02},{f'{close},' * 4}7\n" for day, close in closes.items())
    content = f"{price_text.HEADER}\n{''.join(lines)}"
    return {"file_name": f"prices_{symbol}.csv", "content": content}


def test_price_adjustment_is_idempotent_despite_rounding_error(spark, tmp_path):
    files = [
        make_price_file("SPLIT", {2: 3e6, 1: 6e6}),
        make_price_file("SAME", {2: 5}),
    ]
    closes = {"SPLIT": 1e5, "SAME": 5.0}
    downloads = [
        {
            "symbol": symbol,
            "bar_time": "2026-06-02 00:00:00+09:00",
            "close_price": close,
        }
        for symbol, close in closes.items()
    ]
    landing_dir = write_tables(
        tmp_path / "landing", {PRICE_FILES: files, PRICE_DOWNLOADS: downloads}
    )
    cache_dir = str(tmp_path / "cache")
    expected_files = [
        files[1],
        make_price_file("SPLIT", {2: 3e6 * 0.033333, 1: 6e6 * 0.033333}),
    ]
    for expected_factors in ([(0.033333,)] * 2, []):
        assert (
            to_sorted_rows(
                extraction.run_rebase(spark, landing_dir, cache_dir), "factor"
            )
            == expected_factors
        )
        cached_files = to_sorted_rows(Store(spark, cache_dir).read(PRICE_FILES))
        assert cached_files == [tuple(file.values()) for file in expected_files]
