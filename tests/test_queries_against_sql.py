"""Test each named query against its DuckDB reference SQL, where one exists."""

from __future__ import annotations

from importlib import import_module

import pytest

from quotemart.plans.catalog import discover_queries
from tests.support import assert_same_rows, to_sorted_rows, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in discover_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(result, query, tables, empty_dir):
    expected = run_sql(tables, SQL_BY_QUERY[query])
    assert result.column_names == expected.column_names
    assert_same_rows(to_sorted_rows(result), to_sorted_rows(expected))
    assert result.num_rows > 0 or tables == empty_dir
