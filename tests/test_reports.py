"""Test the reports against hand-computed results, and the job that writes them."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemart.jobs.reports import standard_reports, write_reports
from quotemart.jobs.warehouse import (
    create_warehouse,
    extend_calendar,
    load_warehouse,
    merge_facts,
)
from quotemart.operators import rollups
from quotemart.plans import reports
from quotemart.plans.warehouse_sql import LOAD_COUNTS
from quotemart.schemas import DIM_COMPANY, STAGED_OVERVIEWS, STAGED_PRICES, Table
from tests.support import (
    columns,
    day,
    quotes,
    to_sorted_rows,
    series,
    version,
)


def test_rollup_subtotal_is_weighted_by_row_count(spark):
    quotes_df = quotes(spark, series([1, 1, 1]) + series([5], "BBB"))
    totals_df = rollups.monthly_rollup(quotes_df).filter("g_symbol = 1")
    assert to_sorted_rows(totals_df, "year", "month", "avg_close") == [
        ("(ALL)", "(ALL)", 2.0),
        ("2024", "(ALL)", 2.0),
        ("2024", "01", 2.0),
    ]
