"""Check that warehouse loads stay within their per-bar shuffle budgets."""

from __future__ import annotations

import random
from datetime import datetime, time
from itertools import accumulate, chain

import pytest

from quotemart.plans.catalog import discover_queries
from quotemart.schemas import (
    DIM_COMPANY,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
)
from tests.support import (
    day,
    overview,
    price,
    to_sorted_rows,
    series,
    version,
    write_tables,
)

SYMBOLS, DAYS = 30, 600
BYTES_PER_BAR = {
    "stream_warehouse_load": 190,
    "fact_incremental_merge": 180,
    "ema_restate": 120,
    "warehouse_rebuild": 85,
    "warehouse_daily_run": 125,
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> tuple[str, list[list]]:
    """Write input tables with two late-arriving bars per symbol.

    Return the table directory and each symbol's expected EMAs in date order.
    """
    rng = random.Random(8)
    symbols = [f"S{i}" for i in range(SYMBOLS)]
    prices, expected_emas = [], []
    for symbol in symbols:
        closes = [rng.randrange(10_000, 1_000_000) / 10_000 for _ in range(DAYS)]
        emas = accumulate(closes, lambda ema, close: 2 / 21 * close + 19 / 21 * ema)
        expected_emas.append([price(ema) for ema in emas])
        for i, row in enumerate(series(closes, symbol, first_day=200)):
            load_date = day(900) if i in (5, 480) else row["trade_date"]
            prices.append(row | {"load_ts": datetime.combine(load_date, time())})
    tables = {
        STAGED_PRICES: sorted(prices, key=lambda row: row["load_ts"]),
        STAGED_OVERVIEWS: [overview(symbol) for symbol in symbols],
        STAGED_COMPONENTS: [],
        DIM_COMPANY: [version(*entry) for entry in enumerate(symbols, 1)],
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables), expected_emas


@pytest.mark.parametrize("name", BYTES_PER_BAR)
def test_load_stays_within_shuffle_budget(
    spark, market, settings, shuffled_bytes, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    (tables_dir, expected_emas), results = market, []
    total_bytes = shuffled_bytes(
        lambda: results.append(discover_queries()[name](spark, tables_dir).toArrow())
    )
    if "last_ema_20" in results[0].column_names:
        assert to_sorted_rows(results[0], "last_ema_20") == sorted(
            (emas[-1],) for emas in expected_emas
        )
    else:
        assert to_sorted_rows(results[0], "ema_20") == sorted(
            zip(chain(*expected_emas))
        )
    assert total_bytes / (SYMBOLS * DAYS) < BYTES_PER_BAR[name]
