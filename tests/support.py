"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quotemart.operators.facts import derive_quotes
from quotemart.schemas import (
    DIM_COMPANY,
    EARLIEST_DATE,
    LATEST_DATE,
    PRICE_COLUMNS,
    STAGED_PRICES,
    Table,
)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def price(value: object) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_bar(
    symbol: str | None, trade_date: date | None, close: object, **overrides: object
) -> dict:
    prices = dict.fromkeys(PRICE_COLUMNS, price(close))
    return {
        "symbol": symbol,
        "trade_date": trade_date,
        **prices,
        "volume": 100,
        **overrides,
    }


def series(
    closes: Iterable[object], symbol: str = "AAA", first_day: int = 1
) -> list[dict]:
    return [
        make_bar(symbol, day(day_number), close)
        for day_number, close in enumerate(closes, first_day)
    ]


def overview(symbol: str | None, **overrides: object) -> dict:
    return {
        "symbol": symbol,
        "company_name": "ACME-WEST INC",
        "sector": "ENERGY",
        **overrides,
    }


def version(key: int, symbol: str, **overrides: object) -> dict:
    return {
        "company_key": key,
        "symbol": symbol,
        "company_name": "Acme-West Inc",
        "sector": "Energy",
        "valid_from": EARLIEST_DATE,
        "valid_to": LATEST_DATE,
        "is_current": "Y",
        **overrides,
    }


def make_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``.

    Omitted values are null, except that a leading ID column defaults to the 1-based row number.
    """
    first_column = table.columns[0]
    if first_column.endswith("_id"):
        rows = [
            {first_column: row_number, **row} for row_number, row in enumerate(rows, 1)
        ]
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(tables_dir: Path, tables: dict[Table, Sequence[dict]]) -> str:
    tables_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), tables_dir / f"{table.name}.parquet"
        )
    return str(tables_dir)


def quotes(
    spark: SparkSession, bars: Sequence[dict], **attributes: object
) -> DataFrame:
    """Derive quotes from ``bars`` using one company version per symbol."""
    symbols = sorted({row["symbol"] for row in bars})
    versions = [
        version(key, symbol, **attributes) for key, symbol in enumerate(symbols, 1)
    ]
    return derive_quotes(
        make_dataframe(spark, STAGED_PRICES, bars),
        make_dataframe(spark, DIM_COMPANY, versions),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def to_sorted_rows(result: DataFrame | pa.Table, *column_names: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in column_names or table.column_names))
    )


def group_files_by_value(column_name: str, df: DataFrame) -> dict[object, list[str]]:
    """Map each value of a column to the files that contain it."""
    grouped = df.select(column_name, F.input_file_name().alias("file")).groupBy(
        column_name
    )
    return dict(grouped.agg(F.sort_array(F.collect_set("file"))).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order.

    The tolerance for doubles allows floating-point error but not a different rounded digit.
    """

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12) if both_doubles else left == right
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
    assert len(actual) == len(expected)


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for file in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def read_stored_rows(tables_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table.name}.parquet").to_pylist()
