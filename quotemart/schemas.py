"""Definitions of every table the library reads or writes. Input schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 4)
PRICE_RANGE = DecimalType(13, 4)
MONEY = DecimalType(30, 2)
MARKET_CAP = DecimalType(20, 0)

# Sentinel dates for open-ended SCD2 validity ranges.
EARLIEST_DATE = date(1900, 1, 1)
LATEST_DATE = date(9999, 12, 31)

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema and constraints.

    ``key`` is the primary key, ``required`` columns must be populated for a row to be loaded into
    the warehouse, and ``sizes`` gives the maximum string length or number of digits per column.
    ``partition`` is the partition column, which must be derivable from the key. A table without a
    ``schema`` keeps whatever columns are written to it.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sizes: dict[str, int] = field(default_factory=dict)
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


BAR_TYPES = {**dict.fromkeys(PRICE_COLUMNS, PRICE), "volume": LONG}
_COMPANY_TYPES = dict.fromkeys(
    ("symbol", "company_name", "exchange", "sector", "industry", "country"), TEXT
)

# Landing tables.

WATCHLIST = Table("watchlist", build_schema(symbol=TEXT, added_on=DATE))
PRICE_FILES = Table(
    "price_files", build_schema(file_name=TEXT, content=TEXT), key=("file_name",)
)
PRICE_DOWNLOADS = Table(
    "price_downloads",
    build_schema(
        row_id=LONG,
        symbol=TEXT,
        bar_time=TEXT,
        **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
        volume=LONG,
    ),
)
API_RESPONSES = Table(
    "api_responses",
    build_schema(
        response_id=LONG,
        endpoint=TEXT,
        symbol=TEXT,
        fetched_at=TIMESTAMP_NTZ,
        body=TEXT,
    ),
)
INDEX_PAGES = Table(
    "index_pages", build_schema(page_id=LONG, fetched_at=TIMESTAMP_NTZ, html=TEXT)
)
STAGING_FILES = Table(
    "staging_files", build_schema(file_id=LONG, kind=TEXT, content=TEXT)
)

# Staging tables. Constraints are not enforced here; ``row_id`` increases in arrival order.

STAGED_PRICES = Table(
    "stg_daily_prices",
    build_schema(
        row_id=LONG,
        symbol=TEXT,
        trade_date=DATE,
        **BAR_TYPES,
        load_ts=TIMESTAMP_NTZ,
        source_name=TEXT,
    ),
    required=BAR_COLUMNS,
    sizes={"symbol": 10, "volume": 15, "source_name": 50},
)
STAGED_OVERVIEWS = Table(
    "stg_company_overview",
    build_schema(
        row_id=LONG,
        **_COMPANY_TYPES,
        market_cap=MARKET_CAP,
        description=TEXT,
        load_ts=TIMESTAMP_NTZ,
    ),
    required=("symbol", "company_name", "sector"),
    sizes={
        "symbol": 10,
        "company_name": 200,
        "exchange": 20,
        "sector": 100,
        "industry": 150,
        "country": 50,
        "description": 4000,
    },
)
STAGED_COMPONENTS = Table(
    "stg_index_components",
    build_schema(
        symbol=TEXT,
        security_name=TEXT,
        gics_sector=TEXT,
        gics_sub_industry=TEXT,
        hq_location=TEXT,
        date_added=TEXT,
        cik=TEXT,
        founded=TEXT,
        load_ts=TIMESTAMP_NTZ,
    ),
    sizes={
        "symbol": 10,
        "security_name": 200,
        "gics_sector": 100,
        "gics_sub_industry": 150,
        "hq_location": 150,
        "date_added": 20,
        "cik": 10,
        "founded": 30,
    },
)
OVERVIEW_SNAPSHOTS = Table(
    "overview_snapshots",
    build_schema(row_id=LONG, snapshot_date=DATE, **_COMPANY_TYPES),
)

# Star schema. ``load_no`` is the warehouse version that inserted a row, and
# ``ema_unrounded`` lets an incremental load resume the EMA from any fact row.

DIM_DATE = Table(
    "dim_date",
    build_schema(
        date_key=INT,
        full_date=DATE,
        day_of_month=INT,
        day_name=TEXT,
        day_of_week=INT,
        week_of_year=INT,
        month_num=INT,
        month_name=TEXT,
        quarter_num=INT,
        year_num=INT,
        is_month_end=TEXT,
        is_year_end=TEXT,
        load_no=INT,
    ),
    key=("date_key",),
    required=(
        "date_key",
        "full_date",
        "day_of_month",
        "day_name",
        "day_of_week",
        "week_of_year",
        "month_num",
        "month_name",
        "quarter_num",
        "year_num",
        "is_month_end",
        "is_year_end",
    ),
)
DIM_COMPANY = Table(
    "dim_company",
    build_schema(
        company_key=LONG,
        symbol=TEXT,
        company_name=TEXT,
        exchange=TEXT,
        sector=TEXT,
        industry=TEXT,
        sub_industry=TEXT,
        country=TEXT,
        valid_from=DATE,
        valid_to=DATE,
        is_current=TEXT,
    ),
    key=("company_key",),
    required=(
        "company_key",
        "symbol",
        "company_name",
        "sector",
        "valid_from",
        "valid_to",
        "is_current",
    ),
)
FACTS = Table(
    "fact_daily_quote",
    build_schema(
        date_key=INT,
        company_key=LONG,
        **BAR_TYPES,
        traded_value=MONEY,
        daily_return_pct=DOUBLE,
        intraday_range=PRICE_RANGE,
        sma_20=PRICE,
        ema_20=PRICE,
        volatility_20=DOUBLE,
        ema_unrounded=DOUBLE,
        load_no=INT,
        year_num=INT,
    ),
    key=("company_key", "date_key"),
    required=("date_key", "company_key", *BAR_VALUE_COLUMNS),
    partition="year_num",
)

# Maximum digits before the decimal point in the declared column of each derived measure.
MAX_INTEGER_DIGITS = {
    "traded_value": 18,
    "daily_return_pct": 6,
    "intraday_range": 8,
    "volatility_20": 6,
}

# Quarantine tables: staged rows that a batch load did not turn into facts, and streamed rows that
# were not complete bars.
UNUSED_PRICES = Table(
    "unused_prices", StructType([*STAGED_PRICES.schema, StructField("reason", TEXT)])
)
INCOMPLETE_PRICES = Table("incomplete_prices", STAGED_PRICES.schema)

# All bars received by a streaming warehouse, including those with no matching company.
PRICE_HISTORY = Table(
    "price_history",
    build_schema(symbol=TEXT, trade_date=DATE, **BAR_TYPES, year_num=INT),
    key=BAR_KEY,
    partition="year_num",
)

STAGING_TABLES = (STAGED_PRICES, STAGED_OVERVIEWS, STAGED_COMPONENTS)
WAREHOUSE_TABLES = (DIM_DATE, DIM_COMPANY, FACTS)
