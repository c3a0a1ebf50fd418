"""DuckDB reference SQL for price and company ingestion.

Plain SQL cannot parse quoted CSV or HTML, so the tests check those against Python's own parsers.
"""

_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _parse_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
                THEN try_cast({expr} AS DATE) END"""


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _parse_price(field_index: int) -> str:
    price_expr = _finite_or_null(f"try_cast(f[{field_index}] AS DOUBLE)")
    return f"CASE WHEN regexp_full_match(f[{field_index}], {_NUMBER_PATTERN}) THEN {price_expr} END"


def _parse_bars_cte(cte_name: str, source_query: str) -> str:
    """Build CTEs that parse bars from a query returning ``symbol``, ``response_id`` and CSV ``text``."""
    return f"""{cte_name}_lines AS (
    SELECT symbol, response_id, generate_subscripts(lines, 1) AS line_no,
           string_split(rtrim(unnest(lines), chr(13)), ',') AS f
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM ({source_query}))
), {cte_name} AS (
    SELECT response_id, line_no, symbol, {_parse_date("f[1]")} AS trade_date,
           {_parse_price(2)} AS open_price, {_parse_price(3)} AS high_price,
           {_parse_price(4)} AS low_price, {_parse_price(5)} AS close_price,
           CASE WHEN regexp_full_match(f[6], {_NUMBER_PATTERN})
                     AND try_cast(f[6] AS DECIMAL(38, 19)) % 1 = 0
                THEN try_cast(try_cast(f[6] AS DECIMAL(38, 19)) AS BIGINT) END AS volume,
           f[5] AS close_text
    FROM {cte_name}_lines WHERE line_no > 1 AND len(f) = 6 AND trade_date IS NOT NULL
)"""


CACHED_BARS = _parse_bars_cte(
    "cached_bars",
    """SELECT file_name[8:-5] AS symbol, 0 AS response_id, content AS text FROM price_files
       WHERE starts_with(file_name, 'prices_') AND ends_with(file_name, '.csv')""",
)
VENDOR_BARS = _parse_bars_cte(
    "vendor_bars",
    r"""SELECT symbol, response_id, body AS text FROM api_responses
        WHERE endpoint = 'daily' AND NOT regexp_matches(body, '^\s*\{')""",
)
_BAR_COLUMNS = (
    "symbol, trade_date, open_price, high_price, low_price, close_price, volume"
)
_DOWNLOADED_BARS = f"""downloaded_bars AS (
    SELECT row_id, symbol, {_parse_date("left(bar_time, 10)")} AS trade_date,
           {_finite_or_null("open_price")} AS open_price, {_finite_or_null("high_price")} AS high_price,
           {_finite_or_null("low_price")} AS low_price, {_finite_or_null("close_price")} AS close_price, volume
    FROM price_downloads WHERE trade_date IS NOT NULL
)"""
PRICE_HISTORY = f"""{CACHED_BARS}, {_DOWNLOADED_BARS}, price_history AS (
    SELECT {_BAR_COLUMNS} FROM (
        SELECT {_BAR_COLUMNS}, 1 AS priority, line_no AS nth FROM cached_bars
        UNION ALL SELECT {_BAR_COLUMNS}, 2, row_id FROM downloaded_bars
    ) WHERE symbol IN (SELECT symbol FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY priority, nth) = 1
)"""
FIRST_OVERVIEWS = """objects AS (
    SELECT symbol AS requested_symbol, response_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM api_responses WHERE endpoint = 'overview' AND symbol IN (SELECT symbol FROM watchlist)
), first_overviews AS (
    SELECT requested_symbol, response_id,
           j ->> '$.Symbol' AS symbol, j ->> '$.Name' AS company_name,
           j ->> '$.Exchange' AS exchange, j ->> '$.Sector' AS sector,
           j ->> '$.Industry' AS industry, j ->> '$.Country' AS country,
           j ->> '$.MarketCapitalization' AS market_cap, j ->> '$.Description' AS description
    FROM objects WHERE (j ->> '$.Symbol') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY requested_symbol ORDER BY response_id) = 1
)"""

READ_PRICE_HISTORY = (
    f"WITH {CACHED_BARS} SELECT line_no, {_BAR_COLUMNS} FROM cached_bars"
)

NORMALIZE_BARS = f"WITH {_DOWNLOADED_BARS} SELECT * FROM downloaded_bars"

PARSE_PRICE_PAYLOADS = (
    f"WITH {VENDOR_BARS} SELECT response_id, line_no, {_BAR_COLUMNS} FROM vendor_bars"
)

EXTRACT_PRICES = f"WITH {PRICE_HISTORY} SELECT * FROM price_history"

EXTRACT_OVERVIEWS = f"WITH {FIRST_OVERVIEWS} SELECT * FROM first_overviews"

PENDING_RANGES = f"""WITH {CACHED_BARS}
SELECT symbol, max(trade_date) AS last_date,
       CASE WHEN last_date < DATE '2026-06-30' THEN 'resume'
            WHEN last_date IS NULL THEN 'full' ELSE 'none' END AS fetch_mode,
       CASE WHEN fetch_mode = 'resume' THEN last_date + 1 END AS start_date
FROM watchlist LEFT JOIN cached_bars USING (symbol) GROUP BY symbol"""

REBASE_PRICE_CACHE = f"""WITH {CACHED_BARS}, {_DOWNLOADED_BARS}, cached AS (
    SELECT * FROM cached_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_no) = 1
), fetched AS (
    SELECT * FROM downloaded_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id) = 1
), anchors AS (
    SELECT symbol, trade_date AS anchor_date,
           floor(1e6 * f.close_price / c.close_price + 0.50000001) / 1e6 AS factor
    FROM cached c JOIN fetched f USING (symbol, trade_date)
    WHERE c.close_price > 0 AND f.close_price > 0
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
)
SELECT symbol, trade_date, anchor_date, factor,
       open_price * factor AS open_price, high_price * factor AS high_price,
       low_price * factor AS low_price, close_price * factor AS close_price
FROM cached JOIN anchors USING (symbol) WHERE factor <> 1"""
