"""DuckDB reference SQL for the data quality checks."""

from quotemart.plans.ingestion_sql import CACHED_BARS, VENDOR_BARS
from quotemart.plans.shared_sql import ALL_FACTS, BARS
from quotemart.schemas import (
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    STAGING_TABLES,
    MAX_INTEGER_DIGITS,
)

CHECK_REQUIRED_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, row_id, '{column}' AS column_name
FROM {table.name} WHERE {column} IS NULL"""
    for table in (STAGED_PRICES, STAGED_OVERVIEWS)
    for column in table.required
)

_DIGITS = "CAST(abs(CAST(volume AS HUGEINT)) AS VARCHAR)"
CHECK_CAPACITY = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name,
       {"row_id" if "row_id" in table.columns else "NULL"} AS row_id, symbol,
       '{column}' AS column_name,
       length({_DIGITS if column == "volume" else column}) AS actual_size,
       {limit} AS size_limit
FROM {table.name} WHERE actual_size > size_limit"""
    for table in STAGING_TABLES
    for column, limit in table.sizes.items()
)

CHECK_FACT_PRECISION = f"WITH {ALL_FACTS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{measure}' AS measure, {digits} AS whole_digits, count({measure}) AS checked_values,
       count(*) FILTER (abs({measure}) >= {10**digits}) AS oversized_values,
       CAST(max(abs({measure})) AS DOUBLE) AS largest_size
FROM facts"""
    for measure, digits in MAX_INTEGER_DIGITS.items()
)

CHECK_FACT_REFERENCES = f"""WITH {BARS}, counted AS (
    SELECT symbol, trade_date, row_id, count(company_key) AS all_versions,
           count(*) FILTER (trade_date BETWEEN valid_from AND valid_to) AS valid_versions
    FROM bars LEFT JOIN dim_company USING (symbol) GROUP BY symbol, trade_date, row_id
)
SELECT symbol, trade_date, row_id, valid_versions,
       CASE WHEN all_versions = 0 THEN 'unknown_symbol'
            WHEN valid_versions = 0 THEN 'no_valid_version' ELSE 'several_versions' END AS problem
FROM counted WHERE valid_versions <> 1"""

CHECK_COMPANY_VERSIONS = """WITH siblings AS (
    SELECT *, count(*) FILTER (is_current = 'Y') OVER w AS current_versions,
           max(company_key) OVER w AS highest_key
    FROM dim_company WINDOW w AS (PARTITION BY symbol)
), periods AS (
    SELECT *, valid_from - max(valid_to) OVER (PARTITION BY symbol ORDER BY valid_from, company_key
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
    FROM dim_company WHERE valid_from <= valid_to
)
SELECT company_key, 'bad_flag' AS problem, symbol FROM siblings WHERE is_current NOT IN ('Y', 'N')
UNION ALL SELECT company_key, 'inverted', symbol FROM siblings WHERE valid_to < valid_from
UNION ALL SELECT company_key, 'several_current', symbol FROM siblings
          WHERE is_current = 'Y' AND current_versions > 1
UNION ALL SELECT company_key, 'no_current', symbol FROM siblings
          WHERE current_versions = 0 AND company_key = highest_key
UNION ALL SELECT company_key, 'overlap', symbol FROM periods WHERE step < 1
UNION ALL SELECT company_key, 'gap', symbol FROM periods WHERE step > 1"""

MISSING_TRADING_DAYS = f"""WITH {BARS}, steps AS (
    SELECT symbol, trade_date AS until,
           lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS since
    FROM bars
), trading_days AS (SELECT DISTINCT trade_date AS d FROM bars WHERE isodow(trade_date) <= 5)
SELECT symbol, min(d) AS first_missing, max(d) AS last_missing, count(*) AS missing_days
FROM steps JOIN trading_days ON since < d AND d < until GROUP BY symbol, since"""

_FIRST_CLOSES = """SELECT symbol, trade_date,
           coalesce(CAST(try_cast(close_text AS DECIMAL(38, 4)) AS DOUBLE), close_price) AS close
    FROM {bars} WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY response_id, line_no) = 1"""

PRICE_SOURCE_RECONCILIATION = f"""WITH {CACHED_BARS}, {VENDOR_BARS},
ours AS ({_FIRST_CLOSES.format(bars="cached_bars")}),
theirs AS ({_FIRST_CLOSES.format(bars="vendor_bars")}), compared AS (
    SELECT symbol, count(ours.close) AS common_days,
           count(*) FILTER (ours.close <> theirs.close) AS differing_days,
           count(*) - count(ours.close) AS vendor_only_days,
           min(trade_date) AS since, max(trade_date) AS until
    FROM theirs LEFT JOIN ours USING (symbol, trade_date) GROUP BY symbol
)
SELECT symbol, common_days, differing_days, vendor_only_days,
       (SELECT count(*) FROM ours WHERE symbol = c.symbol AND trade_date BETWEEN since AND until)
           - common_days AS cache_only_days
FROM compared c"""
