"""DuckDB reference SQL for the staging profile."""

from quotemart.plans.shared_sql import (
    HAS_INVALID_VALUES,
    BARS_WITH_INDICATORS,
    deviation,
    mean,
    rounded_ratio,
    to_ticks,
)

_PERCENT_OF_TOTAL = rounded_ratio("100 * count(*)", "sum(count(*)) OVER ()", 2)

SCAN_STAGED_PRICES = """
SELECT row_id, row_number() OVER (ORDER BY trade_date DESC NULLS FIRST, row_id) AS row_no,
       * EXCLUDE (row_id, load_ts)
FROM stg_daily_prices"""

VALUE_FREQUENCIES = "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS field, {field} AS field_value, count(*) AS abs_freq,
       {_PERCENT_OF_TOTAL} AS freq_pct
FROM {table} GROUP BY {field}"""
    for table, field in [
        ("stg_daily_prices", "symbol"),
        ("stg_company_overview", "sector"),
        ("stg_company_overview", "exchange"),
        ("stg_company_overview", "industry"),
    ]
)

JOINED_FREQUENCIES = f"""SELECT sector, count(*) AS price_rows, {_PERCENT_OF_TOTAL} AS pct
FROM stg_daily_prices JOIN stg_company_overview USING (symbol) GROUP BY sector"""


def _field_profile(field: str, scale: int) -> str:
    sorted_ticks = f"list({to_ticks('x')} ORDER BY x) FILTER (x IS NOT NULL)"
    middle_pair_sum = (
        f"({sorted_ticks})[(count(x) + 1) // 2] + ({sorted_ticks})[count(x) // 2 + 1]"
    )
    return f"""SELECT '{field.upper()}' AS field, CAST(min(x) AS DOUBLE) AS minimum,
       CAST(max(x) AS DOUBLE) AS maximum, {mean("x", scale)} AS average,
       {rounded_ratio(middle_pair_sum, "20000", scale)} AS median, round({deviation("x")}, {scale}) AS std_dev,
       count(*) AS n, count(*) - count(x) AS null_count
FROM (SELECT CAST({field} AS DECIMAL(30, 4)) AS x FROM stg_daily_prices)"""


NUMERIC_PROFILE = "\nUNION ALL\n".join(
    [
        _field_profile("open_price", 4),
        _field_profile("high_price", 5),
        _field_profile("low_price", 5),
        _field_profile("close_price", 5),
        _field_profile("volume", 2),
    ]
)

GROUP_PROFILE = f"""SELECT symbol, min(close_price) AS min_close, max(close_price) AS max_close,
       {mean("close_price", 2)} AS avg_close, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*) AS trading_days
FROM stg_daily_prices GROUP BY symbol"""

EQUAL_WIDTH_HISTOGRAM = f"""WITH closes AS (
    SELECT close_price, {to_ticks("close_price")} AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM stg_daily_prices
)
SELECT CAST(10 * (x - lo) // nullif(hi - lo, 0) + 1 AS INTEGER) AS bin,
       min(close_price) AS from_value, max(close_price) AS to_value, count(*) AS frequency,
       {_PERCENT_OF_TOTAL} AS pct
FROM closes GROUP BY bin"""

LOG_HISTOGRAM = f"""WITH volumes AS (
    SELECT list_max([k FOR k IN range(19) IF volume >= CAST(10 ** k AS BIGINT)]) AS log10_bin
    FROM stg_daily_prices
)
SELECT log10_bin, 10 ** log10_bin AS from_value, 10 ** (log10_bin + 1) AS to_value,
       count(*) AS frequency, {_PERCENT_OF_TOTAL} AS pct
FROM volumes GROUP BY log10_bin"""

RETURN_HISTOGRAM = f"""WITH {BARS_WITH_INDICATORS}
SELECT len([edge FOR edge IN range(90, 111) IF sign(previous_close)
            * (100 * {to_ticks("close_price")} - edge * {to_ticks("previous_close")}) >= 0]) AS bin,
       count(*) AS frequency
FROM measured WHERE previous_close <> 0 GROUP BY bin"""

DUPLICATE_KEYS = """SELECT symbol, trade_date, count(*) AS occurrences
FROM stg_daily_prices GROUP BY symbol, trade_date HAVING count(*) > 1"""

CANDIDATE_KEY = f"""SELECT count(*) AS total_rows,
       count(DISTINCT (symbol, trade_date)) AS distinct_combinations,
       count(*) FILTER (symbol IS NULL OR trade_date IS NULL) AS null_keys,
       (SELECT count(*) FROM ({DUPLICATE_KEYS})) AS duplicated_keys
FROM stg_daily_prices"""

COLUMN_UNIQUENESS = """
SELECT count(*) AS overview_total, count(DISTINCT symbol) AS overview_distinct,
       (SELECT count(*) FROM stg_index_components) AS components_total,
       (SELECT count(DISTINCT symbol) FROM stg_index_components) AS components_distinct
FROM stg_company_overview"""

ORPHAN_KEYS = """SELECT symbol FROM stg_daily_prices
EXCEPT SELECT symbol FROM stg_company_overview WHERE symbol IS NOT NULL"""

INVALID_VALUES = f"SELECT count(*) AS non_positive_values FROM stg_daily_prices WHERE {HAS_INVALID_VALUES}"

CALENDAR_COVERAGE = f"""SELECT symbol, count(*) AS days,
       max(trade_date) - min(trade_date) AS calendar_day_range,
       {rounded_ratio("7 * days", "5 * calendar_day_range", 4)} AS approx_coverage
FROM stg_daily_prices GROUP BY symbol"""

TIME_CARDINALITY = """SELECT count(DISTINCT year(trade_date)) AS years,
       count(DISTINCT year(trade_date) * 4 + quarter(trade_date)) AS quarters,
       count(DISTINCT year(trade_date) * 12 + month(trade_date)) AS months,
       count(DISTINCT trade_date) AS days
FROM stg_daily_prices"""

HIERARCHY_COUNTS = """SELECT grouping(sector) AS g_sector, grouping(industry) AS g_industry,
       sector, industry, count(*) AS companies
FROM stg_company_overview GROUP BY ROLLUP (sector, industry) HAVING count(*) > 0"""

STAGING_PROFILE_REPORT = f"""SELECT * FROM ({CANDIDATE_KEY})
POSITIONAL JOIN (SELECT count(*) AS orphan_symbols FROM ({ORPHAN_KEYS}))
POSITIONAL JOIN ({INVALID_VALUES})
POSITIONAL JOIN ({TIME_CARDINALITY})
POSITIONAL JOIN ({COLUMN_UNIQUENESS})"""
