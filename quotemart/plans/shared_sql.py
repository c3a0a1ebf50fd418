"""Shared fragments of the DuckDB reference SQL that the named queries are tested against.

The SQL favors clarity and deliberately differs from the Spark implementation: it uses plain windows
over entire partitions, self-joins and recursion. The constants are predicates and lists of CTEs.
"""


def to_ticks(expr: str) -> str:
    """Return SQL that converts a value with four decimal places to integer ticks of 0.0001."""
    return f"CAST(round(({expr}) * 10000) AS HUGEINT)"


def rounded_divide(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounding half away from zero; null if the divisor is 0."""
    numerator = f"CAST({dividend} AS HUGEINT)"
    denominator = f"nullif(CAST({divisor} AS HUGEINT), 0)"
    abs_quotient = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({abs_quotient}))"


def rounded_ratio(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL for an integer ratio as a double, rounded exactly to ``scale`` decimal places."""
    scaled_dividend = f"CAST({dividend} AS HUGEINT) * {10**scale}"
    return f"(CAST({rounded_divide(scaled_dividend, divisor)} AS DOUBLE) / {10**scale})"


def pct_change(new_price: str, old_price: str, scale: int = 2) -> str:
    """Return SQL for the rounded percentage change from ``old_price`` to ``new_price``."""
    return rounded_ratio(
        f"100 * ({to_ticks(new_price)} - {to_ticks(old_price)})",
        to_ticks(old_price),
        scale,
    )


def mean(expr: str, scale: int) -> str:
    return rounded_ratio(f"sum({to_ticks(expr)})", f"count({expr}) * 10000", scale)


def to_billions(expr: str, scale: int) -> str:
    return rounded_ratio(f"({expr}) * 100", "100000000000", scale)


def deviation(expr: str) -> str:
    return f"CASE WHEN count({expr}) = 1 THEN 0 ELSE stddev_samp({expr}) END"


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


def title(text: str) -> str:
    """Return SQL that title-cases text, treating any non-alphanumeric character as a delimiter."""
    return rf"""CASE WHEN {text} = '' THEN '' ELSE array_to_string([
        CASE WHEN i > 1 AND regexp_matches({text}[i - 1], '[\p{{L}}\p{{N}}]')
             THEN lower({text}[i]) ELSE upper({text}[i]) END
        FOR i IN generate_series(1, length({text}))], '') END"""


IS_COMPLETE_BAR = """(symbol IS NOT NULL AND trade_date IS NOT NULL AND open_price IS NOT NULL
    AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
    AND volume IS NOT NULL)"""
HAS_INVALID_VALUES = (
    "(least(open_price, high_price, low_price, close_price) <= 0 OR volume < 0)"
)
IS_VALID_COMPANY = (
    "(symbol IS NOT NULL AND company_name IS NOT NULL AND sector IS NOT NULL)"
)
LOADED_BEFORE_CUTOFF = "load_ts < TIMESTAMP '2026-01-01'"


def bars(cte_name: str = "bars", condition: str = "true") -> str:
    return f"""{cte_name} AS (
    SELECT * FROM stg_daily_prices WHERE {IS_COMPLETE_BAR} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id) = 1
)"""


def measured(cte_name: str = "measured", source: str = "bars") -> str:
    """Return CTEs that add the previous close, daily return, SMA and volatility to each bar.

    The standard deviation is computed over a list because the result of the window aggregate
    varies with the position of the frame.
    """
    rolling_sum = f"sum({to_ticks('close_price')}) OVER last_20"
    return f"""{cte_name}_changes AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
           100 * CAST(close_price - previous_close AS DOUBLE) / nullif(previous_close, 0) AS raw
    FROM {source}
), {cte_name} AS (
    SELECT *, {pct_change("close_price", "previous_close", 4)} AS daily_return_pct,
           CASE WHEN count(*) OVER last_20 = 20 THEN
               CAST(CAST({rounded_divide(rolling_sum, "20")} AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(12, 4))
           END AS sma_20,
           CASE WHEN count(*) OVER last_20 < 20 THEN NULL WHEN count(raw) OVER last_20 = 1 THEN 0
                ELSE round(list_stddev_samp(list(raw) OVER last_20), 4) END AS volatility_20,
           CAST(round(CAST(close_price AS DECIMAL(38, 4)) * volume, 2) AS DECIMAL(30, 2))
               AS traded_value,
           CAST(high_price AS DECIMAL(13, 4)) - low_price AS intraday_range
    FROM {cte_name}_changes
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
)"""


def facts(
    cte_name: str = "facts", source: str = "measured", versions: str = "dim_company"
) -> str:
    return f"""{cte_name} AS (
    SELECT b.*, c.* EXCLUDE (symbol), trade_date AS full_date, {date_key("trade_date")} AS date_key,
           CAST(year(trade_date) AS INTEGER) AS year_num,
           CAST(quarter(trade_date) AS INTEGER) AS quarter_num,
           CAST(month(trade_date) AS INTEGER) AS month_num
    FROM {source} b
    JOIN {versions} c ON b.symbol = c.symbol AND trade_date BETWEEN valid_from AND valid_to
)"""


def ema_cte(source: str = "facts", partition_key: str = "company_key") -> str:
    """Return recursive CTEs ending in ``smoothed``, which adds ``ema_20`` to ``source``."""
    return f"""numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY trade_date) AS nth FROM {source}
), recurrence({partition_key}, nth, ema) AS (
    SELECT {partition_key}, nth, CAST(close_price AS DOUBLE) FROM numbered WHERE nth = 1
    UNION ALL
    SELECT n.{partition_key}, n.nth, (2 * CAST(n.close_price AS DOUBLE) + 19 * r.ema) / 21
    FROM recurrence r JOIN numbered n ON n.{partition_key} = r.{partition_key} AND n.nth = r.nth + 1
), smoothed AS (
    SELECT numbered.*, CAST(ema AS DECIMAL(12, 4)) AS ema_20
    FROM numbered JOIN recurrence USING ({partition_key}, nth)
)"""


BARS = bars()
BARS_WITH_INDICATORS = f"{BARS}, {measured()}"
ALL_FACTS = f"{BARS_WITH_INDICATORS}, {facts()}"
CURRENT_FACTS = f"""{BARS_WITH_INDICATORS},
current_versions AS (SELECT * FROM dim_company WHERE is_current = 'Y'),
{facts(versions="current_versions")}"""
