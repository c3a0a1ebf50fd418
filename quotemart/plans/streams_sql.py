"""DuckDB reference SQL for each stream's final state, independent of micro-batch boundaries."""

from quotemart.plans.shared_sql import (
    BARS,
    IS_COMPLETE_BAR,
    HAS_INVALID_VALUES,
    BARS_WITH_INDICATORS,
    IS_VALID_COMPANY,
    facts,
    measured,
    ema_cte,
    title,
    to_ticks,
)

_PRIOR_ARRIVALS_WINDOW = "PARTITION BY symbol ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# The stream computes a bar's SMA once, at insert time, so it is only guaranteed to match if no
# earlier bar in its window arrived after it.
FACTS_WITH_ARRIVAL_ORDER = f"""WITH RECURSIVE {BARS_WITH_INDICATORS}, flagged AS (
    SELECT *, row_id = max(row_id) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
               AS arrived_in_order
    FROM measured
), {facts(source="flagged")}, {ema_cte()}
SELECT date_key, company_key, close_price, volume, traded_value, ema_20, sma_20, arrived_in_order
FROM smoothed"""

STREAM_COMPANY_VERSIONS = f"""WITH in_time AS (
    SELECT row_id, symbol, snapshot_date, {title("company_name")} AS company_name,
           {title("sector")} AS sector, {title("industry")} AS industry
    FROM overview_snapshots WHERE {IS_VALID_COMPANY}
    QUALIFY coalesce(snapshot_date >= max(snapshot_date) OVER ({_PRIOR_ARRIVALS_WINDOW}), true)
), changes AS (
    SELECT * FROM in_time WINDOW w AS (PARTITION BY symbol ORDER BY row_id)
    QUALIFY company_name IS DISTINCT FROM lag(company_name) OVER w
         OR sector <> lag(sector) OVER w OR industry IS DISTINCT FROM lag(industry) OVER w
)
SELECT row_id AS opened_by, symbol, company_name, sector, industry,
       CASE WHEN row_number() OVER w = 1 THEN DATE '1900-01-01'
            ELSE snapshot_date END AS valid_from,
       lead(snapshot_date - 1, 1, DATE '9999-12-31') OVER w AS valid_to,
       lead('N', 1, 'Y') OVER w AS is_current
FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY row_id)"""

STREAM_SIGNAL_ALERTS = f"""WITH RECURSIVE in_time AS (
    SELECT * FROM stg_daily_prices WHERE {IS_COMPLETE_BAR}
    QUALIFY coalesce(trade_date > max(trade_date) OVER ({_PRIOR_ARRIVALS_WINDOW}), true)
), {measured(source="in_time")}, {ema_cte("measured", "symbol")}, marked AS (
    SELECT *, [
        CASE WHEN sma_20 > ema_20 AND lag(sma_20 <= ema_20) OVER w THEN 'golden' END,
        CASE WHEN sma_20 < ema_20 AND lag(sma_20 >= ema_20) OVER w THEN 'death' END,
        CASE WHEN sign(previous_close)
                  * (50 * {to_ticks("open_price")} - 51 * {to_ticks("previous_close")}) > 0
             THEN 'gap_up' END] AS signals
    FROM smoothed WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, unnest([s FOR s IN signals IF s IS NOT NULL]) AS signal,
       close_price, sma_20, ema_20
FROM marked"""

STREAM_WEEKLY_BARS = f"""WITH {BARS}
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM bars GROUP BY symbol, week_start"""

STREAM_LOAD_MONITOR = f"""
SELECT CAST(load_ts AS DATE) AS load_date, source_name, count(*) AS row_count,
       count(*) FILTER (NOT {IS_COMPLETE_BAR}) AS incomplete_rows,
       count(*) FILTER ({HAS_INVALID_VALUES}) AS non_positive_rows,
       count(*) FILTER (trade_date < CAST(load_ts AS DATE)) AS backdated_rows,
       max(trade_date) AS newest_trade_date
FROM stg_daily_prices GROUP BY load_date, source_name"""
