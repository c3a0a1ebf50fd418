"""DuckDB SQL equivalents of the warehouse loads."""

from quotemart.plans.ingestion_sql import FIRST_OVERVIEWS, PRICE_HISTORY
from quotemart.plans.shared_sql import (
    ALL_FACTS,
    BARS,
    IS_COMPLETE_BAR,
    LOADED_BEFORE_CUTOFF,
    BARS_WITH_INDICATORS,
    IS_VALID_COMPANY,
    bars,
    date_key,
    facts,
    measured,
    ema_cte,
    title,
)

_ATTRIBUTES = f"""{title("company_name")} AS company_name, upper(exchange) AS exchange,
           {title("sector")} AS sector, {title("industry")} AS industry"""

_CONFORMED = f"""conformed AS (
    SELECT symbol, {_ATTRIBUTES},
           (SELECT min(gics_sub_industry) FROM stg_index_components WHERE symbol = o.symbol)
               AS sub_industry,
           coalesce(country, 'USA') AS country
    FROM stg_company_overview o WHERE {IS_VALID_COMPANY}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_id) = 1
)"""

_MERGED = f"""{_CONFORMED}, flagged AS (
    SELECT *, is_current = 'Y' AND EXISTS (
        SELECT 1 FROM conformed s WHERE s.symbol = d.symbol AND (s.company_name <> d.company_name
            OR s.sector <> d.sector OR s.industry IS DISTINCT FROM d.industry)) AS expires
    FROM dim_company d
), merged AS (
    SELECT symbol, company_key AS stored_key, company_key, company_name, exchange, sector, industry,
           sub_industry, country, valid_from,
           CASE WHEN expires THEN DATE '2026-06-29' ELSE valid_to END AS valid_to,
           CASE WHEN expires THEN 'N' ELSE is_current END AS is_current
    FROM flagged
    UNION ALL
    SELECT symbol, NULL,
           row_number() OVER (ORDER BY symbol)
               + (SELECT coalesce(max(company_key), 0) FROM dim_company),
           company_name, exchange, sector, industry, sub_industry, country,
           CASE WHEN symbol IN (SELECT symbol FROM dim_company) THEN DATE '2026-06-30'
                ELSE DATE '1900-01-01' END,
           DATE '9999-12-31', 'Y'
    FROM conformed
    WHERE symbol NOT IN (SELECT symbol FROM flagged WHERE is_current = 'Y' AND NOT expires)
)"""

CONFORM_COMPANIES = f"WITH {_CONFORMED} SELECT * FROM conformed"

COMPANY_SCD2_MERGE = f"WITH {_MERGED} SELECT * FROM merged"

WAREHOUSE_REBUILD = f"""WITH RECURSIVE {BARS_WITH_INDICATORS}, versions AS (
    SELECT symbol, row_number() OVER (ORDER BY symbol) AS company_key,
           DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to
    FROM stg_company_overview WHERE {IS_VALID_COMPANY} GROUP BY symbol
), {facts(versions="versions")}, {ema_cte()}
SELECT symbol, date_key, company_key, open_price, high_price, low_price, close_price, volume,
       traded_value, daily_return_pct, intraday_range, sma_20, ema_20, volatility_20
FROM smoothed"""

WAREHOUSE_DAILY_RUN = f"""WITH RECURSIVE {BARS}, {_MERGED},
{facts(source="bars", versions="merged")}, {ema_cte()}, totals AS (
    SELECT company_key, count(*) AS n, max(trade_date) AS last_date,
           arg_max(ema_20, trade_date) AS last_ema_20
    FROM smoothed GROUP BY company_key
)
SELECT symbol, stored_key, valid_from, valid_to, is_current, coalesce(n, 0) AS fact_rows,
       last_date, last_ema_20
FROM merged LEFT JOIN totals USING (company_key)"""

SOURCES_TO_WAREHOUSE = f"""WITH {PRICE_HISTORY}, {FIRST_OVERVIEWS}, loadable AS (
    SELECT * FROM price_history
    WHERE {IS_COMPLETE_BAR} AND volume BETWEEN -999999999999999 AND 999999999999999
      AND greatest(abs(open_price), abs(high_price), abs(low_price), abs(close_price))
          < 99999999.99995
), companies AS (
    SELECT DISTINCT symbol FROM first_overviews
    WHERE symbol <> '' AND company_name <> '' AND sector <> ''
)
SELECT symbol, count(trade_date) AS fact_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       CAST(CAST(arg_max(close_price, trade_date) AS VARCHAR) AS DECIMAL(12, 4)) AS last_close,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM companies LEFT JOIN loadable USING (symbol) GROUP BY symbol"""

FACT_INCREMENTAL_MERGE = f"""WITH RECURSIVE {ALL_FACTS}, {bars("early_bars", LOADED_BEFORE_CUTOFF)},
{measured("early", "early_bars")}, {facts("early_facts", "early")}, loaded AS (
    SELECT * FROM (SELECT *, 1 AS load_no FROM early_facts UNION ALL SELECT *, 2 FROM facts)
    QUALIFY load_no = min(load_no) OVER (PARTITION BY date_key, company_key)
), {ema_cte("loaded")}
SELECT date_key, company_key, load_no, close_price, daily_return_pct, sma_20, ema_20
FROM smoothed"""

EMA_RESTATE = f"""WITH RECURSIVE {ALL_FACTS}, {ema_cte()}
SELECT date_key, company_key, close_price, ema_20 FROM smoothed"""

DIM_DATE_EXTEND = f"""WITH days AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE)
               AS d,
           min(trade_date) FILTER ({LOADED_BEFORE_CUTOFF}) AS early_from,
           max(trade_date) FILTER ({LOADED_BEFORE_CUTOFF}) AS early_to
    FROM stg_daily_prices
)
SELECT {date_key("d")} AS date_key, d AS full_date, day(d) AS day_of_month,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)]
           AS day_name,
       isodow(d) AS day_of_week, week(d) AS week_of_year, month(d) AS month_num,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(d)] AS month_name,
       quarter(d) AS quarter_num, year(d) AS year_num,
       CASE WHEN day(d + 1) = 1 THEN 'Y' ELSE 'N' END AS is_month_end,
       CASE WHEN dayofyear(d + 1) = 1 THEN 'Y' ELSE 'N' END AS is_year_end,
       CASE WHEN d BETWEEN early_from AND early_to THEN 1 ELSE 2 END AS run_no
FROM days"""

COMPANY_HISTORY_BACKFILL = f"""WITH daily AS (
    SELECT symbol, snapshot_date, {_ATTRIBUTES}, coalesce(country, 'USA') AS country
    FROM overview_snapshots WHERE {IS_VALID_COMPANY}
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY row_id) = 1
), changes AS (
    SELECT * FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)
    QUALIFY company_name IS DISTINCT FROM lag(company_name) OVER w
         OR sector <> lag(sector) OVER w OR industry IS DISTINCT FROM lag(industry) OVER w
)
SELECT symbol, row_number() OVER w AS version_no, company_name, exchange, sector, industry, country,
       CASE WHEN version_no = 1 THEN DATE '1900-01-01' ELSE snapshot_date END AS valid_from,
       lead(snapshot_date - 1, 1, DATE '9999-12-31') OVER w AS valid_to,
       lead('N', 1, 'Y') OVER w AS is_current
FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)"""

DAILY_INDICATORS = f"""WITH {BARS_WITH_INDICATORS}
SELECT symbol, trade_date, daily_return_pct, sma_20, volatility_20, traded_value, intraday_range
FROM measured"""

STALE_INDICATOR_REPAIR = f"""WITH {BARS_WITH_INDICATORS},
early_bars AS (SELECT * FROM bars WHERE {LOADED_BEFORE_CUTOFF}), {measured("early", "early_bars")}
SELECT symbol, trade_date, o.daily_return_pct AS old_return_pct,
       n.daily_return_pct AS new_return_pct, o.sma_20 AS old_sma_20, n.sma_20 AS new_sma_20,
       o.volatility_20 AS old_volatility_20, n.volatility_20 AS new_volatility_20
FROM early o JOIN measured n USING (symbol, trade_date)
WHERE old_return_pct IS DISTINCT FROM new_return_pct OR old_sma_20 IS DISTINCT FROM new_sma_20
   OR old_volatility_20 IS DISTINCT FROM new_volatility_20"""

LOAD_COUNTS = f"""WITH {BARS}, {facts(source="bars")}
SELECT count(*) AS stage_rows, (SELECT count(*) FROM facts) AS fact_rows,
       (SELECT count(*) FROM dim_company) AS dim_company_rows,
       coalesce(max(trade_date) - min(trade_date) + 1, 0) AS dim_date_rows,
       count(*) FILTER (NOT {IS_COMPLETE_BAR}) AS incomplete_rows,
       count(*) FILTER ({IS_COMPLETE_BAR}) - (SELECT count(*) FROM bars) AS repeated_rows,
       (SELECT count(*) FROM bars ANTI JOIN facts USING (row_id)) AS unmatched_bars,
       (SELECT count(*) - count(DISTINCT row_id) FROM facts) AS extra_facts
FROM stg_daily_prices"""

STAR_JOIN = f"""WITH {BARS}, {facts(source="bars")}
SELECT date_key, company_key, full_date, year_num, quarter_num, month_num,
       week(full_date) AS week_of_year, symbol, company_name, sector, industry, sub_industry,
       is_current, close_price, volume
FROM facts"""
