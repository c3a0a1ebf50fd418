"""DuckDB reference SQL for the analytical reports."""

from quotemart.plans.shared_sql import (
    ALL_FACTS,
    BARS,
    CURRENT_FACTS,
    BARS_WITH_INDICATORS,
    to_billions,
    pct_change,
    deviation,
    facts,
    mean,
    rounded_ratio,
    ema_cte,
    to_ticks,
)

_VERSION_WINDOW = "PARTITION BY company_key ORDER BY full_date"

CUMULATIVE_RETURN = f"""WITH {ALL_FACTS}
SELECT company_key, full_date, symbol, company_name, close_price,
       first_value(close_price) OVER ({_VERSION_WINDOW}) AS base_price,
       {pct_change("close_price", "base_price")} AS cumulative_return_pct
FROM facts"""

SMA_SLICE = f"""WITH {ALL_FACTS}
SELECT company_key, full_date, symbol, year_num, month_num, sma_20
FROM facts WHERE symbol = 'OMNIQX' AND year_num IN (2024, 2025, 2026)"""

MONTHLY_ROLLUP = f"""WITH {ALL_FACTS}
SELECT grouping(year_num) AS g_year, grouping(month_num) AS g_month,
       grouping(facts.symbol) AS g_symbol,
       coalesce(CAST(year_num AS VARCHAR), '(ALL)') AS year,
       coalesce(printf('%02d', month_num), '(ALL)') AS month,
       coalesce(facts.symbol, '(ALL)') AS symbol,
       {mean("close_price", 2)} AS avg_close,
       {rounded_ratio("sum(volume)", "1000000", 2)} AS volume_millions
FROM facts GROUP BY ROLLUP (year_num, month_num, facts.symbol) HAVING count(*) > 0"""

YEAR_OVER_YEAR = f"""WITH {ALL_FACTS}, annual AS (
    SELECT symbol, year_num, {mean("close_price", 2)} AS avg_price FROM facts GROUP BY ALL
)
SELECT *, lag(avg_price) OVER (PARTITION BY symbol ORDER BY year_num) AS prior_year_price,
       {pct_change("avg_price", "prior_year_price")} AS yoy_variation_pct
FROM annual"""

BEST_WORST_QUARTER = f"""WITH {CURRENT_FACTS}, quarters AS (
    SELECT symbol, year_num || '-Q' || quarter_num AS quarter,
           {mean("daily_return_pct", 4)} AS avg_quarter_return
    FROM facts WHERE daily_return_pct IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN rank() OVER (PARTITION BY symbol ORDER BY avg_quarter_return DESC) = 1
            THEN 'BEST' END AS is_best,
       CASE WHEN rank() OVER (PARTITION BY symbol ORDER BY avg_quarter_return) = 1
            THEN 'WORST' END AS is_worst
FROM quarters QUALIFY is_best IS NOT NULL OR is_worst IS NOT NULL"""

ROLLING_HIGH_LOW = f"""WITH {CURRENT_FACTS}
SELECT company_key, full_date, symbol, close_price,
       max(close_price) OVER last_year AS high_52w, min(close_price) OVER last_year AS low_52w,
       CASE WHEN close_price = high_52w THEN 'HIGH_52W' END AS hits_high,
       CASE WHEN close_price = low_52w THEN 'LOW_52W' END AS hits_low
FROM facts WINDOW last_year AS ({_VERSION_WINDOW} ROWS 251 PRECEDING)"""

QUARTERLY_VOLATILITY = f"""WITH {CURRENT_FACTS}
SELECT symbol, year_num, quarter_num, {mean("volatility_20", 4)} AS avg_quarter_volatility,
       max(volatility_20) AS max_quarter_volatility,
       rank() OVER (PARTITION BY symbol
                    ORDER BY sum({to_ticks("volatility_20")}) * 1000000000 // count(*) DESC)
           AS most_volatile_rank
FROM facts WHERE volatility_20 IS NOT NULL GROUP BY symbol, year_num, quarter_num"""

MAX_DRAWDOWN = f"""WITH {CURRENT_FACTS}, falls AS (
    SELECT symbol, full_date, max(close_price) OVER ({_VERSION_WINDOW}) AS peak,
           {pct_change("close_price", "peak")} AS fall
    FROM facts
)
SELECT DISTINCT symbol, full_date AS max_drawdown_date, fall AS max_drawdown_pct
FROM falls f WHERE fall = (SELECT min(fall) FROM falls WHERE symbol = f.symbol)"""

COMPANY_SUMMARY = f"""WITH {ALL_FACTS}
SELECT symbol, company_name, sector, min(full_date) AS first_quote, max(full_date) AS last_quote,
       count(*) AS total_days,
       CAST(round(min(close_price), 2) AS DOUBLE) AS historical_min_price,
       CAST(round(max(close_price), 2) AS DOUBLE) AS historical_max_price,
       {mean("close_price", 2)} AS avg_price,
       {rounded_ratio(f"2 * median(CAST({to_ticks('close_price')} AS DOUBLE))", "20000", 2)} AS median_price,
       round({deviation("close_price")}, 2) AS price_std_dev,
       {mean("daily_return_pct", 4)} AS avg_daily_return,
       round({deviation("daily_return_pct")}, 4) AS daily_return_std_dev,
       {mean("volatility_20", 4)} AS avg_volatility,
       {to_billions("sum(traded_value)", 2)} AS total_value_billions
FROM facts GROUP BY symbol, company_name, sector"""

LATEST_SCREENER = f"""WITH RECURSIVE {CURRENT_FACTS}, {ema_cte()}
SELECT company_key, symbol, sector, full_date, close_price, sma_20, ema_20,
       max(close_price) OVER last_year AS high_52w, min(close_price) OVER last_year AS low_52w,
       {pct_change("close_price", f"max(close_price) OVER ({_VERSION_WINDOW})")} AS drawdown_pct
FROM smoothed WINDOW last_year AS ({_VERSION_WINDOW} ROWS 251 PRECEDING)
QUALIFY full_date = max(full_date) OVER (PARTITION BY company_key)"""

_PRICE_RUNS = f"""{CURRENT_FACTS}, moves AS (
    SELECT *, row_number() OVER ({_VERSION_WINDOW}) AS nth,
           coalesce(sign(close_price - lag(close_price) OVER ({_VERSION_WINDOW})), 0) AS move
    FROM facts
), steps AS (
    SELECT *, nth - row_number() OVER (PARTITION BY company_key, move ORDER BY nth) AS island
    FROM moves
), runs AS (
    SELECT company_key, move, island, min(nth) AS first_nth, max(nth) AS last_nth,
           max(full_date) AS end_date, arg_max(close_price, nth) AS end_price
    FROM steps GROUP BY ALL
)"""


def _build_streak_query(direction: int, change_column: str) -> str:
    return f"""WITH {_PRICE_RUNS}
SELECT company_key, full_date AS start_date, symbol, end_date, last_nth - nth + 1 AS streak_days,
       close_price AS start_price, end_price, {pct_change("end_price", "close_price")} AS {change_column}
FROM steps JOIN runs USING (company_key, move, island)
WHERE move = {direction} AND last_nth - nth >= 2"""


BULLISH_STREAKS = _build_streak_query(1, "streak_gain_pct")
BEARISH_STREAKS = _build_streak_query(-1, "streak_loss_pct")

V_RECOVERIES = f"""WITH {_PRICE_RUNS}
SELECT steps.company_key, full_date AS decline_start, symbol, fall.end_date AS bottom,
       rise.end_date AS rebound_end, close_price AS previous_peak_price,
       fall.end_price AS bottom_price, rise.end_price AS rebound_price,
       {pct_change("fall.end_price", "close_price")} AS decline_pct,
       {pct_change("rise.end_price", "fall.end_price")} AS rebound_pct
FROM steps JOIN runs fall USING (company_key, move, island)
JOIN runs rise ON rise.company_key = fall.company_key AND rise.first_nth = fall.last_nth + 1
WHERE fall.move = -1 AND fall.last_nth - nth >= 2
  AND rise.move = 1 AND rise.last_nth - rise.first_nth >= 2"""

_SIGNALS = f"""{CURRENT_FACTS}, {ema_cte()}, signals AS (
    SELECT *, lead(close_price, 20) OVER w AS later_close,
           CASE WHEN sma_20 > ema_20 AND lag(sma_20 <= ema_20) OVER w THEN 'golden'
                WHEN sma_20 < ema_20 AND lag(sma_20 >= ema_20) OVER w THEN 'death' END AS signal
    FROM smoothed WINDOW w AS ({_VERSION_WINDOW})
)"""


def _build_crossover_query(signal: str) -> str:
    return f"""WITH RECURSIVE {_SIGNALS}
SELECT company_key, full_date AS cross_date, symbol, sma_20 AS sma_at_cross,
       ema_20 AS ema_at_cross, close_price AS close_at_cross
FROM signals WHERE signal = '{signal}'"""


GOLDEN_CROSS = _build_crossover_query("golden")
DEATH_CROSS = _build_crossover_query("death")

CROSS_SIGNAL_OUTCOMES = f"""WITH RECURSIVE {_SIGNALS}, outcomes AS (
    SELECT sector, signal, {pct_change("later_close", "close_price", 4)} AS outcome
    FROM signals WHERE signal IS NOT NULL
)
SELECT sector, signal, count(*) AS signals, count(outcome) AS evaluated,
       count(*) FILTER (outcome > 0) AS gains, {mean("outcome", 4)} AS avg_outcome_pct
FROM outcomes GROUP BY sector, signal"""

GAP_UPS = f"""WITH {CURRENT_FACTS}, gaps AS (
    SELECT company_key, full_date AS gap_date, symbol, open_price AS today_open,
           lag(close_price) OVER ({_VERSION_WINDOW}) AS yesterday_close
    FROM facts
)
SELECT *, {pct_change("today_open", "yesterday_close")} AS gap_pct FROM gaps
WHERE sign(yesterday_close) * (50 * {to_ticks("today_open")} - 51 * {to_ticks("yesterday_close")}) > 0"""

VOLUME_ROLLUP = f"""WITH {CURRENT_FACTS}
SELECT bit_count(grouping(facts.sector, facts.symbol, year_num)) AS total_level,
       coalesce(facts.sector, '(TOTAL)') AS sector, coalesce(facts.symbol, '(SECTOR)') AS symbol,
       coalesce(CAST(year_num AS VARCHAR), '(YEARS)') AS year,
       {rounded_ratio("sum(volume)", "1000000", 2)} AS volume_millions,
       {to_billions("sum(traded_value)", 4)} AS traded_value_billions
FROM facts GROUP BY ROLLUP (facts.sector, facts.symbol, year_num) HAVING count(*) > 0"""

SECTOR_YEAR_CUBE = f"""WITH {CURRENT_FACTS}
SELECT grouping(facts.sector) AS g_sector, grouping(year_num) AS g_year,
       coalesce(facts.sector, '(ALL)') AS sector,
       coalesce(CAST(year_num AS VARCHAR), '(ALL)') AS year,
       {mean("close_price", 2)} AS avg_price, {mean("daily_return_pct", 4)} AS avg_return,
       {mean("volatility_20", 4)} AS avg_volatility
FROM facts WHERE daily_return_pct IS NOT NULL
GROUP BY CUBE (facts.sector, year_num) HAVING count(*) > 0"""

COMPANY_HIERARCHY_ROLLUP = f"""WITH {ALL_FACTS}
SELECT year_num, quarter_num, bit_count(grouping(sector, industry, sub_industry)) AS total_level,
       sector, industry, sub_industry, count(DISTINCT symbol) AS symbols, count(*) AS fact_rows,
       {to_billions("sum(traded_value)", 4)} AS traded_value_billions,
       {mean("daily_return_pct", 4)} AS avg_return
FROM facts GROUP BY year_num, quarter_num, ROLLUP (sector, industry, sub_industry)"""

RETURN_QUARTILES = f"""WITH {CURRENT_FACTS}, annual AS (
    SELECT symbol, sector, year_num, {mean("daily_return_pct", 4)} AS avg_return
    FROM facts WHERE daily_return_pct IS NOT NULL GROUP BY ALL
)
SELECT *, ntile(4) OVER (PARTITION BY year_num ORDER BY avg_return, symbol, sector) AS quartile,
       percent_rank() OVER w AS percentile, cume_dist() OVER w AS cumulative_distribution
FROM annual WINDOW w AS (PARTITION BY year_num ORDER BY avg_return)"""

SECTOR_RANKING = f"""WITH {CURRENT_FACTS}, totals AS (
    SELECT company_key, symbol, company_name, sector,
           {to_billions("max(traded_value)", 4)} AS total_value_billions,
           {to_billions("sum(traded_value)", 4)} AS summed_value_billions,
           {pct_change("arg_max(close_price, full_date)", "arg_min(close_price, full_date)")}
               AS total_return_pct
    FROM facts GROUP BY company_key, symbol, company_name, sector
), valued AS (SELECT *, {to_ticks("total_value_billions")} AS value FROM totals)
SELECT * EXCLUDE (value),
       dense_rank() OVER (PARTITION BY sector ORDER BY total_return_pct DESC NULLS FIRST)
           AS sector_rank,
       {rounded_ratio("100 * value", "sum(value) OVER (PARTITION BY sector)", 2)} AS volume_share_pct
FROM valued"""

_VOLUME_WEIGHTED_RETURN = f"{to_ticks('daily_return_pct')} * volume"
_MOMENTUM = f"""{rounded_ratio("weighted", "shares * 10000", 6)} AS momentum_60d,
       rank() OVER (PARTITION BY full_date
                    ORDER BY weighted * 1000000000000 // nullif(shares, 0) DESC NULLS FIRST)
           AS sector_rank"""

SECTOR_MOMENTUM = f"""WITH {CURRENT_FACTS}, frames AS (
    SELECT company_key, full_date, sector, symbol,
           sum({_VOLUME_WEIGHTED_RETURN}) OVER w AS weighted, sum(volume) OVER w AS shares
    FROM facts WHERE daily_return_pct IS NOT NULL
    WINDOW w AS (PARTITION BY sector ORDER BY full_date, symbol, company_key ROWS 59 PRECEDING)
    QUALIFY count(*) OVER w = 60
)
SELECT company_key, full_date, sector, symbol, {_MOMENTUM} FROM frames"""

SECTOR_MOMENTUM_BY_DAY = f"""WITH {CURRENT_FACTS}, frames AS (
    SELECT sector, full_date,
           sum(sum({_VOLUME_WEIGHTED_RETURN})) OVER w AS weighted, sum(sum(volume)) OVER w AS shares
    FROM facts WHERE daily_return_pct IS NOT NULL GROUP BY sector, full_date
    WINDOW w AS (PARTITION BY sector ORDER BY full_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER w = 60
)
SELECT sector, full_date, {_MOMENTUM} FROM frames"""

MARKET_BREADTH = f"""WITH {BARS_WITH_INDICATORS}, marked AS (
    SELECT *, close_price = max(close_price) OVER w AS is_high,
           close_price = min(close_price) OVER w AS is_low
    FROM measured WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 251 PRECEDING)
), {facts(source="marked")}, days AS (
    SELECT sector, full_date, count(*) AS quotes,
           count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (is_high) AS at_high, count(*) FILTER (is_low) AS at_low
    FROM facts GROUP BY sector, full_date
)
SELECT *, CAST(sum(advancers - decliners) OVER (PARTITION BY sector ORDER BY full_date) AS BIGINT)
           AS advance_decline_line
FROM days"""

SECTOR_INDEX = f"""WITH {BARS}, priced AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) AS close,
           lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM bars WHERE close_price > 0
), holdings AS (
    SELECT symbol, cap / latest AS shares
    FROM (SELECT symbol, arg_max(close, trade_date) AS latest FROM priced GROUP BY symbol)
    JOIN (SELECT symbol, arg_min(market_cap, row_id) AS cap FROM stg_company_overview
          WHERE market_cap > 0 GROUP BY symbol) USING (symbol)
), memberships AS (
    SELECT DISTINCT sector, symbol, trade_date, shares, close, previous
    FROM priced JOIN holdings USING (symbol) JOIN dim_company USING (symbol)
    WHERE previous IS NOT NULL AND trade_date BETWEEN valid_from AND valid_to
), days AS (
    SELECT sector, trade_date AS full_date, count(*) AS members,
           sum(shares * close) / sum(shares * previous) AS day_factor
    FROM memberships GROUP BY sector, trade_date
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY sector ORDER BY full_date) AS index_level
FROM days"""
