"""DuckDB reference SQL for the exact risk reports and the exactly computed parts of the models."""

from quotemart.plans.shared_sql import CURRENT_FACTS, BARS_WITH_INDICATORS, to_ticks

_RETURNS = f"""{CURRENT_FACTS}, version_returns AS (
    SELECT company_key, symbol, sector, industry, year_num, full_date, daily_return_pct AS r
    FROM facts WHERE daily_return_pct IS NOT NULL
), symbol_returns AS (SELECT DISTINCT symbol, year_num, full_date, r FROM version_returns)"""

_CORRELATION_COLUMNS = """count(*) AS common_days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r)
                THEN round(corr(a.r, b.r), 4) + 0 END AS correlation"""

_PAIRS = f"""{_RETURNS}, pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, {_CORRELATION_COLUMNS}
    FROM symbol_returns a JOIN symbol_returns b ON a.full_date = b.full_date AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 100
)"""

RETURN_CORRELATION = f"WITH {_PAIRS} SELECT * FROM pairs"

STRONG_PAIRS_BY_YEAR = f"""WITH {_RETURNS}
SELECT a.year_num, a.symbol AS symbol_a, b.symbol AS symbol_b, {_CORRELATION_COLUMNS}
FROM symbol_returns a JOIN symbol_returns b ON a.full_date = b.full_date AND a.symbol < b.symbol
GROUP BY a.year_num, a.symbol, b.symbol HAVING count(*) >= 100 AND correlation >= 0.8"""

TOP_CORRELATED_PEERS = f"""WITH {_RETURNS}, pairs AS (
    SELECT a.company_key, a.symbol, b.company_key AS peer_key, b.symbol AS peer_symbol, {_CORRELATION_COLUMNS}
    FROM version_returns a JOIN version_returns b
      ON a.full_date = b.full_date AND a.industry = b.industry AND a.symbol <> b.symbol
    GROUP BY a.company_key, a.symbol, b.company_key, b.symbol HAVING count(*) >= 100
)
SELECT company_key,
       row_number() OVER (PARTITION BY company_key ORDER BY correlation DESC, peer_key)
           AS peer_rank,
       symbol, peer_key, peer_symbol, common_days, correlation
FROM pairs WHERE correlation IS NOT NULL QUALIFY peer_rank <= 5"""

CORRELATION_CLUSTERS = f"""WITH RECURSIVE {_PAIRS}, links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS origin, unnest([symbol_b, symbol_a]) AS target
    FROM pairs WHERE correlation >= 0.8
), reach(symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM symbol_returns
    UNION
    SELECT symbol, target FROM reach JOIN links ON origin = reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size
FROM reach GROUP BY symbol"""

SECTOR_BETA = f"""WITH {_RETURNS}, paired AS (
    SELECT *, CAST(sum({to_ticks("r")}) OVER w AS DOUBLE) / (10000 * count(*) OVER w) AS market
    FROM version_returns WINDOW w AS (PARTITION BY sector, full_date)
)
SELECT company_key, symbol, sector, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN round(regr_slope(r, market), 4) + 0 END AS beta,
       CASE WHEN min(market) < max(market)
            THEN round(regr_intercept(r, market), 4) + 0 END AS alpha,
       CASE WHEN min(market) < max(market) AND min(r) < max(r)
            THEN round(regr_r2(r, market), 4) END AS r_squared
FROM paired GROUP BY company_key, symbol, sector HAVING count(*) >= 100"""

QUARTERLY_MEAN_VOLATILITY = f"""WITH {BARS_WITH_INDICATORS}
SELECT symbol, year(trade_date) AS year_num, quarter(trade_date) AS quarter_num,
       avg(volatility_20) AS avg_volatility
FROM measured GROUP BY ALL HAVING avg_volatility > 0"""

VOLATILITY_OUTCOMES = f"""WITH {BARS_WITH_INDICATORS}
SELECT symbol, trade_date, volatility_20,
       lead(volatility_20, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS actual
FROM measured QUALIFY trade_date >= DATE '2026-01-01' AND volatility_20 + actual IS NOT NULL"""
