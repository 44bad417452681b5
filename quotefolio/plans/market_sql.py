"""DuckDB SQL equivalents of the market plans."""

from quotefolio.operators.price_series import SPLIT_RATIOS
from quotefolio.plans.common_sql import (
    CLOSES,
    COMPANIES,
    MENTIONS,
    NOTICES,
    PLAIN_TICKER,
    POSITIONS,
)
from quotefolio.plans.quality_sql import PRICE_JUMPS

RESAMPLE_BARS = """
WITH kept AS (
    FROM stock_quotes_history
    WHERE date IS NOT NULL
      AND len([p FOR p IN [open, high, low, close] IF p > 0 AND isfinite(p)]) = 4
    QUALIFY row_number() OVER (
        PARTITION BY ticker, CAST(date AS DATE)
        ORDER BY loaded_at DESC, date DESC, close DESC, open DESC, high DESC, low DESC, volume DESC
    ) = 1
)
SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM kept) GROUP BY ALL
"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH bars AS (
    SELECT ticker, CAST(date AS DATE) AS dt, close, volume
    FROM stock_quotes_history WHERE date IS NOT NULL AND close > 0 AND isfinite(close)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, CAST(date AS DATE)
        ORDER BY loaded_at DESC, date DESC, close DESC, volume DESC NULLS LAST) = 1
),
kept AS (FROM bars ANTI JOIN (FROM ({PRICE_JUMPS}) WHERE kind = 'spike') USING (ticker, dt)),
moves AS (
    SELECT ticker, dt AS split_day, ln(close / lag(close) OVER w) AS move,
           ln(median(close) OVER later / median(close) OVER earlier) AS level_move,
           median(volume) OVER earlier / nullif(median(volume) OVER later, 0) AS volume_ratio,
           ln(if(volume_ratio > 0, volume_ratio, NULL)) AS volume_move
    FROM kept
    WINDOW w AS (PARTITION BY ticker ORDER BY dt),
           earlier AS (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
),
usual AS (SELECT unnest([r ** 1, r ** -1]) AS split FROM unnest({SPLIT_RATIOS}) ratios(r)),
splits AS (
    FROM moves JOIN usual ON abs(level_move - ln(split)) <= ln(1.2)
    WHERE abs(move - ln(split))
          <= ln(if(abs(volume_move - ln(split)) < abs(volume_move), 1.08, 1.03))
)
SELECT kept.ticker, dt, close, coalesce(product(split), 1) AS factor, close * factor AS adjusted
FROM kept LEFT JOIN splits ON splits.ticker = kept.ticker AND split_day > dt
GROUP BY kept.ticker, dt, close
"""

RECONCILE_SPLITS = f"""
WITH {CLOSES}, {NOTICES},
placed AS (
    SELECT ticker, split_ratio, min(dt) AS dt FROM notices JOIN closes USING (ticker)
    WHERE split_ratio > 0 AND split_ratio <> 1 AND dt >= ex_date
    GROUP BY ticker, ex_date, split_ratio
),
splits AS (SELECT ticker, dt, product(split_ratio) AS declared FROM placed GROUP BY ticker, dt),
shifts AS (SELECT ticker, dt FROM ({PRICE_JUMPS}) WHERE kind = 'shift'),
ratios AS (
    SELECT ticker, dt, median(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
           / median(close) OVER (w ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS observed
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY dt)
)
SELECT ticker, dt, declared, observed,
       CASE WHEN declared IS NULL THEN 'undeclared'
            WHEN abs(ln(observed) - ln(declared)) >= abs(ln(observed)) THEN 'not_shown'
            WHEN greatest(observed, declared) / least(observed, declared) > 1.25
            THEN 'ratio_differs' ELSE 'confirmed' END AS status
FROM splits FULL JOIN shifts USING (ticker, dt) JOIN ratios USING (ticker, dt)
WHERE observed IS NOT NULL
"""

ROLLING_PRICE_STATS = f"""
WITH {CLOSES}
SELECT ticker, dt, close, day_return,
       if(count(close) OVER recent = 20, avg(close) OVER recent, NULL) AS mean_20,
       if(count(day_return) OVER recent = 20, stddev_samp(day_return) OVER recent, NULL)
           AS volatility_20,
       max(close) OVER (PARTITION BY ticker ORDER BY dt RANGE INTERVAL 364 DAY PRECEDING)
           AS high_52w
FROM steps WINDOW recent AS (PARTITION BY ticker ORDER BY dt ROWS 19 PRECEDING)
"""

EWMA_TREND_AND_VOLATILITY = f"""
WITH RECURSIVE {CLOSES},
walk AS (
    SELECT ticker, step, dt, close AS trend, CAST(NULL AS DOUBLE) AS variance
    FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.ticker, steps.step, steps.dt, 0.94 * trend + 0.06 * close,
           coalesce(0.94 * variance + 0.06 * day_return ** 2, day_return ** 2)
    FROM walk JOIN steps ON steps.ticker = walk.ticker AND steps.step = walk.step + 1
)
SELECT ticker, dt, trend, sqrt(variance) AS volatility FROM walk
"""

MAX_DRAWDOWN = f"""
WITH {CLOSES},
peaks AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY dt) AS peak_close FROM closes),
troughs AS (
    SELECT ticker, peak_close, dt AS trough_day, 1 - close / peak_close AS drawdown
    FROM peaks WHERE close / peak_close < 1
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close / peak_close, dt) = 1
)
SELECT ticker, min(dt) FILTER (close = peak_close) AS peak_day, peak_close, trough_day, drawdown,
       min(dt) FILTER (dt > trough_day AND close >= peak_close) AS recovery_day
FROM troughs JOIN closes USING (ticker) GROUP BY ticker, peak_close, trough_day, drawdown
"""

TOP_MOVERS = f"""
WITH {CLOSES}
SELECT dt, if(day_return > 0, 'up', 'down') AS side,
       CAST(row_number() OVER (PARTITION BY dt, day_return > 0
                               ORDER BY abs(day_return) DESC, ticker) AS INTEGER) AS place,
       ticker, day_return,
       CAST(EXISTS (FROM transac WHERE transac.ticker = day_returns.ticker) AS INTEGER) AS owned
FROM day_returns WHERE day_return <> 0 QUALIFY place <= 10
"""

MARKET_BETA = f"""
WITH {CLOSES}
SELECT ticker, count(*) AS days,
       if(count(DISTINCT market) > 1, regr_slope(day_return, market), NULL) AS beta,
       if(count(DISTINCT market) > 1, regr_intercept(day_return, market), NULL) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT day_return) > 1,
          corr(day_return, market), NULL) AS correlation
FROM (SELECT *, avg(day_return) OVER (PARTITION BY dt) AS market FROM day_returns)
GROUP BY ticker HAVING days >= 30
"""

SECTOR_CORRELATION = f"""
WITH {CLOSES}, {COMPANIES},
series AS (
    SELECT sector, dt, avg(day_return) AS mean
    FROM day_returns JOIN companies USING (ticker) WHERE sector IS NOT NULL GROUP BY ALL
),
sectors AS (SELECT DISTINCT sector FROM series),
common AS (
    SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS days,
           if(days >= 20 AND count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1,
              corr(a.mean, b.mean), NULL) AS correlation
    FROM series a JOIN series b USING (dt) GROUP BY a.sector, b.sector
)
SELECT a.sector AS sector_a, b.sector AS sector_b, coalesce(days, 0) AS days, correlation
FROM sectors a JOIN sectors b ON a.sector < b.sector
LEFT JOIN common ON common.sector_a = a.sector AND common.sector_b = b.sector
"""

HOLDINGS_NEWS_DIGEST = f"""
WITH {POSITIONS}, {MENTIONS},
edits AS (
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY published DESC, title DESC) = 1
)
SELECT holdings.ticker,
       CAST(row_number() OVER (PARTITION BY holdings.ticker ORDER BY published DESC, id) AS INTEGER)
           AS place,
       id, published, title, total_quantity
FROM holdings JOIN edits ON edits.ticker = holdings.ticker || '.SA' QUALIFY place <= 5
"""

NEWS_PRICE_REACTION = f"""
WITH {CLOSES}, {MENTIONS},
days AS (
    SELECT {PLAIN_TICKER} AS ticker, CAST(published AS DATE) AS dt, count(DISTINCT id) AS stories
    FROM mentions GROUP BY ALL
)
SELECT days.*, arg_max(close, closes.dt) FILTER (closes.dt < days.dt) AS close_before,
       arg_min(close, closes.dt) FILTER (closes.dt > days.dt) AS close_after,
       close_after / close_before - 1 AS move
FROM days LEFT JOIN closes ON closes.ticker = days.ticker AND abs(closes.dt - days.dt) <= 7
GROUP BY days.ticker, days.dt, stories
"""

_LINKS = """
named AS (SELECT DISTINCT id, ticker FROM stock_news WHERE id IS NOT NULL),
links AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared
    FROM named a JOIN named b USING (id) GROUP BY ALL HAVING shared >= 2
)"""

NEWS_CO_MENTIONS = f"""
WITH {_LINKS},
sizes AS (SELECT ticker, count(*) AS stories FROM named GROUP BY ticker)
SELECT links.*, a.stories AS stories_a, b.stories AS stories_b,
       shared / (a.stories + b.stories - shared) AS jaccard
FROM links JOIN sizes a ON a.ticker = ticker_a JOIN sizes b ON b.ticker = ticker_b
WHERE ticker_a < ticker_b
"""

CO_MENTION_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reached AS (
    SELECT DISTINCT ticker, ticker AS other FROM stock_news
    UNION
    SELECT ticker, ticker_b FROM reached JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ticker
"""
