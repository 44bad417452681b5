"""DuckDB SQL equivalents of the data quality checks."""

from quotefolio.plans.common_sql import (
    CLOSES,
    NEWS_HIGH_WATER_MARK,
    PLAIN_TICKER,
    published,
)
from quotefolio.plans.portfolio_sql import DAILY_POSITIONS, PORTFOLIO_RETURNS

DATE_BOUNDS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, min(time) AS min_date, max(time) AS max_date,
           coalesce(CAST(max(time) AS DATE) - CAST(min(time) AS DATE) + 1, 0) AS calendar_days,
           calendar_days - count(DISTINCT CAST(time AS DATE)) AS empty_days,
           count(*) - count(time) AS undated
    FROM (SELECT CAST({time_expr} AS TIMESTAMP) AS time FROM {table_name})"""
    for table_name, time_expr in (
        ("transac", "transac_date"),
        ("stock_quotes_history", "date"),
        ("stg_stock_quotes_history", "date"),
        ("stock_news", published("pubdate")),
        ("stg_stock_news", published("pubdate")),
    )
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, count(*) AS checked,
           count(*) - count({column}) AS failures, failures = 0 AS passed
    FROM ({statement})"""
    for model, statement in (
        ("daily_positions", DAILY_POSITIONS),
        ("portfolio_returns", PORTFOLIO_RETURNS),
    )
    for column in ("dt", "ticker")
)

LOAD_AUDIT = f"""
SELECT (SELECT count(*) FROM stock_news) AS stored_rows, count(*) AS staged_rows,
       count(*) FILTER (time > coalesce({NEWS_HIGH_WATER_MARK}, '-infinity')) AS promoted_rows,
       count(*) - count(time) AS undated_rows, {NEWS_HIGH_WATER_MARK} AS newest_before,
       max(time) AS newest_staged, greatest({NEWS_HIGH_WATER_MARK}, max(time)) AS newest_after
FROM (SELECT {published("pubdate")} AS time FROM stg_stock_news)
"""

NEWS_DROPPED_BY_WATERMARK = f"""
WITH unstored AS (
    SELECT id, ticker, max({published("pubdate")}) AS published, count(*) AS copies
    FROM stg_stock_news ANTI JOIN stock_news USING (id, ticker)
    WHERE id IS NOT NULL GROUP BY id, ticker
)
SELECT *, CASE WHEN published IS NULL THEN 'undated' WHEN published = {NEWS_HIGH_WATER_MARK} THEN 'tied'
               ELSE 'late' END AS reason
FROM unstored WHERE published IS NULL OR published <= {NEWS_HIGH_WATER_MARK}
"""

CHECKED_BARS = """
bars AS (
    SELECT *, [p FOR p IN [open, high, low, close] IF isfinite(p)] AS prices,
           count(date) OVER (PARTITION BY ticker, CAST(date AS DATE)) AS on_day
    FROM stock_quotes_history
),
checked_bars AS (
    SELECT * EXCLUDE (prices, on_day), [
        if(date IS NULL, 'no_date', NULL),
        if(len(prices) < 4, 'no_price', NULL),
        if(list_min(prices) <= 0, 'not_positive', NULL),
        if(len(prices) = 4 AND list_min(prices) > 0
           AND (high < list_max(prices) OR low > list_min(prices)), 'bad_range', NULL),
        if(volume IS NULL OR volume < 0, 'bad_volume', NULL),
        if(on_day > 1, 'same_day', NULL)] AS rules
    FROM bars
)"""

VALIDATE_QUOTES = f"""
WITH {CHECKED_BARS},
broken AS (SELECT ticker, CAST(date AS DATE) AS dt, unnest(rules) AS rule FROM checked_bars)
SELECT ticker, rule, count(*) AS failures, min(dt) AS first_day, max(dt) AS last_day
FROM broken WHERE rule IS NOT NULL GROUP BY ALL
"""

VALIDATE_LEDGER = """
WITH entries AS (
    SELECT *, transac_date IS NULL OR ticker IS NULL OR quantity IS NULL OR price IS NULL
                  AS incomplete,
           ticker NOT IN (SELECT stock FROM assets_raw WHERE stock IS NOT NULL) AS unlisted,
           lag(booked_at) OVER (PARTITION BY transac_date, ticker, quantity, price
                                ORDER BY booked_at, transac_id) AS previous
    FROM transac
),
broken AS (
    SELECT transac_id, unnest([
        if(incomplete, 'missing_field', NULL),
        if(quantity = 0, 'zero_quantity', NULL),
        if(price <= 0, 'bad_price', NULL),
        if(ticker IS NOT NULL AND unlisted, 'unknown_ticker', NULL),
        if(isodow(transac_date) >= 6, 'weekend', NULL),
        if(CAST(booked_at AS DATE) - transac_date > 7, 'backdated', NULL),
        if(NOT incomplete AND booked_at <= previous + INTERVAL 120 SECOND, 'double_entry', NULL)
    ]) AS rule, ticker
    FROM entries
)
FROM broken WHERE rule IS NOT NULL
"""

QUOTE_GAPS = f"""
WITH {CLOSES},
neighbours AS (
    SELECT ticker, lag(dt) OVER (PARTITION BY ticker ORDER BY dt) AS last_before, dt AS first_after
    FROM closes
),
skipped AS (
    SELECT *, last_before + CAST(unnest(range(1, first_after - last_before)) AS INTEGER) AS day
    FROM neighbours
)
SELECT ticker, last_before, first_after, count(*) FILTER (isodow(day) <= 5) AS missing_weekdays,
       count(*) FILTER (day IN (SELECT dt FROM closes)) AS missing_market_days
FROM skipped GROUP BY ticker, last_before, first_after HAVING missing_weekdays > 0
"""

PRICE_JUMPS = f"""
WITH {CLOSES},
levels AS (
    SELECT *, lag(close) OVER w AS previous,
           median(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS level_before,
           median(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS level_after
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY dt)
)
SELECT * EXCLUDE (previous),
       CASE WHEN level_after IS NULL THEN 'unknown'
            WHEN greatest(level_after, level_before) / least(level_after, level_before) > 1.6
            THEN 'shift' ELSE 'spike' END AS kind
FROM levels
WHERE greatest(close, previous) / least(close, previous) > 1.6
  AND greatest(close, level_before) / least(close, level_before) > 1.6
"""

TICKER_COVERAGE = f"""
SELECT ticker, coalesce(in_universe, false) AS in_universe, coalesce(asset_rows, 0) AS asset_rows,
       coalesce(info_rows, 0) AS info_rows, coalesce(quote_rows, 0) AS quote_rows,
       coalesce(news_rows, 0) AS news_rows, coalesce(trade_rows, 0) AS trade_rows,
       last_quote, last_trade
FROM (SELECT stock AS ticker, bool_or(type = 'stock') AS in_universe, count(*) AS asset_rows
      FROM assets_raw GROUP BY ALL)
FULL JOIN (SELECT ticker, count(*) AS info_rows FROM stock_info GROUP BY ALL) USING (ticker)
FULL JOIN (SELECT ticker, count(*) AS quote_rows, CAST(max(date) AS DATE) AS last_quote
           FROM stock_quotes_history GROUP BY ALL) USING (ticker)
FULL JOIN (SELECT {PLAIN_TICKER} AS ticker, count(*) AS news_rows
           FROM stock_news GROUP BY ALL) USING (ticker)
FULL JOIN (SELECT ticker, count(*) AS trade_rows, max(transac_date) AS last_trade
           FROM transac GROUP BY ALL) USING (ticker)
WHERE ticker IS NOT NULL
"""
