"""DuckDB SQL equivalents of the streaming output tables after all input has been processed."""

from quotefolio.plans.common_sql import (
    BARS,
    CLOSES,
    MENTIONS,
    NEWS_HIGH_WATER_MARK,
    AVERAGE_PRICE,
    STORIES,
    TRADE_DAYS,
)

STREAM_QUOTE_REFRESH = f"""
WITH {BARS},
refreshes AS (SELECT DISTINCT ticker, loaded_at AS run_at FROM listed_bars)
FROM stock_quotes_history bar WHERE NOT EXISTS (
    FROM refreshes WHERE refreshes.ticker = bar.ticker AND bar.date >= run_at - INTERVAL 7 DAY)
UNION ALL
FROM listed_bars bar WHERE date >= loaded_at - INTERVAL 7 DAY AND NOT EXISTS (
    FROM refreshes WHERE refreshes.ticker = bar.ticker AND bar.date >= run_at - INTERVAL 7 DAY
                     AND run_at > bar.loaded_at)
"""

STREAM_NEWS_APPEND = f"""
WITH {STORIES}
SELECT run_at, "index", ticker, id, title, pubdate
FROM listed_stories story
WHERE published > greatest(
    TIMESTAMP '-infinity', {NEWS_HIGH_WATER_MARK},
    (SELECT max(published) FROM listed_stories earlier WHERE earlier.run_at < story.run_at))
"""

STREAM_NEWS_DEDUP = f"""
WITH {STORIES}
SELECT id, ticker, count(*) AS sightings, min(run_at) AS first_seen, max(run_at) AS last_seen,
       max(published) AS published
FROM stories WHERE id IS NOT NULL AND ticker IS NOT NULL GROUP BY id, ticker
"""

STREAM_NEWS_BURSTS = f"""
WITH {MENTIONS},
pauses AS (
    SELECT *, published > lag(published) OVER (PARTITION BY ticker ORDER BY published)
                          + INTERVAL 6 HOUR AS follows_pause
    FROM mentions
),
sessions AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY ticker ORDER BY published)
                  AS session
    FROM pauses
)
SELECT ticker, min(published) AS first_time, max(published) AS last_time,
       count(DISTINCT id) AS stories
FROM sessions GROUP BY ticker, session HAVING stories >= 3
"""

STREAM_TRADES_AFTER_NEWS = f"""
WITH {MENTIONS}
SELECT events.*, count(*) AS trades, coalesce(sum(quantity), 0) AS net_quantity,
       min(booked_at) AS first_booked
FROM (SELECT DISTINCT id, ticker, published FROM mentions) events
JOIN transac ON transac.ticker || '.SA' = events.ticker
 AND booked_at > published AND booked_at <= published + INTERVAL 15 MINUTE
GROUP BY ALL
"""

STREAM_POSITIONS = f"""
WITH {TRADE_DAYS}
SELECT ticker, CAST(sum(trades) AS BIGINT) AS trades, max(transac_date) AS last_trade,
       sum(day_cash) AS total_position, CAST(sum(day_quantity) AS BIGINT) AS total_quantity,
       {AVERAGE_PRICE} AS pm
FROM trade_days GROUP BY ticker
"""

STREAM_LATEST_VALUATION = f"""
WITH {CLOSES}
SELECT latest.*, total_quantity, pm, price * total_quantity AS market_value
FROM latest JOIN ({STREAM_POSITIONS}) USING (ticker) WHERE total_quantity > 0
"""

STREAM_TRADE_WINDOWS = """
SELECT ticker, date_trunc('hour', booked_at) AS window_start, count(*) AS trades,
       sum(greatest(quantity, 0)) AS bought, sum(greatest(-quantity, 0)) AS sold,
       sum(abs(CAST(quantity AS DOUBLE)) * price) / nullif(bought + sold, 0) AS vwap
FROM transac
WHERE booked_at IS NOT NULL AND ticker IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY ticker, window_start
"""
