"""DuckDB SQL equivalents of the load plans' output tables."""

from quotefolio.plans.common_sql import (
    BARS,
    COMPANY_COLUMNS,
    IN_STAGED_WINDOW,
    LISTED_STOCKS,
    NEWS_HIGH_WATER_MARK,
    RESPONSES,
    STORIES,
    STORY_COLUMNS,
    published,
)
from quotefolio.schemas import ACTIONS, TABLE_SCHEMAS
from quotefolio.schemas import RESPONSES as RESPONSE_TABLE

REFRESH_ASSETS = f"""
WITH {RESPONSES}
SELECT row_number() OVER (ORDER BY response_id, place) - 1 AS "index",
       record ->> 'stock' AS stock, record ->> 'type' AS type, record ->> 'name' AS name
FROM records
WHERE feed = 'assets' AND run_at = (SELECT max(run_at) FROM responses WHERE feed = 'assets')
"""

REFRESH_STOCK_INFO = f"""
WITH {RESPONSES}
SELECT row_number() OVER (ORDER BY ticker, place) - 1 AS "index",
       {COMPANY_COLUMNS}, ticker
FROM records
WHERE feed = 'info' AND run_at = (SELECT max(run_at) FROM responses WHERE feed = 'info')
  AND is_last_try AND ticker IN {LISTED_STOCKS}
"""

REFRESH_QUOTE_WINDOW = f"""
WITH {BARS},
staged AS (
    FROM listed_bars WHERE loaded_at = (SELECT min(run_at) FROM responses WHERE feed = 'history')
)
FROM stock_quotes_history
WHERE (date >= (SELECT max(loaded_at) - INTERVAL 7 DAY FROM staged)) IS NOT TRUE
UNION ALL
FROM staged WHERE date >= loaded_at - INTERVAL 7 DAY
"""

EVOLVE_QUOTE_TABLE = f"""
WITH {BARS},
staged AS (
    SELECT date, open, high, low, close, volume, bars.ticker, loaded_at,
           TRY_CAST(record ->> 'adjusted' AS BOOLEAN) AS adjusted
    FROM bars JOIN records USING (response_id, place)
    WHERE bars.is_last_try AND bars.ticker IN {LISTED_STOCKS}
),
refreshes AS (SELECT DISTINCT loaded_at AS as_of, loaded_at - INTERVAL 7 DAY AS cutoff FROM staged)
SELECT *, CAST(NULL AS BOOLEAN) AS adjusted FROM stock_quotes_history
WHERE NOT EXISTS (FROM refreshes WHERE date >= cutoff)
UNION ALL
FROM staged
WHERE date >= loaded_at - INTERVAL 7 DAY
  AND NOT EXISTS (FROM refreshes WHERE as_of > loaded_at AND date >= cutoff)
"""

APPEND_NEW_NEWS = f"""
WITH {STORIES}
FROM stock_news
UNION ALL
SELECT "index", {STORY_COLUMNS}
FROM listed_stories
WHERE run_at = (SELECT min(run_at) FROM responses WHERE feed = 'news')
  AND published > coalesce({NEWS_HIGH_WATER_MARK}, '-infinity')
"""

PROMOTE_STAGED_QUOTES = f"""
FROM stock_quotes_history WHERE {IN_STAGED_WINDOW} IS NOT TRUE
UNION ALL
FROM stg_stock_quotes_history WHERE {IN_STAGED_WINDOW}
"""

PROMOTE_QUOTES_BY_TICKER = f"""
FROM stock_quotes_history
WHERE {IN_STAGED_WINDOW} IS NOT TRUE OR ticker NOT IN (SELECT ticker FROM stg_stock_quotes_history)
UNION ALL
FROM stg_stock_quotes_history WHERE {IN_STAGED_WINDOW}
"""

PROMOTE_STAGED_NEWS = f"""
FROM stock_news
UNION ALL
FROM stg_stock_news WHERE {published("pubdate")} > coalesce({NEWS_HIGH_WATER_MARK}, '-infinity')
"""

UPSERT_QUOTES = """
WITH best AS (
    SELECT *, CAST(date AS DATE) AS dt
    FROM (SELECT *, true AS is_stored FROM stock_quotes_history
          UNION ALL SELECT *, false FROM stg_stock_quotes_history)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_stored, ticker, CAST(date AS DATE)
        ORDER BY loaded_at DESC, date DESC, close DESC, open DESC, high DESC, low DESC, volume DESC
    ) = 1
),
decided AS (
    SELECT ticker, dt,
           CASE WHEN NOT bool_or(is_stored) THEN 'inserted'
                WHEN count(DISTINCT (date, open, high, low, close, volume)) = 2 THEN 'updated'
                ELSE 'kept' END AS action
    FROM best GROUP BY ticker, dt
)
SELECT ticker, dt, date, open, high, low, close, volume, loaded_at, action
FROM best JOIN decided USING (ticker, dt) WHERE is_stored = (action = 'kept')
"""

UPSERT_NEWS = f"""
SELECT id, ticker, {published("pubdate")} AS published, title,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY id, ticker) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, true AS is_stored FROM stock_news UNION ALL SELECT *, false FROM stg_stock_news)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, ticker ORDER BY published DESC, is_stored DESC, title DESC) = 1
"""

BACKFILL_QUOTES = f"""
WITH {BARS}
SELECT ticker, CAST(date AS DATE) AS dt, date, open, high, low, close, volume, loaded_at
FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, dt ORDER BY loaded_at DESC, response_id DESC, date DESC, place DESC) = 1
"""

TABLE_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT if(starts_with('{table_name}', 'stg_'), 'stg', 'prod') AS area, '{table_name}' AS table_name,
           count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_name})) AS distinct_rows,
           {" + ".join(f'count(*) - count("{column}")' for column in schema.names)} AS null_cells
    FROM {table_name}"""
    for table_name, schema in TABLE_SCHEMAS.items()
    if table_name not in (RESPONSE_TABLE, ACTIONS)
)
