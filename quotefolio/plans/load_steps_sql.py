"""DuckDB SQL equivalents of the individual load steps."""

from quotefolio.plans.common_sql import (
    BARS,
    COMPANY_COLUMNS,
    IN_STAGED_WINDOW,
    NEWS_HIGH_WATER_MARK,
    RESPONSES,
    STORIES,
    STORY_COLUMNS,
    published,
)
from quotefolio.plans.feeds_sql import TICKER_UNIVERSE

LISTED_STOCKS = "FROM assets_raw WHERE type = 'stock' AND stock IS NOT NULL"

NEWS_REQUESTS = f"SELECT news_ticker FROM ({TICKER_UNIVERSE})"

QUOTE_REQUESTS = f"""
SELECT ticker, endpoint, '3mo' AS "range", '1d' AS "interval" FROM ({TICKER_UNIVERSE})
"""

SERVICE_ERRORS = f"""
WITH {RESPONSES}
SELECT feed, run_at, document ->> '$.message' AS message, count(*) AS responses
FROM documents SEMI JOIN (FROM checked WHERE reason = 'wrong_shape') USING (response_id)
WHERE message IS NOT NULL GROUP BY ALL
"""

FETCHED_ASSETS = f"""
WITH {RESPONSES}
SELECT response_id, place, record ->> 'stock' AS stock, record ->> 'type' AS type,
       record ->> 'name' AS name, TRY_CAST(record ->> 'close' AS DOUBLE) AS close,
       TRY_CAST(record ->> 'lot' AS BIGINT) AS lot
FROM records WHERE feed = 'assets'
"""

FETCHED_COMPANIES = f"""
WITH {RESPONSES}
SELECT response_id, place, {COMPANY_COLUMNS}, ticker FROM records WHERE feed = 'info'
"""

FETCHED_MAIN_COMPANIES = (
    f"SELECT * EXCLUDE (place) FROM ({FETCHED_COMPANIES}) WHERE place = 0"
)

RECORDS_PER_FETCH = f"""
WITH {RESPONSES} SELECT feed, run_at, count(*) AS records FROM records GROUP BY ALL
"""

OVERRIDDEN_TICKERS = f"""
WITH {RESPONSES}
SELECT response_id, place, ticker, record ->> 'ticker' AS payload_ticker
FROM records WHERE payload_ticker IS NOT NULL
"""

FETCHED_BAR_TIMES = f"""
WITH {BARS} SELECT epoch(date) AS epoch, count(*) AS bars, date FROM bars GROUP BY date
"""

FETCHED_STORY_COLUMNS = f"WITH {STORIES} SELECT {STORY_COLUMNS} FROM stories"

NEWLY_STAGED_QUOTES = f"""
WITH {BARS}
FROM listed_bars WHERE loaded_at = (SELECT min(run_at) FROM responses WHERE feed = 'history')
"""

NEWLY_STAGED_NEWS = f"""
WITH {STORIES}
SELECT "index", {STORY_COLUMNS}
FROM listed_stories WHERE run_at = (SELECT min(run_at) FROM responses WHERE feed = 'news')
"""

STORY_INDEXES = f"""
WITH {STORIES} SELECT run_at, "index", ticker, response_id, place FROM listed_stories
"""

QUOTE_LOAD_CUTOFFS = """
SELECT loaded_at, loaded_at - INTERVAL 7 DAY AS cutoff, count(*) AS bars,
       count(*) FILTER (date < loaded_at - INTERVAL 7 DAY) AS older_bars
FROM stock_quotes_history GROUP BY loaded_at
"""

PROMOTABLE_QUOTES = f"FROM stg_stock_quotes_history WHERE {IN_STAGED_WINDOW}"

STORED_QUOTES = "FROM stock_quotes_history"

QUOTES_WITHOUT_WINDOW = (
    f"FROM stock_quotes_history WHERE {IN_STAGED_WINDOW} IS NOT TRUE"
)

QUOTES_WITH_ALL_STAGED = (
    "FROM stock_quotes_history UNION ALL FROM stg_stock_quotes_history"
)

NEWS_TIMES = (
    f"SELECT id, ticker, pubdate, {published('pubdate')} AS published FROM stock_news"
)

HIGH_WATER_MARK = f"SELECT {NEWS_HIGH_WATER_MARK} AS mark"

STORY_AT_THE_MARK = f"""
FROM ({NEWS_TIMES}) WHERE published = {NEWS_HIGH_WATER_MARK} ORDER BY ticker, id NULLS FIRST, pubdate LIMIT 1
"""

PROMOTABLE_NEWS = f"""
FROM stg_stock_news WHERE {published("pubdate")} > coalesce({NEWS_HIGH_WATER_MARK}, '-infinity')
"""

NEWS_WITH_ALL_FETCHED = f"FROM stock_news UNION ALL BY NAME ({FETCHED_STORY_COLUMNS})"

STORIES_EVERYWHERE = f"""
WITH {STORIES}
SELECT id, ticker, pubdate, found, response_id, place, "index"
FROM (SELECT *, 'fetched' AS found FROM stories
      UNION ALL BY NAME SELECT *, 'staged' AS found FROM stg_stock_news
      UNION ALL BY NAME SELECT *, 'stored' AS found FROM stock_news)
"""

EMPTIED_STAGING = """
SELECT ticker, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after
FROM stg_stock_quotes_history GROUP BY ticker
"""

LEDGER_AS_TEXT = "SELECT CAST(COLUMNS(*) AS VARCHAR) FROM transac"
