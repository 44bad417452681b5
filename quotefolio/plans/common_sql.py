"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

The queries favor simplicity, using range joins and recursion where Spark uses windows and blocks,
so that they verify the Spark plans independently instead of duplicating their logic.
"""


def published(column: str) -> str:
    """Build SQL that parses an ISO-8601 string column as a timestamp, ignoring its UTC offset."""
    date_pattern = r"(\d{4}-\d\d-\d\d|\d{8})"
    time_pattern = r"(\d\d(:?\d\d)?|(\d\d:\d\d:\d\d|\d{6})([.,]\d+)?)"
    iso_pattern = rf"{date_pattern}([T ]{time_pattern}(Z|[+-]\d\d(:?\d\d)?)?)?"
    date, time = (
        f"regexp_extract({column}, '^{iso_pattern}$', {group})" for group in (1, 3)
    )
    digits = f"rpad(translate({date} || {time}, '-:.,', ''), 20, '0')"
    return f"try_strptime({digits}, '%Y%m%d%H%M%S%f')"


def market_value(price: str, shares: str) -> str:
    """Build SQL that multiplies whole shares by the price rounded to six decimal places."""
    decimal_price = f"TRY_CAST(CAST({price} AS VARCHAR) AS DECIMAL(19, 6))"
    return f"CAST({decimal_price} * {shares} AS DECIMAL(38, 12))"


AVERAGE_PRICE = "CAST(total_position AS DOUBLE) / nullif(total_quantity, 0)"
TRADE_CASH = "CAST(quantity AS DECIMAL(19, 6)) * price"
PLAIN_TICKER = r"regexp_replace(ticker, '\.SA$', '')"
LAST_QUOTE_DAY = "(SELECT CAST(max(date) AS DATE) FROM stock_quotes_history)"
NEWS_HIGH_WATER_MARK = f"(SELECT max({published('pubdate')}) FROM stock_news)"
LISTED_STOCKS = "(SELECT stock FROM assets_raw WHERE type = 'stock')"
LISTED_NEWS_TICKERS = "(SELECT stock || '.SA' FROM assets_raw WHERE type = 'stock')"
IN_STAGED_WINDOW = """
(date >= (SELECT max(loaded_at) - INTERVAL 7 DAY FROM stg_stock_quotes_history))"""
STORY_COLUMNS = (
    "id, title, summary, provider_displayname, pubdate, ticker, clickthroughurl_url"
)
COMPANY_COLUMNS = """
record ->> 'symbol' AS symbol, record ->> 'longName' AS longname, record ->> 'sector' AS sector,
record ->> 'industry' AS industry, record ->> 'website' AS website,
TRY_CAST(record ->> 'marketCap' AS BIGINT) AS marketcap,
record ->> 'longBusinessSummary' AS longbusinesssummary"""

TRADE_DAYS = f"""
trade_days AS (
    SELECT ticker, transac_date, count(*) AS trades, sum({TRADE_CASH}) AS day_cash,
           CAST(round(sum(quantity)) AS BIGINT) AS day_quantity
    FROM transac WHERE transac_date IS NOT NULL GROUP BY ticker, transac_date
)"""

CALENDAR = f"""
calendar AS (
    SELECT CAST(unnest(generate_series(min(transac_date), {LAST_QUOTE_DAY}, INTERVAL 1 DAY))
                AS DATE) AS dt
    FROM transac
)"""

POSITIONS = f"""{TRADE_DAYS}, {CALENDAR},
positions AS (
    SELECT dt, ticker, sum(day_cash) AS total_position,
           CAST(sum(day_quantity) AS BIGINT) AS total_quantity
    FROM calendar JOIN trade_days ON transac_date <= dt
    GROUP BY dt, ticker
),
held AS (SELECT * FROM positions WHERE total_quantity > 0),
holdings AS (SELECT * EXCLUDE (dt) FROM held WHERE dt = {LAST_QUOTE_DAY} AND ticker IS NOT NULL)"""

CLOSES = """
closes AS (
    SELECT ticker, CAST(date AS DATE) AS dt, close
    FROM stock_quotes_history WHERE date IS NOT NULL AND close > 0 AND isfinite(close)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, CAST(date AS DATE) ORDER BY loaded_at DESC, date DESC, close DESC) = 1
),
steps AS (
    SELECT *, close / lag(close) OVER w - 1 AS day_return, row_number() OVER w AS step
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY dt)
),
day_returns AS (SELECT * FROM steps WHERE day_return IS NOT NULL),
latest AS (
    SELECT ticker, max(dt) AS price_day, arg_max(close, dt) AS price FROM closes GROUP BY ticker
)"""

NOTICES = """
notices AS (
    FROM corporate_actions WHERE ticker IS NOT NULL AND ex_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY action_id DESC) = 1
)"""

COMPANIES = """
companies AS (
    SELECT * FROM stock_info QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "index") = 1
)"""

RESPONSES = """
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM responses
),
arrays AS MATERIALIZED (
    SELECT *, CASE feed
        WHEN 'assets' THEN json_extract(document, '$.stocks')
        WHEN 'history' THEN json_extract(document, '$.results[0].historicalDataPrice')
        WHEN 'info' THEN json_extract(document, '$.results')
        WHEN 'news' THEN json_extract(document, '$') END AS elements
    FROM documents
),
checked AS MATERIALIZED (
    SELECT response_id, feed, ticker, run_at,
           [CASE WHEN feed = 'news' THEN json_extract(e, '$.content') ELSE e END
            FOR e IN json_extract(elements, '$[*]')] AS records,
           CASE WHEN feed NOT IN ('assets', 'history', 'info', 'news') THEN 'unknown_feed'
                WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
                WHEN document IS NULL THEN 'not_json'
                WHEN json_type(elements) IS DISTINCT FROM 'ARRAY'
                  OR len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0
                THEN 'wrong_shape' END AS reason
    FROM arrays
),
good AS (
    SELECT *, response_id = max(response_id) OVER (PARTITION BY feed, run_at, ticker) AS is_last_try
    FROM checked WHERE reason IS NULL
),
records AS (
    SELECT response_id, feed, ticker, run_at, is_last_try, unnest(records) AS record,
           CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS place
    FROM good
)"""

BARS = f"""{RESPONSES},
bars AS (
    SELECT response_id, place,
           make_timestamp(TRY_CAST(record ->> 'date' AS BIGINT) * 1000000) AS date,
           TRY_CAST(record ->> 'open' AS DOUBLE) AS open,
           TRY_CAST(record ->> 'high' AS DOUBLE) AS high,
           TRY_CAST(record ->> 'low' AS DOUBLE) AS low,
           TRY_CAST(record ->> 'close' AS DOUBLE) AS close,
           TRY_CAST(record ->> 'volume' AS BIGINT) AS volume,
           ticker, run_at AS loaded_at, is_last_try
    FROM records WHERE feed = 'history'
),
listed_bars AS (
    SELECT date, open, high, low, close, volume, ticker, loaded_at
    FROM bars WHERE is_last_try AND ticker IN {LISTED_STOCKS}
)"""

STORIES = f"""{RESPONSES},
stories AS (
    SELECT response_id, place, record ->> 'id' AS id, record ->> 'title' AS title,
           record ->> 'summary' AS summary,
           record ->> '$.provider.displayName' AS provider_displayname,
           record ->> 'pubDate' AS pubdate, ticker,
           record ->> '$.clickThroughUrl.url' AS clickthroughurl_url,
           {published("pubdate")} AS published, run_at, is_last_try
    FROM records WHERE feed = 'news'
),
listed_stories AS (
    SELECT row_number() OVER (PARTITION BY run_at ORDER BY ticker, place) - 1 AS "index", *
    FROM stories WHERE is_last_try AND ticker IN {LISTED_NEWS_TICKERS}
)"""

MENTIONS = f"""
mentions AS (
    SELECT id, ticker, title, {published("pubdate")} AS published
    FROM stock_news WHERE id IS NOT NULL AND published IS NOT NULL
)"""
