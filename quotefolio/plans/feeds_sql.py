"""DuckDB reference queries for the plans that process raw API responses."""

from quotefolio.plans.common_sql import BARS, COMPANIES, RESPONSES, STORIES

TICKER_UNIVERSE = """
SELECT DISTINCT stock AS ticker, stock || '.SA' AS news_ticker, 'quote/' || stock AS endpoint
FROM assets_raw WHERE type = 'stock' AND stock IS NOT NULL
"""

TICKER_FANOUT = f"""
WITH {RESPONSES},
requests AS (
    SELECT feed, run_at,
           unnest((SELECT list(ticker) FROM ({TICKER_UNIVERSE})))
               || if(feed = 'news', '.SA', '') AS ticker
    FROM (SELECT DISTINCT feed, run_at FROM responses WHERE feed IN ('history', 'info', 'news'))
)
SELECT feed, run_at, ticker, count(response_id) AS tries,
       max(response_id) FILTER (reason IS NULL) AS used_response,
       CASE WHEN used_response IS NOT NULL THEN 'ok' WHEN tries > 0 THEN 'failed' ELSE 'missing' END
           AS status
FROM requests LEFT JOIN checked USING (feed, run_at, ticker) GROUP BY feed, run_at, ticker
"""

SKIP_FAILED_PAYLOADS = f"""
WITH {RESPONSES}
SELECT response_id, feed, ticker, run_at, reason FROM checked WHERE reason IS NOT NULL
"""

DECODE_QUOTE_HISTORY = f"WITH {BARS} SELECT * EXCLUDE (is_last_try) FROM bars"

DECODE_NEWS = f"WITH {STORIES} SELECT * EXCLUDE (run_at, is_last_try) FROM stories"

_JSON_KIND = """
CASE json_type(value)
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
    WHEN 'DOUBLE' THEN 'number' END"""

FLATTEN_STOCK_INFO = f"""
WITH RECURSIVE {RESPONSES},
nodes AS (
    SELECT response_id, place, CAST(NULL AS VARCHAR) AS path, ticker, record AS value
    FROM records WHERE feed = 'info'
    UNION ALL
    SELECT response_id, place, concat_ws('.', path, unnest(json_keys(value))), ticker,
           unnest(json_extract(value, '$.*'))
    FROM nodes WHERE json_type(value) = 'OBJECT'
)
SELECT response_id, place, path, ticker, {_JSON_KIND} AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE kind WHEN 'number' THEN TRY_CAST(value ->> '$' AS DOUBLE)
                 WHEN 'array' THEN json_array_length(value) END AS number_value
FROM nodes WHERE kind <> 'object'
"""

UNION_ASSET_BATCHES = f"""
WITH {RESPONSES}
SELECT run_at, record ->> 'stock' AS stock, record ->> 'type' AS type, record ->> 'name' AS name,
       TRY_CAST(record ->> 'close' AS DOUBLE) AS close, TRY_CAST(record ->> 'lot' AS BIGINT) AS lot
FROM records WHERE feed = 'assets'
UNION ALL BY NAME
SELECT stock, type, name FROM assets_raw
"""

ASSET_LIST_HISTORY = f"""
WITH {RESPONSES},
lists AS (
    SELECT run_at, row_number() OVER w AS number, lead(run_at) OVER w AS next_run_at
    FROM (SELECT DISTINCT run_at FROM records WHERE feed = 'assets') WINDOW w AS (ORDER BY run_at)
),
listings AS (
    SELECT run_at, record ->> 'stock' AS stock, record ->> 'type' AS type, record ->> 'name' AS name
    FROM records WHERE feed = 'assets' AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, stock ORDER BY response_id, place) = 1
),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY stock, type, name ORDER BY number) AS island
    FROM listings JOIN lists USING (run_at)
)
SELECT stock, min(run_at) AS valid_from, arg_max_null(next_run_at, run_at) AS valid_to, type, name
FROM islands GROUP BY stock, type, name, island
"""

FEED_SCHEMA_DRIFT = f"""
WITH {RESPONSES},
fields AS (
    SELECT feed, run_at, unnest(json_keys(record)) AS field,
           unnest(json_extract(record, '$.*')) AS value
    FROM records
),
counts AS (
    SELECT feed, run_at, field, {_JSON_KIND} AS kind, count(*) AS records FROM fields GROUP BY ALL
)
SELECT counts.*, records / total AS share,
       min(run_at) OVER (PARTITION BY feed, field, kind) AS first_seen
FROM counts JOIN (SELECT feed, run_at, count(*) AS total FROM records GROUP BY ALL)
    USING (feed, run_at)
WHERE kind IS NOT NULL
"""

QUOTE_REVISIONS = f"""
WITH {BARS},
versions AS (
    FROM bars WHERE is_last_try AND ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY response_id, date)
)
SELECT later.ticker, later.date, later.loaded_at AS run_at, earlier.loaded_at AS previous_run_at,
       earlier.close AS old_close, later.close AS new_close,
       earlier.volume AS old_volume, later.volume AS new_volume,
       later.date >= later.loaded_at - INTERVAL 7 DAY AS in_window
FROM versions later ASOF JOIN versions earlier
  ON later.ticker = earlier.ticker AND later.date = earlier.date
 AND later.loaded_at > earlier.loaded_at
WHERE old_close IS DISTINCT FROM new_close OR old_volume IS DISTINCT FROM new_volume
"""

STOCK_INFO_CHANGES = f"""
WITH {RESPONSES}, {COMPANIES},
compared AS (
    SELECT ticker, unnest(['longname', 'sector', 'industry', 'website']) AS field,
           unnest([longname, sector, industry, website]) AS old_value,
           unnest(record ->> ['longName', 'sector', 'industry', 'website']) AS new_value
    FROM companies JOIN records USING (ticker)
    WHERE feed = 'info' AND run_at = (SELECT max(run_at) FROM responses WHERE feed = 'info')
      AND is_last_try AND place = 0
)
FROM compared WHERE old_value IS DISTINCT FROM new_value
"""
