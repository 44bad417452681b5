"""DuckDB SQL equivalents of the individual model steps."""

from quotefolio.plans.common_sql import (
    CALENDAR,
    CLOSES,
    LAST_QUOTE_DAY,
    AVERAGE_PRICE,
    POSITIONS,
    TRADE_CASH,
    TRADE_DAYS,
)
from quotefolio.plans.feeds_sql import TICKER_UNIVERSE
from quotefolio.plans.portfolio_sql import PORTFOLIO_RETURNS
from quotefolio.plans.quality_sql import CHECKED_BARS, DATE_BOUNDS

TRADED_TICKERS = "SELECT DISTINCT ticker FROM transac"

_OWNED = "CAST(EXISTS (FROM transac WHERE transac.ticker = listed.ticker) AS INTEGER) AS owned"

ASSETS_OWNED = f"SELECT *, {_OWNED} FROM (SELECT * RENAME (stock AS ticker) FROM assets_raw) listed"

REQUESTS_OWNED = f"SELECT *, {_OWNED} FROM ({TICKER_UNIVERSE}) listed"

LEDGER_BOUNDS = (
    f"SELECT * EXCLUDE (table_name) FROM ({DATE_BOUNDS}) WHERE table_name = 'transac'"
)

PORTFOLIO_CALENDAR = f"WITH {CALENDAR} FROM calendar"

TRADES_NOT_YET_COUNTED = f"FROM transac WHERE transac_date > {LAST_QUOTE_DAY}"

DAILY_TRADE_TOTALS = f"WITH {TRADE_DAYS} FROM trade_days"

DAILY_NET_PRICES = f"""
SELECT ticker, transac_date, CAST(sum({TRADE_CASH}) AS DOUBLE) / nullif(sum(quantity), 0) AS price
FROM transac WHERE transac_date IS NOT NULL GROUP BY ticker, transac_date
"""

ROUNDED_TRADE_DAYS = """
SELECT ticker, transac_date, sum(quantity) AS quantity,
       CAST(round(sum(quantity)) AS BIGINT) AS day_quantity
FROM transac WHERE transac_date IS NOT NULL
GROUP BY ticker, transac_date HAVING sum(quantity) % 1 <> 0
"""

ALL_DAILY_POSITIONS = f"WITH {POSITIONS} SELECT *, {AVERAGE_PRICE} AS pm FROM positions"

OPEN_POSITIONS = f"""
WITH {TRADE_DAYS}
SELECT ticker, sum(day_cash) AS total_position, CAST(sum(day_quantity) AS BIGINT) AS total_quantity
FROM trade_days WHERE ticker IS NOT NULL GROUP BY ticker HAVING total_quantity > 0
"""

AVERAGE_PRICES = f"WITH {POSITIONS} SELECT *, {AVERAGE_PRICE} AS pm FROM holdings"

STORED_POSITIONS_PER_DAY = f"""
WITH {POSITIONS}
SELECT dt, count(*) AS positions, CAST(sum(total_quantity) AS BIGINT) AS shares
FROM held GROUP BY dt
"""

DAILY_CLOSES = f"WITH {CLOSES} FROM closes"

EXACT_PRICES = """
SELECT ticker, CAST(date AS DATE) AS dt,
       TRY_CAST(CAST(COLUMNS('open|high|low|close') AS VARCHAR) AS DECIMAL(24, 6))
FROM stock_quotes_history
"""

QUOTES_WITH_RULES = f"""
WITH {CHECKED_BARS}
SELECT * REPLACE (coalesce(array_to_string(rules, ','), '') AS rules) FROM checked_bars
"""

POSITIONS_WITH_BARS = f"""
WITH {POSITIONS}
SELECT held.*, {AVERAGE_PRICE} AS pm, open, close, high
FROM held JOIN stock_quotes_history bars ON bars.ticker = held.ticker AND CAST(date AS DATE) = dt
"""

PORTFOLIO_GAINS = f"""
SELECT * REPLACE (-pl_open AS pl_open, -pl_close AS pl_close, -pl_high AS pl_high)
FROM ({PORTFOLIO_RETURNS})
"""
