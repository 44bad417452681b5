"""DuckDB SQL equivalents of the portfolio plans."""

from quotefolio.plans.common_sql import (
    CLOSES,
    COMPANIES,
    LAST_QUOTE_DAY,
    NOTICES,
    AVERAGE_PRICE,
    POSITIONS,
    TRADE_CASH,
    TRADE_DAYS,
    market_value,
)

DAILY_POSITIONS = f"WITH {POSITIONS} SELECT *, {AVERAGE_PRICE} AS pm FROM held"

PORTFOLIO_RETURNS = f"""
WITH {POSITIONS}
SELECT held.*, {AVERAGE_PRICE} AS pm,
       CAST({market_value("open", "total_quantity")} AS DECIMAL(38, 6)) AS position_open,
       CAST({market_value("close", "total_quantity")} AS DECIMAL(38, 6)) AS position_close,
       CAST({market_value("high", "total_quantity")} AS DECIMAL(38, 6)) AS position_high,
       round(total_position - position_open, 6) AS pl_open,
       round(total_position - position_close, 6) AS pl_close,
       round(total_position - position_high, 6) AS pl_high
FROM held JOIN stock_quotes_history bars ON bars.ticker = held.ticker AND CAST(date AS DATE) = dt
"""

STOCKS_OWNED = """
SELECT *, CAST(EXISTS (FROM transac WHERE transac.ticker = stock_info.ticker) AS INTEGER) AS owned
FROM stock_info
"""

BUILD_MODELS = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
           count(*) - count(ticker) AS null_tickers,
           CAST(coalesce(sum({column}), 0) AS BIGINT) AS total
    FROM ({statement})"""
    for model, column, statement in (
        ("daily_positions", "total_quantity", DAILY_POSITIONS),
        ("portfolio_returns", "total_quantity", PORTFOLIO_RETURNS),
        ("stocks_owned", "owned", STOCKS_OWNED),
    )
)

TOTAL_RETURNS = f"""
WITH RECURSIVE {TRADE_DAYS}, {CLOSES}, {NOTICES},
events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day) AS step
    FROM (SELECT * RENAME (transac_date AS day) FROM trade_days)
    FULL JOIN (SELECT * RENAME (ex_date AS day) FROM notices) USING (ticker, day)
),
walk AS (
    SELECT DISTINCT ticker, CAST(0 AS BIGINT) AS step, CAST(NULL AS DATE) AS day, false AS begun,
           CAST(0 AS BIGINT) AS shares, CAST(0 AS DECIMAL(38, 12)) AS invested,
           invested AS dividends
    FROM events
    UNION ALL
    SELECT events.ticker, events.step, events.day, begun OR trades IS NOT NULL,
           round(shares * if(split_ratio > 0, split_ratio, 1)) + coalesce(day_quantity, 0),
           invested + coalesce(day_cash, 0),
           dividends + if(shares > 0 AND dividend > 0, shares * dividend, 0)
    FROM walk JOIN events ON events.ticker = walk.ticker AND events.step = walk.step + 1
)
SELECT closes.ticker, dt, shares, invested, dividends, {market_value("close", "shares")} AS market_value,
       market_value + dividends - invested AS gain
FROM closes ASOF JOIN (FROM walk WHERE begun) states
ON closes.ticker = states.ticker AND dt >= day
"""

RUNNING_TOTALS = f"""
WITH {TRADE_DAYS},
totals AS (
    SELECT this.*, sum(earlier.day_cash) AS total_position,
           CAST(sum(earlier.day_quantity) AS BIGINT) AS total_quantity
    FROM trade_days this JOIN trade_days earlier
      ON earlier.ticker IS NOT DISTINCT FROM this.ticker
     AND earlier.transac_date <= this.transac_date
    GROUP BY ALL
)
SELECT *, {AVERAGE_PRICE} AS pm FROM totals
"""

HOLDING_PERIODS = f"""
WITH {POSITIONS},
islands AS (
    SELECT *, dt - CAST(row_number() OVER (PARTITION BY ticker ORDER BY dt) AS INTEGER) AS island
    FROM held WHERE ticker IS NOT NULL
)
SELECT ticker, min(dt) AS first_day, max(dt) AS last_day, count(*) AS days,
       max(dt) = {LAST_QUOTE_DAY} AS still_open, max(total_quantity) AS peak_quantity
FROM islands GROUP BY ticker, island
"""

_MARKED = f"""{POSITIONS}, {CLOSES},
marked AS (
    SELECT held.*, closes.dt AS price_day, close AS price
    FROM held ASOF LEFT JOIN closes ON held.ticker = closes.ticker AND held.dt >= closes.dt
    WHERE held.ticker IS NOT NULL
)"""

POSITIONS_MARKED_DAILY = f"""
WITH {_MARKED}
SELECT dt, ticker, total_quantity, price_day, price, price * total_quantity AS market_value
FROM marked
"""

PORTFOLIO_DAILY_VALUE = f"""
WITH {_MARKED}
SELECT dt, count(ticker) AS holdings, count(price) AS priced,
       coalesce(sum(total_position) FILTER (price IS NOT NULL), 0) AS invested,
       coalesce(sum({market_value("price", "total_quantity")}), 0) AS market_value,
       market_value - invested AS gain
FROM calendar LEFT JOIN marked USING (dt) GROUP BY dt
"""

CURRENT_HOLDINGS = f"""
WITH {POSITIONS}, {CLOSES}, {COMPANIES}
SELECT ticker, longname, total_quantity, total_position, {AVERAGE_PRICE} AS pm,
       {market_value("price", "total_quantity")} AS market_value, market_value - total_position AS gain,
       CAST(market_value AS DOUBLE) / nullif(sum(market_value) OVER (), 0) AS weight
FROM holdings LEFT JOIN latest USING (ticker) LEFT JOIN companies USING (ticker)
"""

SECTOR_EXPOSURE_MONTHLY = f"""
WITH {_MARKED}, {COMPANIES},
sectors AS (
    SELECT dt, coalesce(sector, 'unknown') AS sector, count(*) AS holdings,
           sum(total_quantity * price) AS market_value
    FROM marked LEFT JOIN companies USING (ticker)
    WHERE price IS NOT NULL AND (dt = last_day(dt) OR dt = {LAST_QUOTE_DAY})
    GROUP BY ALL
)
SELECT *, market_value / sum(market_value) OVER (PARTITION BY dt) AS share FROM sectors
"""

MONTHLY_GAIN_ATTRIBUTION = f"""
WITH {POSITIONS}, {CLOSES},
months AS (
    SELECT ticker, CAST(date_trunc('month', dt) AS DATE) AS month, dt,
           {market_value("close", "coalesce(total_quantity, 0)")} AS market_value,
           coalesce(total_position, 0) AS invested
    FROM closes JOIN positions USING (ticker, dt)
    QUALIFY dt = max(dt) OVER (PARTITION BY ticker, date_trunc('month', dt))
)
SELECT ticker, month, dt, market_value,
       invested - coalesce(lag(invested) OVER w, 0) AS net_invested,
       market_value - coalesce(lag(market_value) OVER w, 0) - net_invested AS gain
FROM months WINDOW w AS (PARTITION BY ticker ORDER BY month)
"""

TIME_WEIGHTED_RETURN = f"""
WITH {POSITIONS}, {CLOSES},
days AS (
    SELECT this.dt, count(*) AS holdings,
           sum(total_quantity * this.close) / sum(total_quantity * previous.close) AS growth
    FROM steps this
    JOIN steps previous ON previous.ticker = this.ticker AND previous.step = this.step - 1
    JOIN held ON held.ticker = this.ticker AND held.dt = previous.dt
    GROUP BY this.dt
),
compounded AS (SELECT *, product(growth) OVER (ORDER BY dt) AS cumulative FROM days)
SELECT *, cumulative / greatest(1, max(cumulative) OVER (ORDER BY dt)) AS peak_ratio FROM compounded
"""

MONEY_WEIGHTED_RETURN = f"""
WITH RECURSIVE {CLOSES},
tickers AS (
    SELECT ticker, price_day AS last_day, count(*) AS trades,
           close * CAST(sum(quantity) AS DOUBLE) AS final_value,
           list({{cash: CAST({TRADE_CASH} AS DOUBLE), years: (price_day - transac_date) / 365}})
               AS flows
    FROM transac JOIN (SELECT ticker, price_day, price AS close FROM latest) USING (ticker)
    WHERE transac_date <= price_day AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY ticker, price_day, close
),
bisection AS (
    SELECT ticker, 0 AS halvings, CAST(0.01 AS DOUBLE) AS low, CAST(100 AS DOUBLE) AS high,
           sign(list_sum([f.cash * pow(0.01, f.years) FOR f IN flows]) - final_value) AS low_sign
    FROM tickers
    WHERE low_sign * (list_sum([f.cash * pow(100, f.years) FOR f IN flows]) - final_value) < 0
    UNION ALL
    SELECT ticker, halvings + 1, if(side >= 0, middle, low), if(side <= 0, middle, high), low_sign
    FROM (
        SELECT bisection.*, (low + high) / 2 AS middle, low_sign * (
            list_sum([f.cash * pow((low + high) / 2, f.years) FOR f IN flows]) - final_value
        ) AS side
        FROM bisection JOIN tickers USING (ticker) WHERE halvings < 60
    )
)
SELECT ticker, last_day, trades, final_value, low AS growth
FROM tickers LEFT JOIN (FROM bisection WHERE halvings = 60) USING (ticker)
"""

TRADE_SLIPPAGE = f"""
WITH {CLOSES},
priced AS (
    SELECT transac.*, CAST(quantity AS DECIMAL(19, 6))
               * (price - CAST(CAST(close AS VARCHAR) AS DECIMAL(18, 6))) AS cost
    FROM transac JOIN closes ON closes.ticker = transac.ticker AND dt = transac_date
    WHERE quantity <> 0 AND price > 0
)
SELECT ticker, CAST(date_trunc('month', transac_date) AS DATE) AS month,
       if(quantity > 0, 'buy', 'sell') AS side, count(*) AS trades, sum(abs(quantity)) AS shares,
       sum(abs({TRADE_CASH})) AS turnover, sum(cost) AS slippage,
       count(*) FILTER (cost > 0) AS worse_trades
FROM priced GROUP BY ALL
"""

VALUE_AT_RISK = f"""
WITH {POSITIONS}, {CLOSES},
losses AS (
    SELECT -coalesce(sum(total_quantity * price * day_return), 0) AS loss
    FROM day_returns JOIN latest USING (ticker) LEFT JOIN holdings USING (ticker) GROUP BY dt
),
ranked AS (
    SELECT loss, row_number() OVER (ORDER BY loss) AS place, count(*) OVER () AS scenarios
    FROM losses
)
SELECT confidence, scenarios, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM ranked JOIN (VALUES (95), (99)) levels(confidence)
  ON place >= ceil(confidence * scenarios / 100)
GROUP BY ALL
"""

# Shares held are the cumulative quantity minus its running minimum, if that minimum is negative.
_HOLDINGS_PER_TRADE = """
netted AS (
    SELECT *, row_number() OVER w AS step, sum(quantity) OVER w AS net,
           sum(greatest(quantity, 0)) OVER w AS bought
    FROM transac
    WHERE transac_date IS NOT NULL AND ticker IS NOT NULL
      AND quantity IS NOT NULL AND price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY transac_date, transac_id)
),
floored AS (
    SELECT *, net - least(0, min(net) OVER (PARTITION BY ticker ORDER BY step)) AS held FROM netted
),
trades AS (
    SELECT *, coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY step), 0) AS held_before,
           greatest(held_before - held, 0) AS removed
    FROM floored
)"""

FIFO_REALIZED_GAINS = f"""
WITH {_HOLDINGS_PER_TRADE},
months AS (
    SELECT ticker, CAST(date_trunc('month', transac_date) AS DATE) AS month, sum(removed) AS sold,
           sum(-quantity - removed) AS unmatched,
           sum(CAST(removed AS DECIMAL(19, 6)) * price) AS proceeds,
           max(bought - held) AS sold_to_date
    FROM trades WHERE quantity < 0 GROUP BY ALL
),
costs AS (
    SELECT ticker, month, sum(price * CAST(greatest(0,
               least(bought, sold_to_date) - greatest(bought - quantity, sold_to_date - sold)
           ) AS DECIMAL(19, 6))) AS lots_cost
    FROM months JOIN trades USING (ticker) WHERE quantity > 0 GROUP BY ALL
)
SELECT ticker, month, sold, unmatched, proceeds, coalesce(lots_cost, 0) AS cost,
       proceeds - cost AS gain
FROM months LEFT JOIN costs USING (ticker, month)
"""

OPEN_LOTS = f"""
WITH {_HOLDINGS_PER_TRADE}, {CLOSES},
lots AS (
    SELECT *, least(quantity, bought - sum(removed) OVER (PARTITION BY ticker)) AS remaining
    FROM trades
)
SELECT ticker, transac_id, transac_date, CAST(remaining AS DECIMAL(18, 6)) AS shares,
       CAST(remaining AS DECIMAL(20, 6)) * lots.price AS cost,
       CAST(remaining AS DECIMAL(20, 6))
           * (CAST(CAST(latest.price AS VARCHAR) AS DECIMAL(18, 6)) - lots.price) AS gain
FROM lots LEFT JOIN latest USING (ticker) WHERE remaining > 0
"""

MOVING_AVERAGE_COST = f"""
WITH RECURSIVE {_HOLDINGS_PER_TRADE},
days AS MATERIALIZED (
    SELECT ticker, transac_date, arg_max(held, step) AS held,
           sum(CAST(removed AS DOUBLE) * price) AS proceeds,
           row_number() OVER (PARTITION BY ticker ORDER BY transac_date) AS day_number,
           list(CAST([held_before, quantity, price, removed] AS DOUBLE[]) ORDER BY step) AS entries
    FROM trades GROUP BY ticker, transac_date
),
walk AS (
    SELECT DISTINCT ticker, CAST(0 AS BIGINT) AS day_number, CAST([0, 0] AS DOUBLE[]) AS state
    FROM days
    UNION ALL
    SELECT days.ticker, days.day_number, list_reduce(entries, lambda s, e: [
               if(e[2] > 0, (e[1] * s[1] + e[2] * e[3]) / (e[1] + e[2]), s[1]), s[2] + e[4] * s[1]
           ], [state[1], 0])
    FROM walk JOIN days ON days.ticker = walk.ticker AND days.day_number = walk.day_number + 1
)
SELECT ticker, transac_date, held, if(held > 0, state[1], NULL) AS average_cost, proceeds,
       state[2] AS cost_of_sold
FROM days JOIN walk USING (ticker, day_number)
"""
