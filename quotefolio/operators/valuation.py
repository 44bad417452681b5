"""Mark-to-market valuation of portfolio positions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from quotefolio import scratch
from quotefolio.functions.money import (
    ROUNDED_MONEY,
    average_price,
    market_value,
    coalesce_zero,
    ratio,
    subtract,
)
from quotefolio.functions.times import day_of, explode_date_range, month_start
from quotefolio.functions.windows import (
    global_daily_window,
    ticker_window,
    cumulative_frame,
)
from quotefolio.operators.closes import daily_closes, last_quote_day, latest_closes
from quotefolio.operators.columns import stack
from quotefolio.operators.companies import get_primary_records
from quotefolio.operators.joins import look_up
from quotefolio.operators.positions import (
    daily_trade_totals,
    net_positions,
    open_positions,
)

# Bar price columns used to value a position, in output column order.
VALUED_PRICES = ("open", "close", "high")

UNKNOWN_SECTOR = "unknown"


def positions_with_bars(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join price bars to positions on date and ticker."""
    bars = quotes.select("ticker", day_of("date").alias("dt"), *VALUED_PRICES)
    return look_up(bars, positions, ["dt", "ticker"]).select(
        *positions.columns, *VALUED_PRICES
    )


def portfolio_returns(
    positions: DataFrame, quotes: DataFrame, gain_positive: bool = False
) -> DataFrame:
    """Compute the market value (``position_*``) and P&L (``pl_*``) of each position at each bar.

    P&L is cost minus value, so a gain is negative unless ``gain_positive`` is set. Days without a
    bar produce no rows, and days with multiple bars produce one row per bar.
    """
    cost = col("total_position")
    value_columns, pnl_columns = [], []
    for price in VALUED_PRICES:
        value = market_value(col(price), col("total_quantity"))
        pnl = subtract(value, cost) if gain_positive else subtract(cost, value)
        value_columns.append(value.cast(ROUNDED_MONEY).alias(f"position_{price}"))
        pnl_columns.append(pnl.cast(ROUNDED_MONEY).alias(f"pl_{price}"))
    return positions_with_bars(positions, quotes).select(
        *positions.columns, *value_columns, *pnl_columns
    )


def build_timeline(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Combine trade dates and daily closes into a per-ticker timeline (a single-window as-of join).

    Each row has the running totals, the forward-filled ``price`` and its ``price_day``, whether the
    ticker has ``traded`` yet, and the next row's date as ``next_day``. ``close`` is only set on
    closing-price rows, which sort after the same day's trades.
    """
    daily_totals = daily_trade_totals(trades.filter(col("ticker").isNotNull()))
    events = stack(
        [daily_totals.withColumnRenamed("transac_date", "dt"), daily_closes(quotes)]
    )
    event_window = _timeline_window()
    cumulative_window = cumulative_frame(event_window)
    return events.select(
        "ticker",
        "dt",
        "close",
        F.sum("day_cash").over(cumulative_window).alias("total_position"),
        F.sum("day_quantity").over(cumulative_window).alias("total_quantity"),
        last("close", ignorenulls=True).over(cumulative_window).alias("price"),
        F.max(when(col("close").isNotNull(), col("dt")))
        .over(cumulative_window)
        .alias("price_day"),
        (count("trades").over(cumulative_window) > 0).alias("traded"),
        lead("dt").over(event_window).alias("next_day"),
    )


def _timeline_window() -> WindowSpec:
    return ticker_window("dt", col("close").asc_nulls_first())


def _marked_spans(trades: DataFrame, quotes: DataFrame, end: Column) -> DataFrame:
    """Return the ``dt`` to ``last_day`` intervals in which a holding and its price are constant."""
    return (
        build_timeline(trades, quotes)
        .withColumn("last_day", least(date_sub("next_day", 1), end))
        .filter((col("total_quantity") > 0) & (col("dt") <= end))
        .filter(col("dt") <= col("last_day"))
    )


def positions_marked_daily(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Mark each holding to market on every calendar day at its last known close, even if stale."""
    return _marked_spans(trades, quotes, last_quote_day(quotes)).select(
        explode_date_range(col("dt"), col("last_day")).alias("dt"),
        "ticker",
        "total_quantity",
        "price_day",
        "price",
        (col("price") * col("total_quantity")).alias("market_value"),
    )


def portfolio_calendar(trades: DataFrame, end: Column) -> DataFrame:
    """Build a date spine with one ``dt`` per day from the first trade through ``end``."""
    first_trade_date = trades.agg(F.min("transac_date").alias("first_day"))
    return first_trade_date.select(
        explode_date_range(col("first_day"), end).alias("dt")
    )


def portfolio_daily_value(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute portfolio totals for every calendar day. Amounts include only priced holdings.

    Each trade date and close yields a delta to its ticker's contribution. The deltas are aggregated
    per day, and a single running sum over the calendar produces the totals.
    """
    is_held = col("total_quantity") > 0
    is_priced = is_held & col("price").isNotNull()
    metrics = {
        "holdings": when(is_held, 1),
        "priced": when(is_priced, 1),
        "invested": when(is_priced, col("total_position")),
        "market_value": when(
            is_priced, market_value(col("price"), col("total_quantity"))
        ),
    }
    events = (
        build_timeline(trades, quotes)
        .withColumns(metrics)
        .withColumns(
            {f"old_{name}": lag(name).over(_timeline_window()) for name in metrics}
        )
    )

    def compute_delta(name: str) -> Column:
        new = coalesce_zero(F.sum(name))
        old = coalesce_zero(F.sum(f"old_{name}"))
        return (
            new - old if name in ("holdings", "priced") else subtract(new, old)
        ).alias(name)

    cumulative_window = cumulative_frame(global_daily_window("dt"))
    return (
        portfolio_calendar(trades, last_quote_day(quotes))
        .join(events.groupBy("dt").agg(*map(compute_delta, metrics)), "dt", "left")
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(cumulative_window))
                for name in metrics
            }
        )
        .withColumn("gain", subtract(col("market_value"), col("invested")))
    )


def current_holdings(
    trades: DataFrame, quotes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each open position's market value, gain and weight as of the latest quote date."""
    value = col("market_value")
    valued_positions = scratch.checkpoint(
        open_positions(trades, last_quote_day(quotes))
        .join(latest_closes(quotes), "ticker", "left")
        .join(get_primary_records(companies, "longname"), "ticker", "left")
        .withColumn("market_value", market_value(col("price"), col("total_quantity")))
    )
    return valued_positions.select(
        "ticker",
        "longname",
        "total_quantity",
        "total_position",
        average_price(),
        value,
        subtract(value, col("total_position")).alias("gain"),
        ratio(value, valued_positions.agg(F.sum(value)).scalar()).alias("weight"),
    )


def rebalancing_orders(
    trades: DataFrame, quotes: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute whole-share orders (negative for sells) to reach each ticker's target ``weight``.

    The value of these tickers, net of the cost to cover their short positions, is reallocated among
    them at the latest closes. Targets are rounded down, so no additional cash is needed unless the
    net value is negative, in which case all these positions are closed. Other holdings are
    unchanged.
    """
    held_quantity = col("held")
    price = col("price")
    priced_positions = scratch.checkpoint(
        weights.join(latest_closes(quotes), "ticker")
        .join(net_positions(trades, last_quote_day(quotes)), "ticker", "left")
        .select(
            "ticker", "weight", price, coalesce_zero("total_quantity").alias("held")
        )
    )
    budget = priced_positions.agg(
        greatest(F.sum(held_quantity * price), lit(0))
    ).scalar()
    target_quantity = floor(col("weight") * budget / price)
    return priced_positions.withColumns(
        {"target": target_quantity, "order_quantity": target_quantity - held_quantity}
    )


def sector_exposure_monthly(
    trades: DataFrame, quotes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute market value by sector at each month end and on the latest quote date."""
    end = last_quote_day(quotes)
    last_day = col("last_day")
    max_month_offset = months_between(month_start(last_day), month_start("dt")).cast(
        "int"
    )
    value = col("price") * col("total_quantity")
    daily_total = F.sum("market_value").over(Window.partitionBy("dt"))
    return (
        _marked_spans(trades, quotes, end)
        .filter(col("price").isNotNull() & (least(F.last_day("dt"), end) <= last_day))
        .withColumn("month", explode(sequence(lit(0), max_month_offset)))
        .withColumn("dt", least(F.last_day(add_months("dt", "month")), end))
        .filter(col("dt") <= last_day)
        .join(get_primary_records(companies, "sector"), "ticker", "left")
        .groupBy("dt", coalesce("sector", lit(UNKNOWN_SECTOR)).alias("sector"))
        .agg(count("*").alias("holdings"), F.sum(value).alias("market_value"))
        .withColumn("share", ratio(col("market_value"), daily_total))
    )
