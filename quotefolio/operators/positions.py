"""Positions and holding periods derived from the trade ledger.

A position is net cash invested (``total_position``) and whole shares (``total_quantity``). Sales
are valued at the sale price and closing a position does not reset its totals, so the average price
``pm`` can be negative; see ``cost_basis`` for the accounting methods. Undated trades are excluded.
Trades with a null ticker form a separate position so that the data tests can report them.

Trades are first netted by ticker and day, so downstream steps see at most one row per ticker and
calendar day, regardless of the number of trades.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from quotefolio.functions.money import average_price, whole_shares
from quotefolio.functions.times import explode_date_range
from quotefolio.functions.windows import ticker_window, cumulative_frame
from quotefolio.operators.joins import look_up

TOTAL_COLUMNS = ("total_position", "total_quantity")


def net_daily_trades(trades: DataFrame) -> DataFrame:
    """Return daily totals with both the exact ``net_quantity`` and rounded ``day_quantity``."""
    return (
        trades.filter(col("transac_date").isNotNull())
        .groupBy("ticker", "transac_date")
        .agg(
            count("*").alias("trades"),
            F.sum(col("quantity") * col("price")).alias("day_cash"),
            F.sum("quantity").alias("net_quantity"),
        )
        .withColumn("day_quantity", whole_shares(col("net_quantity")))
    )


def daily_trade_totals(trades: DataFrame) -> DataFrame:
    """Return the trade count, net ``day_cash`` and rounded ``day_quantity`` by ticker and date."""
    return net_daily_trades(trades).drop("net_quantity")


def running_totals(trades: DataFrame) -> DataFrame:
    """Return daily totals with the position after each trade date, even if flat or short."""
    cumulative_window = cumulative_frame(ticker_window("transac_date"))
    return (
        daily_trade_totals(trades)
        .withColumns(
            {
                "total_position": F.sum("day_cash").over(cumulative_window),
                "total_quantity": F.sum("day_quantity").over(cumulative_window),
            }
        )
        .select("*", average_price())
    )


def position_spans(trades: DataFrame, end: Column) -> DataFrame:
    """Return each position with its effective date range, ``first_day`` to ``last_day``.

    A span starts on the trade date and ends the day before the ticker's next trade, or on ``end``.
    """
    next_trade_date = lead("transac_date").over(ticker_window("transac_date"))
    return running_totals(trades.filter(col("transac_date") <= end)).select(
        "ticker",
        col("transac_date").alias("first_day"),
        coalesce(date_sub(next_trade_date, 1), end).alias("last_day"),
        *TOTAL_COLUMNS,
        "pm",
    )


def held_spans(trades: DataFrame, end: Column) -> DataFrame:
    """Return the position spans with a positive share quantity."""
    return position_spans(trades, end).filter(col("total_quantity") > 0)


def explode_spans_to_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one position row per calendar day."""
    days = explode_date_range(col("first_day"), col("last_day"))
    return spans.select(days.alias("dt"), "ticker", *TOTAL_COLUMNS, "pm")


def daily_positions(trades: DataFrame, end: Column) -> DataFrame:
    """Return each ticker's position for every calendar day it was held, up to ``end``."""
    return explode_spans_to_days(held_spans(trades, end))


def net_positions(trades: DataFrame, end: Column | None = None) -> DataFrame:
    """Return each ticker's totals as of ``end``, or after all trades, even if flat or short."""
    included_trades = (
        trades if end is None else trades.filter(col("transac_date") <= end)
    )
    return (
        daily_trade_totals(included_trades.filter(col("ticker").isNotNull()))
        .groupBy("ticker")
        .agg(
            F.sum("day_cash").alias("total_position"),
            F.sum("day_quantity").alias("total_quantity"),
        )
    )


def open_positions(trades: DataFrame, end: Column | None = None) -> DataFrame:
    """Return the net positions with a positive share quantity."""
    return net_positions(trades, end).filter(col("total_quantity") > 0)


def holding_periods(trades: DataFrame, end: Column) -> DataFrame:
    """Return each ticker's contiguous holding periods up to ``end``."""
    window = ticker_window("first_day")
    is_contiguous = date_add(lag("last_day").over(window), 1).eqNullSafe(
        col("first_day")
    )
    return (
        held_spans(trades.filter(col("ticker").isNotNull()), end)
        .withColumn("opened", when(~is_contiguous, col("first_day")))
        .withColumn("opened", F.max("opened").over(cumulative_frame(window)))
        .groupBy("ticker", col("opened").alias("first_day"))
        .agg(
            F.max("last_day").alias("last_day"),
            F.max("total_quantity").alias("peak_quantity"),
        )
        .select(
            "ticker",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).cast("bigint").alias("days"),
            (col("last_day") == end).alias("still_open"),
            "peak_quantity",
        )
    )


def traded_tickers(trades: DataFrame) -> DataFrame:
    """Return the distinct tickers in the ledger."""
    return trades.select("ticker").distinct()


def flag_owned(rows: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``owned``: 1 if the row's ticker was ever traded, even if sold since, else 0."""
    traded = traded_tickers(trades).withColumn("ever_traded", lit(True))
    owned = when(col("ever_traded").isNotNull(), 1).otherwise(0)
    return (
        look_up(rows, traded, ["ticker"], "left")
        .withColumn("owned", owned)
        .drop("ever_traded")
    )
