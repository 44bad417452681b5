"""Resolve duplicate and conflicting bars into one valid closing price per ticker and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from quotefolio.functions.money import is_valid_price
from quotefolio.functions.times import day_of
from quotefolio.functions.windows import ticker_window


def last_quote_day(quotes: DataFrame) -> Column:
    """Return a scalar subquery for the latest day across all tickers; null if no bar has a date."""
    return quotes.agg(day_of(F.max("date"))).scalar()


def latest_bar_per_day(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return ``ticker``, ``dt`` and ``columns`` of the last loaded bar per ticker and day.

    Ties are broken by the latest bar timestamp and then by the greatest values, so the result is
    independent of row order. Partial aggregation deduplicates bars before the shuffle.
    """
    return (
        quotes.filter(col("date").isNotNull())
        .groupBy("ticker", day_of("date").alias("dt"))
        .agg(F.max(struct("loaded_at", "date", *columns)).alias("bar"))
        .select("ticker", "dt", *[f"bar.{name}" for name in columns])
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return ``ticker``, ``dt`` and ``close``, using only bars with a positive, finite close."""
    return latest_bar_per_day(quotes.filter(is_valid_price(col("close"))), "close")


def latest_closes(quotes: DataFrame) -> DataFrame:
    """Return each ticker's last daily close as ``price_day`` and ``price``. Supports streaming."""
    latest_bar = F.max(struct(day_of("date").alias("dt"), "loaded_at", "date", "close"))
    return (
        quotes.filter(col("date").isNotNull() & is_valid_price(col("close")))
        .groupBy("ticker")
        .agg(latest_bar.alias("bar"))
        .select(
            "ticker", col("bar.dt").alias("price_day"), col("bar.close").alias("price")
        )
    )


def closes_with_returns(quotes: DataFrame) -> DataFrame:
    """Return daily closes with ``day_return`` relative to the previous close, regardless of gaps.

    ``day_return`` is null for each ticker's first close.
    """
    previous_close = lag("close").over(ticker_window("dt"))
    return daily_closes(quotes).withColumn(
        "day_return", col("close") / previous_close - 1
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return the daily closes with a non-null ``day_return``."""
    return closes_with_returns(quotes).filter(col("day_return").isNotNull())
