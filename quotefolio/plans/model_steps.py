"""Intermediate results of each model step from trades to returns, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from quotefolio.functions.money import SHARES, average_price, exact_price, ratio
from quotefolio.functions.times import day_of
from quotefolio.jobs import models
from quotefolio.operators import closes, positions, quality, requests, valuation
from quotefolio.schemas import ASSETS, PRICE_COLUMNS, QUOTES, TRADES
from quotefolio.sources.folder import InputFolder


def traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in the ledger."""
    return positions.traded_tickers(InputFolder(spark, data_dir).read(TRADES))


def assets_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assets, including funds and depositary receipts, flagging those ever traded."""
    assets_df, trades_df = InputFolder(spark, data_dir).read_all(ASSETS, TRADES)
    return positions.flag_owned(
        assets_df.withColumnRenamed("stock", "ticker"), trades_df
    )


def requests_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks requested in every fetch, flagging those ever traded in the portfolio."""
    assets_df, trades_df = InputFolder(spark, data_dir).read_all(ASSETS, TRADES)
    return positions.flag_owned(requests.ticker_universe(assets_df), trades_df)


def ledger_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trade dates at midnight, and the days between them with no trades."""
    return quality.date_bounds(
        InputFolder(spark, data_dir).read(TRADES), col("transac_date")
    )


def portfolio_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date spine for the models, from the first trade to the latest quote."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return valuation.portfolio_calendar(trades_df, closes.last_quote_day(quotes_df))


def trades_not_yet_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades after the latest quote date, which are not yet included in any model."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return trades_df.filter(col("transac_date") > closes.last_quote_day(quotes_df))


def daily_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into net totals per ticker and date."""
    return positions.daily_trade_totals(InputFolder(spark, data_dir).read(TRADES))


def daily_net_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share price implied by each day's net trades, or null if the net quantity is zero."""
    price = ratio(col("day_cash"), col("net_quantity"))
    daily_trades_df = positions.net_daily_trades(
        InputFolder(spark, data_dir).read(TRADES)
    )
    return daily_trades_df.select("ticker", "transac_date", price.alias("price"))


def rounded_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fractional daily net quantities alongside their rounded whole-share quantities."""
    daily_trades_df = positions.net_daily_trades(
        InputFolder(spark, data_dir).read(TRADES)
    )
    exact_quantity = col("net_quantity").cast(SHARES)
    return daily_trades_df.filter(exact_quantity != col("day_quantity")).select(
        "ticker", "transac_date", exact_quantity.alias("quantity"), "day_quantity"
    )


def all_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily positions since its first trade, including flat and short ones."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return positions.explode_spans_to_days(
        positions.position_spans(trades_df, closes.last_quote_day(quotes_df))
    )


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with a positive net quantity across the entire ledger."""
    return positions.open_positions(InputFolder(spark, data_dir).read(TRADES))


def average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price of each open position as of the latest quote date."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    positions_df = positions.open_positions(trades_df, closes.last_quote_day(quotes_df))
    return positions_df.select("*", average_price())


def stored_positions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the positions table and return its position count and total shares per day."""
    positions_df = models.build_positions(
        InputFolder(spark, data_dir).working_copy(TRADES, QUOTES)
    )
    return positions_df.groupBy("dt").agg(
        count("*").alias("positions"), F.sum("total_quantity").alias("shares")
    )


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices used in reports, deduplicated by ticker and calendar day."""
    return closes.daily_closes(InputFolder(spark, data_dir).read(QUOTES))


def exact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each bar's prices to the decimal type used for position valuation."""
    price_cols = [exact_price(col(name)).alias(name) for name in PRICE_COLUMNS]
    quotes_df = InputFolder(spark, data_dir).read(QUOTES)
    return quotes_df.select("ticker", day_of("date").alias("dt"), *price_cols)


def quotes_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored bars with an added column listing their data quality rule violations."""
    checked_df = quality.with_rule_violations(InputFolder(spark, data_dir).read(QUOTES))
    return checked_df.withColumn("rules", array_join("rules", ","))


def positions_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily open positions to price bars on ticker and date."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    positions_df = positions.daily_positions(
        trades_df, closes.last_quote_day(quotes_df)
    )
    return valuation.positions_with_bars(positions_df, quotes_df)


def portfolio_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio returns with the P&L sign inverted so that gains are positive."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    positions_df = positions.daily_positions(
        trades_df, closes.last_quote_day(quotes_df)
    )
    return valuation.portfolio_returns(positions_df, quotes_df, gain_positive=True)
