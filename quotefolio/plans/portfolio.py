"""Query plans for portfolio positions, valuation and performance."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio.jobs import models
from quotefolio.jobs.total_returns import build_total_returns
from quotefolio.operators import cost_basis, performance, positions, valuation
from quotefolio.operators.closes import last_quote_day
from quotefolio.schemas import ACTIONS, COMPANIES, QUOTES, TRADES
from quotefolio.sources.folder import InputFolder


def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of invested cash, shares and average price per ticker and day held."""
    return models.build_positions(
        InputFolder(spark, data_dir).working_copy(TRADES, QUOTES)
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of market value and P&L per position and price bar."""
    warehouse = InputFolder(spark, data_dir).working_copy(TRADES, QUOTES)
    positions_df = positions.daily_positions(
        warehouse.read(TRADES), last_quote_day(warehouse.read(QUOTES))
    )
    return models.build_returns(warehouse, positions_df)


def stocks_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company table with a flag for tickers that have ever been traded."""
    return models.build_owned(
        InputFolder(spark, data_dir).working_copy(COMPANIES, TRADES)
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three models and return a summary of the rows written."""
    return models.build_models(
        InputFolder(spark, data_dir).working_copy(TRADES, QUOTES, COMPANIES)
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the models and list each column's stored description, test and null count."""
    warehouse = InputFolder(spark, data_dir).working_copy(TRADES, QUOTES, COMPANIES)
    models.build_models(warehouse)
    return models.model_catalog(warehouse)


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted shares, dividend income and gain per ticker and quote date."""
    return build_total_returns(
        InputFolder(spark, data_dir).working_copy(TRADES, ACTIONS, QUOTES)
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cash and shares per ticker and trade date, with running totals."""
    return positions.running_totals(InputFolder(spark, data_dir).read(TRADES))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous holding periods for each ticker."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return positions.holding_periods(trades_df, last_quote_day(quotes_df))


def positions_marked_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark open positions to market on each calendar day, using the last known close."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return valuation.positions_marked_daily(*tables)


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's total invested cash, market value and gain per calendar day."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return valuation.portfolio_daily_value(*tables)


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open positions with their market value, gain and portfolio weight."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES, COMPANIES)
    return valuation.current_holdings(*tables)


def sector_exposure_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's month-end market value by sector."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES, COMPANIES)
    return valuation.sector_exposure_monthly(*tables)


def monthly_gain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain or loss per ticker and month."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return performance.monthly_gain_attribution(*tables)


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative portfolio returns, excluding the effect of cash flows."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return performance.time_weighted_return(*tables)


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized internal rate of return (IRR) for each ticker."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return performance.money_weighted_return(*tables)


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade slippage relative to the same-day close."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return performance.trade_slippage(*tables)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day value at risk and expected shortfall of the current holdings."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return performance.value_at_risk(*tables)


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized gains per ticker and month using FIFO lot matching."""
    return cost_basis.fifo_realized_gains(InputFolder(spark, data_dir).read(TRADES))


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open lots with their unrealized gains."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return cost_basis.open_lots(*tables)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average cost of shares held and the cost basis of shares sold."""
    return cost_basis.moving_average_cost(InputFolder(spark, data_dir).read(TRADES))
