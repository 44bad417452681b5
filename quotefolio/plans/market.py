"""Market-wide price and news analytics."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio.operators import (
    co_mentions,
    corporate_actions,
    market,
    news_impact,
    price_series,
)
from quotefolio.schemas import ACTIONS, COMPANIES, NEWS, QUOTES, TRADES
from quotefolio.sources.folder import InputFolder


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return price_series.resample_bars(InputFolder(spark, data_dir).read(QUOTES))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted daily closes with bad ticks removed."""
    return price_series.split_adjusted_closes(InputFolder(spark, data_dir).read(QUOTES))


def reconcile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared splits against observed price level shifts."""
    input_dfs = InputFolder(spark, data_dir).read_all(QUOTES, ACTIONS)
    return corporate_actions.reconcile_splits(*input_dfs)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily return, 20-day moving average and volatility, and 52-week high."""
    return price_series.rolling_price_stats(InputFolder(spark, data_dir).read(QUOTES))


def ewma_trend_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exponentially weighted trend and volatility."""
    return price_series.ewma_trend_and_volatility(
        InputFolder(spark, data_dir).read(QUOTES)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return price_series.max_drawdown(InputFolder(spark, data_dir).read(QUOTES))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    input_dfs = InputFolder(spark, data_dir).read_all(QUOTES, TRADES)
    return market.top_movers(*input_dfs)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta relative to the market."""
    return market.market_beta(InputFolder(spark, data_dir).read(QUOTES))


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns."""
    input_dfs = InputFolder(spark, data_dir).read_all(QUOTES, COMPANIES)
    return market.sector_correlation(*input_dfs)


def holdings_news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest stories for each currently held ticker."""
    input_dfs = InputFolder(spark, data_dir).read_all(TRADES, QUOTES, NEWS)
    return news_impact.holdings_news_digest(*input_dfs)


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change around each day on which a ticker was in the news."""
    input_dfs = InputFolder(spark, data_dir).read_all(NEWS, QUOTES)
    return news_impact.news_price_reaction(*input_dfs)


def news_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs co-mentioned in at least two stories."""
    return co_mentions.find_news_co_mentions(InputFolder(spark, data_dir).read(NEWS))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the ticker co-mention graph."""
    return co_mentions.find_co_mention_groups(InputFolder(spark, data_dir).read(NEWS))
