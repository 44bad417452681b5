"""Approximate and machine learning plans, which have error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio.learning import (
    correlated_pairs,
    factors,
    news_direction,
    range_forecast,
    risk_classes,
    risk_parity,
    sectors,
    topics,
)
from quotefolio.operators import sketches, valuation
from quotefolio.schemas import COMPANIES, NEWS, QUOTES, TRADES
from quotefolio.sources.folder import InputFolder


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trade values for each ticker."""
    return sketches.trade_value_quantiles(InputFolder(spark, data_dir).read(TRADES))


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct news story and ticker counts over a trailing 30-day window."""
    return sketches.news_coverage(InputFolder(spark, data_dir).read(NEWS))


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently traded tickers for each month."""
    return sketches.most_traded(InputFolder(spark, data_dir).read(TRADES))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs."""
    return correlated_pairs.find_correlated_pairs(
        InputFolder(spark, data_dir).read(QUOTES)
    )


def cluster_tickers_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five risk classes by volatility and liquidity."""
    return risk_classes.cluster_tickers_by_risk(
        InputFolder(spark, data_dir).read(QUOTES)
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three market return factors and each ticker's factor loadings."""
    return factors.compute_return_factors(InputFolder(spark, data_dir).read(QUOTES))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give every traded ticker an equal risk contribution."""
    tables = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    return risk_parity.compute_risk_parity_weights(*tables)


def rebalancing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orders that rebalance current holdings to the risk-parity weights."""
    trades, quotes = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    weights = risk_parity.compute_risk_parity_weights(trades, quotes)
    return valuation.rebalancing_orders(trades, quotes, weights)


def forecast_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily trading range for the last 60 days, training on earlier data."""
    return range_forecast.forecast_daily_range(
        InputFolder(spark, data_dir).read(QUOTES)
    )


def predict_news_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher close after each story from the last 21 days."""
    tables = InputFolder(spark, data_dir).read_all(NEWS, QUOTES)
    return news_direction.predict_news_direction(*tables)


def fill_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sectors with predictions from the business summaries."""
    return sectors.fill_missing_sector(InputFolder(spark, data_dir).read(COMPANIES))


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the news topic distribution for each ticker and month."""
    return topics.compute_news_topics(InputFolder(spark, data_dir).read(NEWS))
