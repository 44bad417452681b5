"""Plans that run each streaming query over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio.schemas import ASSETS, NEWS, QUOTES, RESPONSES, TRADES
from quotefolio.sources.folder import InputFolder
from quotefolio.streaming import loads, news, portfolio


def stream_quote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the last seven days for the tickers in each fetch and return the quotes table."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, QUOTES)
    loads.stream_quote_refresh(warehouse, source.stream(RESPONSES)).awaitTermination()
    return warehouse.read(QUOTES)


def stream_news_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load news incrementally and return the stories appended by each fetch."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, NEWS)
    loads.stream_news_append(warehouse, source.stream(RESPONSES)).awaitTermination()
    appended_df = loads.appended_news(warehouse).read()
    return appended_df.select("run_at", "index", "ticker", "id", "title", "pubdate")


def stream_news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetched stories by ID and ticker, and count their occurrences."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    news.stream_news_dedup(warehouse, source.stream(RESPONSES)).awaitTermination()
    return warehouse.read(news.SEEN_STORIES)


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect news bursts for each ticker."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    news.stream_news_bursts(warehouse, source.stream(NEWS)).awaitTermination()
    return warehouse.read(news.NEWS_BURSTS)


def stream_trades_after_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trades booked within 15 minutes after each story is published."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    news_df = source.stream(NEWS)
    trades_df = source.stream(TRADES)
    news.stream_trades_after_news(warehouse, news_df, trades_df).awaitTermination()
    return warehouse.read(news.TRADES_AFTER_NEWS)


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's position and average price after processing all trades."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    portfolio.stream_positions(warehouse, source.stream(TRADES)).awaitTermination()
    return warehouse.read(portfolio.LIVE_POSITIONS)


def stream_latest_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each holding to market at its latest close."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(TRADES)
    portfolio.stream_latest_valuation(
        warehouse, source.stream(QUOTES)
    ).awaitTermination()
    return warehouse.read(portfolio.LIVE_VALUATIONS)


def stream_trade_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, volume and VWAP per ticker in hourly windows of booking time."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    portfolio.stream_trade_windows(warehouse, source.stream(TRADES)).awaitTermination()
    return warehouse.read(portfolio.TRADE_WINDOWS).drop("turnover")
