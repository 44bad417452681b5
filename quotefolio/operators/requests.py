"""Expected requests for each fetch and their outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quotefolio.functions.money import coalesce_zero
from quotefolio.functions.tickers import news_ticker, quote_endpoint
from quotefolio.operators.joins import broadcast_cross_join
from quotefolio.operators.responses import (
    HISTORY,
    INFO,
    NEWS,
    Feed,
    get_latest_attempts,
    with_failure_reason,
)

STOCK_TYPE = "stock"
# Quote request parameters for three months of daily bars.
HISTORY_PARAMETERS = {"range": "3mo", "interval": "1d"}


def is_listed_as(asset_type: str = STOCK_TYPE) -> Column:
    """Check whether an asset has a non-null ticker and exactly matches ``asset_type``."""
    return (col("type") == asset_type) & col("stock").isNotNull()


def ticker_universe(assets: DataFrame, asset_type: str = STOCK_TYPE) -> DataFrame:
    """Return the distinct listed tickers with their news symbols and quote endpoints."""
    return (
        assets.filter(is_listed_as(asset_type))
        .select(col("stock").alias("ticker"))
        .distinct()
        .withColumns(
            {"news_ticker": news_ticker("ticker"), "endpoint": quote_endpoint("ticker")}
        )
    )


def history_requests(assets: DataFrame) -> DataFrame:
    """Return the endpoint and parameters needed to fetch each listed stock's quote history."""
    parameters = [lit(value).alias(name) for name, value in HISTORY_PARAMETERS.items()]
    return ticker_universe(assets).select("ticker", "endpoint", *parameters)


def get_listed_stock_responses(
    valid_responses: DataFrame, assets: DataFrame, feed: Feed
) -> DataFrame:
    """Return the latest valid response per fetch and listed stock, ignoring other tickers."""
    request_ticker = news_ticker("stock") if feed == NEWS else col("stock")
    listed = assets.filter(is_listed_as()).select(request_ticker.alias("ticker"))
    return get_latest_attempts(valid_responses).join(listed, "ticker", "left_semi")


def request_outcomes(responses: DataFrame, assets: DataFrame) -> DataFrame:
    """Return ``tries`` and ``status`` (ok, failed or missing) for each fetch and listed stock."""
    ticker_responses = responses.filter(
        col("feed").isin(HISTORY.name, INFO.name, NEWS.name)
    )
    fetches = ticker_responses.select("feed", "run_at").distinct()
    request_ticker = when(col("feed") == NEWS.name, news_ticker("ticker")).otherwise(
        col("ticker")
    )
    expected_requests = broadcast_cross_join(
        ticker_universe(assets).select("ticker"), fetches
    )
    response_stats = (
        with_failure_reason(ticker_responses)
        .groupBy("feed", "run_at", "ticker")
        .agg(
            count("*").alias("tries"),
            F.max(when(col("reason").isNull(), col("response_id"))).alias(
                "used_response"
            ),
        )
    )
    status = (
        when(col("used_response").isNotNull(), "ok")
        .when(col("tries").isNotNull(), "failed")
        .otherwise("missing")
    )
    return (
        expected_requests.withColumn("ticker", request_ticker)
        .join(response_stats, ["feed", "run_at", "ticker"], "left")
        .withColumns({"tries": coalesce_zero("tries"), "status": status})
    )
