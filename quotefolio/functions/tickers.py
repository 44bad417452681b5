"""Conversions between the ticker formats used by the market-data services."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

# Exchange suffix required by the news service, and path prefix of the quote endpoint.
NEWS_SUFFIX = ".SA"
QUOTE_PATH = "quote/"


def news_ticker(ticker: Column | str) -> Column:
    """Append the exchange suffix required by the news service."""
    return concat(ticker, lit(NEWS_SUFFIX))


def plain_ticker(ticker: Column | str) -> Column:
    """Strip one trailing exchange suffix, if present."""
    return regexp_replace(ticker, re.escape(NEWS_SUFFIX) + r"\z", "")


def quote_endpoint(ticker: Column | str) -> Column:
    """Build the request path for a ticker's quotes and company data."""
    return concat(lit(QUOTE_PATH), ticker)
