"""Data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotefolio.functions.times import parse_iso
from quotefolio.jobs import models, validation
from quotefolio.operators import news_merging, price_series, quality
from quotefolio.operators.closes import last_quote_day
from quotefolio.operators.columns import stack
from quotefolio.operators.positions import daily_positions
from quotefolio.operators.valuation import portfolio_returns
from quotefolio.schemas import (
    ASSETS,
    COMPANIES,
    NEWS,
    QUOTES,
    STAGED_NEWS,
    STAGED_QUOTES,
    TRADES,
)
from quotefolio.sources.folder import InputFolder


def get_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated table's date range and the number of days in that range with no rows."""
    source = InputFolder(spark, data_dir)
    time_cols = {
        TRADES: F.col("transac_date"),
        QUOTES: F.col("date"),
        STAGED_QUOTES: F.col("date"),
        NEWS: parse_iso("pubdate"),
        STAGED_NEWS: parse_iso("pubdate"),
    }
    return stack(
        quality.date_bounds(source.read(name), col).select(
            lit(name).alias("table_name"), "*"
        )
        for name, col in time_cols.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null tests on the positions and returns models."""
    trades_df, quotes_df = InputFolder(spark, data_dir).read_all(TRADES, QUOTES)
    positions_df = daily_positions(trades_df, last_quote_day(quotes_df))
    returns_df = portfolio_returns(positions_df, quotes_df)
    return models.run_model_tests(
        {models.POSITIONS: positions_df, models.RETURNS: returns_df}
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that promoting the staged news would append."""
    tables = InputFolder(spark, data_dir).read_all(NEWS, STAGED_NEWS)
    return news_merging.promotion_audit(*tables)


def news_lost_to_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged stories that were never loaded and that the high-water mark would skip."""
    tables = InputFolder(spark, data_dir).read_all(NEWS, STAGED_NEWS)
    return news_merging.find_skipped_stories(*tables)


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored price bars and report rule violations per ticker."""
    return validation.validate_quotes(InputFolder(spark, data_dir).working_copy(QUOTES))


def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, invalid, backdated or duplicate trades."""
    return validation.validate_ledger(
        InputFolder(spark, data_dir).working_copy(TRADES, ASSETS)
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's quote history."""
    return price_series.quote_gaps(InputFolder(spark, data_dir).read(QUOTES))


def detect_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps that indicate bad ticks or unadjusted splits."""
    return price_series.price_jumps(InputFolder(spark, data_dir).read(QUOTES))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five stored tables contain each ticker."""
    tables = InputFolder(spark, data_dir).read_all(
        ASSETS, COMPANIES, QUOTES, NEWS, TRADES
    )
    return quality.ticker_coverage(*tables)
