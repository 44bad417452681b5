"""Plans that load fetched and staged data into the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio import schemas, scratch
from quotefolio.functions.times import day_of
from quotefolio.jobs import assets, backup, catch_up, companies, merging, news, quotes
from quotefolio.operators import responses as landed
from quotefolio.operators.news_merging import with_published
from quotefolio.operators.quote_merging import BAR_VALUES
from quotefolio.schemas import (
    ASSETS,
    COMPANIES,
    NEWS,
    QUOTES,
    RESPONSES,
    STAGED_NEWS,
    STAGED_QUOTES,
    TRADES,
)
from quotefolio.sources.folder import InputFolder


def refresh_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset table after reloading it from the latest asset list fetch."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    assets.refresh_assets(warehouse, source.read(RESPONSES))
    return warehouse.read(ASSETS).select(schemas.ASSET_SCHEMA.names)


def refresh_stock_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company table after reloading it from the latest company data fetch."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS)
    companies.refresh_stock_info(warehouse, source.read(RESPONSES))
    return warehouse.read(COMPANIES).select(schemas.COMPANY_SCHEMA.names)


def refresh_quote_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after overwriting its last seven days from the earliest pending fetch."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, QUOTES)
    responses_df = source.read(RESPONSES)
    quotes.refresh_quote_window(
        warehouse,
        responses_df,
        landed.get_first_fetch_time(responses_df, landed.HISTORY),
    )
    return warehouse.read(QUOTES)


def evolve_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after adding the ``adjusted`` flag to its schema and loading all fetches."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, QUOTES)
    responses_df = source.read(RESPONSES)
    quotes.add_quote_column(warehouse, "adjusted", "boolean")
    for run_at in landed.list_fetch_times(responses_df, landed.HISTORY):
        quotes.refresh_quote_window(warehouse, responses_df, run_at)
    return warehouse.read(QUOTES)


def append_new_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news table after appending new stories from the earliest pending fetch."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, NEWS)
    responses_df = source.read(RESPONSES)
    news.append_new_news(
        warehouse, responses_df, landed.get_first_fetch_time(responses_df, landed.NEWS)
    )
    return warehouse.read(NEWS)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending fetches and return the sizes of the resulting tables and models."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy(ASSETS, COMPANIES, QUOTES, NEWS, TRADES)
    return catch_up.run_all_jobs(warehouse, source.read(RESPONSES))


def promote_staged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after overwriting the last seven days for all tickers from staging."""
    warehouse = InputFolder(spark, data_dir).working_copy(QUOTES, STAGED_QUOTES)
    quotes.promote_staged_quotes(warehouse)
    return warehouse.read(QUOTES)


def promote_quotes_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after overwriting the last seven days for staged tickers only."""
    warehouse = InputFolder(spark, data_dir).working_copy(QUOTES, STAGED_QUOTES)
    quotes.promote_staged_quotes(warehouse, staged_tickers_only=True)
    return warehouse.read(QUOTES)


def promote_staged_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news table after appending staged stories newer than the high-water mark."""
    warehouse = InputFolder(spark, data_dir).working_copy(NEWS, STAGED_NEWS)
    news.promote_staged_news(warehouse)
    return warehouse.read(NEWS)


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged bars and return one bar per ticker and day with its merge action."""
    return merging.upsert_quotes(
        InputFolder(spark, data_dir).working_copy(QUOTES, STAGED_QUOTES)
    )


def upsert_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged news and return one row per story and ticker with its merge action."""
    merged_df = merging.upsert_news(
        InputFolder(spark, data_dir).working_copy(NEWS, STAGED_NEWS)
    )
    return with_published(merged_df).select(
        "id", "ticker", "published", "title", "action"
    )


def backfill_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after rebuilding it from all landed responses."""
    source = InputFolder(spark, data_dir)
    backfilled_df = quotes.backfill_quotes(
        source.working_copy(), source.read(RESPONSES)
    )
    return backfilled_df.select(
        "ticker", day_of("date").alias("dt"), *BAR_VALUES, "loaded_at"
    )


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all stored tables and return each copy's row, distinct row and null counts."""
    table_names = (STAGED_QUOTES, STAGED_NEWS, ASSETS, COMPANIES, QUOTES, NEWS, TRADES)
    warehouse = InputFolder(spark, data_dir).working_copy(*table_names)
    return backup.take_snapshot(warehouse, scratch.new_scratch_path(spark, "backup"))
