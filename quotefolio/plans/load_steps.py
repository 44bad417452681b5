"""Intermediate results of each load step, for tracing missing or incorrect rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from quotefolio.functions.json_values import try_cast_variant
from quotefolio.functions.times import from_epoch
from quotefolio.jobs import companies, news, quotes
from quotefolio.operators import feeds, news_merging, requests
from quotefolio.operators import responses as landed
from quotefolio.operators.columns import stack
from quotefolio.operators.quote_merging import in_window, window_cutoff
from quotefolio.operators.records import extract_known_fields
from quotefolio.schemas import (
    ASSETS,
    NEWS,
    NEWS_SCHEMA,
    QUOTES,
    RESPONSES,
    STAGED_NEWS,
    STAGED_QUOTES,
    TRADES,
)
from quotefolio.sources import ledger_csv
from quotefolio.sources.folder import InputFolder


def listed_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset rows for listed stocks, which determine the tickers to fetch."""
    return InputFolder(spark, data_dir).read(ASSETS).filter(requests.is_listed_as())


def news_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols requested in a news fetch."""
    return requests.ticker_universe(InputFolder(spark, data_dir).read(ASSETS)).select(
        "news_ticker"
    )


def quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint and parameters of each request in a quote fetch."""
    return requests.history_requests(InputFolder(spark, data_dir).read(ASSETS))


def service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API error responses by fetch and error message."""
    return landed.count_error_messages(InputFolder(spark, data_dir).read(RESPONSES))


def fetched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all asset records from valid responses."""
    fields = extract_known_fields(feeds.ASSET_FIELDS | feeds.OPTIONAL_ASSET_FIELDS)
    return _load_feed_records(spark, data_dir, landed.ASSETS).select(
        "response_id", "place", *fields
    )


def fetched_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all company records from valid responses."""
    fields = extract_known_fields(feeds.COMPANY_FIELDS)
    return _load_feed_records(spark, data_dir, landed.INFO).select(
        "response_id", "place", *fields, "ticker"
    )


def fetched_main_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first company record of each valid response, which is the one used in reports."""
    responses_df = InputFolder(spark, data_dir).read(RESPONSES)
    return feeds.extract_primary_companies(
        landed.decode_valid_responses(responses_df, landed.INFO)
    )


def flat_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched company records to one column per field path, including nested fields."""
    source = InputFolder(spark, data_dir)
    warehouse = source.working_copy()
    companies.flatten_stock_info(warehouse, source.read(RESPONSES))
    return warehouse.read(companies.FLAT_COMPANIES)


def records_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records extracted from the valid responses of each fetch."""
    records_df = landed.extract_all_records(
        InputFolder(spark, data_dir).read(RESPONSES)
    )
    return records_df.groupBy("feed", "run_at").agg(count("*").alias("records"))


def overridden_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a ticker in the payload, alongside the requested ticker that overrides it."""
    payload_ticker = try_cast_variant(col("record")["ticker"], "string").alias(
        "payload_ticker"
    )
    records_df = landed.extract_all_records(
        InputFolder(spark, data_dir).read(RESPONSES)
    )
    return records_df.select("response_id", "place", "ticker", payload_ticker).dropna(
        subset="payload_ticker"
    )


def fetched_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch second in the quote responses with its parsed timestamp and bar count."""
    bars_df = landed.explode_records(
        feeds.get_valid_history_responses(InputFolder(spark, data_dir).read(RESPONSES))
    )
    bar_counts_df = bars_df.groupBy(col("record.date").alias("epoch")).agg(
        count("*").alias("bars")
    )
    return bar_counts_df.withColumn("date", from_epoch(col("epoch")))


def fetched_story_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven fields of each fetched story that are stored in the news table."""
    stories_df = feeds.extract_stories(
        feeds.get_valid_news_responses(InputFolder(spark, data_dir).read(RESPONSES))
    )
    return stories_df.select([name for name in NEWS_SCHEMA.names if name != "index"])


def newly_staged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the earliest pending quote fetch and return its rows with the fetch timestamp."""
    source = InputFolder(spark, data_dir)
    responses_df = source.read(RESPONSES)
    run_at = landed.get_first_fetch_time(responses_df, landed.HISTORY)
    valid_df = feeds.get_valid_history_responses(
        landed.filter_by_fetch(responses_df, landed.HISTORY, run_at)
    )
    return quotes.stage_quotes(source.working_copy(ASSETS, STAGED_QUOTES), valid_df)


def newly_staged_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news staging table after overwriting it with the earliest pending fetch."""
    source = InputFolder(spark, data_dir)
    responses_df = source.read(RESPONSES)
    fetch_df = landed.filter_by_fetch(
        responses_df,
        landed.NEWS,
        landed.get_first_fetch_time(responses_df, landed.NEWS),
    )
    return news.stage_news(
        source.working_copy(ASSETS, STAGED_NEWS),
        feeds.get_valid_news_responses(fetch_df),
    )


def story_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's ``index`` within its fetch, with its source response and position."""
    responses_df, assets_df = InputFolder(spark, data_dir).read_all(RESPONSES, ASSETS)
    listed_df = requests.get_listed_stock_responses(
        feeds.get_valid_news_responses(responses_df), assets_df, landed.NEWS
    )
    stories_df = feeds.extract_stories(listed_df).drop(
        "title", "summary", "clickthroughurl_url"
    )
    indexed_df = news_merging.number_by_fetch(stories_df)
    return indexed_df.select("run_at", "index", "ticker", "response_id", "place")


def quote_load_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past quote load's cutoff, total bar count and count of bars before the cutoff."""
    cutoff = window_cutoff(col("loaded_at"))
    return (
        InputFolder(spark, data_dir)
        .read(QUOTES)
        .groupBy("loaded_at", cutoff.alias("cutoff"))
        .agg(
            count("*").alias("bars"), count_if(col("date") < cutoff).alias("older_bars")
        )
    )


def promotable_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars within the refresh window, which are eligible for promotion."""
    staged_df = InputFolder(spark, data_dir).read(STAGED_QUOTES)
    return staged_df.filter(in_window(quotes.window_start(staged_df)))


def stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote table from a working copy of the warehouse, as a job would."""
    return InputFolder(spark, data_dir).working_copy(QUOTES).read(QUOTES)


def quotes_without_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after deleting the refresh window that the staged bars would replace."""
    warehouse = InputFolder(spark, data_dir).working_copy(QUOTES, STAGED_QUOTES)
    cutoff = quotes.window_start(warehouse.read(STAGED_QUOTES))
    warehouse.table(QUOTES).delete_where(in_window(cutoff))
    return warehouse.read(QUOTES)


def quotes_with_all_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table after appending all staged bars, as in an initial load."""
    warehouse = InputFolder(spark, data_dir).working_copy(QUOTES, STAGED_QUOTES)
    warehouse.table(QUOTES).append(warehouse.read(STAGED_QUOTES))
    return warehouse.read(QUOTES)


def news_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed publication timestamps of each stored story."""
    stored_df = news_merging.with_published(InputFolder(spark, data_dir).read(NEWS))
    return stored_df.select("id", "ticker", "pubdate", "published")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication timestamp in the news table."""
    return news_merging.high_water_mark(InputFolder(spark, data_dir).read(NEWS))


def story_at_the_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the story that sets the high-water mark, for debugging loads that stop appending."""
    published_df = news_times(spark, data_dir).dropna(subset="published")
    return published_df.orderBy(desc("published"), "ticker", "id", "pubdate").limit(1)


def promotable_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stories newer than the high-water mark, which are eligible for promotion."""
    stored_df, staged_df = InputFolder(spark, data_dir).read_all(NEWS, STAGED_NEWS)
    return staged_df.filter(
        news_merging.is_after_mark(news_merging.high_water_mark(stored_df).scalar())
    )


def news_with_all_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news table after appending all fetched stories, aligned to the table's schema."""
    source = InputFolder(spark, data_dir)
    news_table = source.working_copy(NEWS).table(NEWS)
    news_table.append(
        feeds.extract_stories(feeds.get_valid_news_responses(source.read(RESPONSES)))
    )
    return news_table.read()


def stories_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fetched, staged and stored stories, with each row's pipeline stage and identifiers."""
    responses_df, staged_df, stored_df = InputFolder(spark, data_dir).read_all(
        RESPONSES, STAGED_NEWS, NEWS
    )
    fetched_df = feeds.extract_stories(feeds.get_valid_news_responses(responses_df))
    stories_by_stage = {"fetched": fetched_df, "staged": staged_df, "stored": stored_df}
    combined_df = stack(
        df.withColumn("found", lit(stage)) for stage, df in stories_by_stage.items()
    )
    return combined_df.select(
        "id", "ticker", "pubdate", "found", "response_id", "place", "index"
    )


def emptied_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's staged bars before and after truncating the staging table."""
    staging_table = (
        InputFolder(spark, data_dir).working_copy(STAGED_QUOTES).table(STAGED_QUOTES)
    )
    before_df = staging_table.read().select("ticker", lit(1).alias("before"))
    staging_table.truncate()
    after_df = staging_table.read().select("ticker", lit(1).alias("after"))
    counts = [count(state).alias(f"rows_{state}") for state in ("before", "after")]
    return stack([before_df, after_df]).groupBy("ticker").agg(*counts)


def ledger_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all ledger columns to strings in the CSV export format."""
    return ledger_csv.cast_to_strings(InputFolder(spark, data_dir).read(TRADES))


def _load_feed_records(
    spark: SparkSession, data_dir: str, feed: landed.Feed
) -> DataFrame:
    responses_df = InputFolder(spark, data_dir).read(RESPONSES)
    return landed.explode_records(landed.decode_valid_responses(responses_df, feed))
