"""Plans that decode, flatten, compare and validate raw API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotefolio.jobs import assets, companies, news, quarantine, quotes
from quotefolio.operators import records, requests
from quotefolio.operators.columns import conform_to_schema
from quotefolio.operators.companies import (
    COMPARED_FIELDS,
    get_changed_fields,
    get_primary_records,
)
from quotefolio.operators.feeds import (
    ASSET_FIELDS,
    OPTIONAL_ASSET_FIELDS,
    extract_bars,
    extract_primary_companies,
    get_valid_history_responses,
)
from quotefolio.operators.quote_merging import revisions
from quotefolio.operators.responses import (
    INFO,
    decode_valid_responses,
    get_latest_attempts,
    filter_by_fetch,
)
from quotefolio.schemas import ASSETS, COMPANIES, RESPONSES
from quotefolio.sources.folder import InputFolder


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed stocks requested by every fetch, with their news symbol and endpoint."""
    return requests.ticker_universe(InputFolder(spark, data_dir).read(ASSETS))


def ticker_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every request in each fetch and write the retry list."""
    tables = InputFolder(spark, data_dir)
    return quarantine.write_retry_list(
        tables.working_copy(ASSETS), tables.read(RESPONSES)
    )


def skip_failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be decoded and return them with their failure reasons."""
    tables = InputFolder(spark, data_dir)
    warehouse = tables.working_copy()
    quarantine.set_aside(warehouse, tables.read(RESPONSES))
    return warehouse.read(quarantine.FAILED_RESPONSES).drop("body")


def decode_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid quote responses into one row per price bar."""
    tables = InputFolder(spark, data_dir)
    return quotes.decode_quote_archive(tables.working_copy(), tables.read(RESPONSES))


def decode_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid news responses into one row per story."""
    tables = InputFolder(spark, data_dir)
    return news.decode_news_archive(tables.working_copy(), tables.read(RESPONSES))


def flatten_stock_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fetched company records into one row per leaf field, with its path."""
    tables = InputFolder(spark, data_dir)
    leaf_fields = companies.flatten_stock_info(
        tables.working_copy(), tables.read(RESPONSES)
    )
    value_columns = ["kind", "text_value", "number_value"]
    return leaf_fields.select("response_id", "place", "path", "ticker", *value_columns)


def union_asset_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored asset list and all fetched asset lists by column name."""
    tables = InputFolder(spark, data_dir)
    warehouse = tables.working_copy(ASSETS)
    assets.archive_asset_lists(warehouse, tables.read(RESPONSES))
    column_types = {"run_at": "timestamp_ntz"} | ASSET_FIELDS | OPTIONAL_ASSET_FIELDS
    schema = StructType.fromDDL(", ".join(map(" ".join, column_types.items())))
    return conform_to_schema(warehouse.read(assets.ASSET_ARCHIVE), schema)


def asset_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of asset listings, name and type changes, and removals."""
    tables = InputFolder(spark, data_dir)
    return assets.update_asset_history(tables.working_copy(), tables.read(RESPONSES))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and their JSON types for each fetch."""
    return records.profile_fields(InputFolder(spark, data_dir).read(RESPONSES))


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price bars that the source revised between fetches."""
    responses = InputFolder(spark, data_dir).read(RESPONSES)
    return revisions(
        extract_bars(get_latest_attempts(get_valid_history_responses(responses)))
    )


def stock_info_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company fields that differ between the stored records and the latest fetch."""
    tables = InputFolder(spark, data_dir)
    latest_fetch = filter_by_fetch(tables.read(RESPONSES), INFO)
    fetched_companies = extract_primary_companies(
        get_latest_attempts(decode_valid_responses(latest_fetch, INFO))
    )
    return get_changed_fields(
        get_primary_records(tables.read(COMPANIES), *COMPARED_FIELDS), fetched_companies
    )
