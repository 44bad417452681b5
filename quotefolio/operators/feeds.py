"""Define each feed's known fields and flatten its records into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.types import StructField, StructType

from quotefolio.functions.times import from_epoch, parse_iso
from quotefolio.operators.records import extract_known_fields
from quotefolio.operators.responses import (
    HISTORY,
    NEWS,
    decode_responses,
    explode_records,
    filter_valid_responses,
)
from quotefolio.schemas import PRICE_COLUMNS, QUOTE_SCHEMA

# Payload fields with their SQL types. Assets and companies may have any number of extra fields.
ASSET_FIELDS = {"stock": "string", "type": "string", "name": "string"}
OPTIONAL_ASSET_FIELDS = {"close": "double", "lot": "bigint"}
COMPANY_FIELDS = {
    "symbol": "string",
    "longName": "string",
    "sector": "string",
    "industry": "string",
    "website": "string",
    "marketCap": "bigint",
    "longBusinessSummary": "string",
}
BAR_FIELDS = "date:double,open:double,high:double,low:double,close:double,volume:bigint"
STORY_RECORD = (
    "struct<id:string,title:string,summary:string,provider:struct<displayName:string>,"
    "pubDate:string,clickThroughUrl:struct<url:string>>"
)


def get_extra_columns(schema: StructType) -> list[StructField]:
    """Return the fields of a quote table or bar that are not in the standard quote schema."""
    return [field for field in schema if field.name.lower() not in QUOTE_SCHEMA.names]


def decode_history_responses(
    responses: DataFrame, schema: StructType = QUOTE_SCHEMA
) -> DataFrame:
    """Decode quote responses, including every bar field that has a column in ``schema``."""
    extra_fields = [
        f"`{field.name}`:{field.dataType.simpleString()}"
        for field in get_extra_columns(schema)
    ]
    return decode_responses(
        responses, HISTORY, f"struct<{','.join([BAR_FIELDS, *extra_fields])}>"
    )


def decode_news_responses(responses: DataFrame) -> DataFrame:
    """Decode news responses, keeping the story fields stored in the news table."""
    return decode_responses(responses, NEWS, STORY_RECORD)


def get_valid_history_responses(responses: DataFrame) -> DataFrame:
    """Return the valid quote responses with their bars as ``records``."""
    return filter_valid_responses(decode_history_responses(responses))


def get_valid_news_responses(responses: DataFrame) -> DataFrame:
    """Return the valid news responses with their stories as ``records``."""
    return filter_valid_responses(decode_news_responses(responses))


def extract_bars(history_responses: DataFrame) -> DataFrame:
    """Return one quote row per bar, with the requested ticker and fetch time (``loaded_at``)."""
    extra_fields = get_extra_columns(
        history_responses.schema["records"].dataType.elementType
    )
    return explode_records(history_responses).select(
        *[
            name
            for name in ("response_id", "place")
            if name not in StructType(extra_fields).names
        ],
        from_epoch(col("record.date")).alias("date"),
        *[f"record.{name}" for name in (*PRICE_COLUMNS, "volume")],
        "ticker",
        col("run_at").alias("loaded_at"),
        *[col("record")[field.name].alias(field.name) for field in extra_fields],
    )


def extract_stories(news_responses: DataFrame) -> DataFrame:
    """Flatten each story into a news row with the requested ticker and its ``published`` time."""
    return explode_records(news_responses).select(
        "run_at",
        "response_id",
        "place",
        "record.id",
        "record.title",
        "record.summary",
        col("record.provider.displayName").alias("provider_displayname"),
        col("record.pubDate").alias("pubdate"),
        "ticker",
        col("record.clickThroughUrl.url").alias("clickthroughurl_url"),
        parse_iso("record.pubDate").alias("published"),
    )


def extract_primary_companies(company_responses: DataFrame) -> DataFrame:
    """Extract the known fields from the first record of each valid, non-empty response."""
    return (
        company_responses.withColumn("record", get("records", 0))
        .filter(col("record").isNotNull())
        .select("response_id", *extract_known_fields(COMPANY_FIELDS), "ticker")
    )
