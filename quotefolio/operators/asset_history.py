"""Asset history as a type 2 slowly changing dimension (SCD), with one row per asset version."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.operators.feeds import ASSET_FIELDS
from quotefolio.operators.records import extract_known_fields

HISTORY_SCHEMA = (
    StructType()
    .add("stock", StringType())
    .add("valid_from", TimestampNTZType())
    .add("valid_to", TimestampNTZType())
    .add("type", StringType())
    .add("name", StringType())
)


def deduplicate_listings(asset_records: DataFrame) -> DataFrame:
    """Return ``stock``, ``type`` and ``name`` from each ticker's first fetched asset record."""
    return (
        asset_records.select(
            "response_id", "place", *extract_known_fields(ASSET_FIELDS)
        )
        .filter(col("stock").isNotNull())
        .groupBy("stock")
        .agg(F.min(struct("response_id", "place", "type", "name")).alias("first"))
        .select("stock", "first.type", "first.name")
    )


def history_before(history: DataFrame, run_at: datetime) -> DataFrame:
    """Return the history with all changes made at or after ``run_at`` rolled back."""
    run_ts = timestamp_ntz_lit(run_at)
    valid_to = col("valid_to")
    prior_versions = history.filter(col("valid_from") < run_ts)
    return prior_versions.withColumn("valid_to", when(valid_to < run_ts, valid_to))


def merge_listing(
    history: DataFrame, listings: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply an SCD2 merge at ``run_at``: expire changed or removed assets and add new versions."""
    run_ts = timestamp_ntz_lit(run_at)
    is_current = col("valid_to").isNull()
    attributes = struct("type", "name")
    current_df = history.filter(is_current).select(
        "stock", "valid_from", attributes.alias("old")
    )
    incoming_df = listings.select("stock", attributes.alias("new"))
    has_changed = ~col("old").eqNullSafe(col("new"))

    def build_version(
        valid_from: Column, valid_to: Column, attributes: Column
    ) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            attributes.alias("facts"),
        )

    versions = array(
        build_version(col("valid_from"), when(has_changed, run_ts), col("old")),
        build_version(run_ts, timestamp_ntz_lit(None), when(has_changed, col("new"))),
    )
    return (
        current_df.join(incoming_df, "stock", "full")
        .select("stock", inline(versions))
        .filter(col("facts").isNotNull())
        .select("stock", "valid_from", "valid_to", "facts.*")
        .unionByName(history.filter(~is_current))
    )
