"""Validate and decode responses from the market-data APIs.

A fetch is the set of responses with the same ``feed`` and ``run_at``. A response is valid if its
body is a single complete JSON value containing the feed's array of objects. The array may be empty,
and its records may have any fields. For duplicate keys, the last value is used (see
``session.REQUIRED_SETTINGS``).
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    forall,
    get,
    get_json_object,
    lit,
    map_keys,
    max_by,
    posexplode,
    size,
    struct,
    try_variant_get,
    when,
)

from quotefolio.functions.json_values import (
    VALUE_PATH,
    bind_once,
    is_single_json_value,
    parse_envelope,
    parse_json_strict,
)
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.operators.columns import stack

# Schemaless record type that preserves every field.
VARIANT_RECORD_TYPE = "map<string,variant>"
# Matches any JSON object: only objects cast to a struct, and a missing field costs nothing.
_ANY_OBJECT = "struct<unused:boolean>"

# The min and max ``response_id`` of a fetch. The range may include responses from other fetches.
ResponseIdRange = tuple[int, int]


@dataclass(frozen=True)
class Feed:
    """A feed and the location of its records in the response body."""

    name: str
    # Path from the body root to the records array, as field names and array indexes.
    steps: tuple[str | int, ...]
    # The field containing the record, if the array elements are wrapper objects.
    wrapper: str | None = None

    def records_in_body(self, body: Column, record_type: str) -> Column:
        """Parse the records in a single fast pass, returning null on any schema mismatch."""
        body_type = self._array_type(record_type)
        for step in reversed(self.steps):
            is_index = isinstance(step, int)
            body_type = (
                f"array<{body_type}>" if is_index else f"struct<{step}:{body_type}>"
            )
        parsed = parse_json_strict(body, body_type)
        for step in self.steps:
            parsed = get(parsed, step) if isinstance(step, int) else parsed[step]
        return self._unwrapped(parsed)

    def records_in_envelope(self, envelope: Column, record_type: str) -> Column:
        """Return the records, or null if the array is missing. Only non-objects become null."""
        path = "".join(
            f"[{step}]" if isinstance(step, int) else f".{step}" for step in self.steps
        )
        elements = try_variant_get(
            envelope, VALUE_PATH + path, self._array_type(record_type)
        )
        return when(is_single_json_value(envelope), self._unwrapped(elements))

    def _array_type(self, record_type: str) -> str:
        element_type = (
            f"struct<{self.wrapper}:{record_type}>" if self.wrapper else record_type
        )
        return f"array<{element_type}>"

    def _unwrapped(self, elements: Column) -> Column:
        return elements[self.wrapper] if self.wrapper else elements


ASSETS = Feed("assets", ("stocks",))
HISTORY = Feed("history", ("results", 0, "historicalDataPrice"))
INFO = Feed("info", ("results",))
NEWS = Feed("news", (), wrapper="content")
FEEDS = (ASSETS, HISTORY, INFO, NEWS)


def filter_by_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the responses for the given feed."""
    return responses.filter(col("feed") == feed.name)


def filter_by_fetch(
    responses: DataFrame,
    feed: Feed,
    run_at: datetime | None = None,
    id_range: ResponseIdRange | None = None,
) -> DataFrame:
    """Return the responses for the fetch at ``run_at``, defaulting to the feed's latest fetch.

    Parquet predicate pushdown works on numeric columns but not on TIMESTAMP_NTZ, so the fetch's
    ``response_id`` range is looked up first to avoid reading unrelated bodies. Passing ``id_range``
    together with ``run_at`` skips that extra scan of all responses.
    """
    candidates = filter_by_feed(responses, feed)
    if run_at:
        candidates = candidates.filter(col("run_at") == timestamp_ntz_lit(run_at))
        if id_range:
            return candidates.filter(col("response_id").between(*id_range))
    fetches = candidates.groupBy("run_at").agg(
        F.min("response_id"), F.max("response_id")
    )
    run_at, min_id, max_id = fetches.orderBy(desc("run_at")).first() or (
        None,
        None,
        None,
    )
    return filter_by_feed(responses, feed).filter(
        (col("run_at") == timestamp_ntz_lit(run_at))
        & col("response_id").between(min_id, max_id)
    )


def list_fetch_times(responses: DataFrame, feed: Feed) -> list[datetime]:
    """Return the feed's fetch timestamps in ascending order, one per scheduled run."""
    return sorted(filter_by_feed(responses, feed).agg(collect_set("run_at")).first()[0])


def get_first_fetch_time(responses: DataFrame, feed: Feed) -> datetime | None:
    """Return the feed's earliest fetch timestamp, or None if it has no fetches."""
    return filter_by_feed(responses, feed).agg(F.min("run_at")).first()[0]


def with_failure_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_feed', 'empty', 'not_json', 'wrong_shape', or null if valid."""
    feed_name, body = col("feed"), col("body")

    def classify_failure(envelope: Column) -> Column:
        records = coalesce(
            *[
                when(
                    feed_name == feed.name,
                    feed.records_in_envelope(envelope, _ANY_OBJECT),
                )
                for feed in FEEDS
            ]
        )
        is_known_feed = feed_name.isin([feed.name for feed in FEEDS])
        return when(is_known_feed, _failure_reason(envelope, records)).otherwise(
            "unknown_feed"
        )

    return _with_parsed_column(
        responses, "reason", bind_once(parse_envelope(body), classify_failure)
    )


def count_error_messages(responses: DataFrame) -> DataFrame:
    """Count responses with an error ``message`` instead of records, by fetch and message."""
    return (
        with_failure_reason(responses)
        .filter(col("reason") == "wrong_shape")
        .groupBy(
            "feed", "run_at", get_json_object("body", "$.message").alias("message")
        )
        .agg(count("*").alias("responses"))
        .filter(col("message").isNotNull())
    )


def decode_responses(
    responses: DataFrame, feed: Feed, record_type: str = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Decode the feed's responses into ``records`` of the given SQL type, or a failure ``reason``.

    Only failed responses keep their ``body``. A field with a type mismatch becomes null and does
    not fail the response. The typed parser cannot distinguish that from a structural mismatch, so
    the few bodies it rejects are reparsed as VARIANT, which is three times slower.
    """
    body = col("body")

    def build_result(records: Column, reason: Column) -> Column:
        return struct(records.alias("records"), reason.cast("string").alias("reason"))

    def is_well_formed(record: Column) -> Column:
        """Reject null records and maps with duplicate keys, which the typed parser preserves."""
        if record_type != VARIANT_RECORD_TYPE:
            return record.isNotNull()
        return size(array_distinct(map_keys(record))) == array_size(map_keys(record))

    def decode_fast_path(records: Column) -> Column:
        return when(forall(records, is_well_formed), build_result(records, lit(None)))

    def decode_fallback(envelope: Column) -> Column:
        parsed = feed.records_in_envelope(envelope, record_type)
        return bind_once(
            parsed,
            lambda records: build_result(records, _failure_reason(envelope, records)),
        )

    decoded = coalesce(
        bind_once(feed.records_in_body(body, record_type), decode_fast_path),
        bind_once(parse_envelope(body), decode_fallback),
    )
    return (
        _with_parsed_column(filter_by_feed(responses, feed), "decoded", decoded)
        .select(*responses.columns, "decoded.*")
        .withColumn("body", when(col("reason").isNotNull(), body))
    )


def filter_valid_responses(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded responses with their ``records``."""
    return decoded.filter(col("reason").isNull()).drop("feed", "body", "reason")


def decode_valid_responses(
    responses: DataFrame, feed: Feed, record_type: str = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Return the feed's valid responses with their ``records`` decoded as the given SQL type."""
    return filter_valid_responses(decode_responses(responses, feed, record_type))


def get_latest_attempts(valid_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each fetch and ticker."""
    value_columns = [
        name for name in valid_responses.columns if name not in ("run_at", "ticker")
    ]
    return (
        valid_responses.filter(col("ticker").isNotNull())
        .groupBy("ticker", "run_at")
        .agg(max_by(struct(*value_columns), "response_id").alias("last_try"))
        .select("ticker", "run_at", "last_try.*")
    )


def explode_records(valid_responses: DataFrame) -> DataFrame:
    """Explode to one row per ``record``, with its zero-based index in the response as ``place``."""
    return valid_responses.select(
        "*", posexplode("records").alias("place", "record")
    ).drop("records")


def extract_all_records(responses: DataFrame) -> DataFrame:
    """Union the records from the valid responses of every ``feed``, preserving all fields."""
    return stack(
        explode_records(decode_valid_responses(responses, feed)).withColumn(
            "feed", lit(feed.name)
        )
        for feed in FEEDS
    )


def _with_parsed_column(responses: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters do not repeat the parsing."""
    return responses.withColumn(name, explode(array(value)))


def _failure_reason(envelope: Column, records: Column) -> Column:
    """Return the failure reason for a parsed envelope and its records, or null if valid."""
    body = col("body")
    return (
        when(forall(records, lambda record: record.isNotNull()), None)
        .when(body.isNull() | ~body.rlike(r"(?U)\S"), "empty")
        .when(~is_single_json_value(envelope), "not_json")
        .otherwise("wrong_shape")
    )
