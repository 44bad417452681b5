"""End-to-end pipeline from landed responses to models, resuming where the last run stopped."""

import functools
import itertools
import logging
from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct
from pyspark.sql.types import LongType, StructType

from quotefolio import schemas
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.jobs import models
from quotefolio.jobs.assets import refresh_assets
from quotefolio.jobs.companies import refresh_stock_info
from quotefolio.jobs.news import NewsLoadResult, append_new_news, get_high_water_mark
from quotefolio.jobs.quotes import refresh_quote_window
from quotefolio.operators.columns import stack
from quotefolio.operators.news_merging import is_after_mark
from quotefolio.operators.quote_merging import REFRESH_WINDOW, replace_window
from quotefolio.operators.responses import ASSETS, HISTORY, INFO, NEWS
from quotefolio.session import run_concurrently
from quotefolio.sources.tables import Table
from quotefolio.sources.warehouse import Warehouse, day_filter_from, month_filter_from

COMPLETED_FETCHES = "finished_fetches"

# One row per fetch: its response count and max ID at load time, and the pre-load table version.
COMPLETED_FETCHES_SCHEMA = (
    StructType([schemas.RESPONSE_SCHEMA["run_at"], schemas.RESPONSE_SCHEMA["feed"]])
    .add("responses", LongType())
    .add("last_response", LongType())
    .add("version_before", LongType())
)
# Each feed's tag holds the table version its next load must start from, or this if none is pending.
_IDLE = -1

LOADS = {
    ASSETS.name: (refresh_assets, schemas.ASSETS),
    HISTORY.name: (refresh_quote_window, schemas.QUOTES),
    INFO.name: (refresh_stock_info, schemas.COMPANIES),
    NEWS.name: (append_new_news, schemas.NEWS),
}

log = logging.getLogger(__name__)


def run_all_jobs(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Load pending fetches chronologically, rebuild the models, and return table row counts.

    The other feeds depend on the asset list but not on each other, so they load concurrently
    between asset list loads. A fetch is marked complete after it loads. If a run stops before that,
    or a completed fetch gets a late-arriving response, loads from that point on are rolled back and
    replayed. The resulting tables are therefore independent of response arrival time.
    """
    pending = get_pending_fetches(warehouse, responses)
    if pending:
        _roll_back_pending_fetches(warehouse, pending)
    last_fetch_by_feed = {fetch.feed: fetch for fetch in pending}
    results = {}

    def load_sequentially(fetches: list[Row]) -> None:
        for fetch in fetches:
            previous_result = results.get(fetch.feed)
            is_last = fetch is last_fetch_by_feed[fetch.feed]
            results[fetch.feed] = _load_fetch(
                warehouse, responses, fetch, previous_result, is_last
            )

    for _, fetches in itertools.groupby(
        pending, key=lambda fetch: fetch.feed == ASSETS.name
    ):
        fetches_by_feed = defaultdict(list)
        for fetch in fetches:
            fetches_by_feed[fetch.feed].append(fetch)
        tasks = [
            functools.partial(load_sequentially, batch)
            for batch in fetches_by_feed.values()
        ]
        run_concurrently(warehouse.spark, *tasks)
    return get_table_counts(warehouse, models.build_models(warehouse))


def get_pending_fetches(warehouse: Warehouse, responses: DataFrame) -> list[Row]:
    """Return one row per fetch, in order, starting at the first that is new or has late data."""
    grouped_responses = responses.filter(col("feed").isin(*LOADS)).groupBy(
        "run_at", "feed"
    )
    aggregates = (
        count("*").alias("responses"),
        F.max("response_id").alias("last_response"),
        F.min("response_id").alias("first_response"),
    )
    completed = {row[:2]: row for row in _read_completed_fetches(warehouse).collect()}

    def is_loaded(fetch: Row) -> bool:
        recorded = completed.get(fetch[:2])
        if recorded is None:
            return False
        return (
            fetch.responses <= recorded.responses
            and fetch.last_response <= recorded.last_response
        )

    return list(
        itertools.dropwhile(
            is_loaded, sorted(grouped_responses.agg(*aggregates).collect())
        )
    )


def get_table_counts(warehouse: Warehouse, build_report: DataFrame) -> DataFrame:
    """Return row and distinct ticker counts for each loaded table and each model in the report."""
    table_counts = stack(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("stock" if name == schemas.ASSETS else "ticker").alias(
                "tickers"
            ),
        )
        for name in (schemas.ASSETS, schemas.COMPANIES, schemas.QUOTES, schemas.NEWS)
    )
    return table_counts.union(build_report.select("model", "row_count", "tickers"))


def _read_completed_fetches(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(COMPLETED_FETCHES, schema=COMPLETED_FETCHES_SCHEMA).read()


def _roll_back_pending_fetches(warehouse: Warehouse, pending: list[Row]) -> None:
    """Clear the completion records of pending fetches and roll back any data loaded from them."""
    state_table = warehouse.table(COMPLETED_FETCHES)
    completed = _read_completed_fetches(warehouse)
    first_pending_key = timestamp_ntz_lit(pending[0].run_at).alias("run_at"), lit(
        pending[0].feed
    ).alias("feed")
    is_pending = struct("run_at", "feed") >= struct(*first_pending_key)
    earliest_run_at = {fetch.feed: fetch.run_at for fetch in reversed(pending)}
    tables = {feed: warehouse.table(LOADS[feed][1]) for feed in earliest_run_at}

    current_versions = {feed: table.version().number for feed, table in tables.items()}
    resume_versions = {
        feed: tag for feed, tag in state_table.version().tags.items() if tag != _IDLE
    }
    replay_versions = completed.filter(is_pending).groupBy("feed").min("version_before")
    start_versions = (
        current_versions | resume_versions | dict(replay_versions.collect())
    )
    state_table.replace(completed.filter(~is_pending), tags=start_versions)
    for feed, table in tables.items():
        if start_versions[feed] != current_versions[feed]:
            log.info("Undoing the %s loaded since %s", feed, earliest_run_at[feed])
            _roll_back_feed(feed, table, start_versions[feed], earliest_run_at[feed])


def _roll_back_feed(feed: str, table: Table, version: int, since: datetime) -> None:
    """Revert to ``version`` any rows that the feed's loads from ``since`` on may have changed."""
    if feed == HISTORY.name:
        cutoff = since - REFRESH_WINDOW
        previous_quotes = table.read(day_filter_from(cutoff), version)
        table.rewrite(
            lambda existing: replace_window(existing, previous_quotes, cutoff),
            day_filter_from(cutoff),
        )
    elif feed == NEWS.name:
        high_water_mark = get_high_water_mark(table.read_last_partition(version))
        table.delete_where(
            is_after_mark(timestamp_ntz_lit(high_water_mark)),
            high_water_mark and month_filter_from(high_water_mark),
        )
    else:
        table.replace(table.read(version=version))


def _load_fetch(
    warehouse: Warehouse,
    responses: DataFrame,
    fetch: Row,
    previous_result: object,
    is_last: bool,
) -> object:
    """Load a fetch and mark it complete. Returns the result to pass to the feed's next load."""
    log.info("Loading the %s fetched at %s", fetch.feed, fetch.run_at)
    load, table_name = LOADS[fetch.feed]
    table = warehouse.table(table_name)
    fetch_metadata = (
        fetch.feed,
        fetch.responses,
        fetch.last_response,
        table.version().number,
    )
    values = [timestamp_ntz_lit(fetch.run_at), *map(lit, fetch_metadata)]
    load_kwargs = {"arrivals": (fetch.first_response, fetch.last_response)}
    if isinstance(previous_result, NewsLoadResult):
        load_kwargs["mark"] = previous_result.newest_after
    result = load(warehouse, responses, fetch.run_at, **load_kwargs)
    completion_record = (
        warehouse.spark.range(1, numPartitions=1)
        .select(values)
        .toDF(*COMPLETED_FETCHES_SCHEMA.names)
    )
    tags = {fetch.feed: _IDLE if is_last else table.version().number}
    warehouse.table(COMPLETED_FETCHES).append(completion_record, tags)
    return result
