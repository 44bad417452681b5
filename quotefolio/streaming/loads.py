"""Streaming loads that refresh quotes and append news as each fetch arrives.

Both loads are defined over complete fetches in chronological order, but a batch can end mid-fetch,
and a retry can arrive days after later fetches. Decoded responses are therefore staged, and each
batch replays the loads from the earliest fetch it affects, which is usually just the latest one.

Once started, each stream must be the only writer to its table.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotefolio import schemas, scratch
from quotefolio.functions.logic import is_not_true
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.jobs.news import get_high_water_mark
from quotefolio.jobs.quarantine import load_and_quarantine
from quotefolio.operators.columns import stack
from quotefolio.operators.feeds import (
    decode_history_responses,
    decode_news_responses,
    extract_stories,
)
from quotefolio.operators.joins import look_up
from quotefolio.operators.news_merging import get_incremental_stories, is_after_mark
from quotefolio.operators.quote_merging import (
    REFRESH_WINDOW,
    after_refreshes,
    in_window,
    only_window_bars,
    withdrawn_refreshes,
)
from quotefolio.operators.requests import get_listed_stock_responses
from quotefolio.operators.responses import HISTORY, NEWS, get_latest_attempts
from quotefolio.sources.tables import Table
from quotefolio.sources.warehouse import (
    Warehouse,
    day_filter_from,
    month_partition,
    month_filter_from,
)
from quotefolio.streaming.batches import start_stream

QUOTE_RESPONSES = "stg_quote_answers"
NEWS_RESPONSES = "stg_news_answers"
APPENDED_NEWS = "appended_news"


def stream_quote_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    window: timedelta = REFRESH_WINDOW,
) -> StreamingQuery:
    """Maintain the quotes table. A fetch overwrites the window of each ticker it has bars for.

    Refreshes can be safely reapplied to existing quotes. Overwritten bars need restoring only when
    a late retry retracts a refresh, and then only that ticker's window is rebuilt from older data.
    """
    quotes_table = warehouse.table(schemas.QUOTES)
    staging_table = warehouse.table(QUOTE_RESPONSES, month_partition("run_at"))
    pinned_version = quotes_table.pin()

    def load_batch(valid_df: DataFrame) -> None:
        stock_responses = get_listed_stock_responses(
            valid_df, warehouse.read(schemas.ASSETS), HISTORY
        )
        since = _store_responses(staging_table, stock_responses)
        if since is None:
            return
        day_filter = day_filter_from(since - window)
        is_affected = in_window(since - window)
        base_df = quotes_table.read(day_filter).filter(is_affected)
        replay_df = _read_responses_since(staging_table, since)
        retracted_tickers = withdrawn_refreshes(replay_df).select("ticker").distinct()
        if not retracted_tickers.isEmpty():
            retracted_tickers = scratch.checkpoint(retracted_tickers)
            pinned_df = look_up(
                quotes_table.read(day_filter, pinned_version).filter(is_affected),
                retracted_tickers,
                ["ticker"],
            )
            base_df = stack(
                [
                    look_up(base_df, retracted_tickers, ["ticker"], "left_anti"),
                    pinned_df,
                ]
            )
            replay_df = stack(
                [
                    _get_last_refreshes_before(staging_table, since, retracted_tickers),
                    replay_df,
                ]
            )
        refreshed_df = after_refreshes(base_df, get_latest_attempts(replay_df))
        quotes_table.rewrite(
            lambda df: stack(
                [df.filter(is_not_true(is_affected)), refreshed_df.filter(is_affected)]
            ),
            day_filter,
        )

    decoded_df = only_window_bars(
        decode_history_responses(responses, quotes_table.version().schema), window
    )
    return _start_load(warehouse, decoded_df, schemas.QUOTES, load_batch, every)


def stream_news_append(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the news table, recording the rows added by each fetch in ``appended_news``."""
    news_table = warehouse.table(schemas.NEWS)
    staging_table = warehouse.table(NEWS_RESPONSES, month_partition("run_at"))
    appended_table = appended_news(warehouse)
    pinned_df = news_table.read_last_partition(news_table.pin())

    def load_batch(valid_df: DataFrame) -> None:
        stock_responses = get_listed_stock_responses(
            valid_df, warehouse.read(schemas.ASSETS), NEWS
        )
        since = _store_responses(staging_table, stock_responses)
        if since is None:
            return
        month_filter = month_filter_from(since)
        is_affected = col("run_at") >= timestamp_ntz_lit(since)
        high_water_mark = get_high_water_mark(
            stack([pinned_df, appended_table.read().filter(~is_affected)])
        )
        stories = extract_stories(
            get_latest_attempts(_read_responses_since(staging_table, since))
        )
        new_stories = get_incremental_stories(
            stories, timestamp_ntz_lit(high_water_mark)
        )
        appended_table.rewrite(
            lambda df: stack([df.filter(~is_affected), new_stories]), month_filter
        )
        _replace_after_watermark(
            news_table,
            high_water_mark,
            appended_table.read(month_filter).filter(is_affected),
        )

    return _start_load(
        warehouse, decode_news_responses(responses), schemas.NEWS, load_batch, every
    )


def appended_news(warehouse: Warehouse) -> Table:
    """Return the table of rows appended by the news stream, each with its fetch's ``run_at``."""
    schema = StructType([schemas.RESPONSE_SCHEMA["run_at"], *schemas.NEWS_SCHEMA])
    return warehouse.table(APPENDED_NEWS, month_partition("run_at"), schema)


def _start_load(
    warehouse: Warehouse,
    decoded_df: DataFrame,
    name: str,
    load_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_and_quarantine(warehouse, batch_df, load_batch)

    return start_stream(decoded_df, warehouse, name, process_batch, every)


def _store_responses(staging_table: Table, responses: DataFrame) -> datetime | None:
    """Stage responses and return their earliest ``run_at``. Staging them twice is harmless."""
    return staging_table.append_evolving(responses).agg(F.min("run_at")).first()[0]


def _read_responses_since(staging_table: Table, since: datetime) -> DataFrame:
    return staging_table.read(month_filter_from(since)).filter(
        col("run_at") >= timestamp_ntz_lit(since)
    )


def _get_last_refreshes_before(
    staging_table: Table, since: datetime, tickers: DataFrame
) -> DataFrame:
    """Return each ticker's latest response before ``since`` that overwrote its refresh window.

    The responses are located without reading any bars; only the relevant months are read in full.
    """
    prior_responses = (
        staging_table.read()
        .drop("records")
        .filter(col("run_at") < timestamp_ntz_lit(since))
    )
    latest_refreshes = scratch.checkpoint(
        get_latest_attempts(prior_responses.join(tickers, "ticker", "left_semi"))
        .filter(col("cutoff").isNotNull())
        .groupBy("ticker")
        .agg(F.max("run_at").alias("run_at"))
    )
    min_run_at = latest_refreshes.agg(F.min("run_at")).first()[0] or since
    return _read_responses_since(staging_table, min_run_at).join(
        latest_refreshes, ["ticker", "run_at"], "left_semi"
    )


def _replace_after_watermark(
    news_table: Table, high_water_mark: datetime | None, stories: DataFrame
) -> None:
    """Replace all rows later than ``high_water_mark`` with ``stories``."""
    if get_high_water_mark(news_table.read_last_partition()) == high_water_mark:
        news_table.append(stories)
    else:
        news_table.rewrite(
            lambda df: stack(
                [df.filter(~is_after_mark(timestamp_ntz_lit(high_water_mark))), stories]
            ),
            high_water_mark and month_filter_from(high_water_mark),
        )
