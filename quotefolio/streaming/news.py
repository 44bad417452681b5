"""Streaming jobs that deduplicate stories, detect news bursts and track trades following news."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode
from pyspark.sql.streaming import StreamingQuery

from quotefolio import scratch
from quotefolio.functions.logic import all_not_null, is_not_true
from quotefolio.functions.times import add_seconds
from quotefolio.operators.columns import stack
from quotefolio.operators.feeds import get_valid_news_responses, extract_stories
from quotefolio.operators.joins import look_up, without_keys
from quotefolio.operators.news_impact import (
    FOLLOW_SECONDS,
    SESSION_GAP_SECONDS,
    get_booked_trades,
    filter_dated_stories,
    news_sessions,
    trades_after_news,
)
from quotefolio.operators.news_merging import STORY_KEY
from quotefolio.sources.tables import PartitionFilter, Table
from quotefolio.sources.warehouse import Warehouse, month_partition
from quotefolio.streaming.batches import append_batch_idempotent, start_stream

SEEN_STORIES = "seen_stories"
SESSION_MENTIONS = "news_session_mentions"
NEWS_SESSIONS = "news_sessions"
NEWS_BURSTS = "news_bursts"
TRADES_AFTER_NEWS_MENTIONS = "trades_after_news_mentions"
TRADES_AFTER_NEWS_BOOKINGS = "trades_after_news_bookings"
TRADES_AFTER_NEWS = "trades_after_news"

MENTION_COLUMNS = ["id", "ticker", "published"]


def stream_news_dedup(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate stories per ticker into ``seen_stories``, with counts and first/last seen times.

    Spark's state store holds the aggregates for each key, along with the months in which the story
    was seen. A batch therefore reads and rewrites only the partitions that may contain its stories.
    """
    seen_table = warehouse.table(SEEN_STORIES, month_partition("last_seen"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = scratch.checkpoint(batch_df)
        updates_df = batch_df.drop("months")
        if not seen_table.exists():
            seen_table.replace(updates_df)
            return
        months = set(
            batch_df.select(explode("months")).agg(collect_set("col")).first()[0]
        )
        seen_table.rewrite(
            lambda df: without_keys(df, updates_df, STORY_KEY).unionByName(updates_df),
            months.__contains__,
        )

    story_stats = (
        extract_stories(get_valid_news_responses(responses))
        .filter(all_not_null(*STORY_KEY))
        .groupBy(*STORY_KEY)
        .agg(
            count("*").alias("sightings"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
            F.max("published").alias("published"),
            collect_set(month_partition("run_at")).alias("months"),
        )
    )
    return start_stream(story_stats, warehouse, SEEN_STORIES, process_batch, every)


def stream_news_bursts(
    warehouse: Warehouse,
    news: DataFrame,
    every: str | None = None,
    least_stories: int = 3,
) -> StreamingQuery:
    """Maintain news sessions with at least ``least_stories`` stories in ``news_bursts``.

    A late-arriving story can merge two sessions, so each ticker in a batch is re-sessionized from
    the first session that its earliest new story could affect.
    """
    mentions_table = warehouse.table(SESSION_MENTIONS, month_partition("published"))
    sessions_table = warehouse.table(NEWS_SESSIONS, month_partition("last_time"))
    bursts_table = warehouse.table(NEWS_BURSTS, month_partition("last_time"))
    is_burst = col("stories") >= least_stories

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(mentions_table, batch_df, batch_id)
        if not bursts_table.exists():
            bursts_table.replace(
                sessions_table.replace(news_sessions(mentions_table.read())).filter(
                    is_burst
                )
            )
            return
        lookback_start = add_seconds(col("published"), -SESSION_GAP_SECONDS)
        recent_sessions = sessions_table.read(
            _month_filter_from_earliest(batch_df, lookback_start)
        )
        recompute_starts = scratch.checkpoint(
            _get_session_recompute_starts(batch_df, recent_sessions)
        )
        month_filter = _month_filter_from_earliest(recompute_starts, col("since"))
        affected_mentions = look_up(
            mentions_table.read(month_filter), recompute_starts, ["ticker"]
        )
        new_sessions = scratch.checkpoint(
            news_sessions(affected_mentions.filter("published >= since"))
        )
        _replace_sessions(sessions_table, new_sessions, recompute_starts, month_filter)
        _replace_sessions(
            bursts_table, new_sessions.filter(is_burst), recompute_starts, month_filter
        )

    mentions = filter_dated_stories(news).select(MENTION_COLUMNS)
    return start_stream(mentions, warehouse, NEWS_BURSTS, process_batch, every)


def stream_trades_after_news(
    warehouse: Warehouse, news: DataFrame, trades: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track trades booked within 15 minutes after each story in ``trades_after_news``.

    The two streams are unioned into one query. Whichever side of a match arrives last, its batch
    recomputes the results for that ticker's stories in the affected time range.
    """
    mentions_table = warehouse.table(
        TRADES_AFTER_NEWS_MENTIONS, month_partition("published")
    )
    bookings_table = warehouse.table(
        TRADES_AFTER_NEWS_BOOKINGS, month_partition("booked_at")
    )
    results_table = warehouse.table(TRADES_AFTER_NEWS, month_partition("published"))
    is_story = col("published").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            mentions_table, batch_df.filter(is_story).select(MENTION_COLUMNS), batch_id
        )
        append_batch_idempotent(
            bookings_table, batch_df.filter(~is_story).drop("id", "published"), batch_id
        )
        if not results_table.exists():
            results_table.replace(
                trades_after_news(mentions_table.read(), bookings_table.read())
            )
            return
        time_ranges = scratch.checkpoint(_get_affected_time_ranges(batch_df))
        month_filter = _month_filter_from_earliest(time_ranges, col("since"))

        def read_time_range(table: Table, time_col: str, until: Column) -> DataFrame:
            df = look_up(table.read(month_filter), time_ranges, ["ticker"])
            return df.filter(col(time_col).between(col("since"), until))

        stories = read_time_range(mentions_table, "published", col("until"))
        candidate_trades = read_time_range(
            bookings_table, "booked_at", add_seconds(col("until"), FOLLOW_SECONDS)
        )
        results_table.upsert(
            trades_after_news(*map(scratch.checkpoint, (stories, candidate_trades))),
            MENTION_COLUMNS,
        )

    events = stack(
        [filter_dated_stories(news).select(MENTION_COLUMNS), get_booked_trades(trades)]
    )
    return start_stream(events, warehouse, TRADES_AFTER_NEWS, process_batch, every)


def _month_filter_from_earliest(df: DataFrame, time_col: Column) -> PartitionFilter:
    """Return a filter for month partitions from the earliest ``time_col`` value onward.

    The filter matches nothing if ``df`` is empty.
    """
    min_month = df.agg(F.min(month_partition(time_col))).first()[0]
    return lambda month: min_month is not None and month >= min_month


def _get_affected_time_ranges(batch_df: DataFrame) -> DataFrame:
    """Return the per-ticker publication time range affected by a batch of stories and trades."""
    event_time = coalesce("published", "booked_at")
    return batch_df.groupBy("ticker").agg(
        add_seconds(F.min(event_time), -FOLLOW_SECONDS).alias("since"),
        F.max(event_time).alias("until"),
    )


def _get_session_recompute_starts(
    new_mentions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the time to recompute sessions from (``since``) for each ticker with new mentions."""
    earliest_times = new_mentions.groupBy("ticker").agg(
        F.min("published").alias("since")
    )
    is_affected = add_seconds(col("last_time"), SESSION_GAP_SECONDS) >= col("since")
    session_starts = (
        sessions.join(earliest_times, "ticker")
        .filter(is_affected)
        .select("ticker", "first_time")
    )
    return (
        earliest_times.union(session_starts)
        .groupBy("ticker")
        .agg(F.min("since").alias("since"))
    )


def _replace_sessions(
    table: Table,
    new_sessions: DataFrame,
    recompute_starts: DataFrame,
    month_filter: PartitionFilter,
) -> None:
    def replace_affected(existing_df: DataFrame) -> DataFrame:
        is_unaffected = is_not_true(col("first_time") >= col("since"))
        unaffected_df = existing_df.join(recompute_starts, "ticker", "left").filter(
            is_unaffected
        )
        return unaffected_df.drop("since").unionByName(new_sessions)

    table.rewrite(replace_affected, month_filter)
