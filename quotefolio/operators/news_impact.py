"""Relate news stories to holdings, price moves and trades."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    last,
    row_number,
    struct,
    when,
)

from quotefolio.functions.logic import all_not_null
from quotefolio.functions.money import SHARES, coalesce_zero
from quotefolio.functions.tickers import news_ticker, plain_ticker
from quotefolio.functions.times import day_of, add_seconds, time_bucket
from quotefolio.functions.windows import before, ticker_window, cumulative_frame
from quotefolio.operators.closes import daily_closes, last_quote_day
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import look_up
from quotefolio.operators.news_merging import with_published
from quotefolio.operators.positions import open_positions

SESSION_GAP_SECONDS = 6 * 3600
FOLLOW_SECONDS = 15 * 60


def filter_dated_stories(news: DataFrame) -> DataFrame:
    """Keep the rows that have both an ID and a parseable ``published`` timestamp."""
    return with_published(news).filter(all_not_null("id", "published"))


def holdings_news_digest(
    trades: DataFrame, quotes: DataFrame, news: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most recent stories for each ticker held as of the latest quote date.

    Stories are deduplicated to their latest version. Spark keeps only each task's most recent
    stories before shuffling by ticker.
    """
    recency_window = Window.partitionBy("ticker").orderBy(desc("published"), "id")
    stories = (
        filter_dated_stories(news)
        .groupBy("ticker", "id")
        .agg(F.max(struct("published", "title")).alias("edit"))
        .select("ticker", "id", "edit.*")
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= top_n)
        .withColumnRenamed("ticker", "news_ticker")
    )
    return (
        open_positions(trades, last_quote_day(quotes))
        .join(stories, news_ticker("ticker") == col("news_ticker"))
        .select("ticker", "place", "id", "published", "title", "total_quantity")
    )


def news_price_reaction(
    news: DataFrame, quotes: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Compute the return from the previous close to the next for each ticker and day with news."""
    news_days = (
        filter_dated_stories(news)
        .groupBy(
            plain_ticker("ticker").alias("ticker"), day_of("published").alias("dt")
        )
        .agg(count_distinct("id").alias("stories"))
    )
    dated_close = when(col("close").isNotNull(), struct("dt", "close"))

    def nearest_close(day_order: Column) -> Column:
        """Return the preceding close in ``day_order``. News sorts first to skip its own day."""
        preceding_frame = before(
            ticker_window(day_order, col("close").asc_nulls_first())
        )
        return last(dated_close, ignorenulls=True).over(preceding_frame)

    def close_within_tolerance(struct_col: str) -> Column:
        gap_days = F.abs(datediff(f"{struct_col}.dt", "dt"))
        return when(gap_days <= tolerance_days, col(f"{struct_col}.close"))

    return (
        stack([news_days, daily_closes(quotes)])
        .withColumns(
            {"earlier": nearest_close(asc("dt")), "later": nearest_close(desc("dt"))}
        )
        .filter(col("stories").isNotNull())
        .select(
            "ticker",
            "dt",
            "stories",
            close_within_tolerance("earlier").alias("close_before"),
            close_within_tolerance("later").alias("close_after"),
        )
        .withColumn("move", col("close_after") / col("close_before") - 1)
    )


def news_sessions(
    mentions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each ticker's stories and count the distinct IDs per session.

    ``mentions`` has ``ticker``, ``id`` and ``published``. A gap longer than ``gap_seconds`` starts
    a new session. A time bucket of that width cannot contain such a gap, so sessions are derived
    from the buckets without sorting a ticker's stories.
    """
    window = ticker_window("slot")
    bucketed = mentions.withColumn("slot", time_bucket("published", gap_seconds))
    cutoff = add_seconds(lag("last").over(window), gap_seconds)
    session_starts = (
        bucketed.groupBy("ticker", "slot")
        .agg(F.min("published").alias("first"), F.max("published").alias("last"))
        .withColumn(
            "start", when(cutoff.isNull() | (col("first") > cutoff), col("first"))
        )
        .select(
            "ticker",
            "slot",
            F.max("start").over(cumulative_frame(window)).alias("first_time"),
        )
    )
    return (
        look_up(bucketed, session_starts, ["ticker", "slot"])
        .groupBy("ticker", "first_time")
        .agg(
            F.max("published").alias("last_time"), count_distinct("id").alias("stories")
        )
    )


def get_booked_trades(trades: DataFrame) -> DataFrame:
    """Return ``ticker`` (in news feed format), ``booked_at`` and ``quantity`` of booked trades."""
    return trades.filter(all_not_null("ticker", "booked_at")).select(
        news_ticker("ticker").alias("ticker"), "booked_at", "quantity"
    )


def trades_after_news(
    mentions: DataFrame,
    booked_trades: DataFrame,
    interval_seconds: int = FOLLOW_SECONDS,
) -> DataFrame:
    """Aggregate same-ticker trades booked within ``interval_seconds`` after each distinct mention.

    Stories are never joined directly to trades, since a hot ticker has too many of both. With time
    buckets of that width, the interval after a story covers the rest of its own bucket and the
    start of the next, and each part is a running sum within one bucket.
    """
    published = col("published")
    endpoints = explode(array(published, add_seconds(published, interval_seconds)))
    probes = (
        mentions.select("ticker", published)
        .distinct()
        .withColumn("time", endpoints)
        .withColumn("slot", time_bucket("time", interval_seconds))
    )
    probe_buckets = probes.select("ticker", "slot").distinct()
    ticks = (
        booked_trades.withColumn("slot", time_bucket("booked_at", interval_seconds))
        .transform(look_up, probe_buckets, ["ticker", "slot"], "left_semi")
        .groupBy("ticker", "slot", "booked_at")
        .agg(count("*").alias("trades"), F.sum("quantity").alias("quantity"))
        .withColumn("time", col("booked_at"))
    )
    window = Window.partitionBy("ticker", "slot")
    # On tied timestamps a trade precedes a probe, so intervals are start-exclusive, end-inclusive.
    prefix_frame = cumulative_frame(window.orderBy("time", published.asc_nulls_first()))
    suffix_frame = cumulative_frame(
        window.orderBy(desc("time"), published.desc_nulls_last())
    )
    partial_totals = when(col("time") == published, col("after")).otherwise(
        col("up_to")
    )
    interval_totals = (
        stack([ticks, probes])
        .withColumns(
            {
                "up_to": _trade_totals_over_window(prefix_frame),
                "after": _trade_totals_over_window(suffix_frame),
            }
        )
        .filter(published.isNotNull())
        .withColumn("part", partial_totals)
        .filter(col("part.trades") > 0)
        .groupBy("ticker", published)
        .agg(
            F.sum("part.trades").alias("trades"),
            coalesce_zero(F.sum("part.quantity")).cast(SHARES).alias("net_quantity"),
            F.min("part.booked_at").alias("first_booked"),
        )
    )
    events = mentions.select("id", "ticker", published)
    return look_up(events, interval_totals, ["ticker", "published"]).distinct()


def _trade_totals_over_window(frame: WindowSpec) -> Column:
    return struct(
        F.sum("trades").over(frame).alias("trades"),
        F.sum("quantity").over(frame).alias("quantity"),
        F.min("booked_at").over(frame).alias("booked_at"),
    )
