"""Incremental load and upsert logic for the news table.

The daily load appends stories strictly after the high-water mark, the latest publication time
stored across all tickers. This is cheap but drops late-arriving and tied stories, which the upsert
keeps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from quotefolio.functions.times import parse_iso
from quotefolio.functions.windows import before
from quotefolio.operators.columns import conform_to_schema
from quotefolio.operators.joins import without_keys
from quotefolio.operators.numbering import add_row_index

STORY_KEY = ["id", "ticker"]


def with_published(news: DataFrame) -> DataFrame:
    """Add a ``published`` timestamp parsed from ``pubdate``; null if the story is undated."""
    return news.withColumn("published", parse_iso("pubdate"))


def high_water_mark(news: DataFrame) -> DataFrame:
    """Return one row with the latest publication time as ``mark``, comparing parsed timestamps."""
    return news.agg(F.max(parse_iso("pubdate")).alias("mark"))


def is_after_mark(watermark: Column) -> Column:
    """Test whether a story is later than ``watermark``. If it is null, all dated stories pass."""
    published = parse_iso("pubdate")
    return coalesce(published > watermark, published.isNotNull())


def number_by_fetch(stories: DataFrame) -> DataFrame:
    """Add a per-fetch ``index`` and ``newest_earlier``, the max ``published`` of prior fetches."""
    indexed = add_row_index(stories, "run_at", "ticker", "place")
    prior_max_published = F.max("newest").over(before(Window.orderBy("run_at")))
    fetches = (
        indexed.groupBy("run_at")
        .agg(F.min("index").alias("first_index"), F.max("published").alias("newest"))
        .select("run_at", "first_index", prior_max_published.alias("newest_earlier"))
    )
    return (
        indexed.join(fetches, "run_at")
        .withColumn("index", col("index") - col("first_index"))
        .drop("first_index")
    )


def get_incremental_stories(stories: DataFrame, watermark: Column) -> DataFrame:
    """Return the stories that loading each fetch in order would append, starting at ``watermark``.

    A load advances the watermark to its latest story and never moves it back. Each fetch's
    watermark is therefore a running maximum over prior fetches, so all are processed in one pass.
    """
    is_new = is_after_mark(greatest(watermark, "newest_earlier"))
    return number_by_fetch(stories).filter(is_new).drop("newest_earlier")


def promotion_audit(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return a one-row summary of what promoting the staged stories would do."""
    stats_expr = struct(count("*").alias("rows"), F.max("published").alias("mark"))
    stored_stats = with_published(stored).agg(stats_expr).scalar()
    return (
        with_published(staged)
        .withColumn("promoted", is_after_mark(stored_stats["mark"]))
        .agg(
            count("*").alias("staged_rows"),
            count_if("promoted").alias("promoted_rows"),
            count_if(col("published").isNull()).alias("undated_rows"),
            F.max("published").alias("newest_staged"),
        )
        .select(
            stored_stats["rows"].alias("stored_rows"),
            "staged_rows",
            "promoted_rows",
            "undated_rows",
            stored_stats["mark"].alias("newest_before"),
            "newest_staged",
            greatest(stored_stats["mark"], "newest_staged").alias("newest_after"),
        )
    )


def find_skipped_stories(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Find staged stories not yet stored that a load would skip as 'undated', 'tied' or 'late'."""
    watermark = high_water_mark(stored).scalar()
    published = col("published")
    reason = (
        when(published.isNull(), "undated")
        .when(published == watermark, "tied")
        .when(published < watermark, "late")
    )
    return (
        with_published(staged.filter(col("id").isNotNull()))
        .groupBy(*STORY_KEY)
        .agg(F.max(published).alias("published"), count("*").alias("copies"))
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .transform(without_keys, stored.select(*STORY_KEY).distinct(), STORY_KEY)
    )


def merge_by_story(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert the staged stories, keeping the latest version per story ID and ticker.

    The ``action`` is 'inserted', 'updated' or 'kept'. Ties keep the stored row, so merging a batch
    is idempotent.
    """
    other_cols = [name for name in stored.columns if name not in (*STORY_KEY, "title")]
    version = struct(
        parse_iso("pubdate").alias("published"), "is_stored", "title", *other_cols
    )
    action = when(col("winner.is_stored"), "kept").when(col("was_stored"), "updated")
    return (
        stored.withColumn("is_stored", lit(True))
        .unionByName(
            conform_to_schema(staged, stored.schema).withColumn("is_stored", lit(False))
        )
        .filter(col("id").isNotNull())
        .groupBy(*STORY_KEY)
        .agg(F.max(version).alias("winner"), F.max("is_stored").alias("was_stored"))
        .select(*STORY_KEY, "winner.*", action.otherwise("inserted").alias("action"))
        .select(*stored.columns, "action")
    )
