"""Upsert staged rows into a target table by key, capturing rows the routine loads would drop."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotefolio import schemas, scratch
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import semi_join
from quotefolio.operators.news_merging import STORY_KEY, merge_by_story
from quotefolio.operators.quote_merging import merge_by_day
from quotefolio.sources.tables import Table
from quotefolio.sources.warehouse import Warehouse

UNDATED_QUOTES = "undated_quotes"
NEWS_WITHOUT_ID = "news_without_id"

_MERGED_VERSION = "merged_version"


def upsert_quotes(warehouse: Warehouse) -> DataFrame:
    """Upsert all staged bars into the quotes table, keeping one bar per ticker and day.

    This backfills gaps and applies historical restatements. Bars with a null date are quarantined.
    Returns the bars in the rewritten daily partitions, each with its ``action``.
    """
    quotes = warehouse.table(schemas.QUOTES)
    staged = warehouse.read(schemas.STAGED_QUOTES)
    quarantine_table = warehouse.table(UNDATED_QUOTES)
    return _merge(
        quotes,
        staged,
        merge_by_day,
        concerned=staged,
        needed="date",
        aside=quarantine_table,
    )


def upsert_news(warehouse: Warehouse) -> DataFrame:
    """Upsert staged news into the news table, keeping the latest revision per story and ticker.

    This retains late-arriving stories. Rows with a null id are quarantined. Returns the rows in the
    rewritten monthly partitions, each with its ``action``.
    """
    news = warehouse.table(schemas.NEWS)
    staged = warehouse.read(schemas.STAGED_NEWS)
    existing_revisions = semi_join(
        news.read(), staged.select(STORY_KEY).distinct(), STORY_KEY
    )
    affected_rows = stack([staged, existing_revisions])
    quarantine_table = warehouse.table(NEWS_WITHOUT_ID)
    return _merge(
        news,
        staged,
        merge_by_story,
        concerned=affected_rows,
        needed="id",
        aside=quarantine_table,
    )


def _merge(
    table: Table,
    staged: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    concerned: DataFrame,
    needed: str,
    aside: Table,
) -> DataFrame:
    """Quarantine rows with a null ``needed`` column in the ``aside`` table, and merge the rest.

    Other loads can add duplicate keys to any partition, so they force a full-table merge. If the
    last commit was also a merge, only the partitions containing ``concerned`` rows are merged.
    """
    version = table.version()
    last_commit_was_merge = version.tags.get(_MERGED_VERSION) == version.number
    partitions = table.partitions_of(concerned) if last_commit_was_merge else None
    existing = table.read(partitions)
    null_key_rows = stack([existing, staged]).filter(col(needed).isNull())
    aside.append_missing(null_key_rows, null_key_rows.columns)
    merged = scratch.write_and_read(merge(existing, staged), "merged")
    table.rewrite(
        lambda _: merged, partitions, tags={_MERGED_VERSION: version.number + 1}
    )
    return merged
