"""News jobs: the daily incremental load past the high-water mark, and a full archive load."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quotefolio import schemas
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.jobs.quarantine import load_and_quarantine
from quotefolio.operators.columns import conform_to_schema
from quotefolio.operators.feeds import decode_news_responses, extract_stories
from quotefolio.operators.news_merging import (
    high_water_mark,
    is_after_mark,
    with_published,
)
from quotefolio.operators.numbering import add_row_index
from quotefolio.operators.requests import get_listed_stock_responses
from quotefolio.operators.responses import NEWS, ResponseIdRange, filter_by_fetch
from quotefolio.sources.warehouse import Warehouse

FETCHED_STORIES = "fetched_stories"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NewsLoadResult:
    """The number of rows a load appended, and the high-water mark before and after it."""

    appended: int
    newest_before: datetime | None
    newest_after: datetime | None


def append_new_news(
    warehouse: Warehouse,
    responses: DataFrame,
    run_at: datetime | None = None,
    arrivals: ResponseIdRange | None = None,
    mark: datetime | None = None,
) -> NewsLoadResult:
    """Stage and promote stories for listed stocks from one fetch (the latest by default)."""
    decoded = decode_news_responses(filter_by_fetch(responses, NEWS, run_at, arrivals))
    load_and_quarantine(warehouse, decoded, lambda valid: stage_news(warehouse, valid))
    return promote_staged_news(warehouse, mark)


def stage_news(warehouse: Warehouse, valid_responses: DataFrame) -> DataFrame:
    """Overwrite the staging table with the stories for listed stocks in a fetch's responses."""
    responses = get_listed_stock_responses(
        valid_responses, warehouse.read(schemas.ASSETS), NEWS
    )
    stories = add_row_index(extract_stories(responses), "ticker", "place")
    return warehouse.table(schemas.STAGED_NEWS).replace(
        conform_to_schema(stories, schemas.NEWS_SCHEMA)
    )


def get_high_water_mark(news: DataFrame) -> datetime | None:
    """Return the high-water mark of ``news``, or None if no row has a date."""
    return high_water_mark(news).first()["mark"]


def promote_staged_news(
    warehouse: Warehouse, mark: datetime | None = None
) -> NewsLoadResult:
    """Append staged stories newer than the high-water mark, then truncate the staging table.

    The append advances the mark to cover every added story, so the load is idempotent. The mark is
    read from the news table unless the preceding load's final ``mark`` is passed in.
    """
    news = warehouse.table(schemas.NEWS)
    staging = warehouse.table(schemas.STAGED_NEWS)
    mark = mark or get_high_water_mark(news.read_last_partition())
    appended = news.append(
        staging.read().filter(is_after_mark(timestamp_ntz_lit(mark)))
    )
    staging.truncate()
    row_count, new_mark = (
        with_published(appended).agg(count("*"), F.max("published")).first()
    )
    result = NewsLoadResult(
        row_count, newest_before=mark, newest_after=new_mark or mark
    )
    log.info("Promoted the staged news: %s", result)
    return result


def decode_news_archive(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Store every story from the valid news responses, across all fetches and retries."""

    def write_stories(valid: DataFrame) -> DataFrame:
        return warehouse.table(FETCHED_STORIES).replace(
            extract_stories(valid).drop("run_at")
        )

    return load_and_quarantine(
        warehouse, decode_news_responses(responses), write_stories
    )
