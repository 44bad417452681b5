"""Asset list jobs: the weekly full refresh, and the archive and history that retain past lists."""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from quotefolio import schemas, scratch
from quotefolio.functions.logic import is_not_true
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.jobs.quarantine import load_and_quarantine
from quotefolio.operators.asset_history import (
    HISTORY_SCHEMA,
    deduplicate_listings,
    history_before,
    merge_listing,
)
from quotefolio.operators.feeds import ASSET_FIELDS, OPTIONAL_ASSET_FIELDS
from quotefolio.operators.numbering import add_row_index
from quotefolio.operators.records import expand_record_fields
from quotefolio.operators.responses import (
    ASSETS,
    ResponseIdRange,
    decode_responses,
    explode_records,
    decode_valid_responses,
    filter_by_feed,
    filter_by_fetch,
)
from quotefolio.sources.tables import Table, Tags
from quotefolio.sources.warehouse import Warehouse

ASSET_ARCHIVE = "asset_archive"
ASSET_HISTORY = "asset_history"


def refresh_assets(
    warehouse: Warehouse,
    responses: DataFrame,
    run_at: datetime | None = None,
    arrivals: ResponseIdRange | None = None,
) -> bool:
    """Overwrite the asset table's data and schema from one fetch (the latest by default).

    Every field present in any asset record becomes a column. A fetch with no assets leaves the
    table unchanged. Returns whether the table was overwritten.
    """
    decoded = decode_responses(
        filter_by_fetch(responses, ASSETS, run_at, arrivals), ASSETS
    )

    def load(valid_responses: DataFrame) -> bool:
        records = add_row_index(
            explode_records(valid_responses), "response_id", "place"
        )
        if records.isEmpty():
            return False
        assets = expand_record_fields(
            records, ["index"], ASSET_FIELDS, OPTIONAL_ASSET_FIELDS
        )
        warehouse.table(schemas.ASSETS).replace(assets)
        return True

    return load_and_quarantine(warehouse, decoded, load)


def archive_asset_lists(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append each new asset list to the archive, evolving the schema as new columns appear.

    The archive is seeded from the current asset table, with a null ``run_at`` for those rows.
    """
    archive = warehouse.table(ASSET_ARCHIVE)
    if not archive.exists():
        current_assets = warehouse.read(schemas.ASSETS).drop("index")
        archive.replace(
            current_assets.select(timestamp_ntz_lit(None).alias("run_at"), "*")
        )
    for _, records, tags in _iter_pending_asset_lists(
        archive, responses, _archived_before
    ):
        batch = expand_record_fields(
            records, ["run_at"], ASSET_FIELDS, OPTIONAL_ASSET_FIELDS
        )
        archive.append_evolving(batch, tags)


def update_asset_history(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Merge each new asset list into the history of listings, renames and delistings."""
    history = warehouse.table(ASSET_HISTORY, schema=HISTORY_SCHEMA)
    for run_at, records, tags in _iter_pending_asset_lists(
        history, responses, history_before
    ):
        merged = merge_listing(history.read(), deduplicate_listings(records), run_at)
        history.replace(merged, tags)
    return history.read()


def _iter_pending_asset_lists(
    table: Table,
    responses: DataFrame,
    roll_back: Callable[[DataFrame, datetime], DataFrame],
) -> Iterator[tuple[datetime, DataFrame, Tags]]:
    """Yield the fetch time, records and tags to commit for each pending, non-empty asset list.

    The tags track how many responses of each list have been loaded. If a list has a late-arriving
    page, the table is first rolled back to before that list, and it and all later lists are replayed.
    """
    response_counts = dict(
        filter_by_feed(responses, ASSETS).groupBy("run_at").count().collect()
    )
    tags = table.version().tags
    loaded_counts = {
        run_at: tags.get(run_at.isoformat(), 0) for run_at in response_counts
    }
    since = min(
        (
            run_at
            for run_at in response_counts
            if response_counts[run_at] > loaded_counts[run_at]
        ),
        default=None,
    )
    if since is None:
        return
    pending_runs = sorted(run_at for run_at in response_counts if run_at >= since)
    if any(loaded_counts[run_at] for run_at in pending_runs):
        reset_tags = {run_at.isoformat(): 0 for run_at in pending_runs}
        table.rewrite(lambda existing: roll_back(existing, since), tags=reset_tags)

    valid_responses = decode_valid_responses(
        responses.filter(col("run_at") >= timestamp_ntz_lit(since)), ASSETS
    )
    records = scratch.checkpoint(explode_records(valid_responses))
    for run_at in sorted(records.agg(collect_set("run_at")).first()[0]):
        progress_tags = {
            time.isoformat(): response_counts[time]
            for time in pending_runs
            if time <= run_at
        }
        yield run_at, records.filter(
            col("run_at") == timestamp_ntz_lit(run_at)
        ), progress_tags


def _archived_before(archive: DataFrame, run_at: datetime) -> DataFrame:
    return archive.filter(is_not_true(col("run_at") >= timestamp_ntz_lit(run_at)))
