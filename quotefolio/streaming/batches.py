"""Helpers for starting streaming queries and writing micro-batches with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotefolio.sources.tables import PartitionFilter, Table
from quotefolio.sources.warehouse import Warehouse

_LAST_BATCH_TAG = "last_batch"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    With a ``trigger_interval``, such as '1 minute', the query runs on that schedule. Otherwise it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def append_batch_idempotent(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch unless it has already been committed to the table."""
    if _is_new_batch(table, batch_id):
        table.append(batch_df, tags={_LAST_BATCH_TAG: batch_id})


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute one column for each named aggregate in ``aggs``."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def merge_batch_idempotent(
    table: Table,
    batch_totals: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    partition_filter: PartitionFilter | None = None,
) -> None:
    """Merge per-key ``batch_totals`` into the table unless the batch is already committed.

    ``aggs`` maps each non-key column to the aggregate that merges it. ``partition_filter`` must
    cover all existing rows that share a key with the batch.
    """
    tags = {_LAST_BATCH_TAG: batch_id}

    def merge_totals(existing_df: DataFrame) -> DataFrame:
        return aggregate_by_key(existing_df.unionByName(batch_totals), keys, aggs)

    if not table.exists():
        table.replace(batch_totals, tags)
    elif _is_new_batch(table, batch_id):
        table.rewrite(merge_totals, partition_filter, tags)


def _is_new_batch(table: Table, batch_id: int) -> bool:
    return batch_id > table.version().tags.get(_LAST_BATCH_TAG, -1)
