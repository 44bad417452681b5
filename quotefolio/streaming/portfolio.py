"""Streaming jobs that update positions, valuations and trading volume as trades and bars arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from quotefolio import schemas, scratch
from quotefolio.functions.logic import all_not_null
from quotefolio.functions.money import (
    SHARES,
    average_price,
    coalesce_zero,
    ratio,
    whole_shares,
)
from quotefolio.operators.closes import latest_closes
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import semi_join
from quotefolio.operators.positions import open_positions
from quotefolio.sources.warehouse import Warehouse, month_partition
from quotefolio.streaming.batches import (
    merge_batch_idempotent,
    start_stream,
    aggregate_by_key,
)

TRADE_DAYS = "live_trade_days"
LIVE_POSITIONS = "live_positions"
LIVE_VALUATIONS = "live_valuations"
TRADE_WINDOWS = "trade_windows"


def stream_positions(
    warehouse: Warehouse, trades: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's position and average price in ``live_positions``.

    Shares are rounded per trade date, and a late-arriving trade can change a past date's rounding.
    Unrounded daily totals are therefore stored too, and each position is adjusted by the change in
    their rounded values.
    """
    daily_table = warehouse.table(TRADE_DAYS, month_partition("transac_date"))
    positions_table = warehouse.table(LIVE_POSITIONS)
    keys = ["ticker", "transac_date"]
    daily_aggs = {name: F.sum(name) for name in ("trades", "total_position", "shares")}
    position_aggs = {
        "trades": F.sum("trades"),
        "last_trade": F.max("last_trade"),
        "total_position": F.sum("total_position"),
        "total_quantity": F.sum("total_quantity"),
    }
    position_aggs["pm"] = ratio(
        position_aggs["total_position"], position_aggs["total_quantity"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = scratch.checkpoint(aggregate_by_key(batch_df, keys, daily_aggs))
        month_filter = daily_table.partitions_of(batch_totals)
        batch_shares = batch_totals.select(*keys, "shares")
        prior_shares = (
            semi_join(daily_table.read(month_filter), batch_totals, keys)
            if daily_table.exists()
            else batch_shares.limit(0)
        )
        deltas = aggregate_by_key(
            _compute_position_deltas(batch_totals, prior_shares),
            ["ticker"],
            position_aggs,
        )
        # Commit the deltas first because they depend on the daily totals from before this batch.
        merge_batch_idempotent(
            positions_table, deltas, batch_id, ["ticker"], position_aggs
        )
        merge_batch_idempotent(
            daily_table,
            batch_shares,
            batch_id,
            keys,
            {"shares": F.sum("shares")},
            month_filter,
        )

    dated_trades = trades.filter(col("transac_date").isNotNull()).select(
        *keys,
        lit(1).alias("trades"),
        (col("quantity") * col("price")).alias("total_position"),
        col("quantity").alias("shares"),
    )
    return start_stream(dated_trades, warehouse, LIVE_POSITIONS, process_batch, every)


def _compute_position_deltas(
    batch_totals: DataFrame, prior_shares: DataFrame
) -> DataFrame:
    """Compute position deltas per ticker and trade date from batch totals and prior shares."""
    prior_total = coalesce_zero(F.sum("earlier"))
    return (
        stack([batch_totals, prior_shares.withColumnRenamed("shares", "earlier")])
        .groupBy("ticker", col("transac_date").alias("last_trade"))
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("total_position").alias("total_position"),
            (
                whole_shares(prior_total + F.sum("shares")) - whole_shares(prior_total)
            ).alias("total_quantity"),
        )
    )


def stream_latest_valuation(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the value of each ledger holding at its latest close in ``live_valuations``.

    Spark's state store holds each ticker's latest bar, so a late or reloaded older bar never
    replaces it. The ledger is read once, when the stream starts.
    """
    holdings = scratch.write_and_read(
        open_positions(warehouse.read(schemas.TRADES)), "holdings"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Spark commits state only if the whole batch is consumed, which a join does not guarantee.
        prices = scratch.checkpoint(batch_df)
        valuations = prices.join(holdings, "ticker").select(
            *prices.columns,
            "total_quantity",
            average_price(),
            (col("price") * col("total_quantity")).alias("market_value"),
        )
        warehouse.table(LIVE_VALUATIONS).upsert(valuations, ["ticker"])

    return start_stream(
        latest_closes(quotes), warehouse, LIVE_VALUATIONS, process_batch, every
    )


def stream_trade_windows(
    warehouse: Warehouse,
    trades: DataFrame,
    every: str | None = None,
    length: str = "1 hour",
) -> StreamingQuery:
    """Maintain trade count, volume and VWAP per ticker and tumbling window in ``trade_windows``."""
    windows_table = warehouse.table(TRADE_WINDOWS, month_partition("window_start"))
    keys = ["ticker", "window_start"]
    aggs = {name: F.sum(name) for name in ("trades", "bought", "sold", "turnover")}
    aggs["vwap"] = ratio(aggs["turnover"], aggs["bought"] + aggs["sold"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate_by_key(batch_df, keys, aggs)
        merge_batch_idempotent(
            windows_table,
            batch_totals,
            batch_id,
            keys,
            aggs,
            windows_table.partitions_of(batch_df),
        )

    quantity = col("quantity")
    booked_trades = trades.filter(
        all_not_null("booked_at", "ticker", "quantity", "price")
    ).select(
        "ticker",
        window("booked_at", length)["start"].alias("window_start"),
        lit(1).alias("trades"),
        greatest(quantity, lit(0)).cast(SHARES).alias("bought"),
        greatest(-quantity, lit(0)).cast(SHARES).alias("sold"),
        (F.abs(quantity) * col("price")).alias("turnover"),
    )
    return start_stream(booked_trades, warehouse, TRADE_WINDOWS, process_batch, every)
