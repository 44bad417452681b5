"""Cost basis of sold shares, using the FIFO or moving average method.

Both methods process a ticker's trades in date and transaction ID order, and neither allows short
positions: shares sold in excess of the position stay unmatched. The ledger may be heavily skewed
toward one ticker, so a ticker's trades are never processed in a single task. They are split into
blocks keyed by ticker, date and, on skewed days, a slice of the transaction ID range. Each block is
aggregated independently, a window over the aggregates computes each block's opening state, and the
blocks are then processed in parallel.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expm1,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    last,
    least,
    lit,
    log1p,
    max_by,
    struct,
    when,
)

from quotefolio import scratch
from quotefolio.functions.logic import all_not_null
from quotefolio.functions.money import (
    MONEY,
    SHARES,
    TRADE_SHARES,
    add,
    coalesce_zero,
    price_difference,
    ratio,
    subtract,
)
from quotefolio.functions.times import month_start
from quotefolio.functions.windows import (
    before,
    ticker_window,
    cumulative_frame,
    unbounded_frame,
)
from quotefolio.operators.closes import latest_closes
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import look_up
from quotefolio.operators.recurrence import linear_recurrence
from quotefolio.schemas import REQUIRED_TRADE_COLUMNS

BLOCK_ORDER = ["transac_date", "slice"]
BLOCK_KEY = ["ticker", *BLOCK_ORDER]
# The most slices that a quantile sketch of the maximum size can resolve.
MAX_SLICES = 16_000
# A ticker's day is skewed at about this many trades, estimated by sampling this fraction of them.
SKEWED_DAY_MIN_TRADES = 10_000
SAMPLE_FRACTION = 0.01
# Approximate upper bound on the trades sorted per task, regardless of ledger size.
TRADES_PER_TASK = 400_000


def fifo_realized_gains(trades: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Compute the exact FIFO realized gain per ticker and month.

    Under FIFO, the first n shares sold are the first n bought, so it is enough to look up their
    cumulative cost at each month end and take the month-over-month differences.
    """
    num_partitions = _estimate_partition_count(trades)
    sliced = slice_trades(trades, num_slices, num_partitions)
    blocks = scratch.checkpoint(_aggregate_blocks(sliced, num_partitions))
    sales = blocks.filter(col("offered") > 0).withColumn(
        "month", month_start("transac_date")
    )
    monthly_sales = (
        sales.groupBy("ticker", "month")
        .agg(
            *[F.sum(name).alias(name) for name in ("sold", "offered", "offered_value")]
        )
        .withColumn(
            "sold_to_date", F.sum("sold").over(cumulative_frame(ticker_window("month")))
        )
    )
    oversold = sales.filter(col("sold") < col("offered")).select(
        *BLOCK_KEY, "month", "opening"
    )
    amounts = _compute_block_amounts(
        sliced, stack([oversold, _find_last_sold_lots(monthly_sales, blocks)])
    )

    cost_to_date = coalesce_zero("cost_to_date")
    cost = subtract(
        cost_to_date, coalesce_zero(lag(cost_to_date).over(ticker_window("month")))
    )
    return (
        monthly_sales.join(amounts, ["ticker", "month"], "left")
        .select(
            "ticker",
            "month",
            col("sold").cast(SHARES),
            (col("offered") - col("sold")).cast(SHARES).alias("unmatched"),
            subtract(col("offered_value"), coalesce_zero("unmatched_value")).alias(
                "proceeds"
            ),
            cost.alias("cost"),
        )
        .withColumn("gain", subtract(col("proceeds"), col("cost")))
    )


def open_lots(
    trades: DataFrame, quotes: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Return the purchase lots that remain open after FIFO matching.

    Each lot has its remaining ``shares``, their ``cost``, and the unrealized ``gain`` at the
    latest close, which is null if the ticker has no close.
    """
    num_partitions = _estimate_partition_count(trades)
    sliced = slice_trades(trades, num_slices, num_partitions)
    quantity = col("quantity")
    shares = col("shares")
    total_sold = F.sum("sold").over(unbounded_frame(ticker_window(*BLOCK_ORDER)))
    open_blocks = (
        _aggregate_blocks(sliced, num_partitions)
        .select(
            *BLOCK_KEY, "bought", (total_sold - col("bought_before")).alias("taken")
        )
        .filter((col("bought") > 0) & (col("bought") > col("taken")))
        .join(
            latest_closes(quotes).withColumnRenamed("price", "close"), "ticker", "left"
        )
    )
    bought = F.sum(quantity).over(
        cumulative_frame(Window.partitionBy(*BLOCK_KEY).orderBy("transac_id"))
    )
    return (
        sliced.filter(quantity > 0)
        .join(open_blocks, BLOCK_KEY)
        .withColumn("shares", _clamp(bought - col("taken"), quantity))
        .filter(shares > 0)
        .select(
            "ticker",
            "transac_id",
            "transac_date",
            shares,
            (shares * col("price")).cast(MONEY).alias("cost"),
            (shares * -price_difference(col("price"), col("close"))).alias("gain"),
        )
    )


def moving_average_cost(trades: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Compute the shares held, their average cost and the sales totals per ticker and trade date.

    A sale does not change the average: selling a quarter of the position removes a quarter of every
    earlier purchase's cost. A purchase's remaining cost at the end of a block is therefore scaled
    by the product of the fractions retained after each later sale, computed as a windowed log sum.
    """
    num_partitions = _estimate_partition_count(trades)
    sliced = slice_trades(trades, num_slices, num_partitions)
    quantity = col("quantity")
    held = _shares_held_before_trade()
    removed = col("removed")
    log_retained = (
        when(removed == 0, 0.0)
        .when(removed == held, float("-inf"))
        .otherwise(-log1p(ratio(removed, held - removed)))
    )
    following_frame = before(Window.partitionBy(*BLOCK_KEY).orderBy(desc("transac_id")))
    purchase_cost = when(
        quantity > 0, quantity.cast("double") * col("price")
    ).otherwise(0.0)
    # The trades are already sorted by block, so a sort-merge join avoids reshuffling them.
    holdings = (
        _aggregate_blocks(sliced, num_partitions)
        .select(*BLOCK_KEY, "opening", "closing")
        .hint("merge")
    )
    blocks = (
        _with_running_quantity(sliced, BLOCK_KEY)
        .join(holdings, BLOCK_KEY)
        .withColumn("removed", _clamp(-quantity, held))
        .withColumn("log_left", log_retained)
        .withColumn(
            "log_left_later", coalesce_zero(F.sum("log_left").over(following_frame))
        )
        .groupBy(*BLOCK_KEY)
        .agg(
            F.max("closing").alias("held"),
            F.sum(removed * col("price")).alias("proceeds"),
            F.sum("log_left").alias("log_left"),
            F.sum(purchase_cost * exp("log_left_later")).alias("cost_left"),
            F.sum(purchase_cost * -expm1("log_left_later")).alias("cost_sold"),
        )
    )
    return _average_cost_per_day(blocks.repartition(num_partitions, "ticker"))


def _average_cost_per_day(blocks: DataFrame) -> DataFrame:
    """Carry the position's cost forward across blocks and return the end-of-day state."""
    window = ticker_window(*BLOCK_ORDER)
    retained = exp("log_left")
    coefficients = (
        lag(retained, 1, 0.0).over(window),
        lag("cost_left", 1, 0.0).over(window),
    )
    opening_cost = col("opening_cost")
    average_cost = ratio(opening_cost * retained + col("cost_left"), col("held"))
    return (
        linear_recurrence(blocks, "ticker", BLOCK_ORDER, {"opening_cost": coefficients})
        .groupBy("ticker", "transac_date")
        .agg(
            max_by("held", "slice").cast(SHARES).alias("held"),
            max_by(average_cost, "slice").alias("average_cost"),
            F.sum("proceeds").cast("double").alias("proceeds"),
            F.sum(col("cost_sold") - opening_cost * expm1("log_left")).alias(
                "cost_of_sold"
            ),
        )
    )


def slice_trades(
    trades: DataFrame, num_slices: int | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Drop incomplete trades and assign the rest to a ``slice`` of the transaction ID range.

    Only skewed days are split, or all days if ``num_slices`` is given; other days form one slice.
    Slices are roughly equal in size, however unevenly the IDs are distributed. By default the slice
    count grows with the square root of the skewed trade count, which keeps both trades per block
    and blocks per ticker low. Results do not depend on which days are split, or where. The output
    is repartitioned into ``num_partitions`` partitions, keeping each block together.
    """
    valid_trades = trades.filter(all_not_null(*REQUIRED_TRADE_COLUMNS))
    valid_trades = valid_trades.select("transac_id", *REQUIRED_TRADE_COLUMNS)
    num_partitions = num_partitions or _estimate_partition_count(trades)
    if num_slices:
        sliced = _assign_slices(
            valid_trades, valid_trades, min(num_slices, valid_trades.count())
        )
        return sliced.repartition(num_partitions, *BLOCK_KEY)
    day_key = ["ticker", "transac_date"]
    skewed_days = scratch.checkpoint(
        valid_trades.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(day_key)
        .agg((count("*") / SAMPLE_FRACTION).alias("busy"))
        .filter(col("busy") >= SKEWED_DAY_MIN_TRADES)
    )
    skewed_count = skewed_days.agg(F.sum("busy")).first()[0]
    if not skewed_count:
        # Partitioning by the constant slice as well would cause an extra shuffle for the windows.
        return valid_trades.repartition(num_partitions, *day_key).withColumn(
            "slice", lit(0)
        )
    flagged = look_up(valid_trades, skewed_days, day_key, "left")
    is_skewed = col("busy").isNotNull()
    sliced = _assign_slices(
        flagged, flagged.filter(is_skewed), math.isqrt(int(skewed_count)) // 16
    )
    sliced = sliced.withColumn("slice", when(is_skewed, col("slice")).otherwise(0))
    return sliced.drop("busy").repartition(num_partitions, *BLOCK_KEY)


def _assign_slices(
    trades: DataFrame, reference_trades: DataFrame, num_slices: int
) -> DataFrame:
    """Bucket the trades by the transaction ID quantiles of ``reference_trades``."""
    num_slices = min(num_slices, MAX_SLICES)
    if num_slices < 2:
        return trades.withColumn("slice", lit(0))
    sketch = kll_sketch_agg_bigint("transac_id", max(200, 4 * num_slices))
    ranks = lit([i / num_slices for i in range(1, num_slices)])
    quantiles = reference_trades.agg(
        kll_sketch_get_quantile_bigint(sketch, ranks)
    ).first()[0]
    splits = sorted({-math.inf, *map(float, quantiles), math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="transac_id", outputCol="slice")
    return bucketizer.transform(trades).withColumn("slice", col("slice").cast("int"))


def _estimate_partition_count(trades: DataFrame) -> int:
    """Estimate the number of partitions from the trade count.

    Adaptive execution would size them by compressed bytes, a small fraction of the memory the sorts
    need, and would never exceed the session's shuffle partition count.
    """
    cores = trades.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(trades.count() / TRADES_PER_TASK))


def _aggregate_blocks(sliced: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each block's totals, ``opening`` and ``closing`` positions, and shares ``sold``.

    A position floored at zero equals the running sum of the quantities minus that sum's running
    minimum, where the minimum is negative.
    """
    quantity = col("quantity")
    buy_quantity = when(quantity > 0, quantity)
    sell_quantity = when(quantity < 0, -quantity)
    block_frame = cumulative_frame(Window.partitionBy(*BLOCK_KEY).orderBy("transac_id"))
    block_totals = (
        sliced.withColumn("net", F.sum(quantity).over(block_frame))
        .groupBy(*BLOCK_KEY)
        .agg(
            F.sum(quantity).alias("net"),
            F.min("net").alias("lowest"),
            coalesce_zero(F.sum(buy_quantity)).alias("bought"),
            coalesce_zero(F.sum(buy_quantity * col("price"))).alias("bought_value"),
            coalesce_zero(F.sum(sell_quantity)).alias("offered"),
            coalesce_zero(F.sum(sell_quantity * col("price"))).alias("offered_value"),
        )
    )
    window = ticker_window(*BLOCK_ORDER)
    running_min = F.min(col("running") - col("net") + col("lowest")).over(
        cumulative_frame(window)
    )
    return (
        block_totals.repartition(num_partitions, "ticker")
        .withColumn("running", F.sum("net").over(cumulative_frame(window)))
        .withColumn("closing", col("running") - least(running_min, lit(0)))
        .withColumns(
            {
                "opening": coalesce_zero(lag("closing").over(window)),
                "bought_before": coalesce_zero(F.sum("bought").over(before(window))),
                "cost_before": coalesce_zero(
                    F.sum("bought_value").over(before(window))
                ),
            }
        )
        .withColumn("sold", col("opening") + col("bought") - col("closing"))
        .drop("net", "lowest", "running", "bought_value")
    )


def _with_running_quantity(trades: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add the net quantity of the block's preceding trades and its running minimum."""
    window = Window.partitionBy(*partition_cols).orderBy("transac_id")
    with_net = trades.withColumn(
        "net_before", coalesce_zero(F.sum("quantity").over(before(window)))
    )
    return with_net.withColumn(
        "lowest_before", F.min("net_before").over(cumulative_frame(window))
    )


def _shares_held_before_trade() -> Column:
    """Derive the position before a trade from its block's running quantity and ``opening``."""
    return col("net_before") + greatest("opening", -col("lowest_before"))


def _find_last_sold_lots(monthly_sales: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each month, find the block in which the last share sold to date was bought.

    ``taken`` is the number of shares sold from that block, and ``cost_before`` is the cost of all
    preceding blocks.
    """
    lots = blocks.filter(col("bought") > 0).select(
        "ticker",
        col("bought_before").alias("share"),
        struct(*BLOCK_ORDER, "bought_before", "cost_before").alias("lot"),
    )
    month_ends = monthly_sales.select(
        "ticker", col("sold_to_date").alias("share"), "month"
    )
    share_frame = cumulative_frame(
        ticker_window("share", col("month").asc_nulls_last())
    )
    return (
        stack([lots, month_ends])
        .withColumn("lot", last("lot", ignorenulls=True).over(share_frame))
        .filter(all_not_null("month", "lot"))
        .select("ticker", "month", "share", "lot.*")
        .withColumn("taken", col("share") - col("bought_before"))
        .select(*BLOCK_KEY, "month", "cost_before", "taken")
    )


def _compute_block_amounts(sliced: DataFrame, target_blocks: DataFrame) -> DataFrame:
    """Compute, in one pass, the two amounts that require a block's individual trades.

    A ``target_blocks`` row with ``opening`` yields the sale value of the block's unmatched shares.
    A row with ``taken`` yields the cumulative cost through that many of the block's shares.
    """
    partition_cols = [*BLOCK_KEY, "month", "taken"]
    quantity = col("quantity")
    price = col("price")
    preceding_frame = before(Window.partitionBy(*partition_cols).orderBy("transac_id"))
    bought_earlier = coalesce_zero(
        F.sum(when(quantity > 0, quantity)).over(preceding_frame)
    )
    needs_cost = col("taken").isNotNull()
    unmatched = when(
        ~needs_cost, _clamp(-quantity - _shares_held_before_trade(), -quantity)
    )
    matched = when(needs_cost, _clamp(col("taken") - col("bought_earlier"), quantity))
    return (
        _with_running_quantity(sliced.join(target_blocks, BLOCK_KEY), partition_cols)
        .withColumn("bought_earlier", bought_earlier)
        .groupBy("ticker", "month")
        .agg(
            F.sum(unmatched * price).alias("unmatched_value"),
            add(F.max("cost_before"), F.sum(matched * price)).alias("cost_to_date"),
        )
    )


def _clamp(shares: Column, max_shares: Column) -> Column:
    """Clamp ``shares`` between zero and ``max_shares``, cast to a single trade's quantity type."""
    return greatest(least(shares, max_shares), lit(0)).cast(TRADE_SHARES)
