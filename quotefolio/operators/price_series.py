"""Per-ticker price series analysis: resampling, trends, drawdowns, jumps and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    desc,
    element_at,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    product,
    shiftright,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from quotefolio.functions.logic import all_of, is_not_true
from quotefolio.functions.money import is_valid_price, coalesce_zero
from quotefolio.functions.times import weekdays_between
from quotefolio.functions.windows import (
    global_daily_window,
    before,
    ticker_window,
    cumulative_frame,
    unbounded_frame,
)
from quotefolio.operators.closes import (
    closes_with_returns,
    daily_closes,
    latest_bar_per_day,
)
from quotefolio.operators.joins import join_on_date
from quotefolio.operators.recurrence import linear_recurrence
from quotefolio.schemas import PRICE_COLUMNS

ROLLING_WINDOW_SIZE = 20
HIGH_LOOKBACK_DAYS = 365

# A price level is the median of this many closes. A jump is a price move exceeding this factor.
LEVEL_WINDOW_SIZE = 5
JUMP_FACTOR = 1.6

# Common split ratios: new shares per old share, or old shares per new share in a reverse split.
SPLIT_RATIOS = [1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0, 15.0, 20.0, 25.0, 50.0, 100.0]
# Maximum deviation of the daily move from a split ratio, without and with volume confirmation.
SPLIT_TOLERANCE = 1.03
SPLIT_TOLERANCE_WITH_VOLUME = 1.08
# Maximum deviation from the expected post-split level, allowing for ordinary price moves.
LEVEL_TOLERANCE = 1.2


def resample_bars(
    quotes: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample to longer periods from one valid bar per ticker and day. Weeks start on Monday."""
    valid_bars = quotes.filter(
        all_of(is_valid_price(col(name)) for name in PRICE_COLUMNS)
    )
    period_starts = [
        struct(lit(period).alias("period"), trunc("dt", period).alias("period_start"))
        for period in periods
    ]
    return (
        latest_bar_per_day(valid_bars, "close", "open", "high", "low", "volume")
        .select("*", inline(array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by("open", "dt").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "dt").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("days"),
        )
    )


def rolling_price_stats(quotes: DataFrame) -> DataFrame:
    """Return daily closes with returns, 20-period rolling mean and volatility, and 52-week high."""
    window = ticker_window("day_number")
    rolling_window = window.rowsBetween(1 - ROLLING_WINDOW_SIZE, 0)
    row_number = F.row_number().over(window)
    return (
        daily_closes(quotes)
        .withColumn("day_number", unix_date("dt"))
        .withColumn("day_return", col("close") / lag("close").over(window) - 1)
        .withColumns(
            {
                "mean_20": when(
                    row_number >= ROLLING_WINDOW_SIZE, avg("close").over(rolling_window)
                ),
                "volatility_20": when(
                    row_number > ROLLING_WINDOW_SIZE,
                    stddev_samp("day_return").over(rolling_window),
                ),
                "high_52w": F.max("close").over(
                    window.rangeBetween(1 - HIGH_LOOKBACK_DAYS, 0)
                ),
            }
        )
        .drop("day_number")
    )


def ewma_trend_and_volatility(quotes: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA price ``trend`` and ``volatility``, each seeded with its first value."""
    step = col("step")
    squared_return = coalesce_zero(col("day_return") * col("day_return"))

    def ewma_terms(value: Column, first_step: int) -> tuple[Column, Column]:
        return lit(decay), when(step <= first_step, value).otherwise(
            (1 - decay) * value
        )

    series = {
        "trend": ewma_terms(col("close"), 1),
        "variance": ewma_terms(squared_return, 2),
    }
    closes = closes_with_returns(quotes).withColumn(
        "step", F.row_number().over(ticker_window("dt"))
    )
    return linear_recurrence(closes, "ticker", ["dt"], series).select(
        "ticker", "dt", "trend", when(step > 1, sqrt("variance")).alias("volatility")
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown and its recovery date, if any."""
    window = ticker_window("dt")
    close = col("close")
    trough = col("trough")
    is_new_peak = close > coalesce_zero(F.max(close).over(before(window)))
    drawdown = struct(
        (close / col("peak_close")).alias("ratio"), "dt", "peak_day", "peak_close"
    )
    is_recovered = (col("dt") > trough["dt"]) & (close >= trough["peak_close"])
    return (
        daily_closes(quotes)
        .withColumns(
            {
                "peak_close": F.max(close).over(cumulative_frame(window)),
                "peak_day": when(is_new_peak, col("dt")),
            }
        )
        .withColumn("peak_day", F.max("peak_day").over(cumulative_frame(window)))
        .withColumn("trough", F.min(drawdown).over(unbounded_frame(window)))
        .filter(trough["ratio"] < 1)
        .groupBy(
            "ticker",
            trough["peak_day"].alias("peak_day"),
            trough["peak_close"].alias("peak_close"),
            trough["dt"].alias("trough_day"),
            (1 - trough["ratio"]).alias("drawdown"),
        )
        .agg(F.min(when(is_recovered, col("dt"))).alias("recovery_day"))
    )


def price_jumps(quotes: DataFrame) -> DataFrame:
    """Return closes that deviate sharply from both the previous close and the prior price level.

    ``kind`` is 'shift' if the new level persists (e.g. an unadjusted split), 'spike' if the price
    reverts (e.g. a bad tick), and 'unknown' at the end of the series.
    """
    return with_jump_kind(daily_closes(quotes)).filter(col("kind").isNotNull())


def split_adjusted_closes(quotes: DataFrame) -> DataFrame:
    """Return daily closes, excluding spikes, with the split-adjusted price in ``adjusted``.

    A daily move is treated as a split if it is within 3% of a common split ratio and the new level
    persists. The tolerance widens to 8% if volume moves inversely to match, since the same cash
    now buys a different number of shares. Any other move is treated as genuine and not adjusted.
    """
    bars = latest_bar_per_day(
        quotes.filter(is_valid_price(col("close"))), "close", "volume"
    )
    move, split = col("move"), col("split")
    ratios = array(*[lit(ratio**power) for ratio in SPLIT_RATIOS for power in (1, -1)])
    candidates = F.filter(
        ratios, lambda ratio: max_min_ratio(move, ratio) <= SPLIT_TOLERANCE_WITH_VOLUME
    )
    is_large_move = (
        max_min_ratio(move, lit(1)) >= min(SPLIT_RATIOS) / SPLIT_TOLERANCE_WITH_VOLUME
    )
    volume_ratio = try_divide(median("earlier_volumes"), median("later_volumes"))
    is_split = (
        max_min_ratio(median("later") / median("earlier"), split) <= LEVEL_TOLERANCE
    ) & (
        (max_min_ratio(move, split) <= SPLIT_TOLERANCE)
        | is_closer_to_ratio(volume_ratio, split)
    )
    split_product = product(when(split.isNotNull() & is_split, split))
    factor = coalesce(split_product.over(before(ticker_window(desc("dt")))), lit(1.0))
    return (
        with_jump_kind(bars)
        .filter(is_not_true(col("kind") == "spike"))
        .withColumns(
            {
                "move": col("close") / lag("close").over(ticker_window("dt")),
                "earlier": level_window_values("close", -LEVEL_WINDOW_SIZE),
                "later": level_window_values("close", 1),
                "earlier_volumes": level_window_values("volume", -LEVEL_WINDOW_SIZE),
                "later_volumes": level_window_values("volume", 1),
            }
        )
        .withColumn("split", when(is_large_move, get(candidates, 0)))
        .select("ticker", "dt", "close", factor.alias("factor"))
        .withColumn("adjusted", col("close") * col("factor"))
    )


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find gaps of at least one weekday in each ticker's quotes.

    ``missing_market_days`` counts only days on which some ticker was quoted, so it is 0 for a
    holiday.
    """
    quoted_days = daily_closes(quotes).drop("close")
    market_days = quoted_days.select("dt").distinct()
    market_days = market_days.withColumn(
        "market_day", F.row_number().over(global_daily_window("dt"))
    )
    previous = lag(struct("dt", "market_day")).over(ticker_window("dt"))
    missing_market_days = col("market_day") - col("previous.market_day") - 1
    return (
        join_on_date(quoted_days, market_days)
        .withColumn("previous", previous)
        .select(
            "ticker",
            col("previous.dt").alias("last_before"),
            col("dt").alias("first_after"),
            weekdays_between(col("previous.dt"), col("dt")).alias("missing_weekdays"),
            missing_market_days.cast("bigint").alias("missing_market_days"),
        )
        .filter(col("missing_weekdays") > 0)
    )


def with_jump_kind(closes: DataFrame) -> DataFrame:
    """Add each jump's ``kind`` and the price levels before and after it; null for other closes."""
    close, level_before, level_after = map(
        col, ("close", "level_before", "level_after")
    )
    is_large_move = max_min_ratio(close, element_at("earlier", -1)) > JUMP_FACTOR
    kind = (
        when(level_after.isNull(), "unknown")
        .when(max_min_ratio(level_after, level_before) > JUMP_FACTOR, "shift")
        .otherwise("spike")
    )
    return (
        closes.withColumns(
            {
                "earlier": level_window_values("close", -LEVEL_WINDOW_SIZE),
                "later": level_window_values("close", 1),
            }
        )
        .select(
            *closes.columns,
            when(is_large_move, median("earlier")).alias("level_before"),
            when(is_large_move, median("later")).alias("level_after"),
        )
        .withColumn(
            "kind", when(max_min_ratio(close, level_before) > JUMP_FACTOR, kind)
        )
    )


def level_window_values(col_name: str, start: int) -> Column:
    """Return an array of a ticker's ``LEVEL_WINDOW_SIZE`` values from row offset ``start``."""
    value = col(col_name).cast("double")
    offsets = range(start, start + LEVEL_WINDOW_SIZE)
    return array(*[lead(value, offset).over(ticker_window("dt")) for offset in offsets])


def is_closer_to_ratio(observed: Column, ratio: Column) -> Column:
    """Check whether ``observed`` is closer to ``ratio`` than to 1 on a logarithmic scale."""
    return F.abs(log(observed / ratio)) < F.abs(log(observed))


def max_min_ratio(left: Column, right: Column) -> Column:
    """Divide the larger of two positive numbers by the smaller. Return null if either is null."""
    return greatest(left / right, right / left)


def median(array_col: str) -> Column:
    """Return the median of a small array's non-null values, or null if there are none."""
    sorted_values = sort_array(array_compact(array_col))
    count = size(sorted_values)
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return (lower + upper) / 2
