"""Apply splits and dividends to positions, and reconcile declared splits against prices.

Corporate actions, trades and bars are each aggregated to one row per ticker and day before they
are combined, so every window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lag,
    lit,
    max_by,
    product,
    struct,
    when,
)

from quotefolio.functions.logic import all_not_null
from quotefolio.functions.money import MONEY, add, market_value, coalesce_zero, subtract
from quotefolio.functions.windows import before, ticker_window, cumulative_frame
from quotefolio.operators.closes import daily_closes
from quotefolio.operators.columns import stack
from quotefolio.operators.positions import daily_trade_totals
from quotefolio.operators.price_series import (
    LEVEL_WINDOW_SIZE,
    is_closer_to_ratio,
    median,
    level_window_values,
    max_min_ratio,
    with_jump_kind,
)

# A declared split ratio is confirmed if the observed price ratio is within this factor of it.
RATIO_TOLERANCE = 1.25


def get_latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest action's valid ``split_ratio`` and ``dividend`` per ticker and ``dt``.

    Values must be positive, and a ratio of 1 is ignored. An action with neither value valid
    cancels the earlier actions for that ticker and day.
    """
    ratio, dividend = (
        max_by(name, "action_id") for name in ("split_ratio", "dividend")
    )
    return (
        actions.filter(all_not_null("ticker", "ex_date"))
        .groupBy("ticker", col("ex_date").alias("dt"))
        .agg(
            when((ratio > 0) & (ratio != 1), ratio).alias("split_ratio"),
            when(dividend > 0, dividend).alias("dividend"),
        )
        .dropna(how="all", subset=["split_ratio", "dividend"])
    )


def build_daily_ledger(
    trades: DataFrame, actions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build one row per ticker and day with a trade, action or ``close``, from its first trade on.

    Each day applies, in order: the dividend on ``shares_before`` (if positive), the split (rounded
    to whole shares), and the day's trades. Rounding makes each split depend on the previous one,
    so the few splits to date are folded sequentially. Everything else uses running sums.
    """
    totals = daily_trade_totals(trades.filter(col("ticker").isNotNull()))
    totals = totals.withColumnRenamed("transac_date", "dt")
    events = stack([totals, get_latest_actions(actions), daily_closes(quotes)])
    agg_exprs = [
        F.max(name).alias(name)
        for name in events.columns
        if name not in ("ticker", "dt")
    ]
    window = ticker_window("dt")
    ratio = col("split_ratio")
    shares_before = col("shares_before")
    traded_before = col("traded") - coalesce_zero("day_quantity")
    split = when(
        ratio.isNotNull(), struct(traded_before.alias("traded"), ratio.alias("ratio"))
    )

    def apply_split(acc: Column, event: Column) -> Column:
        return (
            F.round((event.traded + acc) * event.ratio).try_cast("bigint")
            - event.traded
        )

    split_adjustment = aggregate("splits", lit(0).cast("bigint"), apply_split)
    income = when(shares_before > 0, shares_before * col("dividend"))
    return (
        events.repartition("ticker")
        .groupBy("ticker", "dt")
        .agg(*agg_exprs)
        .withColumns(
            {
                "begun": count("trades").over(cumulative_frame(window)) > 0,
                "traded": coalesce_zero(
                    F.sum("day_quantity").over(cumulative_frame(window))
                ),
                "invested": coalesce_zero(
                    F.sum("day_cash").over(cumulative_frame(window))
                ),
            }
        )
        .filter("begun")
        .withColumn("splits", collect_list(split).over(cumulative_frame(window)))
        .withColumn("shares", col("traded") + split_adjustment)
        .withColumn("shares_before", lag("shares", 1, 0).over(window))
        .withColumn("income", income.try_cast(MONEY))
        .withColumn(
            "dividends", coalesce_zero(F.sum("income").over(cumulative_frame(window)))
        )
        .drop("begun", "traded", "splits", "trades", "day_cash")
    )


def booked_actions(ledger: DataFrame) -> DataFrame:
    """Return the daily ledger's splits and dividends applied to a position, with their effect."""
    is_split = col("split_ratio").isNotNull() & (col("shares_before") != 0)
    return ledger.filter(is_split | col("income").isNotNull()).select(
        "ticker",
        col("dt").alias("ex_date"),
        "shares_before",
        "dividend",
        "income",
        "split_ratio",
        (col("shares") - coalesce_zero("day_quantity")).alias("shares_after"),
    )


def total_returns(ledger: DataFrame) -> DataFrame:
    """Compute market value and ``gain``, including dividends, for each ledger day with a close."""
    value = market_value(col("close"), col("shares"))
    return ledger.filter(col("close").isNotNull()).select(
        "ticker",
        "dt",
        "shares",
        "invested",
        "dividends",
        value.alias("market_value"),
        subtract(add(value, col("dividends")), col("invested")).alias("gain"),
    )


def reconcile_splits(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare ``declared`` and ``observed`` ratios on each day with a split or price level shift.

    A split is matched to the ticker's first close on or after its ex-date and requires an earlier
    close. The ``status`` is 'undeclared', 'not_shown', 'ratio_differs' or 'confirmed'.
    """
    splits = get_latest_actions(actions).dropna(subset="split_ratio").drop("dividend")
    window = ticker_window("dt", col("close").asc_nulls_first())
    closes = (
        stack([splits, daily_closes(quotes)])
        .withColumn("step", count("close").over(before(window)))
        .groupBy("ticker", "step")
        .agg(
            F.max("dt").alias("dt"),
            F.max("close").alias("close"),
            product("split_ratio").alias("declared"),
        )
        .filter(col("close").isNotNull())
    )
    declared = col("declared")
    observed = col("observed")
    status = (
        when(declared.isNull(), "undeclared")
        .when(~is_closer_to_ratio(observed, declared), "not_shown")
        .when(max_min_ratio(observed, declared) > RATIO_TOLERANCE, "ratio_differs")
        .otherwise("confirmed")
    )
    return (
        with_jump_kind(closes)
        .withColumns(
            {
                "earlier": level_window_values("close", -LEVEL_WINDOW_SIZE),
                "later": level_window_values("close", 0),
            }
        )
        .filter((col("step") > 0) & (declared.isNotNull() | (col("kind") == "shift")))
        .withColumn("observed", median("earlier") / median("later"))
        .select("ticker", "dt", declared, observed, status.alias("status"))
    )
