"""Portfolio performance, trading cost and risk metrics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    sort_array,
    struct,
    when,
)

from quotefolio.functions.logic import all_not_null
from quotefolio.functions.money import (
    MONEY,
    SHARES,
    market_value,
    coalesce_zero,
    price_difference,
    subtract,
)
from quotefolio.functions.times import month_start
from quotefolio.functions.windows import (
    global_daily_window,
    ticker_window,
    cumulative_frame,
    unbounded_frame,
)
from quotefolio.operators.closes import (
    daily_closes,
    daily_returns,
    last_quote_day,
    latest_closes,
)
from quotefolio.operators.joins import look_up
from quotefolio.operators.positions import open_positions
from quotefolio.operators.valuation import build_timeline

DAYS_PER_YEAR = 365
# Search bounds for the internal rate of return, as annual growth factors.
GROWTH_RANGE = (0.01, 100.0)
# Enough iterations to narrow that range to two adjacent doubles.
BISECTION_ITERATIONS = 66


def monthly_gain_attribution(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each ticker's monthly gain as its change in market value minus net investment."""
    window = ticker_window("dt")

    def monthly_change(col_name: str) -> Column:
        return subtract(col(col_name), coalesce_zero(lag(col_name).over(window)))

    return (
        build_timeline(trades, quotes)
        .filter(col("close").isNotNull() & col("traded"))
        .withColumn("month", month_start("dt"))
        .withColumn("next_month", lead("month").over(window))
        .filter(~col("month").eqNullSafe(col("next_month")))
        .withColumns(
            {
                "market_value": market_value(
                    col("close"), coalesce_zero("total_quantity")
                ),
                "invested": coalesce_zero("total_position"),
            }
        )
        .select(
            "ticker",
            "month",
            "dt",
            "market_value",
            monthly_change("invested").alias("net_invested"),
            subtract(monthly_change("market_value"), monthly_change("invested")).alias(
                "gain"
            ),
        )
    )


def time_weighted_return(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute daily portfolio growth at fixed holdings, cumulative growth and its ratio to peak."""
    window = ticker_window("dt")
    cumulative_window = cumulative_frame(global_daily_window("dt"))
    shares = col("shares")
    peak = greatest(lit(1.0), F.max("cumulative").over(cumulative_window))
    return (
        build_timeline(trades, quotes)
        .filter(col("close").isNotNull())
        .withColumns(
            {
                "shares": lag("total_quantity").over(window),
                "previous": lag("close").over(window),
            }
        )
        .filter(shares > 0)
        .groupBy("dt")
        .agg(
            count("*").alias("holdings"),
            (F.sum(shares * col("close")) / F.sum(shares * col("previous"))).alias(
                "growth"
            ),
        )
        .withColumn("cumulative", product("growth").over(cumulative_window))
        .withColumn("peak_ratio", col("cumulative") / peak)
    )


def money_weighted_return(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the annual ``growth`` factor that compounds each ticker's trades to its final value.

    The factor is null if ``GROWTH_RANGE`` does not bracket a solution.
    """
    cash_flows = (
        trades.filter(all_not_null("transac_date", "quantity", "price"))
        .groupBy("ticker", "transac_date")
        .agg(
            count("*").alias("trades"),
            F.sum("quantity").alias("shares"),
            F.sum(col("quantity") * col("price")).cast("double").alias("cash"),
        )
        .join(latest_closes(quotes), "ticker")
        .filter(col("transac_date") <= col("price_day"))
        .withColumn("years", datediff("price_day", "transac_date") / DAYS_PER_YEAR)
    )
    # Each ticker has one cash flow per trade date, which bounds the size of the collected list.
    ticker_flows = cash_flows.groupBy("ticker").agg(
        F.max("price_day").alias("last_day"),
        F.sum("trades").alias("trades"),
        (F.max("price") * F.sum("shares").cast("double")).alias("final_value"),
        sort_array(collect_list(struct("years", "cash"))).alias("flows"),
    )
    growth = arrow_udf(_solve_growth_rate, "double")(
        "flows.years", "flows.cash", "final_value"
    )
    return ticker_flows.withColumn("growth", growth).drop("flows")


def _solve_growth_rate(
    years: pa.Array, cash: pa.Array, final_value: pa.Array
) -> pa.Array:
    """Find the root of ``sum(cash * growth ** years) - final_value`` by vectorized bisection."""
    target = final_value.to_numpy()
    row_idx = np.repeat(np.arange(len(target)), years.value_lengths().to_numpy())
    flow_years = years.flatten().to_numpy()
    amounts = cash.flatten().to_numpy()
    max_years = np.zeros(len(target))
    np.maximum.at(max_years, row_idx, flow_years)

    def residual_sign(growth: np.ndarray) -> np.ndarray:
        log_growth = np.log(growth)
        # Scaling by the largest factor preserves the sign and prevents overflow.
        log_scale = np.maximum(log_growth * max_years, 0.0)
        compounded = amounts * np.exp(
            log_growth[row_idx] * flow_years - log_scale[row_idx]
        )
        return np.sign(
            np.bincount(row_idx, compounded, len(target)) - target * np.exp(-log_scale)
        )

    low, high = (np.full(len(target), bound) for bound in GROWTH_RANGE)
    low_sign = residual_sign(low)
    is_bracketed = low_sign * residual_sign(high) < 0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        sign_product = residual_sign(mid) * low_sign
        low = np.where(sign_product >= 0, mid, low)
        high = np.where(sign_product <= 0, mid, high)
    return pa.array((low + high) / 2, mask=~is_bracketed)


def trade_slippage(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate slippage against the same-day close by ticker, month and side."""
    quantity = col("quantity")
    price = col("price")
    closes = daily_closes(quotes).withColumnRenamed("dt", "transac_date")
    slippage = quantity * price_difference(price, col("close"))
    return (
        look_up(
            trades.filter((quantity != 0) & (price > 0)),
            closes,
            ["ticker", "transac_date"],
        )
        .groupBy(
            "ticker",
            month_start("transac_date").alias("month"),
            when(quantity > 0, "buy").otherwise("sell").alias("side"),
        )
        .agg(
            count("*").alias("trades"),
            F.sum(F.abs(quantity)).cast(SHARES).alias("shares"),
            F.sum(F.abs(quantity) * price).cast(MONEY).alias("turnover"),
            F.sum(slippage).cast(MONEY).alias("slippage"),
            count_if(slippage > 0).alias("worse_trades"),
        )
    )


def value_at_risk(
    trades: DataFrame, quotes: DataFrame, confidence_levels: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute one-day VaR and expected shortfall for current holdings by historical simulation."""
    holdings = open_positions(trades, last_quote_day(quotes))
    exposure = col("total_quantity") * col("latest_close")
    loss_window = global_daily_window("loss")
    losses = (
        daily_returns(quotes)
        .withColumn(
            "latest_close", last("close").over(unbounded_frame(ticker_window("dt")))
        )
        .join(holdings, "ticker", "left")
        .groupBy("dt")
        .agg(coalesce_zero(-F.sum(exposure * col("day_return"))).alias("loss"))
        .withColumns(
            {
                "place": row_number().over(loss_window),
                "scenarios": count("*").over(unbounded_frame(loss_window)),
            }
        )
    )
    return (
        losses.withColumn("confidence", explode(lit(list(confidence_levels))))
        .filter(col("place") * 100 >= col("confidence") * col("scenarios"))
        .groupBy("confidence", "scenarios")
        .agg(
            F.min("loss").alias("value_at_risk"),
            avg("loss").alias("expected_shortfall"),
        )
    )
