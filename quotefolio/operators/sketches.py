"""Approximate statistics from fixed-size sketches, built per task and merged after the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quotefolio.functions.logic import all_not_null
from quotefolio.functions.times import (
    day_of,
    explode_date_range,
    month_start,
    parse_iso,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
REGISTER_BITS = 14


def trade_value_quantiles(trades: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate trade value quantiles per ticker, with relative rank error up to ``rank_error``."""
    trade_value = F.abs(col("quantity").cast("double") * col("price").cast("double"))
    quantiles = percentile_approx(
        trade_value, list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        trades.filter(all_not_null("ticker", "quantity", "price"))
        .groupBy("ticker")
        .agg(
            count("*").alias("trades"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def most_traded(trades: DataFrame, share_threshold: float = 0.01) -> DataFrame:
    """Find the heavy hitters: tickers with more than ``share_threshold`` of a month's trades.

    All tickers above the threshold are returned, and none below half of it. A frequent-items sketch
    with m counters has an error of at most 3.5/m of the trade count. With m = 20/share_threshold,
    that is under a fifth of the threshold, so a cutoff at 75% of it satisfies both guarantees.
    """
    top_tickers = call_function(
        "approx_top_k",
        col("ticker"),
        lit(round(2 / share_threshold)),
        lit(round(20 / share_threshold)),
    )
    return (
        trades.filter(all_not_null("transac_date", "ticker"))
        .groupBy(month_start("transac_date").alias("month"))
        .agg(count("*").alias("month_trades"), top_tickers.alias("leaders"))
        .select("month", "month_trades", inline("leaders").alias("ticker", "trades"))
        .filter(col("trades") >= 0.75 * share_threshold * col("month_trades"))
        .select("month", "ticker", "month_trades", "trades")
    )


def news_coverage(news: DataFrame, window_days: int = 30) -> DataFrame:
    """Count rows and estimate distinct stories and tickers in a trailing window per day with news.

    The news is scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """

    def build_hll_sketch(column_name: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(column_name).isNotNull(), xxhash64(column_name))
        return hll_sketch_agg(hashed, REGISTER_BITS)

    day = col("day")
    return (
        news.groupBy(day_of(parse_iso("pubdate")).alias("day"))
        .agg(
            count("*").alias("rows"),
            build_hll_sketch("id").alias("ids"),
            build_hll_sketch("ticker").alias("names"),
        )
        .withColumn("dt", explode_date_range(day, date_add(day, window_days - 1)))
        .groupBy("dt")
        .agg(
            F.max(day).alias("last_day"),
            F.sum("rows").alias("news_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("stories"),
            hll_sketch_estimate(hll_union_agg("names")).alias("tickers"),
        )
        .filter(col("last_day") == col("dt"))
        .drop("last_day")
    )
