"""Market-wide analytics: top movers, market beta and sector correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    row_number,
    stddev_pop,
    var_pop,
    when,
)

from quotefolio import scratch
from quotefolio.functions.money import ratio
from quotefolio.operators.closes import daily_returns
from quotefolio.operators.companies import get_primary_records
from quotefolio.operators.joins import join_on_date, broadcast_cross_join
from quotefolio.operators.positions import flag_owned


def is_non_constant(values: Column | str) -> Column:
    """Test whether a group's values vary. Uses min and max, as variance is rarely exactly 0."""
    return F.min(values) < F.max(values)


def top_movers(quotes: DataFrame, trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers ('up') and losers ('down'), flagged if ever traded.

    Spark keeps only each task's top rows before shuffling by day.
    """
    day_return = col("day_return")
    window = Window.partitionBy("dt", "side").orderBy(
        F.abs(day_return).desc(), "ticker"
    )
    return (
        daily_returns(quotes)
        .filter(day_return != 0)
        .withColumn("side", when(day_return > 0, "up").otherwise("down"))
        .select(
            "dt", "side", row_number().over(window).alias("place"), "ticker", day_return
        )
        .filter(col("place") <= top_n)
        .transform(flag_owned, trades)
    )


def market_beta(quotes: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each ticker's daily returns on the same-day mean return of all tickers (OLS)."""
    returns = scratch.checkpoint(daily_returns(quotes).drop("close"))
    market_returns = returns.groupBy("dt").agg(avg("day_return").alias("market"))
    beta = when(
        is_non_constant("market"),
        ratio(covar_pop("day_return", "market"), var_pop("market")),
    )
    return (
        join_on_date(returns, market_returns)
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            beta.alias("beta"),
            (avg("day_return") - beta * avg("market")).alias("alpha"),
            _correlation("day_return", "market").alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def sector_correlation(
    quotes: DataFrame, companies: DataFrame, min_days: int = 20
) -> DataFrame:
    """Correlate the mean daily returns of each pair of sectors over their overlapping days.

    Returns are first aggregated to one time series per sector, with at most one row per day. Each
    output row is then computed from its two series.
    """
    sectors = get_primary_records(companies, "sector").filter(col("sector").isNotNull())
    sector_returns = scratch.checkpoint(
        daily_returns(quotes)
        .join(sectors, "ticker")
        .groupBy("sector", "dt")
        .agg(avg("day_return").alias("day_return"))
    )
    sector_names = sector_returns.select("sector").distinct()
    pairs = broadcast_cross_join(
        sector_names.toDF("sector_a"), sector_names.toDF("sector_b")
    )
    aligned_a = when(col("b").isNotNull(), col("a"))
    return (
        pairs.filter(col("sector_a") < col("sector_b"))
        .join(sector_returns.toDF("sector_a", "dt", "a"), "sector_a")
        .join(sector_returns.toDF("sector_b", "dt", "b"), ["sector_b", "dt"], "left")
        .withColumn("a", aligned_a)
        .groupBy("sector_a", "sector_b")
        .agg(
            count("b").alias("days"),
            when(count("b") >= min_days, _correlation("a", "b")).alias("correlation"),
        )
    )


def _correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null for a constant series, where ``F.corr`` raises."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        is_non_constant(left) & is_non_constant(right),
        ratio(covar_pop(left, right), stddev_product),
    )
