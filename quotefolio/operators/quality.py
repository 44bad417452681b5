"""Data quality checks for rows that would silently distort a valuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from quotefolio import scratch
from quotefolio.functions.logic import (
    all_of,
    all_not_null,
    any_of,
    is_not_true,
    true_condition_names,
)
from quotefolio.functions.money import is_finite, is_valid_price, coalesce_zero
from quotefolio.functions.tickers import plain_ticker
from quotefolio.functions.times import day_of, is_weekend, add_seconds, time_bucket
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import look_up
from quotefolio.operators.requests import is_listed_as
from quotefolio.schemas import PRICE_COLUMNS, REQUIRED_TRADE_COLUMNS

BACKDATED_AFTER_DAYS = 7
DUPLICATE_WINDOW_SECONDS = 120


def not_null_report(
    df: DataFrame, columns: Sequence[str], **metrics: Column
) -> DataFrame:
    """Return one not-null check result per column, with ``checked``, ``failures`` and ``passed``.

    Additional aggregates in ``metrics`` are computed in the same pass and added to each row.
    """
    counts = df.agg(
        count("*").alias("checked"),
        *[count_if(col(name).isNull()).alias(name) for name in columns],
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return counts.unpivot(
        ["checked", *metrics], list(columns), "column_name", "failures"
    ).select(
        "column_name",
        "checked",
        "failures",
        (col("failures") == 0).alias("passed"),
        *metrics,
    )


def date_bounds(df: DataFrame, time_col: Column) -> DataFrame:
    """Summarize ``time_col`` in one row: min, max, days spanned, empty days and undated rows."""
    day = col("day")
    daily_stats = (
        df.select(time_col.cast("timestamp_ntz").alias("time"))
        .groupBy(day_of("time").alias("day"))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("rows"),
        )
    )
    calendar_days = coalesce_zero(datediff(F.max(day), F.min(day)) + 1).cast("bigint")
    return daily_stats.agg(
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        calendar_days.alias("calendar_days"),
        (calendar_days - count(day)).alias("empty_days"),
        coalesce_zero(F.sum(when(day.isNull(), col("rows")))).alias("undated"),
    )


def with_rule_violations(quotes: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each bar violates."""
    high, low = col("high"), col("low")
    prices = [col(name) for name in PRICE_COLUMNS]
    out_of_range = (high < greatest(*prices)) | (low > least(*prices))
    rules = {
        "no_date": col("date").isNull(),
        "no_price": any_of(is_not_true(is_finite(price)) for price in prices),
        "not_positive": any_of(is_finite(price) & (price <= 0) for price in prices),
        "bad_range": all_of(map(is_valid_price, prices)) & out_of_range,
        "bad_volume": is_not_true(col("volume") >= 0),
        "same_day": col("count").isNotNull(),
    }
    bars = quotes.withColumn("dt", day_of("date"))
    daily_counts = bars.filter(col("dt").isNotNull()).groupBy("ticker", "dt").count()
    duplicate_days = scratch.write_and_read(
        daily_counts.filter(col("count") > 1), "crowded-days"
    )
    return look_up(bars, duplicate_days, ["ticker", "dt"], "left").select(
        *quotes.columns, true_condition_names(rules).alias("rules")
    )


def summarize_rule_violations(checked_quotes: DataFrame) -> DataFrame:
    """Count violations by ticker and rule, with the first and last date they occurred."""
    return (
        checked_quotes.withColumn("rule", explode("rules"))
        .groupBy("ticker", "rule")
        .agg(
            count("*").alias("failures"),
            day_of(F.min("date")).alias("first_day"),
            day_of(F.max("date")).alias("last_day"),
        )
    )


def ledger_findings(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Validate the ledger and return one row per trade and violated rule."""
    rules = {
        "missing_field": ~all_not_null(*REQUIRED_TRADE_COLUMNS),
        "zero_quantity": col("quantity") == 0,
        "bad_price": col("price") <= 0,
        "weekend": is_weekend("transac_date"),
        "backdated": datediff(day_of("booked_at"), "transac_date")
        > BACKDATED_AFTER_DAYS,
    }
    listed = assets.select(col("stock").alias("ticker")).distinct()
    unmatched = look_up(
        trades.filter(col("ticker").isNotNull()), listed, ["ticker"], "left_anti"
    )
    findings = [
        trades.withColumn("rule", explode(true_condition_names(rules))),
        unmatched.withColumn("rule", lit("unknown_ticker")),
        double_entries(trades).withColumn("rule", lit("double_entry")),
    ]
    return stack(df.select("transac_id", "rule", "ticker") for df in findings)


def double_entries(
    trades: DataFrame, seconds: int = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return trades that duplicate another trade booked at most ``seconds`` earlier.

    A group of identical trades can be arbitrarily large, so it is aggregated into time buckets of
    that length instead of being sorted. Within a bucket, every trade after the first is a
    duplicate. The first is also a duplicate if the previous bucket's last booking is close enough.
    """
    key_cols = list(REQUIRED_TRADE_COLUMNS)
    sort_key = struct("booked_at", "transac_id")
    bucketed = trades.filter(all_not_null(*key_cols, "booked_at")).withColumn(
        "slot", time_bucket("booked_at", seconds)
    )
    previous_booking = lag("last_booking").over(
        Window.partitionBy(*key_cols).orderBy("slot")
    )
    buckets = (
        bucketed.groupBy(*key_cols, "slot")
        .agg(
            count("*").alias("entries"),
            F.min(sort_key).alias("first"),
            F.max("booked_at").alias("last_booking"),
        )
        .withColumn(
            "follows", col("first.booked_at") <= add_seconds(previous_booking, seconds)
        )
    )
    duplicate_buckets = scratch.write_and_read(
        buckets.filter("follows OR entries > 1"), "double-entries"
    )
    return (
        look_up(bucketed, duplicate_buckets, [*key_cols, "slot"])
        .filter(col("follows") | (sort_key != col("first")))
        .select(*trades.columns)
    )


def ticker_coverage(
    assets: DataFrame,
    companies: DataFrame,
    quotes: DataFrame,
    news: DataFrame,
    trades: DataFrame,
) -> DataFrame:
    """Return per-table row counts and last quote and trade dates for every ticker in any table."""
    sources = {
        "asset_rows": assets.select(
            col("stock").alias("ticker"), is_listed_as().alias("listed")
        ),
        "info_rows": companies.select("ticker"),
        "quote_rows": quotes.select("ticker", "date"),
        "news_rows": news.select(plain_ticker("ticker").alias("ticker")),
        "trade_rows": trades.select("ticker", "transac_date"),
    }
    return (
        stack(df.withColumn(name, lit(True)) for name, df in sources.items())
        .filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            (count_if("listed") > 0).alias("in_universe"),
            *[count(name).alias(name) for name in sources],
            day_of(F.max("date")).alias("last_quote"),
            F.max("transac_date").alias("last_trade"),
        )
    )
