"""Test skewed inputs where one key holds most rows. A self-join on that key would be too slow."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    when,
)

from quotefolio import scratch
from quotefolio.functions.times import timestamp_ntz_lit
from quotefolio.operators import co_mentions, cost_basis, joins, news_impact
from quotefolio.plans import feeds, market, portfolio
from tests.building import day, time
from tests.comparing import assert_rows, get_physical_plan

HOT_KEY_ROWS = 100_000


def make_co_mentions(spark, *story_ids):
    tickers = spark.range(HOT_KEY_ROWS).select(col("id").cast("string").alias("ticker"))
    return tickers.withColumn("id", explode(array(*story_ids)))


def test_single_hot_story_alone_creates_no_co_mention_pairs(spark):
    story_id = when(col("ticker").isin("1", "2"), "shared").otherwise(col("ticker"))
    pairs = co_mentions.find_news_co_mentions(
        make_co_mentions(spark, lit("summary"), story_id)
    )
    assert_rows(pairs, [("1", "2", 2, 2, 2, 1.0)])


def test_two_hot_stories_create_all_co_mention_pairs(spark):
    news = make_co_mentions(spark, lit("one"), lit("two")).filter(col("ticker") < 1000)
    pairs = co_mentions.find_news_co_mentions(news).filter("ticker_a < ticker_b")
    assert_rows(pairs.groupBy("shared", "jaccard").count(), [(2, 1.0, 1000 * 999 // 2)])


def test_pair_generation_distributes_hot_key_across_tasks(spark, spark_settings):
    spark_settings({"spark.sql.shuffle.partitions": "32"})
    members = scratch.checkpoint(
        spark.range(3000).select(lit("story"), lit(3000), "id")
    )
    pairs = joins.generate_pairs_within_groups(members)
    task_counts = (
        pairs.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_per_task, total = task_counts.agg(F.max("count"), F.sum("count")).first()
    assert total == 3000 * 2999 // 2
    assert max_per_task < total / 10


def test_two_hot_stories_form_one_connected_component(spark):
    groups = co_mentions.find_co_mention_groups(
        make_co_mentions(spark, lit("one"), lit("two"))
    )
    assert_rows(
        groups.groupBy("group_id", "group_size").count(),
        [("0", HOT_KEY_ROWS, HOT_KEY_ROWS)],
    )


def test_trades_after_news_handles_skew_in_one_15_minute_window(spark):
    timestamp = timestamp_ntz_lit(time("2025-01-02T10:00")) + expr(
        "INTERVAL 0.001 SECOND"
    ) * col("id")
    events = spark.range(HOT_KEY_ROWS).withColumns(
        {"ticker": lit("AAA.SA"), "quantity": lit(1)}
    )
    result = news_impact.trades_after_news(
        events.withColumn("published", timestamp),
        events.withColumn("booked_at", timestamp),
    )
    assert_rows(
        result.select("id", "trades"),
        [(n, HOT_KEY_ROWS - 1 - n) for n in range(HOT_KEY_ROWS - 1)],
    )


def test_hot_ticker_day_splits_into_balanced_blocks_despite_outlier_id(spark):
    trades = spark.range(HOT_KEY_ROWS).select(
        when(col("id") == 0, 10**18).otherwise(col("id")).alias("transac_id"),
        lit(day("2025-01-02")).alias("transac_date"),
        *[lit(1).alias(name) for name in ("ticker", "quantity", "price")],
    )
    block_sizes = cost_basis.slice_trades(trades).groupBy(*cost_basis.BLOCK_KEY).count()
    assert block_sizes.agg(F.max("count")).first()[0] < HOT_KEY_ROWS / 10


@pytest.mark.parametrize("plan", [market.top_movers, market.holdings_news_digest])
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_folder, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(plan(spark, sample_folder))
    )


def test_running_totals_prune_columns_and_pre_aggregate_before_two_shuffles(
    spark, sample_folder
):
    plan = get_physical_plan(portfolio.running_totals(spark, sample_folder))
    assert "PushedFilters: [IsNotNull(transac_date)]" in plan
    assert "booked_at" not in plan and "partial_sum" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_response_bodies_are_filtered_by_feed_and_parsed_once(spark, sample_folder):
    plan = get_physical_plan(feeds.quote_revisions(spark, sample_folder))
    assert "EqualTo(feed,history)" in plan
    assert plan.count("from_json(") == 1
