"""Tests for the block-wise cost basis methods against sequential reference implementations."""

import re
from collections import defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from quotefolio.operators.cost_basis import (
    fifo_realized_gains,
    moving_average_cost,
    open_lots,
)
from quotefolio.schemas import QUOTES, REQUIRED_TRADE_COLUMNS, TRADES
from tests.building import day, make_df, ledger
from tests.comparing import assert_rows, get_physical_plan

LEDGERS = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "AAA", "AAA", "BBB", None]),
        st.sampled_from(["2025-01-30", "2025-01-31", "2025-02-01", "2025-04-15", None]),
        st.sampled_from([10, 10, -10, 3, -4, -25, 0, "0.000001", "-2.5", 900000, None]),
        st.sampled_from([10, "12.345678", 0, -1, None]),
    ),
    min_size=30,
    max_size=90,
).map(lambda trades: ledger(*trades))
SLICE_SIZES = st.sampled_from([1, 3, 100])


def sort_complete_trades(trades):
    complete_trades = [
        t for t in trades if all(t[name] is not None for name in REQUIRED_TRADE_COLUMNS)
    ]
    complete_trades.sort(key=lambda trade: (trade["transac_date"], trade["transac_id"]))
    return [
        (t["ticker"], t["transac_date"], t["quantity"], t["price"])
        for t in complete_trades
    ]


def compute_expected_fifo_lots(trades):
    """Return open lots per ticker and (sold, unmatched, proceeds, cost) per ticker and month."""
    lots = defaultdict(deque)
    monthly_totals = defaultdict(lambda: [Decimal(0)] * 4)
    for ticker, trade_date, quantity, price in sort_complete_trades(trades):
        queue = lots[ticker]
        if quantity > 0:
            queue.append([quantity, price, trade_date])
        elif quantity < 0:
            totals = monthly_totals[ticker, trade_date.replace(day=1)]
            remaining_qty = -quantity
            while remaining_qty and queue:
                matched_qty = min(remaining_qty, queue[0][0])
                totals[0] += matched_qty
                totals[2] += matched_qty * price
                totals[3] += matched_qty * queue[0][1]
                remaining_qty, queue[0][0] = (
                    remaining_qty - matched_qty,
                    queue[0][0] - matched_qty,
                )
                if not queue[0][0]:
                    queue.popleft()
            totals[1] += remaining_qty
    return lots, monthly_totals


def compute_expected_average_costs(trades):
    holdings = defaultdict(lambda: (0, 0))
    daily_results = {}
    for ticker, trade_date, *amounts in sort_complete_trades(trades):
        (position, avg_cost), (quantity, price) = holdings[ticker], map(
            Fraction, amounts
        )
        sold_qty = min(max(-quantity, 0), position)
        if quantity > 0:
            avg_cost = (position * avg_cost + quantity * price) / (position + quantity)
        position += max(quantity, 0) - sold_qty
        holdings[ticker] = position, avg_cost
        *_, proceeds, cost = daily_results.get((ticker, trade_date), (0, 0))
        reported_avg_cost = avg_cost if position else None
        daily_results[ticker, trade_date] = (
            position,
            reported_avg_cost,
            proceeds + sold_qty * price,
            cost + sold_qty * avg_cost,
        )
    return [(*key, *values) for key, values in daily_results.items()]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(LEDGERS, SLICE_SIZES)
def test_fifo_matches_lot_queue_reference(spark, trades, slices):
    lots, monthly_totals = compute_expected_fifo_lots(trades)
    expected = [
        (*key, *totals, totals[2] - totals[3]) for key, totals in monthly_totals.items()
    ]
    assert_rows(fifo_realized_gains(make_df(spark, TRADES, trades), slices), expected)
    open_lots_df = open_lots(
        make_df(spark, TRADES, trades), make_df(spark, QUOTES, []), slices
    )
    assert_rows(
        open_lots_df.select("ticker", "transac_date", "shares", "cost"),
        [
            (ticker, buy_date, qty, qty * price)
            for ticker, queue in lots.items()
            for qty, price, buy_date in queue
        ],
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(LEDGERS, SLICE_SIZES)
def test_moving_average_matches_exact_sequential_reference(spark, trades, slices):
    assert_rows(
        moving_average_cost(make_df(spark, TRADES, trades), slices),
        compute_expected_average_costs(trades),
    )


def test_short_sales_are_not_covered_by_later_buys(spark):
    trades = ledger(
        ("AAA", "2025-01-02", 5, 10),
        ("AAA", "2025-01-03", -8, 12),
        ("AAA", "2025-02-03", 4, 20),
        ("AAA", "2025-02-04", -1, 21),
    )
    assert_rows(
        fifo_realized_gains(make_df(spark, TRADES, trades)),
        [
            ("AAA", day("2025-01-01"), 5, 3, 60, 50, 10),
            ("AAA", day("2025-02-01"), 1, 0, 21, 20, 1),
        ],
    )


@pytest.mark.parametrize("slices", [None, 2])
def test_large_ledger_sort_partitions_exceed_default_parallelism(spark, slices):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    trades = spark.range(num_partitions * 400_000).select(
        col("id").alias("transac_id"),
        date_add(lit(day("2025-01-02")), (col("id") % 7).cast("int")).alias(
            "transac_date"
        ),
        (col("id") % 5000).alias("ticker"),
        *[lit(1).alias(name) for name in ("quantity", "price")],
    )
    plan = get_physical_plan(moving_average_cost(trades, slices))
    *sort_partition_counts, _ = map(
        int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    )
    assert set(sort_partition_counts) == {num_partitions}
