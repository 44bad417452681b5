"""Tests for portfolio models and reports against hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from quotefolio.operators import performance, positions, quality, valuation
from quotefolio.operators.closes import daily_closes, last_quote_day
from quotefolio.plans import model_steps
from quotefolio.schemas import COMPANIES, QUOTES, TRADES
from tests.building import bar, day, make_df, ledger, write_input_folder
from tests.comparing import assert_rows

LEDGER = ledger(
    ("AAA", "2025-01-02", 10, 10),
    ("AAA", "2025-01-02", 10, 12),
    ("AAA", "2025-01-03", -5, 14),
    ("AAA", "2025-01-06", -15, 12),
    ("AAA", "2025-01-07", 10, 9),
    ("AAA", None, 99, 1),
    ("BBB", "2025-01-02", -5, 20),
    ("BBB", "2025-01-06", 8, 10),
    ("CCC", "2025-01-09", 1, 5),
    ("DDD", "2025-01-06", 0.4, 10),
    ("DDD", "2025-01-07", 2.5, 10),
)
BARS = [
    bar("AAA", "2025-01-02T13:00", 12.0, open=10.0, high=13.0),
    bar("AAA", "2025-01-03T13:00", 14.0, open=12.0, high=15.0),
    bar("AAA", "2025-01-06T13:00", 12.0, open=13.0, high=13.0),
    bar("AAA", "2025-01-07T13:00", 8.0, open=9.0, high=10.0),
    bar("BBB", "2025-01-07T13:00", 11.0, open=10.0, high=12.0),
    bar("BBB", "2025-01-07T20:00", None, open=10.0, high=12.0),
]


@pytest.fixture
def trades(spark):
    return make_df(spark, TRADES, LEDGER)


@pytest.fixture
def quotes(spark):
    return make_df(spark, QUOTES, BARS)


def test_positions_include_weekends_and_exclude_flat_and_short_days(trades, quotes):
    assert_rows(
        positions.daily_positions(trades, last_quote_day(quotes)),
        [
            (day("2025-01-02"), "AAA", 220, 20, 11),
            (day("2025-01-03"), "AAA", 150, 15, 10),
            (day("2025-01-04"), "AAA", 150, 15, 10),
            (day("2025-01-05"), "AAA", 150, 15, 10),
            (day("2025-01-07"), "AAA", 60, 10, 6),
            (day("2025-01-06"), "BBB", -20, 3, -20 / 3),
            (day("2025-01-07"), "BBB", -20, 3, -20 / 3),
            (day("2025-01-07"), "DDD", 29, 3, 29 / 3),
        ],
    )


def test_returns_have_one_row_per_bar_and_report_gains_as_negative(trades, quotes):
    positions_df = positions.daily_positions(trades, last_quote_day(quotes))
    assert_rows(
        valuation.portfolio_returns(positions_df, quotes).drop(
            *positions.TOTAL_COLUMNS, "pm"
        ),
        [
            (day("2025-01-02"), "AAA", 200, 240, 260, 20, -20, -40),
            (day("2025-01-03"), "AAA", 180, 210, 225, -30, -60, -75),
            (day("2025-01-07"), "AAA", 90, 80, 100, -30, -20, -40),
            (day("2025-01-07"), "BBB", 30, 33, 36, -50, -53, -56),
            (day("2025-01-07"), "BBB", 30, None, 36, -50, None, -56),
        ],
    )


def test_flag_owned_marks_any_ticker_ever_traded(spark, trades):
    companies = [
        {"index": i, "ticker": t} for i, t in enumerate(["AAA", "AAA", "CCC", "aaa"])
    ]
    flagged_df = positions.flag_owned(make_df(spark, COMPANIES, companies), trades)
    assert_rows(flagged_df.select("index", "owned"), [(0, 1), (1, 1), (2, 1), (3, 0)])


def test_holding_period_ends_when_position_is_flat(trades, quotes):
    periods_df = positions.holding_periods(trades, last_quote_day(quotes)).filter(
        "ticker = 'AAA'"
    )
    assert_rows(
        periods_df,
        [
            ("AAA", day("2025-01-02"), day("2025-01-05"), 4, False, 20),
            ("AAA", day("2025-01-07"), day("2025-01-07"), 1, True, 10),
        ],
    )


def test_holding_without_close_is_counted_but_not_valued(trades, quotes):
    last_day_df = valuation.portfolio_daily_value(trades, quotes).filter(
        "dt = '2025-01-07'"
    )
    assert_rows(last_day_df.drop("dt"), [(3, 2, 40, 113, 73)])


def test_time_weighted_return_excludes_trade_cash_flows(trades, quotes):
    assert_rows(
        performance.time_weighted_return(trades, quotes),
        [
            (day("2025-01-03"), 1, 14 / 12, 14 / 12, 1),
            (day("2025-01-06"), 1, 12 / 14, 1, 12 / 14),
        ],
    )


def test_rebalancing_targets_do_not_exceed_portfolio_value(spark, trades, quotes):
    weights_df = spark.createDataFrame(
        [("AAA", 0.25), ("BBB", 0.75)], "ticker string, weight double"
    )
    orders_df = valuation.rebalancing_orders(trades, quotes, weights_df).drop("weight")
    assert_rows(orders_df, [("AAA", 8, 10, 3, -7), ("BBB", 11, 3, 7, 4)])


@pytest.mark.parametrize("short, target", [(-4, 3), (-14, 0)])
def test_rebalancing_deducts_short_covering_from_budget(spark, short, target):
    trades_df = make_df(
        spark, TRADES, ledger(("A", "2025-01-02", 10, 1), ("B", "2025-01-02", short, 1))
    )
    quotes_df = make_df(
        spark, QUOTES, [bar(ticker, "2025-01-02", 5.0) for ticker in "AB"]
    )
    weights_df = spark.createDataFrame(
        [("A", 0.5), ("B", 0.5)], "ticker string, weight double"
    )
    orders_df = valuation.rebalancing_orders(trades_df, quotes_df, weights_df).drop(
        "weight", "price"
    )
    assert_rows(
        orders_df,
        [("A", 10, target, target - 10), ("B", short, target, target - short)],
    )


def test_net_prices_use_unrounded_shares_and_exclude_undated_trades(spark, tmp_path):
    trades = ledger(
        ("A", "2025-01-02", 2.5, 111.38),
        ("B", "2025-01-02", 0.25, 8),
        ("C", "2025-01-02", 1, 3),
        ("C", "2025-01-02", -1, 4),
        ("D", None, 0.5, 1),
    )
    folder = write_input_folder(tmp_path, {TRADES: trades})
    prices_df = model_steps.daily_net_prices(spark, folder).drop("transac_date")
    assert_rows(prices_df, [("A", 111.38), ("B", 8), ("C", None)])
    rounded_df = model_steps.rounded_trade_days(spark, folder).drop("transac_date")
    assert_rows(rounded_df, [("A", 2.5, 3), ("B", 0.25, 0)])


def test_gains_preserve_twelve_decimal_places(spark):
    trades_df = make_df(
        spark, TRADES, ledger(("AAA", "2025-01-02", "1.000001", "0.000001"))
    )
    quotes_df = make_df(spark, QUOTES, [bar("AAA", "2025-01-02", 2.0)])
    holdings_df = valuation.current_holdings(
        trades_df, quotes_df, make_df(spark, COMPANIES, [])
    )
    assert_rows(holdings_df.select("gain"), [(Decimal("1.999998999999"),)])


def test_daily_close_uses_last_loaded_valid_bar(spark):
    bars = [
        bar("AAA", "2025-01-02T20:00", 9.0, loaded="2025-01-03"),
        bar("AAA", "2025-01-02T13:00", 5.0, loaded="2025-01-04"),
        bar("AAA", "2025-01-02T13:00", float("nan"), loaded="2025-01-05"),
    ]
    assert_rows(
        daily_closes(make_df(spark, QUOTES, bars)), [("AAA", day("2025-01-02"), 5.0)]
    )


@pytest.mark.parametrize(
    ("bought", "close", "growth"),
    [("2023-01-02", 12.1, 1.1), ("2024-12-31", 20.0, None), ("1025-08-31", 10.0, 1.0)],
)
def test_money_weighted_return_for_single_purchase(spark, bought, close, growth):
    trades_df = make_df(spark, TRADES, ledger(("AAA", bought, 100, 10)))
    quotes_df = make_df(spark, QUOTES, [bar("AAA", "2025-01-01", close)])
    assert_rows(
        performance.money_weighted_return(trades_df, quotes_df).select("growth"),
        [(growth,)],
    )


def test_not_null_report_counts_nulls_per_column(trades):
    df = trades.withColumn("dt", col("transac_date"))
    assert_rows(
        quality.not_null_report(df, ["dt", "ticker"]),
        [("dt", 11, 1, False), ("ticker", 11, 0, True)],
    )
