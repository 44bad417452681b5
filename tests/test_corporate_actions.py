"""Tests for stock splits and dividends against hand-computed results."""

from quotefolio.jobs.total_returns import BOOKED_ACTIONS, build_total_returns
from quotefolio.operators.corporate_actions import reconcile_splits
from quotefolio.schemas import ACTIONS, QUOTES, TRADES
from tests.building import bar, day, to_decimal, make_df, ledger, write_table
from tests.comparing import assert_rows


def january_date(day_num):
    return f"2025-01-{day_num:02}"


def notices(*actions):
    """Build action rows in arrival order from (ticker, day of January, split ratio, dividend)."""
    return [
        {
            "action_id": action_id,
            "ticker": ticker,
            "ex_date": day(january_date(day_num)),
            "split_ratio": to_decimal(ratio),
            "dividend": to_decimal(dividend),
        }
        for action_id, (ticker, day_num, ratio, dividend) in enumerate(actions)
    ]


def test_applies_same_day_dividends_then_splits_then_trades(warehouse):
    trades = [
        ("A", 2, 5, 10),
        ("A", 3, 1, 7),
        ("SHORT", 2, -5, 10),
        ("UNQUOTED", 2, 4, 1),
    ]
    write_table(
        warehouse,
        TRADES,
        ledger(
            *[
                (ticker, january_date(day_num), qty, price)
                for ticker, day_num, qty, price in trades
            ]
        ),
    )
    closes = [("A", 1, 9.0), ("A", 3, 7.0), ("A", 6, 15.0), ("SHORT", 6, 20.0)]
    write_table(
        warehouse,
        QUOTES,
        [
            bar(ticker, january_date(day_num), close)
            for ticker, day_num, close in closes
        ],
    )
    actions = [("A", 2, 9, 9), ("A", 3, 1.5, 2), ("A", 4, 7, 7), ("A", 4, None, None)]
    actions += [("A", 5, 0.5, 0), ("SHORT", 3, 0.5, 1), ("UNQUOTED", 3, None, 0.25)]
    write_table(warehouse, ACTIONS, notices(*actions))

    assert_rows(
        build_total_returns(warehouse),
        [
            ("A", day(january_date(3)), 9, 57, 10, 63, 16),
            ("A", day(january_date(6)), 5, 57, 10, 75, 28),
            ("SHORT", day(january_date(6)), -3, -50, 0, -60, -10),
        ],
    )
    assert_rows(
        warehouse.read(BOOKED_ACTIONS).select(
            "ticker", "shares_before", "income", "shares_after"
        ),
        [
            ("A", 5, 10, 8),
            ("A", 9, None, 5),
            ("SHORT", -5, None, -3),
            ("UNQUOTED", 4, 1, 4),
        ],
    )


def test_split_reconciliation_classifies_each_mismatch_type(spark):
    later_closes = {
        "BOTH": 25.0,
        "FLAT": 100.0,
        "OTHER": 25.0,
        "SILENT": 50.0,
        "EDGE": 40.0,
    }
    bars = [
        bar(ticker, january_date(day_num), 100.0)
        for ticker in later_closes
        for day_num in (2, 3)
    ]
    bars += [
        bar(ticker, january_date(day_num), close)
        for ticker, close in later_closes.items()
        for day_num in (6, 7)
    ]
    splits = [
        ("BOTH", 4, 2),
        ("BOTH", 6, 2),
        ("OTHER", 6, 4),
        ("OTHER", 6, 3),
        ("EDGE", 5, 2),
    ]
    splits += [("FLAT", 2, 2), ("FLAT", 3, 2), ("FLAT", 8, 2), ("SILENT", 6, 1)]
    actions = make_df(spark, ACTIONS, notices(*[(*split, None) for split in splits]))
    assert_rows(
        reconcile_splits(make_df(spark, QUOTES, bars), actions),
        [
            ("BOTH", day(january_date(6)), 4, 4, "confirmed"),
            ("EDGE", day(january_date(6)), 2, 2.5, "confirmed"),
            ("FLAT", day(january_date(3)), 2, 1, "not_shown"),
            ("OTHER", day(january_date(6)), 3, 4, "ratio_differs"),
            ("SILENT", day(january_date(6)), None, 2, "undeclared"),
        ],
    )
