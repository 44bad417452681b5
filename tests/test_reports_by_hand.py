"""Tests for reports on ties, nulls and boundary values, with hand-calculated expected rows."""

import math

import pytest

from quotefolio.plans import feeds, market, portfolio, quality
from quotefolio.schemas import (
    ASSETS,
    COMPANIES,
    NEWS,
    QUOTES,
    RESPONSES,
    STAGED_NEWS,
    TRADES,
)
from tests.building import (
    bar,
    day,
    make_history_body,
    make_response_rows,
    ledger,
    story,
    time,
    write_input_folder,
)
from tests.comparing import assert_rows

THU = "2025-01-30"
FRI = "2025-01-31"
SAT = "2025-02-01"
SUN = "2025-02-02"
MON = "2025-02-03"
JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, tables: plan(spark, write_input_folder(tmp_path, tables))


def closes(ticker, close_by_date):
    return [bar(ticker, date, float(close)) for date, close in close_by_date.items()]


def test_resampling_uses_one_complete_bar_per_day_across_month_boundary(run):
    bars = [
        bar("A", FRI, 9.0),
        bar("A", FRI, 2.0, loaded=SAT, high=5.0, volume=None),
        bar("A", SUN, 3.0, low=1.0, volume=4),
        bar("A", MON, 4.0, open=None),
    ]
    assert_rows(
        run(market.resample_bars, {QUOTES: bars * 2}).drop("ticker"),
        [
            ("week", day("2025-01-27"), 2, 5, 1, 3, 4, 2),
            ("month", JANUARY, 2, 5, 2, 2, None, 1),
            ("month", FEBRUARY, 3, 3, 1, 3, 4, 1),
        ],
    )


def test_ewma_is_seeded_with_first_values_and_ignores_gaps(run):
    quotes = closes("A", {THU: 100, FRI: 150, SAT: 0, MON: 150})
    assert_rows(
        run(market.ewma_trend_and_volatility, {QUOTES: quotes}).drop("ticker"),
        [
            (day(THU), 100, None),
            (day(FRI), 103, 0.5),
            (day(MON), 105.82, math.sqrt(0.235)),
        ],
    )


def test_slippage_is_reported_as_cost_for_buys_and_sells(run):
    included = [
        ("A", THU, 2, 11),
        ("A", THU, 2, 11),
        ("A", THU, 1, 10),
        ("A", THU, -3, 9),
    ]
    excluded = [("A", THU, 0, 5), ("A", THU, 1, 0), ("A", FRI, 1, 5), ("a", THU, 1, 5)]
    tables = {TRADES: ledger(*included, *excluded), QUOTES: closes("A", {THU: 10}) * 2}
    assert_rows(
        run(portfolio.trade_slippage, tables),
        [("A", JANUARY, "buy", 3, 5, 54, 4, 2), ("A", JANUARY, "sell", 1, 3, 27, 3, 1)],
    )


def test_value_at_risk_uses_loss_percentile_over_all_market_days(run):
    short_quotes = closes("SHORT", {f"2025-01-{n:02}": n for n in range(1, 22)})
    long_quotes = closes("A", {"2025-01-01": 100, "2025-01-02": 50, "2025-01-09": 40})
    trades = ledger(("A", "2025-01-01", 2.5, 1), ("SHORT", "2025-01-01", -9, 1))
    assert_rows(
        run(
            portfolio.value_at_risk,
            {TRADES: trades, QUOTES: short_quotes + long_quotes},
        ),
        [(95, 20, 24, 42), (99, 20, 60, 60)],
    )


def test_monthly_gain_is_measured_between_month_end_closes(run):
    quotes = closes("A", {"2024-12-31": 7, THU: 12, MON: 15})
    trades = ledger(("A", THU, 2, 10), ("A", FRI, -3, 14))
    assert_rows(
        run(portfolio.monthly_gain_attribution, {TRADES: trades, QUOTES: quotes}),
        [("A", JANUARY, day(THU), 24, 20, 4), ("A", FEBRUARY, day(MON), -15, -42, 3)],
    )


def test_sector_exposure_is_reported_at_month_ends_and_last_quote_date(run):
    trades = [
        ("A", "2024-12-31", 1, 1),
        ("B", FRI, 3, 1),
        ("B", MON, -3, 1),
        ("C", THU, 1, 1),
    ]
    tables = {
        TRADES: ledger(*trades),
        QUOTES: closes("A", {"2024-12-01": 10})
        + closes("B", {FRI: 10})
        + closes("C", {MON: 40}),
        COMPANIES: [
            {"index": 2, "ticker": "A", "sector": "Later"},
            {"index": 1, "ticker": "A", "sector": "Oil"},
        ],
    }
    assert_rows(
        run(portfolio.sector_exposure_monthly, tables),
        [
            (day("2024-12-31"), "Oil", 1, 10, 1),
            (day(FRI), "Oil", 1, 10, 0.25),
            (day(FRI), "unknown", 1, 30, 0.75),
            (day(MON), "Oil", 1, 10, 0.2),
            (day(MON), "unknown", 1, 40, 0.8),
        ],
    )


def test_position_and_portfolio_valuations_have_no_lookahead(run):
    trades = ledger(
        ("A", THU, 1.5, 4), ("A", SUN, -2, 5), ("A", MON, 1, 6), (None, THU, 1, 1)
    )
    tables = {TRADES: trades, QUOTES: closes("A", {FRI: 5, MON: 7})}
    assert_rows(
        run(portfolio.positions_marked_daily, tables).drop("ticker"),
        [
            (day(THU), 2, None, None, None),
            (day(FRI), 2, day(FRI), 5, 10),
            (day(SAT), 2, day(FRI), 5, 10),
            (day(MON), 1, day(MON), 7, 7),
        ],
    )
    assert_rows(
        run(portfolio.portfolio_daily_value, tables),
        [
            (day(THU), 1, 0, 0, 0, 0),
            (day(FRI), 1, 1, 6, 10, 4),
            (day(SAT), 1, 1, 6, 10, 4),
            (day(SUN), 0, 0, 0, 0, 0),
            (day(MON), 1, 1, 2, 7, 5),
        ],
    )


def test_price_reaction_uses_seven_days_each_side_excluding_publication_date(run):
    quotes = closes("A", {"2025-01-03": 10, "2025-01-10": 99, "2025-01-17": 12})
    news = [story("x", "A.SA", "2025-01-10T23:00-03:00"), story("x", "A", "2025-01-10")]
    news += [story("y", "A.SA", "2025-01-25"), story(None, "A.SA", "2025-01-11")]
    assert_rows(
        run(market.news_price_reaction, {NEWS: news, QUOTES: quotes}),
        [
            ("A", day("2025-01-10"), 1, 10, 12, 0.2),
            ("A", day("2025-01-25"), 1, None, None, None),
        ],
    )


def test_quote_revisions_compare_with_last_fetch_containing_bar(run):
    boundary = "2025-01-27"
    before_boundary = "2025-01-26T23:59:59"
    responses = make_response_rows(
        (
            "history",
            "A",
            THU,
            make_history_body(
                (boundary, 9), (boundary, 1), (before_boundary, None), (THU, None)
            ),
        ),
        ("history", "A", FRI, make_history_body()),
        ("history", "A", MON, make_history_body((boundary, 7))),
        (
            "history",
            "A",
            MON,
            make_history_body(
                (boundary, 2), (before_boundary, 3), (THU, None), (None, 4)
            ),
        ),
    )
    revisions_df = run(feeds.quote_revisions, {RESPONSES: responses})
    assert_rows(
        revisions_df.drop("ticker", "old_volume", "new_volume"),
        [
            (time(boundary), time(MON), time(THU), 1, 2, True),
            (time(before_boundary), time(MON), time(THU), None, 3, False),
        ],
    )


def test_company_changes_compare_first_records_with_null_safe_equality(run):
    existing_rows = [
        {
            "index": 1,
            "ticker": "A",
            "longname": "Same",
            "sector": "oil",
            "industry": "wells",
        },
        {"index": 2, "ticker": "A", "longname": "Second"},
    ]
    responses = make_response_rows(
        (
            "info",
            "A",
            FRI,
            {"results": [{"longName": "Same", "sector": "Oil"}, {"website": "x"}]},
        ),
        ("info", "A", FRI, ""),
        ("info", "A", THU, {"results": [{"longName": "Older"}]}),
        ("info", "NEW", FRI, {"results": [{"longName": "New"}]}),
    )
    assert_rows(
        run(feeds.stock_info_changes, {COMPANIES: existing_rows, RESPONSES: responses}),
        [("A", "sector", "oil", "Oil"), ("A", "industry", "wells", None)],
    )


def test_quote_gaps_skip_weekends_and_exclude_holidays_from_missed_market_days(run):
    quotes = closes("A", {FRI: 1, MON: 1, "2025-02-05": 1}) + closes(
        "B", {THU: 1, FRI: 0, MON: 1}
    )
    assert_rows(
        run(quality.quote_gaps, {QUOTES: quotes}),
        [("A", day(MON), day("2025-02-05"), 1, 0), ("B", day(THU), day(MON), 1, 1)],
    )


def test_top_movers_break_ties_by_ticker_and_keep_top_ten(run):
    last_closes = dict.fromkeys("aBCDEFGHIJK", 8) | {"FLAT": 4, "DOWN": 1}
    quotes = [
        row
        for t, close in last_closes.items()
        for row in closes(t, {THU: 4, MON: close})
    ]
    movers_df = run(
        market.top_movers, {QUOTES: quotes, TRADES: ledger(("DOWN", None, None, None))}
    )
    gainers = [
        (day(MON), "up", rank, ticker, 1, 0)
        for rank, ticker in enumerate("BCDEFGHIJK", 1)
    ]
    assert_rows(movers_df, [*gainers, (day(MON), "down", 1, "DOWN", -0.75, 1)])


def test_news_digest_returns_latest_version_of_top_five_stories(run):
    news = [story(story_id, "A.SA", THU) for story_id in "abcdef"]
    news += [story("f", "A.SA", FRI, title=title) for title in (None, "Edited")]
    news += [
        story("unsuffixed", "A", MON),
        story(None, "A.SA", MON),
        story("sold", "B.SA", MON),
    ]
    trades = ledger(
        ("A", THU, 2, 1), ("B", THU, 1, 1), ("B", FRI, -1, 1), ("A", MON, -2, 1)
    )
    tables = {NEWS: news, TRADES: trades, QUOTES: closes("A", {FRI: 1})}
    digest_df = run(market.holdings_news_digest, tables)
    older = [
        ("A", rank, story_id, time(THU), None, 2)
        for rank, story_id in enumerate("abcd", 2)
    ]
    assert_rows(digest_df, [("A", 1, "f", time(FRI), "Edited", 2), *older])


WATERMARK_BOUNDARY_TABLES = {
    NEWS: [story("stored", "A", f"{FRI}T10:00:00+09:00"), story("odd", "A", "soon")],
    STAGED_NEWS: [
        story("stored", "A", THU),
        story("stored", "B", THU),
        story("tied", "A", f"{FRI}T10:00:00Z"),
        story("tied", "A", None),
        story("undated", "A", ""),
        story(None, "A", THU),
        story("new", "A", f"{FRI}T10:00:00.5-03:00"),
    ],
}


def test_load_audit_compares_parsed_timestamps(run):
    watermark = time(f"{FRI}T10:00")
    latest = time(f"{FRI}T10:00:00.5")
    assert_rows(
        run(quality.load_audit, WATERMARK_BOUNDARY_TABLES),
        [(2, 7, 1, 2, watermark, latest, latest)],
    )


def test_news_lost_to_watermark_excludes_stories_stored_for_same_ticker(run):
    assert_rows(
        run(quality.news_lost_to_high_water, WATERMARK_BOUNDARY_TABLES),
        [
            ("stored", "B", time(THU), 1, "late"),
            ("tied", "A", time(f"{FRI}T10:00"), 2, "tied"),
            ("undated", "A", None, 1, "undated"),
        ],
    )


def test_ticker_coverage_lists_each_ticker_variant(run):
    assets = [("A", "stock"), ("A", None), ("a", "Stock"), (None, "stock")]
    tables = {
        ASSETS: [
            {"index": i, "stock": ticker, "type": asset_type}
            for i, (ticker, asset_type) in enumerate(assets)
        ],
        COMPANIES: [{"index": 0, "ticker": "A"}],
        QUOTES: [bar("A", f"{FRI}T13:00", None), bar("A", None, 1.0)],
        NEWS: [story("x", "A.SA", None), story("x", "A.SA.SA", None)],
        TRADES: ledger(("a", THU, 1, 1), ("a", None, 1, 1), (None, MON, 1, 1)),
    }
    assert_rows(
        run(quality.ticker_coverage, tables),
        [
            ("A", True, 2, 1, 2, 1, 0, day(FRI), None),
            ("A.SA", False, 0, 0, 0, 1, 0, None, None),
            ("a", False, 1, 0, 0, 0, 2, None, day(THU)),
        ],
    )
