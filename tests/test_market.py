"""Test price and news reports on hand-computed cases and on graphs with very large groups."""

import itertools
import random
from datetime import timedelta

from quotefolio.operators import co_mentions, market, price_series, quality
from quotefolio.schemas import COMPANIES, NEWS, QUOTES, TRADES
from tests.building import bar, day, make_df, ledger, story
from tests.comparing import assert_rows


def series(ticker, closes, start_date="2025-01-01"):
    days = (day(start_date) + timedelta(days=offset) for offset in itertools.count())
    return [
        bar(ticker, str(dt), float(close))
        for dt, close in zip(days, closes, strict=False)
    ]


def test_adjusted_closes_correct_splits_drop_bad_ticks_and_keep_crashes(spark):
    closes = [100] * 6 + [1000] + [100] * 6 + [25] * 6 + [10.2] * 6
    quotes = make_df(spark, QUOTES, series("AAA", closes))
    jumps = price_series.price_jumps(quotes).select("close", "kind")
    assert_rows(jumps, [(1000, "spike"), (25, "shift"), (10.2, "shift")])
    adjusted = price_series.split_adjusted_closes(quotes).select("adjusted")
    assert_rows(adjusted, [(25,)] * 18 + [(10.2,)] * 6)


def test_splits_are_detected_only_at_common_ratios(spark):
    # Each case is the close and volume following six days at close 100 and volume 10, plus the
    # expected adjustment factor for those six days.
    cases = [
        (58, 10, 1),
        (39, 10, 1),
        (28, 10, 1),
        (58, 20, 1),
        (53, 10, 1),
        (53, 20, 1 / 2),
    ]
    cases += [(51, 10, 1 / 2), (66, 10, 2 / 3), (990, 10, 10)]
    bars = [
        row | {"volume": 10 if row["close"] == 100 else volume}
        for i, (close, volume, _) in enumerate(cases)
        for row in series(str(i), [100] * 6 + [close] * 6)
    ]
    adjusted = price_series.split_adjusted_closes(make_df(spark, QUOTES, bars))
    assert_rows(
        adjusted.filter("close = 100").select("ticker", "factor").distinct(),
        [(str(i), factor) for i, (*_, factor) in enumerate(cases)],
    )


def test_52_week_high_uses_365_day_window(spark):
    closes = {"2023-01-01": 9.0, "2023-12-31": 2.0, "2024-01-01": 1.0}
    bars = [bar("AAA", dt, close) for dt, close in closes.items()]
    highs = price_series.rolling_price_stats(make_df(spark, QUOTES, bars)).select(
        "close", "high_52w"
    )
    assert_rows(highs, [(9, 9), (2, 9), (1, 2)])


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    quotes = make_df(
        spark, QUOTES, series("AAA", [8, 8, 4, 8, 4]) + series("RISES", [1, 2])
    )
    assert_rows(
        price_series.max_drawdown(quotes),
        [("AAA", day("2025-01-01"), 8, day("2025-01-03"), 0.5, day("2025-01-04"))],
    )


def test_beta_is_null_when_market_variance_is_zero(spark):
    quotes = make_df(spark, QUOTES, series("AAA", [5] * 31))
    assert_rows(market.market_beta(quotes), [("AAA", 30, None, None, None)])


def test_sector_correlation_includes_pairs_without_overlapping_dates(spark):
    quotes = make_df(
        spark, QUOTES, series("AAA", [1, 2]) + series("BBB", [1, 2], "2025-02-01")
    )
    sectors = [
        {"index": n, "ticker": t, "sector": t.lower()}
        for n, t in enumerate(["AAA", "BBB"])
    ]
    correlations = market.sector_correlation(quotes, make_df(spark, COMPANIES, sectors))
    assert_rows(correlations, [("aaa", "bbb", 0, None)])


def test_duplicate_trades_are_detected_across_time_buckets(spark):
    booking_times = ["10:01:59", "10:03:59", "10:03:59", "10:05:59.000001", "10:06:00"]
    trades = ledger(
        *[("AAA", "2025-01-02", 1, 1, f"2025-01-02T{t}") for t in booking_times]
    )
    duplicates = quality.double_entries(make_df(spark, TRADES, trades)).select(
        "transac_id"
    )
    assert_rows(duplicates, [(2,), (3,), (5,)])


def test_co_mentions_and_groups_match_brute_force(spark):
    rng = random.Random(2)
    stories = {
        f"T{n:03}": {f"s{rng.randrange(400)}" for _ in range(2)} for n in range(150)
    }
    for ticker in rng.sample(sorted(stories), 110):
        stories[ticker].add("summary")
    stories["FAMOUS"] = {f"s{n}" for n in range(120)}
    news = make_df(
        spark, NEWS, [story(s, t, None) for t, ids in stories.items() for s in ids]
    )

    pairs = itertools.combinations(sorted(stories), 2)
    shared_counts = {(a, b): len(stories[a] & stories[b]) for a, b in pairs}
    edges = [(a, b, count) for (a, b), count in shared_counts.items() if count >= 2]
    assert_rows(
        co_mentions.find_news_co_mentions(news).select(
            "ticker_a", "ticker_b", "shared"
        ),
        edges,
    )
    groups = {ticker: {ticker} for ticker in stories}
    for a, b, _ in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    expected = [(ticker, min(group), len(group)) for ticker, group in groups.items()]
    assert_rows(co_mentions.find_co_mention_groups(news), expected)
    assert len({row[1] for row in expected if row[2] > 1}) > 3
