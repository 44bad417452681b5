"""Test the sketches and ML models against exact results and held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    date_add,
    desc,
    floor,
    lit,
    rand,
    randn,
    when,
)

from quotefolio.learning import factors, news_direction
from quotefolio.learning.correlated_pairs import find_correlated_pairs
from quotefolio.learning.factors import compute_return_factors
from quotefolio.learning.news_direction import predict_news_direction
from quotefolio.learning.range_forecast import forecast_daily_range
from quotefolio.learning.risk_classes import FEATURES, cluster_tickers_by_risk
from quotefolio.learning.risk_parity import compute_risk_parity_weights
from quotefolio.learning.sectors import fill_missing_sector
from quotefolio.learning.topics import compute_news_topics
from quotefolio.operators import sketches
from quotefolio.plans import estimates
from quotefolio.schemas import COMPANIES, NEWS, QUOTES, TRADES
from tests.building import bar, day, make_df, ledger, story, time
from tests.comparing import assert_rows, collect_sorted_rows

START = time("2024-01-01T13:00")
# Synthetic vocabularies for the text models.
THEMES = {
    "Energy": "oil wells crude diesel offshore".split(),
    "Retail": "shops baskets shelves checkout mall".split(),
    "Health": "clinic vaccine nurses dosage surgery".split(),
    "Mining": "ore copper pit smelter nickel".split(),
    "Banks": "loans deposits branch credit mortgage".split(),
    "Farms": "soy harvest cattle tractor grain".split(),
}


def on_day(day_offset: int) -> str:
    return (START + timedelta(days=day_offset)).isoformat()


def market(
    num_tickers: int = 48, num_days: int = 90
) -> tuple[list[dict], pd.DataFrame]:
    """Generate bars and a day-by-ticker return matrix for tickers correlated in groups of four."""
    rng = np.random.default_rng(5)
    market_factor = rng.normal(0, 0.008, num_days)
    group_factors = rng.normal(0, 0.02, (num_tickers, num_days))
    bars = [bar("FEW", on_day(n), 5.0 + n) for n in range(-3, 0)]
    returns = {}
    for i in range(num_tickers):
        base_returns = (
            market_factor
            + group_factors[i // 4]
            + rng.normal(0, 0.002 + i / 4000, num_days)
        )
        closes = pd.Series(20 * np.cumprod(1 + base_returns * (1 + i % 4)))
        closes = closes.drop(rng.choice(num_days, 2, replace=False))
        ticker, volume = f"T{i:02}", int(10 ** rng.uniform(2, 7))
        returns[ticker] = closes.pct_change().dropna()
        bars += [
            bar(ticker, on_day(n), close, volume=volume) for n, close in closes.items()
        ]
        bars += [bars[-1], bar(ticker, None, 1.0, volume=None)]
        bars.append(bar(ticker, on_day(5), np.nan, volume=-1))
    return bars, pd.DataFrame(returns).reindex([-2, -1, *range(1, num_days)])


def make_themed_text(rng: random.Random, theme: str) -> str:
    filler = ["the", "company", f"name{rng.random()}"]
    return " ".join(rng.choices(THEMES[theme], k=8) + filler)


def test_correlated_pairs_have_exact_values_and_high_recall(spark):
    bars, returns = market()
    correlations = returns.fillna(0).clip(-0.2, 0.2).corr().stack()
    expected = {
        (a, b): value
        for (a, b), value in correlations.items()
        if a < b and value >= 0.8
    }
    actual = collect_sorted_rows(find_correlated_pairs(make_df(spark, QUOTES, bars)))
    assert all(value == pytest.approx(expected[a, b]) for a, b, value in actual)
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 20


def test_many_identical_series_yield_each_pair_once(spark):
    bars = [
        bar(f"T{ticker}", on_day(n), 10.0 + n % 3)
        for ticker in range(300)
        for n in range(62)
    ]
    pairs = find_correlated_pairs(make_df(spark, QUOTES, bars))
    counts = pairs.agg(F.count("*"), count_distinct("ticker_a", "ticker_b"))
    assert_rows(counts, [(300 * 299 // 2,) * 2])


@pytest.mark.parametrize("most_cells", [2**22, 91 * 30])
def test_factors_match_principal_components(spark, most_cells):
    bars, returns = market()
    eigenvalues, eigenvectors = np.linalg.eigh(returns.fillna(0).clip(-0.2, 0.2).cov())
    result = compute_return_factors(
        make_df(spark, QUOTES, bars), most_cells=most_cells
    ).toPandas()
    for factor in (1, 2, 3):
        actual = result[result.factor == factor].sort_values("ticker")
        vector = eigenvectors[:, -factor]
        assert actual.loading.to_numpy() == pytest.approx(
            vector * np.sign(vector.sum()), abs=1e-5
        )
        variance_share = eigenvalues[-factor] / eigenvalues.sum()
        assert actual.variance_share.to_numpy() == pytest.approx(variance_share)


def test_factors_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(factors, "MOST_PASSES", 2)
    with pytest.raises(ArithmeticError):
        compute_return_factors(make_df(spark, QUOTES, market()[0]), most_cells=91 * 3)


def test_factors_are_orthonormal_for_identical_series(spark):
    bars = [
        bar(ticker, on_day(n), 10.0 + n % 3) for ticker in "ABCD" for n in range(70)
    ]
    result = compute_return_factors(make_df(spark, QUOTES, bars)).toPandas()
    loadings = result.pivot(
        index="ticker", columns="factor", values="loading"
    ).to_numpy()
    assert loadings.T @ loadings == pytest.approx(np.eye(3), abs=1e-9)
    assert list(result.groupby("factor").variance_share.max()) == pytest.approx(
        [1, 0, 0]
    )


@pytest.mark.parametrize("most_cells", [2**22, 91 * 30])
def test_traded_tickers_have_equal_risk_contributions(spark, most_cells):
    bars, returns = market()
    traded_tickers = list(returns.columns[3:])
    entries = [
        (ticker, None, None, None)
        for ticker in [*traded_tickers, *traded_tickers, "FEW"]
    ]
    trades = make_df(spark, TRADES, ledger(*entries))
    result = compute_risk_parity_weights(
        trades, make_df(spark, QUOTES, bars), most_cells
    )
    tickers, volatility, weights = map(
        np.array, zip(*collect_sorted_rows(result), strict=True)
    )
    covariance = returns[traded_tickers].fillna(0).cov().to_numpy()
    risk_contributions = weights * (
        (covariance + np.diag(np.diag(covariance))) @ weights
    )
    assert list(tickers) == traded_tickers
    assert volatility == pytest.approx(np.sqrt(np.diag(covariance)))
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    assert risk_contributions / risk_contributions.mean() == pytest.approx(1, rel=1e-6)


def test_risk_clustering_uses_exact_features_and_converges(spark):
    bars, returns = market()
    result = (
        cluster_tickers_by_risk(make_df(spark, QUOTES, bars))
        .toPandas()
        .sort_values("ticker")
    )
    volumes = (
        pd.DataFrame(bars)
        .query("volume >= 0")
        .groupby("ticker")
        .volume.mean()
        .drop("FEW")
    )
    assert list(result.typical_move) == pytest.approx(list(returns.abs().median()))
    assert list(result.liquidity) == pytest.approx(list(np.log1p(volumes)))
    points = result[list(FEATURES)] / result[list(FEATURES)].std()
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        distances.min(axis=1).sum() <= 0.4 * ((points - points.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("tickers", [5, 6, 7])
def test_small_input_populates_all_five_risk_clusters(spark, tickers):
    clusters = cluster_tickers_by_risk(
        make_df(spark, QUOTES, market(tickers)[0])
    ).select("cluster")
    assert_rows(clusters.distinct(), [(cluster_id,) for cluster_id in range(5)])


def test_range_forecast_beats_previous_day_baseline(spark, sample_folder):
    result = estimates.forecast_daily_range(spark, sample_folder).toPandas()
    assert len(result) > 1000 and result.forecast.between(0, 1).all()
    mae, baseline_mae = (
        result[["forecast", "previous"]].sub(result.actual, axis=0).abs().mean()
    )
    assert mae <= 0.9 * baseline_mae


def test_range_forecast_learns_per_ticker_level_and_skips_invalid_bars(spark):
    rng = np.random.default_rng(1)
    ranges = {f"T{n}": rng.lognormal(np.log(0.01 * n), 0.4, 130) for n in range(1, 9)}
    bars = [
        bar(ticker, on_day(n), 1.0, high=1 + width)
        for ticker, widths in ranges.items()
        for n, width in enumerate(widths)
    ]
    for invalid_fields in (
        {"high": np.inf},
        {"high": np.nan},
        {"high": 0.5},
        {"low": 0.0},
        {"low": None},
    ):
        bars += [
            bar("T1", on_day(n), 1.0, loaded="2026-01-01", **invalid_fields)
            for n in (100, 500)
        ]
    bars += [bars[0], bar("T1", None, 1.0), bar("NEW", on_day(129), 1.0)]

    result = forecast_daily_range(make_df(spark, QUOTES, bars))
    assert_rows(
        result.drop("forecast"),
        [
            (ticker, time(on_day(n)).date(), widths[n], widths[n - 1])
            for ticker, widths in ranges.items()
            for n in range(70, 130)
        ],
    )
    mae_exprs = [
        avg(F.abs(col(name) - col("actual"))) for name in ("forecast", "previous")
    ]
    mae, baseline_mae = result.agg(*mae_exprs).first()
    assert mae <= 0.8 * baseline_mae


def test_range_forecast_has_no_lookahead_bias(spark):
    rng = random.Random(0)
    bars = [bar("AAA", on_day(n), 10.0, high=10 + rng.random()) for n in range(150)]
    modified_bars = bars[:120] + [
        future_bar | {"high": 50.0} for future_bar in bars[120:]
    ]
    before, after = (
        forecast_daily_range(make_df(spark, QUOTES, rows))
        .where(col("dt") <= on_day(120)[:10])
        .drop("actual")
        for rows in (bars, modified_bars)
    )
    assert before.count() == 31
    assert_rows(after, collect_sorted_rows(before))


def test_news_direction_meets_holdout_auc_after_job_with_observation(
    spark, sample_folder
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    result = estimates.predict_news_direction(spark, sample_folder).toPandas()
    up_scores, down_scores = (
        result.score[result.went_up == label].to_numpy() for label in (1, 0)
    )
    assert result.score.between(0, 1).all()
    assert (np.sign(up_scores[:, None] - down_scores).mean() + 1) / 2 >= 0.65


def test_news_direction_trains_only_on_earlier_stories(spark):
    """Invert the title-label mapping in the test period, so correct predictions reveal leakage."""
    rng = random.Random(0)
    labels = [rng.random() < 0.5 for _ in range(60)]
    closes = 100.0 + np.cumsum([0, *(1 if went_up else -1 for went_up in labels)])
    quotes = make_df(
        spark, QUOTES, [bar("AAA", on_day(n), close) for n, close in enumerate(closes)]
    )
    stories = [
        story("silent", "AAA.SA", on_day(3)),
        story("undated", "AAA.SA", "", title="Soars"),
    ]
    for n, went_up in enumerate(labels):
        is_test = n >= 39
        title = "Soars" if went_up != is_test else "Sinks"
        copies = range(10 if is_test else 1)
        stories += [
            story(f"{n}-{copy}", "AAA.SA", on_day(n), title=title) for copy in copies
        ]
    result = predict_news_direction(make_df(spark, NEWS, stories), quotes).toPandas()
    assert len(result) == 210
    assert ((result.score > 0.5) == (result.went_up == 0)).all()


def test_news_direction_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(news_direction, "MOST_STEPS", 1)
    quotes = make_df(
        spark, QUOTES, [bar("AAA", on_day(n), 10.0 + n % 2) for n in range(61)]
    )
    titles = ["Soars", "Sinks"] * 30
    stories = [
        story(str(n), "AAA.SA", on_day(n), title=title)
        for n, title in enumerate(titles)
    ]
    with pytest.raises(ArithmeticError, match="did not converge"):
        predict_news_direction(make_df(spark, NEWS, stories), quotes)


def test_news_direction_labels_stories_by_earliest_publication_date(spark):
    closes = {"2025-01-02": 10.0, "2025-01-06": 11.0, "2025-01-07": 11.0}
    stories = [
        story("weekend", "AAA.SA", "2025-01-04T10:00:00Z"),
        story("weekend", "AAA", "2025-01-06T10:00:00Z"),
        story("flat", "AAA.SA", "2025-01-06T23:00:00Z"),
        story("too early", "AAA.SA", "2025-01-01T10:00:00Z"),
        story("too late", "AAA.SA", "2025-01-07T10:00:00Z"),
        story(None, "AAA.SA", "2025-01-03T10:00:00Z"),
    ]
    quotes = make_df(
        spark, QUOTES, [bar("AAA", dt, close) for dt, close in closes.items()]
    )
    assert_rows(
        predict_news_direction(make_df(spark, NEWS, stories), quotes),
        [
            ("weekend", "AAA", day("2025-01-04"), 1, 0.5),
            ("flat", "AAA", day("2025-01-06"), 0, 0.5),
        ],
    )


def test_sector_model_trains_without_holdout_labels(spark):
    rng = random.Random(0)
    themes = [rng.choice(list(THEMES)) for _ in range(120)]
    companies = [
        {
            "index": index,
            "ticker": theme,
            "sector": (
                "held out" if index % 5 == 0 else None if index % 7 == 0 else theme
            ),
            "longbusinesssummary": (
                make_themed_text(rng, theme).upper() if index else ""
            ),
        }
        for index, theme in enumerate(themes)
    ]
    assert_rows(
        fill_missing_sector(make_df(spark, COMPANIES, companies)).select(
            "index", "predicted"
        ),
        [
            (n, theme)
            for n, theme in enumerate(themes)
            if n and (n % 5 == 0 or n % 7 == 0)
        ],
    )


def test_sector_model_retains_rare_words_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(70_000))
    labeled_texts = [
        ("Energy", common_text),
        ("Retail", common_text),
        ("Energy", "oil"),
        ("Retail", "shops"),
    ]
    companies = [
        {
            "index": 5 * i + 1,
            "ticker": text[:5],
            "sector": sector,
            "longbusinesssummary": text,
        }
        for i, (sector, text) in enumerate(
            [*labeled_texts, (None, "oil"), (None, "shops")]
        )
    ]
    result = fill_missing_sector(make_df(spark, COMPANIES, companies))
    assert_rows(
        result.select("ticker", "predicted"), [("oil", "Energy"), ("shops", "Retail")]
    )


def test_sector_model_meets_holdout_accuracy_on_sample_data(spark, test_data):
    holdout = (
        estimates.fill_missing_sector(spark, str(test_data / "sf0.1"))
        .toPandas()
        .dropna()
    )
    assert (holdout.sector == holdout.predicted).mean() >= 0.6


def test_topic_model_recovers_per_ticker_themes(spark):
    rng = random.Random(0)
    stories = [
        story(
            f"{theme}{n}",
            theme,
            "2025-01-05T10:00:00Z",
            summary=make_themed_text(rng, theme),
        )
        for theme in THEMES
        for n in range(60)
    ]
    edge_cases = [
        stories[0],
        story("wordless", "Energy", "2025-01-06"),
        story("undated", "Energy", None),
    ]
    result = compute_news_topics(make_df(spark, NEWS, stories + edge_cases)).toPandas()
    assert list(result.groupby("ticker").share.sum()) == pytest.approx(
        [1] * len(THEMES)
    )
    assert set(result[result.ticker == "Energy"].stories) == {61}
    top_topics = result.sort_values("share").groupby("ticker").last()
    assert top_topics.topic.nunique() >= len(THEMES) - 1
    for theme, top_words in top_topics.top_words.items():
        assert set(top_words.split(", ")) & set(THEMES[theme])


def test_single_outlier_story_gets_its_own_topic(spark):
    published = "2025-01-05T10:00:00Z"
    stories = [
        story(str(n), "AAA", published, summary="markets opened") for n in range(2000)
    ]
    stories.append(
        story("rare", "BBB", published, summary=" ".join(THEMES["Mining"] * 8))
    )
    result = compute_news_topics(make_df(spark, NEWS, stories), topics=2).where(
        "ticker = 'BBB'"
    )
    top_topic = result.orderBy(desc("share")).first()
    assert top_topic.share > 0.9
    assert set(top_topic.top_words.split(", ")) >= set(THEMES["Mining"])


@pytest.fixture
def many_trades(spark):
    """Return trades with more tickers than sketch counters, a few heavy hitters, and some nulls."""
    row_id = col("id")
    ticker = when(row_id % 2 == 0, row_id).otherwise(-floor(1 / rand(1)))
    return spark.range(60_000, numPartitions=4).select(
        when(row_id % 101 > 0, ticker.cast("string")).alias("ticker"),
        date_add(lit(day("2025-01-01")), (row_id % 59).cast("int")).alias(
            "transac_date"
        ),
        when(row_id % 103 > 0, floor(randn(2) * 1000)).alias("quantity"),
        lit(2).alias("price"),
    )


def test_quantile_rank_error_is_within_one_percent(many_trades):
    trades = many_trades.toPandas().dropna()
    values = {
        ticker: np.sort(2 * abs(rows.quantity))
        for ticker, rows in trades.groupby("ticker")
    }
    actual = collect_sorted_rows(sketches.trade_value_quantiles(many_trades))
    assert {ticker: count for ticker, count, *_ in actual} == {
        t: len(v) for t, v in values.items()
    }
    for ticker, count, *quantiles in actual:
        for level, value in zip(sketches.QUANTILES.values(), quantiles, strict=True):
            lower_rank, upper_rank = (
                values[ticker].searchsorted(value, side) for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank - 0.01 * count
                <= level * count
                <= upper_rank + 0.01 * count + 1
            )


def test_most_traded_includes_heavy_hitters_and_excludes_infrequent_tickers(
    many_trades,
):
    trades = many_trades.toPandas().dropna(subset="ticker")
    counts = trades.groupby(
        [trades.transac_date.map(lambda d: d.replace(day=1)), "ticker"]
    ).size()
    shares = counts / counts.groupby(level=0).transform("sum")
    actual = collect_sorted_rows(sketches.most_traded(many_trades))
    assert set(shares[shares > 0.01].index) <= {row[:2] for row in actual}
    for month, ticker, month_trades, estimate in actual:
        assert month_trades == counts[month].sum() and shares[month, ticker] >= 0.005
        assert abs(estimate - counts[month, ticker]) <= 0.005 * month_trades


def test_news_coverage_is_within_five_percent(spark):
    rng = random.Random(0)
    ids = [None, "", *map(str, range(15_000))]
    rows = [
        (rng.choice(ids), f"T{rng.randrange(3000)}", 2 * rng.randrange(25))
        for _ in range(30_000)
    ]
    stories = [story(story_id, ticker, on_day(n)) for story_id, ticker, n in rows]
    actual = collect_sorted_rows(
        sketches.news_coverage(make_df(spark, NEWS, [*stories, story("x", "A", "n/a")]))
    )
    assert len(actual) == 25
    for dt, news_rows, story_count, ticker_count in actual:
        window = [row for row in rows if 0 <= (dt - START.date()).days - row[2] < 30]
        assert news_rows == len(window)
        assert story_count == pytest.approx(
            len({row[0] for row in window} - {None}), rel=0.05
        )
        assert ticker_count == pytest.approx(len({row[1] for row in window}), rel=0.05)
