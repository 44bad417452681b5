"""Test the column expressions on edge-case inputs."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql.functions import col, lit

from quotefolio.functions import money, text, tickers, times
from tests.building import day, time
from tests.comparing import assert_rows


def assert_function_results(spark, function, sql_type, cases):
    input_df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"value {sql_type}"
    )
    assert_rows(input_df.withColumn("result", function(col("value"))), cases)


def test_parse_iso_keeps_fractional_seconds_and_ignores_offsets(spark):
    valid_cases = [
        ("2025-03-08T14:05:00Z", time("2025-03-08T14:05")),
        ("2025-03-08T14:05:00-03:00", time("2025-03-08T14:05")),
        ("2025-03-08T14:05:00.250Z", time("2025-03-08T14:05:00.25")),
        ("2025-03-09 02:30", time("2025-03-09T02:30")),
        ("2025-03-08", time("2025-03-08")),
        ("2025-03-08T14+01", time("2025-03-08T14:00")),
        ("20250308T140500Z", time("2025-03-08T14:05")),
        ("2025-03-08T14:05:00,5Z", time("2025-03-08T14:05:00.5")),
    ]
    invalid_values = [
        None,
        "",
        "now",
        "2025",
        "14:05",
        "2025-13-01T00:00Z",
        "2025-03-08T14:05:00Z\n",
    ]
    invalid_values += [
        "2025-03-08-03",
        "2025-03-08Z",
        "2025-0308",
        "2025-03-08T14:0500",
        "2025-03-08T",
    ]
    assert_function_results(
        spark,
        times.parse_iso,
        "string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_from_epoch_uses_utc_and_returns_null_for_invalid_values(spark):
    cases = [
        (1741487400.0, time("2025-03-09T02:30")),
        (-0.5, time("1969-12-31T23:59:59.5")),
        (1e18, None),
        (math.nan, None),
    ]
    assert_function_results(spark, times.from_epoch, "double", cases)


def test_weekdays_between_matches_numpy_busday_count(spark):
    days = [day("1969-12-25") + timedelta(days=n) for n in range(18)]
    pairs = [(a, b) for a in days for b in days if a < b]
    result = spark.createDataFrame(pairs, "a date, b date").withColumn(
        "weekdays", times.weekdays_between(col("a"), col("b"))
    )
    assert_rows(
        result, [(a, b, np.busday_count(a + timedelta(days=1), b)) for a, b in pairs]
    )


def test_reversed_date_range_is_empty(spark):
    days = times.explode_date_range(lit(day("2025-01-02")), lit(day("2025-01-01")))
    assert_rows(spark.range(1).select(days), [])


def test_shares_are_rounded_half_away_from_zero(spark):
    cases = [(Decimal("2.5"), 3), (Decimal("-2.5"), -3), (Decimal("0.499999"), 0)]
    assert_function_results(spark, money.whole_shares, "decimal(18,6)", cases)


def test_exact_price_returns_null_for_invalid_prices(spark):
    cases = [
        (12.75, Decimal("12.75")),
        (math.nan, None),
        (math.inf, None),
        (1e300, None),
    ]
    assert_function_results(spark, money.exact_price, "double", cases)


def test_plain_ticker_strips_only_one_trailing_suffix(spark):
    cases = [
        ("A.SA.SA", "A.SA"),
        ("AxSA", "AxSA"),
        ("A.SA\n", "A.SA\n"),
        ("a.sa", "a.sa"),
    ]
    assert_function_results(spark, tickers.plain_ticker, "string", cases)


def test_tokenization_preserves_accents(spark):
    assert_function_results(
        spark,
        text.words,
        "string",
        [("AÇÕES up 5%!", ["ações", "up", "5"]), (None, [])],
    )
