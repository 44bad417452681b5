"""Forecast each ticker's next daily trading range.

Volatility clusters at several time scales, so the log range is regressed on its trailing means over
the last day, week, month and quarter (Corsi's heterogeneous autoregression). Inverting the log
transform gives the median of the next range, which minimises the absolute error.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    try_divide,
)

from quotefolio import scratch
from quotefolio.functions.money import is_valid_price, coalesce_zero
from quotefolio.functions.windows import before, ticker_window
from quotefolio.learning.holdout import split_by_time
from quotefolio.operators.closes import latest_bar_per_day

HORIZONS = (1, 5, 20, 60)
MIN_PRIOR_RANGES = 20
# Added before the log transform, so that a zero-range day does not become an outlier.
RANGE_FLOOR = 0.002
# A wider range is a bad tick. It is reported unchanged, but clipped to this value for the model.
RANGE_CEILING = 1.0


def forecast_daily_range(quotes: DataFrame, test_days: int = 60) -> DataFrame:
    """Return ``actual``, ``previous`` and ``forecast`` ranges for the last ``test_days``.

    ``test_days`` counts calendar days. One model for all tickers is trained on the earlier days.
    """
    examples = scratch.write_and_read(_build_examples(quotes), "ranges")
    has_enough_history = col("earlier") >= MIN_PRIOR_RANGES
    training, test = (
        df.filter(has_enough_history) for df in split_by_time(examples, test_days)
    )
    forecast = greatest(exp(_fit_range_model(training)) - RANGE_FLOOR, lit(0.0))
    return test.select("ticker", "dt", "actual", "previous", forecast.alias("forecast"))


def _build_examples(quotes: DataFrame) -> DataFrame:
    """Return each day's range, with the mean prior log range (``level_*``) over each horizon."""
    high = col("high")
    low = col("low")
    num_prior = col("earlier")
    window = ticker_window("dt")

    def trailing_mean(horizon: int) -> Column:
        """Compute the mean from two cumulative sums, so the cost is independent of the horizon."""
        window_sum = col("levels_before") - coalesce_zero(
            lag("levels_before", horizon).over(window)
        )
        return try_divide(window_sum, least(num_prior, lit(horizon)))

    return (
        quotes.filter(is_valid_price(high) & (low > 0) & (low <= high))
        .transform(latest_bar_per_day, "high", "low")
        .select("ticker", "dt", (high / low - 1).alias("actual"))
        .withColumn("level", log(least("actual", lit(RANGE_CEILING)) + RANGE_FLOOR))
        .withColumns(
            {
                "previous": lag("actual").over(window),
                "earlier": row_number().over(window) - 1,
                "levels_before": F.sum("level").over(before(window)),
            }
        )
        .withColumns(
            {f"level_{horizon}": trailing_mean(horizon) for horizon in HORIZONS}
        )
        .drop("levels_before")
    )


def _fit_range_model(training: DataFrame) -> Column:
    """Fit the regression and return the predicted log range as a column expression.

    The regression fits deviations from the mean across horizons, so the forecast scales with the
    ticker. Falls back to that mean if there is no training data.
    """
    trailing_means = [col(f"level_{horizon}") for horizon in HORIZONS]
    baseline = sum(trailing_means) / len(trailing_means)
    if training.isEmpty():
        return baseline
    deviations = [mean - baseline for mean in trailing_means[:-1]]
    model = LinearRegression(solver="normal", regParam=1e-6).fit(
        training.select(
            array_to_vector(array(*deviations)).alias("features"),
            (col("level") - baseline).alias("label"),
        )
    )
    terms = zip(model.coefficients.toArray().tolist(), deviations, strict=True)
    return (
        baseline
        + model.intercept
        + sum(weight * deviation for weight, deviation in terms)
    )
