"""Predict from a story's text whether the ticker's next close is higher, by logistic regression."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    date_sub,
    exp,
    from_json,
    lead,
    lit,
    struct,
    unwrap_udt,
)

from quotefolio import scratch
from quotefolio.functions.text import words
from quotefolio.functions.tickers import plain_ticker
from quotefolio.functions.times import day_of, explode_date_range
from quotefolio.functions.windows import ticker_window
from quotefolio.learning.hashed_words import fit_hasher
from quotefolio.learning.holdout import split_by_time
from quotefolio.operators.closes import daily_closes
from quotefolio.operators.joins import look_up
from quotefolio.operators.news_impact import filter_dated_stories

# Training normally stops at the convergence tolerance. Reaching this iteration limit raises.
MOST_STEPS = 1000


def predict_news_direction(
    news: DataFrame, quotes: DataFrame, test_days: int = 21
) -> DataFrame:
    """Return the ``went_up`` label and predicted ``score`` for stories in the last ``test_days``.

    The model is trained on the earlier stories. Most words carry no price signal, so a lasso
    penalty drops those whose effect is within the noise for the training set size.
    """
    examples = scratch.write_and_read(_build_examples(news, quotes), "news-examples")
    training, test = split_by_time(examples, test_days)
    num_stories, num_positive = training.agg(
        count("*"), count_if(col("went_up") == 1)
    ).first()
    if num_positive in (0, num_stories):
        return test.drop("words").withColumn(
            "score", lit((num_positive + 1) / (num_stories + 2))
        )

    hasher = fit_hasher(training, "words", binary=True)
    model = LogisticRegression(
        labelCol="went_up",
        regParam=num_stories**-0.5,
        elasticNetParam=0.7,
        maxIter=MOST_STEPS,
        tol=1e-4,
    ).fit(hasher.transform(training))
    if model.summary.totalIterations >= MOST_STEPS:
        raise ArithmeticError(f"The model did not converge within {MOST_STEPS} steps")
    return hasher.transform(test).select(
        "id", "ticker", "dt", "went_up", _predict_probability(model)
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the predicted probability for binary ``features`` directly from the model's weights.

    ``model.transform`` would send the model to the tasks together with its session, which cannot
    be serialised once any job has used an ``Observation``.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    feature_indices = unwrap_udt("features")["indices"]
    margin = aggregate(
        feature_indices, lit(model.intercept), lambda acc, i: acc + weights[i]
    )
    return (1 / (1 + exp(-margin))).alias("score")


def _build_examples(news: DataFrame, quotes: DataFrame) -> DataFrame:
    """Label the first published version of each story, since later edits may leak the outcome."""
    stories = scratch.checkpoint(
        filter_dated_stories(news)
        .groupBy("id", plain_ticker("ticker").alias("ticker"))
        .agg(F.min(struct("published", "title", "summary")).alias("first"))
        .withColumn("dt", day_of("first.published"))
    )
    next_close = lead(struct("dt", "close")).over(ticker_window("dt"))
    labels = (
        daily_closes(quotes)
        .withColumn("next", next_close)
        .select(
            "ticker",
            explode_date_range(col("dt"), date_sub("next.dt", 1)).alias("dt"),
            (col("next.close") > col("close")).cast("int").alias("went_up"),
        )
    )
    return look_up(stories, labels, ["ticker", "dt"]).select(
        "id",
        "ticker",
        "dt",
        "went_up",
        words("first.title", "first.summary").alias("words"),
    )
