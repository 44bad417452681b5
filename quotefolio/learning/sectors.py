"""Naive Bayes classification of companies into sectors, based on their business summaries."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotefolio import scratch
from quotefolio.functions.text import words
from quotefolio.learning.hashed_words import fit_hasher


def fill_missing_sector(companies: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Return the ``predicted`` sector for companies that have a summary but no sector.

    Labelled rows whose ``index`` is a multiple of ``holdout_interval`` are held out from training
    and also predicted, so that the accuracy of each run can be measured.
    """
    tokenized = companies.filter(col("longbusinesssummary") != "").select(
        "index", "ticker", "sector", words("longbusinesssummary").alias("words")
    )
    should_predict = col("sector").isNull() | (col("index") % holdout_interval == 0)
    predict_df = tokenized.filter(should_predict)
    train_df = scratch.checkpoint(tokenized.filter(~should_predict))
    if train_df.isEmpty():
        return predict_df.drop("words").withColumn(
            "predicted", lit(None).cast("string")
        )
    vectorizer = fit_hasher(train_df, "words", binary=True)
    indexer = StringIndexer(inputCol="sector", outputCol="label").fit(train_df)
    model = NaiveBayes(smoothing=0.5).fit(
        indexer.transform(vectorizer.transform(train_df))
    )
    predicted = lit(list(indexer.labels))[col("prediction").cast("int")]
    return model.transform(vectorizer.transform(predict_df)).select(
        "index", "ticker", "sector", predicted.alias("predicted")
    )
