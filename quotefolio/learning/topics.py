"""News topic modelling with latent Dirichlet allocation (LDA)."""

from pyspark.ml import Transformer
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    struct,
    unwrap_udt,
)

from quotefolio import scratch
from quotefolio.functions.text import words
from quotefolio.functions.times import month_start
from quotefolio.learning.hashed_words import fit_hasher
from quotefolio.learning.lda import (
    TopicModel,
    build_bags_of_words,
    fit_topics,
    infer_topic_distributions,
)
from quotefolio.operators.joins import look_up
from quotefolio.operators.news_impact import filter_dated_stories

# Words in more than this fraction of stories are treated as stop words, regardless of language.
# The number of stop words is therefore bounded by five times the average story length.
MAX_DOCUMENT_FREQUENCY = 0.2

# Each pass trains on a fresh sample of all stories, roughly the same size as the corpus.
TRAINING_PASSES = 20
WORDS_PER_TOPIC = 6


def compute_news_topics(news: DataFrame, topics: int = 10, seed: int = 0) -> DataFrame:
    """Compute the ``share`` of each ``topic`` in the ``stories`` for each ticker and month.

    A story is counted once, using its latest version, in the month it first appeared for the
    ticker. Shares sum to 1 per ticker and month, and ``top_words`` describes each topic.
    """
    stories = filter_dated_stories(news)
    docs = scratch.write_and_read(
        stories.groupBy("id")
        .agg(F.max(struct("published", "title", "summary")).alias("last"))
        .select("id", words("last.title", "last.summary").alias("words")),
        "story-words",
    )
    distributions, top_words = _fit_topic_distributions(docs, topics, seed)
    mentions = stories.groupBy("id", "ticker").agg(
        month_start(F.min("published")).alias("month")
    )
    return (
        look_up(scratch.checkpoint(mentions), distributions, ["id"])
        .select("ticker", "month", posexplode("mix").alias("topic", "share"))
        .groupBy("ticker", "month", "topic")
        .agg(count("*").alias("stories"), avg("share").alias("share"))
        .withColumn("top_words", top_words[col("topic")])
    )


def _fit_topic_distributions(
    docs: DataFrame, topics: int, seed: int
) -> tuple[DataFrame, Column]:
    """Return each story's topic distribution (``mix``) and an array of each topic's top words."""
    num_docs = docs.count()
    if num_docs == 0:
        return docs.select("id", lit([1.0]).alias("mix")), lit([""])
    doc_freq = (
        docs.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freq = scratch.checkpoint(doc_freq)
    is_stop_word = col("count") > MAX_DOCUMENT_FREQUENCY * num_docs
    stop_words = doc_freq.filter(is_stop_word).toArrow()["word"].to_pylist()
    remover = StopWordsRemover(
        stopWords=stop_words,
        caseSensitive=True,
        locale="en_US",
        inputCol="words",
        outputCol="terms",
    )
    terms = remover.transform(docs)
    hasher = fit_hasher(terms, "terms")
    term_freq = hasher.transform(terms)
    bags = build_bags_of_words(term_freq)
    num_features = term_freq.select("features").first()[0].size
    model = fit_topics(bags, num_features, topics, TRAINING_PASSES, seed)
    top_words = lit(_top_words(model, hasher, doc_freq.filter(~is_stop_word)))
    return scratch.checkpoint(infer_topic_distributions(bags, model)), top_words


def _top_words(
    model: TopicModel, hasher: Transformer, doc_freq: DataFrame
) -> list[str]:
    """Map each topic's highest-weighted hash buckets to the most frequent word in each bucket."""
    top_buckets = (-model.weights).argsort(axis=0, kind="stable")[:WORDS_PER_TOPIC]
    bucket = get(unwrap_udt("features")["indices"], 0)
    word_by_bucket = dict(
        hasher.transform(doc_freq.withColumn("terms", array("word")))
        .filter(bucket.isin(top_buckets.ravel().tolist()))
        .groupBy(bucket)
        .agg(F.max(struct("count", "word"))["word"])
        .collect()
    )
    return [
        ", ".join(
            word_by_bucket[bucket] for bucket in topic if bucket in word_by_bucket
        )
        for topic in top_buckets.T
    ]
