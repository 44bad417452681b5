"""Test the block-wise LDA against Spark ML's, which processes one document at a time."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from quotefolio.learning import lda

SLOTS = 40


def make_word_counts(spark, num_docs: int):
    """Generate word counts for four topics in three partitions. Every ninth document is empty."""
    rng, rows = np.random.default_rng(0), []
    for doc_id in range(num_docs):
        length = 0 if doc_id % 9 == 8 else rng.integers(1, 60)
        word_ids = (10 * doc_id + rng.integers(0, 13, length)) % SLOTS
        rows.append(
            (doc_id, Vectors.sparse(SLOTS, *np.unique(word_ids, return_counts=True)))
        )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), ["id", "features"]
    )


@pytest.mark.parametrize(("texts", "seed"), [(200, 0), (1, 7)])
def test_model_and_topic_distributions_match_spark_ml(spark, texts, seed):
    word_counts = make_word_counts(spark, texts)
    expected = LDA(
        k=4,
        seed=seed,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=1e-9,
        topicConcentration=0.001,
    ).fit(word_counts)
    bags_of_words = lda.build_bags_of_words(word_counts)
    model = lda.fit_topics(bags_of_words, SLOTS, topics=4, passes=6, seed=seed)
    assert model.weights == pytest.approx(expected.topicsMatrix().toArray())
    assert model.prior == pytest.approx(expected.estimatedDocConcentration().toArray())
    distributions = dict(lda.infer_topic_distributions(bags_of_words, model).collect())
    assert len(distributions) == texts
    for doc_id, features, expected_dist in expected.transform(word_counts).collect():
        assert distributions[doc_id] == pytest.approx(
            list(expected_dist) if features.numNonzeros() else [0.25] * 4
        )
