"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Fits the same model as ``pyspark.ml.clustering.LDA`` given the same seed and a subsampling rate
of 1. That class runs inference one document at a time, which dominates its runtime. Here each task
vectorises it over thousands of documents. Only sufficient statistics per term and topic are
collected to the driver, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from quotefolio import scratch

# With an offset near zero, the first pass fully replaces the random initial weights.
LEARNING_OFFSET = 1e-9
LEARNING_DECAY = 0.51
TOPIC_CONCENTRATION = 0.001
# A document has converged when the mean absolute change in its per-topic word counts is within this.
TOLERANCE = 1e-3

# Spark ML initialises inference for every document from this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
_CELLS_PER_BLOCK = 2**19
# The Bernoulli numbers B2 to B16, for the asymptotic series of digamma and trigamma.
_BERNOULLI = np.array(
    [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510]
)
_DIGAMMA_SERIES = (_BERNOULLI / np.arange(2, 18, 2))[::-1]


@dataclass(frozen=True)
class TopicModel:
    """LDA parameters: ``weights`` of shape (terms, topics) and the document-topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray

    def slot_chances(self) -> np.ndarray:
        """Return exp(E[log beta]), the geometric mean probability of each term under each topic."""
        return np.ascontiguousarray(np.exp(_dirichlet_expectation(self.weights.T)).T)


def build_bags_of_words(df: DataFrame) -> DataFrame:
    """Checkpoint each ``id`` with the indices (``slots``) and ``counts`` of its sparse ``features``."""
    vector = unwrap_udt("features")
    counts = vector["values"].cast("array<int>").alias("counts")
    return scratch.checkpoint(df.select("id", vector["indices"].alias("slots"), counts))


def fit_topics(
    corpus: DataFrame, num_terms: int, topics: int, passes: int, seed: int
) -> TopicModel:
    """Fit LDA on the non-empty documents. Each pass resamples the corpus with replacement."""
    spark = corpus.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    num_partitions = corpus.rdd.getNumPartitions()
    weights = (
        _random_initial_weights(spark, rng.nextLong(), 1, topics * num_terms)
        .reshape(topics, num_terms)
        .T
    )
    model = TopicModel(weights, np.full(topics, 1 / topics))
    id_cols = spark_partition_id().alias("part"), monotonically_increasing_id().alias(
        "number"
    )
    indexed = corpus.select(*id_cols, "slots", "counts")
    iteration = 0
    for _ in range(passes):
        sample = indexed.sample(True, 1.0, rng.nextLong())
        if sample.isEmpty():
            continue
        iteration += 1
        init_gammas = _random_initial_weights(
            spark, rng.nextLong(), num_partitions, topics
        )
        model = _update_model(
            model, sample, init_gammas, (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        )
    return model


def infer_topic_distributions(corpus: DataFrame, model: TopicModel) -> DataFrame:
    """Return each ``id`` with its topic distribution, ``mix``. Empty documents get a uniform one."""
    spark = corpus.sparkSession
    prior = model.prior
    topics = len(model.prior)
    term_probs_bc = spark.sparkContext.broadcast(model.slot_chances())
    (init_gamma,) = _random_initial_weights(spark, _INFERENCE_SEED, 1, topics)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            theta = np.ones((batch.num_rows, topics))
            for rows, term_ids, counts in _iter_padded_blocks(batch, topics):
                theta[rows] = _run_e_step(
                    term_probs_bc.value.take(term_ids, axis=0),
                    counts,
                    prior,
                    init_gamma,
                )
            theta /= theta.sum(axis=1, keepdims=True)
            column = pa.ListArray.from_arrays(
                np.arange(0, theta.size + 1, topics), theta.ravel()
            )
            yield pa.record_batch({"id": batch["id"], "mix": column})

    schema = corpus.select("id", lit([0.0]).alias("mix")).schema.toNullable()
    return corpus.mapInArrow(infer_partition, schema)


def _update_model(
    model: TopicModel, sample: DataFrame, init_gammas: np.ndarray, learning_rate: float
) -> TopicModel:
    """Run the E-step on ``sample`` and update the model from its sufficient statistics."""
    prior = model.prior
    topics = len(model.prior)
    term_probs = model.slot_chances()
    term_probs_bc = sample.sparkSession.sparkContext.broadcast(term_probs)

    def compute_sufficient_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_docs = 0
        log_theta_sum = np.zeros(topics)
        term_stats = np.zeros(term_probs_bc.value.T.shape)
        for batch in batches:
            init_gamma = init_gammas[batch["part"][0].as_py()]
            # Deduplicate documents sampled more than once, so that inference runs once for each.
            doc_ids = batch["number"].to_numpy()
            _, unique_rows, sample_counts = np.unique(
                doc_ids, return_index=True, return_counts=True
            )
            for rows, term_ids, counts in _iter_padded_blocks(
                batch.take(unique_rows), topics
            ):
                block_probs = term_probs_bc.value.take(term_ids, axis=0)
                log_theta = _dirichlet_expectation(
                    _run_e_step(block_probs, counts, prior, init_gamma)
                )
                theta = np.exp(log_theta)
                scaled = (
                    _scaled_counts(block_probs, counts, theta)
                    * sample_counts[rows, None]
                )
                for topic_stats, topic_theta in zip(term_stats, theta.T, strict=True):
                    np.add.at(
                        topic_stats,
                        term_ids.ravel(),
                        (scaled * topic_theta[:, None]).ravel(),
                    )
                num_docs += sample_counts[rows].sum()
                log_theta_sum += sample_counts[rows] @ log_theta
        sums = np.column_stack([np.full(topics, num_docs), log_theta_sum, term_stats])
        yield pa.record_batch({"topic": range(topics), "sums": list(sums)})

    sums_by_topic = (
        sample.mapInArrow(compute_sufficient_stats, "topic bigint, sums array<double>")
        .groupBy("topic")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
        )
        .toArrow()
    )
    term_probs_bc.destroy()
    sums = np.column_stack(sums_by_topic.sort_by("topic")["sums"].to_numpy())
    num_docs = sums[0, 0]
    log_theta_sum = sums[1]
    term_stats = sums[2:]
    if num_docs == 0:
        return model
    weights = (1 - learning_rate) * model.weights + learning_rate * (
        term_stats * term_probs + TOPIC_CONCENTRATION
    )
    new_prior = prior + learning_rate * _prior_newton_step(
        prior, log_theta_sum / num_docs
    )
    return TopicModel(weights, new_prior if (new_prior > 0).all() else prior)


def _iter_padded_blocks(
    batch: pa.RecordBatch, topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, term IDs and zero-padded counts for blocks of similar-length documents."""
    lengths = batch["slots"].value_lengths().to_numpy()
    term_ids, counts = (
        batch[name].flatten().to_numpy() for name in ("slots", "counts")
    )
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        columns = np.arange(lengths[remaining[0]])
        num_similar = np.count_nonzero(4 * lengths[remaining] >= len(columns))
        max_rows = max(1, _CELLS_PER_BLOCK // (len(columns) * topics))
        rows, remaining = np.split(remaining, [min(num_similar, max_rows)])
        is_term = columns < lengths[rows, None]
        indices = offsets[rows, None] + columns * is_term
        yield rows, term_ids[indices].astype(np.intp), np.where(
            is_term, counts[indices], 0.0
        )


def _run_e_step(
    term_probs: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    init_gamma: np.ndarray,
) -> np.ndarray:
    """Return each document's converged gamma: the prior plus its expected word count per topic."""
    final_gamma = np.empty((len(counts), len(prior)))
    rows, active = np.arange(len(counts)), np.full(len(counts), True)
    # Use one column per document so that summing over topics adds contiguous rows.
    gamma = np.tile(init_gamma[:, None], len(counts))
    while len(rows):
        exp_digammas = _exp_digamma(np.vstack([gamma, gamma.sum(axis=0)]))
        theta = exp_digammas[:-1] / exp_digammas[-1]
        prev_gamma = gamma
        scaled = _scaled_counts(term_probs, counts, theta.T.copy())
        gamma = theta * (scaled[:, None] @ term_probs)[:, 0].T + prior[:, None]
        converged = active & ~(
            np.abs(gamma - prev_gamma).sum(axis=0) > TOLERANCE * len(prior)
        )
        if not converged.any():
            continue
        final_gamma[rows[converged]] = gamma.T[converged]
        active &= ~converged
        # Dropping documents copies the block, so it only pays off once many have converged.
        if np.count_nonzero(active) < 0.7 * len(rows):
            gamma = gamma.compress(active, axis=1)
            rows, term_probs, counts, active = [
                x[active] for x in (rows, term_probs, counts, active)
            ]
    return final_gamma


def _scaled_counts(
    term_probs: np.ndarray, counts: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its probability under the document's topic proportions."""
    return counts / ((term_probs @ theta[:, :, None])[:, :, 0] + 1e-100)


def _prior_newton_step(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Return the Newton step that fits the Dirichlet prior to the mean log topic proportions."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log theta] for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 6) - _digamma_correction(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 6) * np.exp(-_digamma_correction(x))


def _digamma_correction(x: np.ndarray) -> np.ndarray:
    """Return ``log(x + 6) - digamma(x)``."""
    inverse = 1 / (x + 6)
    inverse_squared = inverse * inverse
    correction = 0.0
    for coefficient in _DIGAMMA_SERIES:
        correction += coefficient
        correction *= inverse_squared
    correction += 0.5 * inverse
    # The sum of 1 / (x + n) for n in 0..5, as a single fraction.
    prod = x * (x + 5)
    correction += (
        (2 * x + 5) * ((3 * prod + 20) * prod + 24) / (((prod + 10) * prod + 24) * prod)
    )
    return correction


def _trigamma(x: np.ndarray) -> np.ndarray:
    inverse = 1 / (x + 6)
    series = (
        inverse + inverse**2 / 2 + inverse**3 * np.polyval(_BERNOULLI[::-1], inverse**2)
    )
    return series + sum(1 / (x + n) ** 2 for n in range(6))


def _random_initial_weights(
    spark: SparkSession, seed: int, num_rows: int, size: int
) -> np.ndarray:
    """Sample Gamma-distributed weights near 1, one row per consecutive seed starting at ``seed``.

    Uses the same random generator as Spark ML, so that a given seed produces the same model.
    """
    distributions = spark._jvm.breeze.stats.distributions
    gamma_dist = distributions.Gamma
    rand_basis = distributions.RandBasis
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    # Py4J would pass a small seed as an int, which seeds the generator differently from a long.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    weights = []
    for row in range(num_rows):
        seed_words[0], seed_words[1] = (
            np.array([seed + row], ">i8").view(">i4").tolist()
        )
        samples = gamma_dist(
            100.0, 0.01, rand_basis(mersenne_twister(seed_words))
        ).sample(size)
        weights.append(samples.mkString(" ").split())
    return np.array(weights, float)
