"""Interpolated Kneser-Ney bigram models for two classes, with backoff to shared counts.

Within a class, a bigram's discounted count backs off to its second symbol's continuation count in
that class. That in turn backs off to the continuation count over both classes, so symbols that are
rare in a class get a similar probability under either model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quotefolio.llm.arrays import search_sorted_exact

CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class ClassModels:
    """Model parameters with one row per class. A bigram's id is ``context * symbols + symbol``."""

    pairs: np.ndarray
    # Discounted probability of each bigram given its context.
    shares: np.ndarray
    # Backoff weight of each context.
    left_over: np.ndarray
    # Continuation probability of each symbol.
    continuation: np.ndarray

    def chances(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given its context, per class."""
        probs = self.left_over[:, contexts] * self.continuation[:, symbols]
        indices = search_sorted_exact(
            self.pairs, contexts * self.continuation.shape[1] + symbols
        )
        probs[:, indices >= 0] += self.shares[:, indices[indices >= 0]]
        return probs


def estimate_models(
    counts: DataFrame, symbols: int, discount: float, max_pairs: int
) -> ClassModels:
    """Fit the models from per-class counts, with one row per observed ``(context, symbol)``.

    Totals and continuation counts use all bigrams. Only the ``max_pairs`` most frequent are stored;
    the probability mass of pruned bigrams is added to their context's backoff weight.
    """

    def aggregate_by(key: str, agg_exprs: list[Column]) -> np.ndarray:
        table = counts.groupBy(key).agg(*agg_exprs).toArrow()
        dense = np.zeros((len(agg_exprs), symbols))
        dense[:, table[key].to_numpy()] = [
            column.to_numpy() for column in table.columns[1:]
        ]
        return dense

    totals = aggregate_by("context", [F.sum(name) for name in CLASSES])
    continuation_exprs = [count_if(col(name) > 0) for name in CLASSES]
    *class_counts, shared_counts = aggregate_by(
        "symbol", [*continuation_exprs, count("*")]
    )
    class_probs = _discounted_probabilities(
        np.array(class_counts), np.sum(class_counts, axis=1, keepdims=True), discount
    )
    shared_probs = (shared_counts + 1) / (shared_counts.sum() + symbols)
    continuation = (
        class_probs + (1 - class_probs.sum(axis=1, keepdims=True)) * shared_probs
    )

    encoded = counts.select(
        (col("context") * symbols + col("symbol")).alias("pair"), *CLASSES
    )
    top_pairs = encoded.orderBy(sum(map(col, CLASSES)).desc(), "pair").limit(max_pairs)
    pairs, *pair_counts = (
        column.to_numpy() for column in top_pairs.toArrow().sort_by("pair").columns
    )
    pair_probs = _discounted_probabilities(
        np.array(pair_counts), totals[:, pairs // symbols], discount
    )
    backoff_weights = 1.0 - np.array(
        [np.bincount(pairs // symbols, probs, symbols) for probs in pair_probs]
    )
    return ClassModels(pairs, pair_probs, backoff_weights, continuation)


def _discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    return np.maximum(counts - discount, 0) / np.maximum(totals, 1)
