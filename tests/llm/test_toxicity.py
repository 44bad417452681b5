"""Tests for Kneser-Ney models against hand-computed values and toxicity scores on held-out data."""

import itertools
import random

import numpy as np
import pytest

from quotefolio.llm import queries
from quotefolio.llm.kneser_ney import estimate_models
from quotefolio.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

COUNTS = [(0, 1, 3, 0), (0, 2, 1, 2), (1, 2, 1, 0)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def build_models(spark, max_pairs):
    counts_df = spark.createDataFrame(
        COUNTS, "context long, symbol long, ordinary long, toxic long"
    )
    return estimate_models(counts_df, symbols=3, discount=0.5, max_pairs=max_pairs)


def make_text_with_expressions(seed, *expressions):
    words = generate_text(seed, 60, vocabulary=300).split()
    for expression in expressions * 2:
        words.insert(
            random.Random(f"{seed}{len(words)}").randrange(len(words)), expression
        )
    return " ".join(words)


def test_probabilities_match_hand_computed_values(spark):
    non_toxic_probs, toxic_probs = build_models(spark, 10).chances(
        np.array([0, 2]), np.array([1, 1])
    )
    base_prob = (1 + 1) / (3 + 3)
    continuation_prob = 0.5 / 3 + (2 * 0.5 / 3) * base_prob
    assert non_toxic_probs == pytest.approx(
        [2.5 / 4 + (2 * 0.5 / 4) * continuation_prob, continuation_prob]
    )
    assert toxic_probs == pytest.approx([(0.5 / 2) * 0.5 * base_prob, 0.5 * base_prob])


@pytest.mark.parametrize("max_pairs", [1, 10])
def test_probabilities_are_positive_and_sum_to_one_per_context(spark, max_pairs):
    contexts, symbols = np.array(list(itertools.product(range(3), repeat=2))).T
    probs = build_models(spark, max_pairs).chances(contexts, symbols)
    assert probs.min() > 0
    assert probs.reshape(6, 3).sum(axis=1) == pytest.approx([1] * 6)


def test_distinguishes_toxic_phrase_by_word_order(spark):
    # "Soggy biscuit" is an insult made up for this test.
    texts = [
        make_text_with_expressions(n, "biscuit soggy" if n % 4 else "Soggy biscuit")
        for n in range(400)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    )
    rows = score_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert np.mean([(row.score > 0.5) == (row.doc_id % 4 == 0) for row in rows]) >= 0.97


def test_unseen_inflection_backs_off_to_stem(spark):
    # "Snarg" with any suffix is an insult made up for this test. No two texts share a suffix.
    texts = [
        make_text_with_expressions(
            n, "snarg" if n % 4 else f"snarg{generate_text(n, 1)}{n}"
        )
        for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    )
    rows = score_toxicity(docs.filter("doc_id >= 120"), model).collect()
    assert {row.doc_id for row in rows if row.score >= 0.3} == set(range(120, 200, 4))


def test_handles_edge_case_rows(spark):
    # "Grumbleworm" is an insult made up for this test.
    rows = make_edge_case_documents()
    rows += [
        (100 + n, make_text_with_expressions(n, *["grumbleworm"] * (n % 2)))
        for n in range(41)
    ]
    label_rows = [(100 + n, n % 2) for n in range(39)] + [
        (101, 0),
        (None, 1),
        (1, 0),
        (5, 0),
        (6, None),
    ]
    docs = documents(spark, rows, "score", "toxic")
    result = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, label_rows)))
    scores = dict(result.select("text", "score").collect())
    assert result.select("text", "score").distinct().count() == len(scores)
    assert result.count() == len(rows)
    assert scores[None] == scores[""] == scores[" \n\t\n"] == 0
    assert 0 <= scores[dict(rows)[8]] < 0.3
    assert scores[dict(rows)[140]] < 0.3 < scores[dict(rows)[139]] <= 1
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("known, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(1, "some words"), (2, "others")])
    model = fit_toxicity_model(docs, labels(spark, known))
    assert score_toxicity(docs, model).select("score").collect() == [(score,)] * 2


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_query_meets_recall_and_precision_targets_on_held_out_labels(spark, test_data):
    labels_by_id = dict(
        read_sample_rows(test_data / "sf0.1", "labels", "doc_id", "toxic")
    )
    rows = (
        queries.toxicity_scores(spark, str(test_data / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in labels_by_id
    ]
    y_true, y_pred = np.array(outcomes).T
    assert y_pred[y_true == 1].mean() >= 0.93
    assert y_true[y_pred == 1].mean() >= 0.85
