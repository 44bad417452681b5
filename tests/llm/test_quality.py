"""Tests for ordinal regression parameter recovery and quality grading on held-out documents."""

import random

import numpy as np
import pytest

from quotefolio.llm import queries
from quotefolio.llm.ordinal import SparseRows, fit_cumulative_link
from quotefolio.llm.quality import fit_quality_model, grade_quality
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

RESULT_COLUMNS = ["expected_grade", "tail_probability", "kept"]


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def make_graded_text(seed, grade):
    """Generate synthetic text for a grade from 1 to 4; lower grades have more corrupted words."""
    rng = random.Random(seed)
    words = generate_text(seed, 200).split()
    return " ".join(word + "###" * (rng.random() < (4 - grade) / 3) for word in words)


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.5]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = SparseRows(np.full(20_000, 2), np.tile([0, 1], 20_000), features.ravel())
    fitted_params = fit_cumulative_link([rows], levels, width=2, penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_predicts_grades_for_held_out_documents(spark):
    grades = {doc_id: doc_id % 4 + 1 for doc_id in range(400)}
    docs = documents(
        spark, [(n, make_graded_text(n, grade)) for n, grade in grades.items()]
    )
    model = fit_quality_model(
        docs, make_ratings_df(spark, list(grades.items())[:300]), max_rows=250
    )
    assert np.all(np.diff(model.thresholds) > 0)
    graded_df = grade_quality(docs.filter("doc_id >= 300"), model, min_grade=3)
    rows = graded_df.collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in rows]) < 0.15
    )
    assert all(row.kept == (grades[row.doc_id] >= 3) for row in rows)
    assert "Exchange" not in get_physical_plan(graded_df)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + [
        (100 + i, make_graded_text(i, 1)) for i in range(5)
    ]
    ratings = [
        (5, 1),
        (5, 2),
        (-7, 2),
        (1, 2),
        (None, 0),
        (6, None),
        (999, 7),
        (100, 1),
        (101, 1),
    ]
    docs = documents(spark, rows, "kept", "grade")
    model = fit_quality_model(docs, make_ratings_df(spark, ratings))
    assert model.grades.tolist() == [1, 2]
    result = grade_quality(docs, model, min_grade=2)
    predictions = {
        text: values
        for text, *values in result.select("text", *RESULT_COLUMNS).collect()
    }
    assert result.select("text", *RESULT_COLUMNS).distinct().count() == len(predictions)
    assert result.count() == len(rows)
    assert (
        predictions[None]
        == predictions[""]
        == predictions[" \n\t\n"]
        == [1.0, 0.0, False]
    )
    assert predictions[dict(rows)[8]][-1] and not predictions[dict(rows)[104]][-1]
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    "rated, expected",
    [([], (None, None, True)), ([(1, 3)], (3, 1, True)), ([(1, 1)], (1, 0, False))],
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, rated, expected):
    docs = documents(spark, [(1, "some words"), (2, "others")])
    model = fit_quality_model(docs, make_ratings_df(spark, rated))
    assert (
        grade_quality(docs, model, min_grade=2).select(RESULT_COLUMNS).collect()
        == [expected] * 2
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert grade_quality(
        docs, fit_quality_model(docs, make_ratings_df(spark, [(1, 1)])), 1
    ).isEmpty()


def test_query_meets_accuracy_target_on_held_out_labels(spark, sample_folder):
    labels = dict(read_sample_rows(sample_folder, "labels", "doc_id", "quality"))
    rows = queries.quality_grades(spark, sample_folder).filter("held_out").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        >= 0.95
    )
