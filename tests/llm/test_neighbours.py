"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from quotefolio.llm import queries
from quotefolio.llm.forest import LSHForest, Query, compute_lsh_hashes
from quotefolio.llm.neighbours import build_index, nearest_neighbours
from tests.comparing import assert_rows
from tests.llm.corpus import read_sample_rows


def vectors(spark, rows):
    schema = "vec_id long, embedding array<double>, shard string, index string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def find_exact_neighbours(rows, query_rows, k):
    neighbours = []
    for query_id, query in query_rows:
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def assert_recall(result, expected):
    distances = {(query_id, vec_id): dist for query_id, _, vec_id, dist in expected}
    actual = result.collect()
    true_positives = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(expected)
    assert len(true_positives) >= 0.9 * len(expected)
    assert all(
        math.isclose(row.score, distances[row.query_id, row.vec_id])
        for row in true_positives
    )


def test_search_finds_clustered_vectors_without_full_scan():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 32)), 20, 0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    scanned_row_counts = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            scanned_row_counts.append(len(indices))
            return np.asarray(self)[indices]

    ids = np.arange(4000)
    hashes = compute_lsh_hashes(points, trees=32, seed=0)
    forest = LSHForest(ids, points, hashes)
    forest.vectors = points.view(AccessTrackingArray)
    query_batch = [
        Query(query_id, points[query_id], hashes[query_id], math.inf)
        for query_id in ids[::100]
    ]
    results = forest.search(query_batch, k=10, recall=0.95)
    assert [set(neighbour_ids // 20) for neighbour_ids, _ in results] == [
        {query_id // 20} for query_id in ids[::100]
    ]
    assert sum(scanned_row_counts) < 0.02 * 40 * 4000

    scanned_row_counts.clear()
    outlier = rng.normal(size=(1, 32))
    list(
        forest.search(
            [Query(-1, outlier[0], compute_lsh_hashes(outlier, 32, 0)[0], 1.6)],
            10,
            0.95,
        )
    )
    assert sum(scanned_row_counts) < 0.03 * 4000


@pytest.mark.parametrize("norm_spread, shift", [(0, 0), (1, 0), (0, 50)])
def test_recall_across_shards_is_robust_to_scale_and_shift(spark, norm_spread, shift):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(1500, 24)) * rng.lognormal(0, norm_spread, (1500, 1)) + shift
    )
    rows = list(enumerate(points.tolist()))
    index = build_index(vectors(spark, rows), shard_rows=400)
    result = nearest_neighbours(index, vectors(spark, rows[::50]), block_rows=8)
    assert_recall(result, find_exact_neighbours(rows, rows[::50], 10))


def test_identical_vectors_shard_evenly_and_break_ties_by_id(spark):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(300, 0, -1)]
    index = build_index(vectors(spark, rows), shard_rows=50)
    assert (
        index.rows.groupBy("shard").count().toArrow()["count"].to_pylist() == [50] * 6
    )
    result = nearest_neighbours(index, vectors(spark, rows[-2:]), k=3)
    assert_rows(result, find_exact_neighbours(rows, rows[-2:], 3))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [-1e30, 2.0]),
        (4, [1.0] * 3),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
    ]
    invalid_rows += [(9, [math.nan, 1.0]), (10, [1.0, -math.inf])]
    df = vectors(spark, valid_rows + invalid_rows)
    assert_rows(
        nearest_neighbours(build_index(df), df),
        find_exact_neighbours(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize("indexed, asked", [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_index_or_query_set_returns_no_rows(spark, indexed, asked):
    assert nearest_neighbours(
        build_index(vectors(spark, indexed)), vectors(spark, asked)
    ).isEmpty()


def test_query_meets_recall_target_on_sample_data(spark, test_data):
    rows = read_sample_rows(test_data / "sf0.1", "embeddings", "vec_id", "embedding")
    result = queries.nearest_vectors(spark, str(test_data / "sf0.1"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_recall(
        result,
        find_exact_neighbours(rows, [row for row in rows if row[0] % 100 == 0], 10),
    )
