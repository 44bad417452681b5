"""Tests for shuffling, partitioning and batching in the correlated ticker search."""

import re

import numpy as np

from quotefolio.learning import correlated_pairs as search
from quotefolio.schemas import QUOTES
from tests.building import make_df
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows
from tests.test_estimates import market


def test_plan_has_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        search.find_correlated_pairs(make_df(spark, QUOTES, market()[0]))
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "Join" not in plan


def test_pairs_are_independent_of_group_count(spark, monkeypatch):
    quotes = make_df(spark, QUOTES, market()[0])
    monkeypatch.setattr(search, "LEAST_GROUPS", 1)
    single_group_pairs = collect_sorted_rows(search.find_correlated_pairs(quotes))
    monkeypatch.setattr(search, "GROUP_CELLS", 1000)
    assert len(single_group_pairs) > 20
    assert_rows(search.find_correlated_pairs(quotes), single_group_pairs)


def test_large_buckets_yield_each_candidate_pair_once_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(search, "MEETINGS_AT_ONCE", 5000)
    buckets = np.random.default_rng(0).integers(0, 3, (4, 500))
    batches = list(
        search._iter_candidate_pairs(
            iter(buckets), 4, np.arange(245), np.arange(245, 500)
        )
    )
    collision_mask = (buckets[:, :245, None] == buckets[:, None, 245:]).any(axis=0)
    assert np.array_equal(np.hstack(batches).T, np.argwhere(collision_mask) + [0, 245])
    assert max(len(left_indices) for left_indices, _ in batches) < 5000
