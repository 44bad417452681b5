"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotefolio.llm import queries
from quotefolio.llm.minhash import MinHash
from quotefolio.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quotefolio.llm.words import SPACE_SEPARATED, hash_words
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]
TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"A", b"\0", b" ", b"\n", b"abcdefg", b"\xc3\xa9"]
)


def edited(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map(b"".join), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(texts, SPACE_SEPARATED)
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_signature_match_counts_follow_binomial_distribution():
    minhash = MinHash(shingle_words=1)
    match_counts = []
    for pair_id in range(1000):
        words = [f"{pair_id}-{index}" for index in range(40)]
        texts = pa.array([" ".join(words[:35]), " ".join(words[5:])]).cast(pa.binary())
        left_signature, right_signature = map(
            minhash.tokens, minhash.shingle_sets(texts)
        )
        match_counts.append(np.count_nonzero(left_signature == right_signature))
    assert np.mean(match_counts) == pytest.approx(128 * 0.75, abs=0.6)
    assert np.var(match_counts) == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert min(match_counts) >= minhash.min_matches


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text("chain", 30).split()
    rows = [
        (5, words[:13]),
        (4, words[:16]),
        (3, words[:20]),
        (2, words[:26]),
        (1, words[:2]),
    ]
    rows = [(doc_id, " ".join(prefix)) for doc_id, prefix in rows] + [
        (6, "\t".join(words[:2]).upper())
    ]
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)).select(RESULT_COLUMNS),
        [
            (1, 1, 1, True),
            (2, 22, 2, True),
            (3, 16, 3, True),
            (4, 12, 3, False),
            (5, 9, 3, False),
            (6, 1, 1, False),
        ],
    )


@pytest.mark.parametrize("block_weight", [4000, 500_000])
def test_large_groups_with_outliers_match_brute_force(spark, block_weight):
    rng = random.Random(3)
    texts = [
        edited(generate_text("hot", 120), rng.randint(1, 4), rng) for _ in range(150)
    ]
    texts += [generate_text("drift", 100)]
    for _ in range(40):
        texts.append(edited(texts[-1], rng.randint(1, 3), rng))
    texts += [
        generate_text("boilerplate", 80) + " " + generate_text(i, 5 + i)
        for i in range(30)
    ]
    texts += [generate_text("copy", 20)] * 100
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    result = group_near_duplicates(documents(spark, rows), block_weight=block_weight)
    assert_same_rows(result.select(RESULT_COLUMNS), find_near_duplicate_groups(rows))


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result = group_near_duplicates(
        documents(spark, rows, "kept", "n_shingles"), MinHash(3, 0.5)
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS), find_near_duplicate_groups(rows, 3, 50)
    )
    assert_extra_columns_preserved(result)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("twice", 50)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    result = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", "text"), [(2, text), (4, None), (5, ""), (6, "")]
    )
    assert_extra_columns_preserved(result)


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    result = queries.near_duplicate_groups(spark, sample_folder)
    assert_same_rows(result, find_near_duplicate_groups(rows))
