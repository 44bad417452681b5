"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotefolio.llm import queries
from quotefolio.llm.automaton import build_automaton
from quotefolio.llm.decontamination import decontaminate
from tests.comparing import get_physical_plan
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "spans", "item_ids"]
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.lists(st.tuples(WORDS, st.integers(1, 5)), max_size=5), WORDS)
def test_automaton_finds_all_matching_ngrams(items, text):
    automaton = build_automaton(
        [(item_id, *item) for item_id, item in enumerate(items)]
    )
    actual = {
        (end, item_id)
        for end, size, state in automaton.matches(text)
        for item_id in automaton.windows[state][size]
    }
    assert actual == {
        (end, item_id)
        for item_id, (words, size) in enumerate(items)
        for end in range(size, len(text) + 1)
        if b"".join(text[end - size : end]) in b"".join(words)
    }
    assert len(automaton.moves) <= 2 * sum(len(words) for words, _ in items) + 1


def test_removes_long_overlaps_and_fully_matched_short_items(spark):
    items = [(10, "one two three four five"), (9, "Red, green!"), (8, "...")]
    rows = [
        (1, "Say TWO-three, four. Stop; red green"),
        (2, "one two. Red or green"),
        (3, None),
    ]
    result = decontaminate(documents(spark, rows), benchmark(spark, items), min_words=3)
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "clean_text"),
        [
            (1, 7, 5, ["10", "9"], "Say . Stop; "),
            (2, 5, 0, [], rows[1][1]),
            (3, 0, 0, [], None),
        ],
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "min_coverage, automaton_bytes", [(1, 1 << 20), (0.5, 1 << 20), (1, 200)]
)
def test_overlapping_items_match_brute_force(spark, min_coverage, automaton_bytes):
    items = [
        (item_id, generate_text(("item", item_id), 3 + item_id, vocabulary=4))
        for item_id in range(14)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 5 * doc_id, vocabulary=5))
        for doc_id in range(60)
    ]
    result = decontaminate(
        documents(spark, rows),
        benchmark(spark, items),
        5,
        min_coverage,
        automaton_bytes,
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS), find_benchmark_hits(rows, items, 5, min_coverage)
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_handles_edge_case_rows(spark, automaton_bytes):
    rows = make_edge_case_documents()
    items = [
        (1, generate_text("shared", 12)),
        (1, generate_text("shared", 12)),
        (1, "é"),
        (2, None),
        (3, ""),
    ]
    items += [(None, generate_text(1999, 30))]
    docs = documents(spark, rows, "spans", "n_hit")
    result = decontaminate(
        docs, benchmark(spark, items), automaton_bytes=automaton_bytes
    )
    assert_same_rows(result.select(RESULT_COLUMNS), find_benchmark_hits(rows, items))
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    result = decontaminate(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result.select(RESULT_COLUMNS), find_benchmark_hits(rows, items))


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    items = read_sample_rows(sample_folder, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, ids in find_benchmark_hits(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_folder), expected)
