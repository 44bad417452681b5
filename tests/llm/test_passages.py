"""Tests for passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotefolio.llm import queries, radix
from quotefolio.llm.passages import remove_repeated_passages
from tests.comparing import get_physical_plan
from tests.llm.brute_force import without_repeated_passages
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

REPETITIVE_BYTES = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9])).map(
    b"".join
)


@given(REPETITIVE_BYTES, st.integers(1, 20))
def test_radix_sort_orders_suffixes_by_fixed_width_prefix(data, width):
    starts = np.arange(max(len(data) - width + 1, 0))
    sorted_starts, group_offsets = radix.sort_windows(data, starts, width)
    windows = [data[start : start + width] for start in sorted_starts]
    assert sorted(sorted_starts) == list(starts)
    assert windows == sorted(windows)
    assert [windows[offset] for offset in group_offsets] == sorted(set(windows))


def test_removes_only_passages_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcd-abcd"),
        (2, "xabcdyabcz"),
        (3, "ab"),
        (4, "cd"),
        (5, "cdyabcd-a"),
        (6, "abc"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width=4),
        [
            (1, 9, [], b"abcd-abcd"),
            (2, 10, [{"start": 1, "end": 5}], b"xyabcz"),
            (3, 2, [], b"ab"),
            (4, 2, [], b"cd"),
            (5, 9, [{"start": 0, "end": 9}], b""),
            (6, 3, [], b"abc"),
        ],
    )


@pytest.mark.parametrize(
    "width, block_bytes", [(1, 5000), (9, 3000), (50, 2000), (50, 1 << 22)]
)
def test_duplicates_boilerplate_and_periodic_text_match_brute_force(
    spark, width, block_bytes
):
    rng = random.Random(width)
    passages = [generate_text(seed, rng.randint(1, 25)) for seed in range(25)] + [
        "ha " * 70,
        "é" * 60,
    ]
    rows = [
        (
            rng.randrange(300),
            "".join([generate_text(seed, 3), *rng.choices(passages, k=3), passages[0]]),
        )
        for seed in range(100, 250)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(75)]
    result = remove_repeated_passages(documents(spark, rows), width, block_bytes)
    assert_same_rows(result, without_repeated_passages(rows, width))


def test_preserves_row_count_for_heavily_duplicated_row(spark):
    rows = [(1, generate_text("hot", 12)), (3, generate_text("hot", 30))] + [
        (2, generate_text("hot", 20))
    ] * 10_500
    result = remove_repeated_passages(documents(spark, rows), block_bytes=200_000)
    assert_same_rows(result, without_repeated_passages(rows, 50))


def test_document_text_is_shuffled_only_once(spark, sample_folder):
    result = queries.repeated_passages(spark, sample_folder)
    result.collect()
    assert (
        len(
            re.findall(
                r"^\(\d+\) ReusedExchange", get_physical_plan(result), re.MULTILINE
            )
        )
        == 2
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result = remove_repeated_passages(
        documents(spark, rows, "kept"), block_bytes=100_000
    )
    assert_same_rows(result, without_repeated_passages(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(result, without_repeated_passages(rows, 50))


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in without_repeated_passages(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)
