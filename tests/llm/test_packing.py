"""Tests for length bucketing against exhaustive search, and round-trip tests for batch packing."""

import collections
import itertools
from bisect import bisect_left

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotefolio.llm import queries
from quotefolio.llm.frames import text_bytes
from quotefolio.llm.packing import fill_batches, optimal_boundaries, plan_batches
from quotefolio.llm.tokens import Tokenizer
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

HISTOGRAMS = st.dictionaries(
    st.integers(1, 30), st.integers(1, 50), min_size=1, max_size=9
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def padded_size(histogram, boundaries):
    return sum(
        n * boundaries[bisect_left(boundaries, size)] for size, n in histogram.items()
    )


def assert_full_batches(plan, token_budget):
    batches = collections.defaultdict(list)
    for row in plan.filter("n_tokens > 0").collect():
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for rows in batches.values():
        [(bucket, length)] = {(row.bucket, row.padded_length) for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert max(row.n_tokens for row in rows) <= length <= token_budget // len(rows)
        partial_batch_buckets += [bucket] * (len(rows) < token_budget // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


@given(HISTOGRAMS, st.integers(1, 4))
def test_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_boundaries_reflect_length_frequencies():
    assert optimal_boundaries({1: 1, 2: 100, 3: 1, 9: 1, 10: 1}, 2) == [2, 10]
    assert optimal_boundaries({}, 3) == []


def test_per_word_token_count_matches_full_text_encoding(spark, tokenizer):
    fragments = [" ", "\n", "\x1c", "\xa0", "a", "'s", "7", "!"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)] + [
        "<|endoftext|>"
    ]
    counts_df = documents(spark, enumerate(texts)).select(
        "text", tokenizer.token_count(text_bytes())
    )
    encode = tokenizer.encoding().encode_ordinary
    assert_same_rows(counts_df, [(text, len(encode(text))) for text in texts])


def test_tokenizer_round_trips_long_runs_without_spaces(spark, tokenizer):
    text = "é" + "a" * 1_000_000 + "\n" * 100_000 + " end"
    columns = tokenizer.token_ids(text_bytes()), tokenizer.token_count(text_bytes())
    ids, count = (
        documents(spark, [(1, text)]).select(column).first()[0] for column in columns
    )
    assert len(ids) == count
    assert tokenizer.encoding().decode(ids) == text


def test_edge_case_batches_contain_each_token_exactly_once(spark, tokenizer):
    rows = make_edge_case_documents() + [
        (100 + i, generate_text(i, i % 40)) for i in range(200)
    ]
    docs = documents(spark, rows, "bucket", "n_tokens")
    plan = plan_batches(docs, tokenizer, max_length=64, buckets=4, token_budget=256)
    assert_full_batches(plan, 256)
    assert_same_rows(
        plan.filter("n_tokens = 0").select("doc_id", "batch_id"),
        [(doc_id, None) for doc_id, text in rows if not text],
    )

    encode = tokenizer.encoding().encode_ordinary
    expected = []
    actual = []
    for doc_id, text in rows:
        expected += [
            (doc_id, chunk) for chunk in itertools.batched(encode(text or ""), 64)
        ]
    for batch in fill_batches(docs, plan, tokenizer, pad_id=-1).collect():
        assert len(set(map(len, batch.input_ids))) == 1
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert set(ids[length:]) <= {-1}
            actual.append((doc_id, tuple(ids[:length])))
    assert collections.Counter(actual) == collections.Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tokenizer, rows):
    assert plan_batches(documents(spark, rows), tokenizer).count() == len(rows)


def test_query_packs_all_sample_data_with_low_padding_overhead(
    spark, tokenizer, sample_folder
):
    encode = tokenizer.encoding().encode_ordinary
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    plan = queries.length_batches(spark, sample_folder)
    assert_same_rows(
        plan.groupBy("doc_id").sum("n_tokens"),
        [(doc_id, len(encode(text))) for doc_id, text in rows],
    )
    assert_full_batches(plan, 32_768)
    total_tokens, padded_tokens = (
        plan.groupBy().sum("n_tokens", "padded_length").first()
    )
    assert padded_tokens < 1.08 * total_tokens
