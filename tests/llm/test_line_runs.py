"""Tests for the suffix array and line deduplication, checked against brute-force references."""

import os
import random

import pytest

from quotefolio.llm import queries
from quotefolio.llm.line_runs import remove_repeated_lines
from quotefolio.llm.suffix_array import longest_earlier_repeats, build_suffix_array
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

RESULT_COLUMNS = ["doc_id", "n_lines", "removed_runs", "clean_text"]


def test_suffix_array_is_sorted_and_lcp_intervals_identify_earlier_repeats(spark):
    rng = random.Random(1)
    sequences = [rng.choices([-1, 5], [1, 3], k=rng.randint(1, 16)) for _ in range(40)]
    elements, suffixes = [], {}
    for sequence_id, sequence in enumerate([*sequences, *[[5] * 15] * 3]):
        for offset, symbol in enumerate(sequence):
            elements.append(
                (100 * sequence_id + offset, symbol, offset, len(sequence) - offset)
            )
            suffixes[100 * sequence_id + offset] = sequence[offset:]

    def common_prefix_length(left, right):
        return len(os.path.commonprefix([left, right]))

    schema = "at long, symbol long, before int, room int"
    suffix_array_df = build_suffix_array(spark.createDataFrame(elements, schema))
    indexes, starts, lcps = zip(*sorted(suffix_array_df.collect()), strict=True)
    ordered_suffixes = [suffixes[pos] for pos in starts]
    assert indexes == tuple(range(len(elements)))
    assert ordered_suffixes == sorted(suffixes.values())
    assert lcps == tuple(
        map(common_prefix_length, ordered_suffixes, [[], *ordered_suffixes])
    )

    repeat_lengths = {
        pos: max(
            (
                common_prefix_length(suffix, suffixes[other_pos])
                for other_pos in suffixes
                if other_pos < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    for chunk_rows in (9, 1000):
        result = longest_earlier_repeats(suffix_array_df, chunk_rows)
        assert_same_rows(result, [row for row in repeat_lengths.items() if row[1]])


def test_removes_short_line_only_within_longer_repeated_run(spark):
    rows = [
        (1, "long line\nok\nend"),
        (2, "ok\nnew\nlong line\nok"),
        (3, "other line\nother line"),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), min_chars=5).select(
            RESULT_COLUMNS
        ),
        [
            (1, 3, [], "long line\nok\nend"),
            (2, 4, [{"start": 2, "end": 4}], "ok\nnew"),
            (3, 2, [{"start": 1, "end": 2}], "other line"),
        ],
    )


@pytest.mark.parametrize("min_lines, min_chars", [(1, 30), (3, 0)])
def test_frequent_lines_and_duplicate_documents_match_brute_force(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["", "é", *(generate_text(i, i) for i in range(1, 9))]
    rows = [
        (
            i,
            "\n".join(
                [lines[9], *rng.choices([*lines, generate_text(-i, 4)], k=i % 8)]
            ),
        )
        for i in range(120)
    ]
    rows += [(-i, rows[7][1]) for i in range(1, 60)]
    result = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        without_repeated_lines(rows, min_lines, min_chars),
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result = remove_repeated_lines(documents(spark, rows, "removed_runs", "line", "at"))
    assert_same_rows(result.select(RESULT_COLUMNS), without_repeated_lines(rows, 1, 20))
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, "nothing here\nrepeats")]])
def test_handles_tables_without_repeated_lines(spark, rows):
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(result.select(RESULT_COLUMNS), without_repeated_lines(rows, 1, 20))


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_lines, sum(run["end"] - run["start"] for run in runs), runs, text)
        for doc_id, n_lines, runs, text in without_repeated_lines(rows, 1, 20)
    ]
    assert_same_rows(queries.repeated_lines(spark, sample_folder), expected)
