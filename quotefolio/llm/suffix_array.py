"""Distributed suffix arrays by prefix doubling, and repeat detection by longest common prefix (LCP).

The input is a set of sequences, with one row per element:

- ``at``: a position that orders all elements and increments by one within a sequence;
- ``symbol``: the element's value, as a long;
- ``before``: the number of preceding elements in the sequence;
- ``room``: the number of remaining elements in the sequence, including this one.

No step requires all suffixes with a common prefix to fit in one task, regardless of skew.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    element_at,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    zip_with,
)

from quotefolio.llm.arrays import run_start_mask
from quotefolio.llm.frames import join_skewed, materialize
from quotefolio.operators.numbering import add_row_index

_SWEEP_SCHEMA = (
    "chunk long, index long, at long, lcp long, repeated long, unsettled boolean"
)


def rank_distinct(distinct_df: DataFrame, rank_col: str) -> DataFrame:
    """Rank distinct rows in ascending order, with gaps. Ranks are stable across task retries."""
    return distinct_df.orderBy(*distinct_df.columns).withColumn(
        rank_col, monotonically_increasing_id()
    )


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Return each suffix's zero-based sort ``index``, start position ``at``, and ``lcp``.

    ``lcp`` is the length of the longest common prefix with the previous suffix in sort order.
    """
    suffixes = _rank_by_prefix_doubling(elements)
    sorted_df = add_row_index(
        suffixes.withColumn("symbol", col("ranks")[0]), "symbol", "ranks", "at"
    )
    previous_df = sorted_df.select(
        (col("index") + 1).alias("index"),
        *[col(name).alias(f"other_{name}") for name in suffixes.columns],
    )
    pairs = sorted_df.join(previous_df, "index", "left").withColumn(
        "lcp", lit(0).cast("long")
    )
    return _compute_lcp(pairs, sorted_df.select(suffixes.columns))


def longest_earlier_repeats(
    suffix_array: DataFrame, chunk_rows: int = 1 << 16
) -> DataFrame:
    """Find the longest prefix of each suffix that also starts at an earlier position.

    Returns ``at`` and the prefix length ``repeated``, omitting suffixes with no such prefix.

    Suffixes with a common prefix form an LCP interval, in which all but the earliest are repeats.
    Each task scans one chunk of the suffix array for these intervals. If an interval reaches a
    chunk boundary, only its earliest suffix is unresolved. These few rows are merged into
    progressively wider chunks until a single chunk covers the whole array.
    """
    fan_in = max(2, int(chunk_rows**0.5))
    max_chunk_id = suffix_array.count() // chunk_rows
    pending_df = suffix_array.withColumns(
        {
            "chunk": _int_divide(col("index"), chunk_rows),
            "repeated": lit(0).cast("long"),
        }
    )
    resolved_dfs = []
    while max_chunk_id:
        scanned_df = materialize(
            pending_df.groupBy("chunk").applyInArrow(_sweep_chunk, _SWEEP_SCHEMA),
            "sweep",
        )
        resolved_dfs.append(scanned_df.filter(~col("unsettled")))
        pending_df = scanned_df.filter("unsettled").withColumn(
            "chunk", _int_divide(col("chunk"), fan_in)
        )
        max_chunk_id //= fan_in
    resolved_dfs.append(
        pending_df.groupBy("chunk").applyInArrow(_sweep_chunk, _SWEEP_SCHEMA)
    )
    return _union_all(resolved_dfs).filter(col("repeated") > 0).select("at", "repeated")


def _rank_by_prefix_doubling(elements: DataFrame) -> DataFrame:
    """Return ``at``, ``room`` and the ``ranks`` of each suffix's first 1, 2, 4, ... symbols.

    Each doubled prefix is ranked by the ranks of its two halves. A suffix leaves the working set
    once it is fully ranked and cannot be the second half of another, so later iterations process
    only long sequences. Rank arrays sort in the same order as their suffixes. The current prefix
    length is stored in the ``reach`` column so that all iterations reuse the same generated code.
    """
    max_length = elements.agg(F.max("room")).first()[0] or 1
    prefix_len = col("reach")
    suffix_len = col("room")
    current_df = elements.select(
        "at",
        "before",
        suffix_len,
        array("symbol").alias("ranks"),
        lit(1).cast("long").alias("reach"),
    )
    completed_dfs = [current_df.filter(suffix_len == 1)]
    for _ in range((max_length - 1).bit_length()):
        second_halves = current_df.filter(col("before") >= prefix_len).select(
            (col("at") - prefix_len).alias("at"), col("ranks").alias("second")
        )
        rank_pairs = current_df.filter(suffix_len > prefix_len).join(
            second_halves, "at"
        )
        rank_pairs = rank_pairs.withColumn("first", element_at("ranks", -1))
        rank_lookup = rank_distinct(
            rank_pairs.select("first", "second").distinct(), "rank"
        )
        ranked_df = join_skewed(rank_pairs, rank_lookup, ["first", "second"])
        ranked_df = ranked_df.withColumn("ranks", array_append("ranks", col("rank")))
        carryover_df = current_df.filter(
            (suffix_len <= prefix_len) & (col("before") >= 2 * prefix_len)
        )
        next_df = ranked_df.select(current_df.columns).union(carryover_df)
        current_df = materialize(next_df.withColumn("reach", 2 * prefix_len), "ranks")
        completed_dfs.append(
            current_df.filter(
                (suffix_len <= prefix_len) & (suffix_len > shiftright(prefix_len, 1))
            )
        )
    return _union_all(completed_dfs).select("at", "room", "ranks")


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute each pair's LCP by repeatedly skipping the longest prefix with matching ranks.

    Each step is less than half as long as the previous one, and most pairs need only one step.
    """
    rank_matches = zip_with(
        "ranks", "other_ranks", lambda left, right: left.eqNullSafe(right)
    )
    matched_levels = coalesce(array_position(rank_matches, False) - 1, lit(0))
    is_identical = col("ranks").eqNullSafe(col("other_ranks"))
    step = when(is_identical, col("room")).otherwise(
        floor(F.pow(2, matched_levels - 1))
    )
    should_continue = (matched_levels > 1) & (step < least("room", "other_room"))
    left_df = suffixes.toDF("next", "room", "ranks")
    right_df = suffixes.toDF("next", "other_room", "other_ranks")
    completed_dfs = []
    while True:
        advanced_df = pairs.select(
            "index",
            "at",
            "other_at",
            (col("lcp") + step).alias("lcp"),
            should_continue.alias("goes_on"),
        )
        advanced_df = materialize(advanced_df, "prefixes")
        completed_dfs.append(advanced_df.filter(~col("goes_on")))
        pairs = advanced_df.filter("goes_on")
        if pairs.isEmpty():
            return _union_all(completed_dfs).select("index", "at", "lcp")
        for start_col, lookup_df in (("at", left_df), ("other_at", right_df)):
            pairs = pairs.withColumn("next", col(start_col) + col("lcp")).join(
                lookup_df, "next"
            )


def _sweep_chunk(chunk: pa.Table) -> pa.Table:
    """Compute repeat lengths within a chunk, returning only repeated or unresolved suffixes."""
    chunk = chunk.sort_by("index")
    positions = chunk["at"].to_numpy()
    lcp = chunk["lcp"].to_numpy().copy()
    reversed_positions = positions[::-1]
    reversed_lcp = np.append(np.iinfo(np.int64).max, lcp[:0:-1])
    repeat_lengths = np.maximum.reduce(
        [
            chunk["repeated"].to_numpy(),
            _lcp_with_earlier_suffix(positions, lcp),
            _lcp_with_earlier_suffix(reversed_positions, reversed_lcp)[::-1],
        ]
    )
    is_unresolved = _is_earliest_in_open_interval(positions, lcp)
    is_unresolved |= _is_earliest_in_open_interval(reversed_positions, reversed_lcp)[
        ::-1
    ]
    unresolved_indices = np.flatnonzero(is_unresolved)
    lcp[unresolved_indices] = np.minimum.reduceat(
        lcp, np.append(0, unresolved_indices[:-1] + 1)
    )
    columns = {
        "at": positions,
        "lcp": lcp,
        "repeated": repeat_lengths,
        "unsettled": is_unresolved,
    }
    result = pa.table({"chunk": chunk["chunk"], "index": chunk["index"], **columns})
    return result.filter(is_unresolved | (repeat_lengths > 0))


def _lcp_with_earlier_suffix(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position."""
    stack, result = [], []
    for start, common_len in zip(positions.tolist(), lcp.tolist(), strict=True):
        while stack and stack[-1][0] > start:
            common_len = min(common_len, stack.pop()[1])
        result.append(common_len if stack else 0)
        stack.append((start, common_len))
    return np.array(result, np.int64)


def _is_earliest_in_open_interval(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Flag the earliest suffix of each LCP interval that is open at the start of the chunk."""
    is_interval_end = run_start_mask(np.minimum.accumulate(lcp)[::-1])[::-1]
    return np.isin(positions, np.minimum.accumulate(positions)[is_interval_end])


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)
