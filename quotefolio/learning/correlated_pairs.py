"""Find highly correlated ticker pairs with locality-sensitive hashing (LSH), avoiding a cross join.

A random hyperplane separates two series with probability proportional to the angle between them
(Charikar's SimHash). Two tickers become a candidate pair only if a whole band of sign bits matches,
and band length grows with the ticker count to keep random collisions rare. Candidates are filtered
by the Hamming distance of short signatures, and exact correlations are computed for the rest.

Tickers in the same sector are similar, so the candidate count grows much faster than the ticker
count, and candidates are never shuffled. Instead, tickers are hashed into groups, and each pair of
groups forms a tile that one task searches. Each series is replicated once per group, and large
clusters of similar tickers are spread across all tiles, which avoids skew.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from quotefolio.learning.return_matrix import RETURN_LIMIT, ReturnMatrix, unit_rows

SIGNATURE_WORDS = 8
WORD_BITS = 63
# For a pair at the threshold, the signature filter's false negative rate is one in several thousand.
SCREENING_DEVIATIONS = 3.5

# Use more groups only if a group would exceed GROUP_CELLS returns (128 MB of doubles).
LEAST_GROUPS = 8
GROUP_CELLS = 2**24

MEETINGS_AT_ONCE = 2**18
_CELLS_AT_ONCE = 2**16
_WORDS_AT_ONCE = 8


def find_correlated_pairs(
    quotes: DataFrame, threshold: float = 0.8, miss_rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return pairs whose clipped daily returns have a ``correlation`` of at least ``threshold``.

    There are no false positives. A pair at the threshold is missed with probability ``miss_rate``,
    and more strongly correlated pairs are missed far less often.
    """
    matrix = ReturnMatrix.from_quotes(quotes, RETURN_LIMIT)
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = matrix.tickers.bit_length() + 2
    num_bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** band_bits)
    signature_bits = SIGNATURE_WORDS * WORD_BITS
    max_hamming_distance = (
        signature_bits * mismatch_prob
        + SCREENING_DEVIATIONS
        * math.sqrt(signature_bits * mismatch_prob * (1 - mismatch_prob))
    )
    search = _PairSearch(threshold, num_bands, band_bits, max_hamming_distance, seed)
    return (
        _partition_into_tiles(matrix)
        .mapInArrow(search.pairs_in_tile, "a string, b string, correlation double")
        .select(
            least("a", "b").alias("ticker_a"),
            greatest("a", "b").alias("ticker_b"),
            least("correlation", lit(1.0)).alias("correlation"),
        )
    )


def _partition_into_tiles(matrix: ReturnMatrix) -> DataFrame:
    """Replicate each ticker's ``series`` into one partition per (``group``, ``other``) tile."""
    num_groups = max(
        LEAST_GROUPS, math.ceil(matrix.tickers * matrix.days / GROUP_CELLS)
    )
    low = least("group", "other")
    high = greatest("group", "other")
    return (
        matrix.map_blocks(
            lambda block: {"series": unit_rows(block)}, "series array<double>"
        )
        .filter(col("ticker").isNotNull())
        .withColumn("group", pmod(F.hash("ticker"), lit(num_groups)))
        .withColumn("other", explode(sequence(lit(0), lit(num_groups - 1))))
        .withColumn("tile", shiftright(high * (high + 1), 1) + low)
        .repartitionById(num_groups * (num_groups + 1) // 2, "tile")
    )


@dataclass(frozen=True)
class _PairSearch:
    """LSH parameters shared by all tiles, so that results do not depend on the partitioning."""

    threshold: float
    bands: int
    band_bits: int
    most_differing: float
    seed: int

    def pairs_in_tile(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the correlated pairs across the tile's two groups, or within its single group."""
        batches = list(batches)
        if not batches:
            return
        tile = pa.concat_batches(batches)
        batches.clear()
        tickers = tile["ticker"]
        rows = tile["series"].flatten().to_numpy().reshape(len(tile), -1)
        group = tile["group"].to_numpy()
        other = tile["other"].to_numpy()
        left = np.flatnonzero(group <= other)
        right = np.flatnonzero(group >= other)
        rng = np.random.default_rng(self.seed)
        signatures = np.column_stack(
            [*_simhash_signatures(rows, rng, SIGNATURE_WORDS, WORD_BITS)]
        )
        buckets = _simhash_signatures(rows, rng, self.bands, self.band_bits)
        for a, b in _iter_candidate_pairs(buckets, self.bands, left, right):
            hamming_dist = np.bitwise_count(signatures[a] ^ signatures[b]).sum(axis=1)
            mask = (hamming_dist <= self.most_differing) & (
                (a < b) | (group[a] != group[b])
            )
            a, b = a[mask], b[mask]
            correlation = _dot_products(rows, a, b)
            is_match = correlation >= self.threshold
            columns = (
                tickers.take(a[is_match]),
                tickers.take(b[is_match]),
                correlation[is_match],
            )
            yield pa.record_batch(list(columns), names=["a", "b", "correlation"])


def _simhash_signatures(
    rows: np.ndarray, rng: np.random.Generator, num_words: int, num_bits: int
) -> Iterator[np.ndarray]:
    """Yield ``num_words`` arrays of per-row hashes, with one sign bit per random hyperplane."""
    bit_weights = 1 << np.arange(num_bits, dtype=np.int64)
    rows_f32 = rows.astype(np.float32)
    normals = (
        rng.standard_normal((rows.shape[1], num_bits), np.float32)
        for _ in range(num_words)
    )
    for chunk in itertools.batched(normals, _WORDS_AT_ONCE):
        for signs in np.hsplit(rows_f32 @ np.hstack(chunk) > 0, len(chunk)):
            yield signs @ bit_weights


def _iter_candidate_pairs(
    buckets: Iterator[np.ndarray], num_bands: int, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct pairs of ``left`` and ``right`` rows that share a bucket in any band.

    Left rows are processed in chunks, so a large bucket's pairs never all have to fit in memory.
    """
    index_dtype = np.min_scalar_type(len(right))
    right_order = np.empty((num_bands, len(right)), index_dtype)
    starts, sizes = np.empty((2, num_bands, len(left)), index_dtype)
    for band, bucket in enumerate(buckets):
        right_order[band], left_order = np.argsort(bucket[right]), np.argsort(
            bucket[left]
        )
        right_keys, left_keys = (
            bucket[right[right_order[band]]],
            bucket[left[left_order]],
        )
        start, end = (
            np.searchsorted(right_keys, left_keys, side) for side in ("left", "right")
        )
        starts[band, left_order], sizes[band, left_order] = start, end - start
    chunk_ids = np.cumsum(sizes.sum(axis=0)) // MEETINGS_AT_ONCE
    for chunk in np.split(np.arange(len(left)), np.flatnonzero(np.diff(chunk_ids)) + 1):
        size = sizes[:, chunk].ravel().astype(np.int64)
        start = (starts[:, chunk] + np.arange(num_bands)[:, None] * len(right)).ravel()
        indices = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(
            size.sum()
        )
        pair_ids = np.sort(
            np.repeat(np.tile(chunk, num_bands), size) * len(right)
            + right_order.ravel()[indices]
        )
        a, b = np.divmod(pair_ids[np.diff(pair_ids, prepend=-1) > 0], len(right))
        yield left[a], right[b]


def _dot_products(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the dot product of ``rows[a[i]]`` and ``rows[b[i]]`` for each ``i``."""
    num_chunks = 1 + len(a) * rows.shape[1] // _CELLS_AT_ONCE
    chunks = zip(
        np.array_split(a, num_chunks), np.array_split(b, num_chunks), strict=True
    )
    return np.concatenate([np.einsum("ij,ij->i", rows[x], rows[y]) for x, y in chunks])
