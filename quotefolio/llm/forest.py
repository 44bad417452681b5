"""An LSH forest for nearest-neighbour search over one shard of vectors within a single task.

The index follows Bawa, Condie and Ganesan, "LSH Forest". The stopping criterion follows
Aumüller et al., "PUFFINN", and achieves a target recall on any data: when the hashes are
uninformative, the search ascends to shorter prefixes.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotefolio.llm.arrays import ranges

HASH_BITS = 64
# Batch size for hashing rows and looking up query prefixes.
ROWS_PER_BATCH = 256
# Minimum number of candidates to examine per requested neighbour.
MIN_CANDIDATES = 4


def compute_lsh_hashes(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Compute a 64-bit random-hyperplane hash for each vector and tree."""
    planes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], trees * HASH_BITS)
    )
    starts = range(0, len(vectors), ROWS_PER_BATCH)
    bits = [
        np.packbits(vectors[start : start + ROWS_PER_BATCH] @ planes > 0, 1)
        for start in starts
    ]
    return np.concatenate(bits).view(">u8").astype(np.uint64)


class Query(NamedTuple):
    """A query vector whose recall guarantee applies only within the search radius ``reach``."""

    own_id: int
    vector: np.ndarray
    strings: np.ndarray
    reach: float


class LSHForest:
    """An LSH index that stores each tree as sorted hashes, so a prefix is a contiguous range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, strings: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(np.ascontiguousarray(strings.T))
        self.trees = np.take_along_axis(strings.T, self.rows, 1)
        norms = np.linalg.norm(vectors, axis=1)
        self.norm_range = norms.min(), norms.max()

    def search(
        self, queries: list[Query], k: int, recall: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and distances of each query's ``k`` approximate nearest neighbours.

        Rows with the query's own id are excluded.
        """
        for batch in itertools.batched(queries, ROWS_PER_BATCH):
            lows, highs = self._descend(np.stack([query.strings for query in batch]))
            for query_with_bounds in zip(batch, lows, highs, strict=True):
                yield self._ascend(*query_with_bounds, k, recall)

    def _descend(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows.flat`` bounds matching each query prefix, by query, depth and tree."""
        suffix_masks = np.array(
            [2 ** (HASH_BITS - n) - 1 for n in range(HASH_BITS + 1)], np.uint64
        )
        lows = np.empty((len(strings), HASH_BITS + 1, len(self.trees)), np.int64)
        highs = np.empty_like(lows)
        for tree_idx, tree in enumerate(self.trees):
            hashes = strings[:, [tree_idx]]
            offset = tree_idx * len(tree)
            lows[..., tree_idx] = offset + np.searchsorted(tree, hashes & ~suffix_masks)
            highs[..., tree_idx] = offset + np.searchsorted(
                tree, hashes | suffix_masks, "right"
            )
        return lows, highs

    def _ascend(
        self, query: Query, lows: np.ndarray, highs: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten the longest matching prefix in all trees at once until ``recall`` is reached."""
        seen = self.ids == query.own_id
        best_ids = np.empty(0, np.int64)
        best_distances = np.empty(0)
        max_depth = np.flatnonzero((highs > lows).any(axis=1))[-1]
        for depth in range(max_depth, -1, -1):
            is_candidate = np.zeros_like(seen)
            is_candidate[
                self.rows.ravel()[ranges(lows[depth], highs[depth] - lows[depth])]
            ] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            diffs = self.vectors[new_rows] - query.vector
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            within_bound = distances <= (
                best_distances[-1] if len(best_distances) == k else np.inf
            )
            best_ids = np.append(best_ids, self.ids[new_rows[within_bound]])
            best_distances = np.append(best_distances, distances[within_bound])
            order = np.lexsort((best_ids, best_distances))[:k]
            best_ids = best_ids[order]
            best_distances = best_distances[order]
            if (
                len(best_distances) == k
                and np.count_nonzero(seen) >= MIN_CANDIDATES * k
            ):
                radius = min(query.reach, best_distances[-1])
                if self._miss_chance(query.vector, radius, depth) < 1 - recall:
                    break
        return best_ids, best_distances

    def _miss_chance(self, query: np.ndarray, distance: float, depth: int) -> float:
        """Upper-bound the probability that no tree matches a row within ``distance`` at ``depth``."""
        query_norm = np.linalg.norm(query)
        # By the law of cosines, this norm maximises the angle for the given distance.
        row_norm = np.clip(
            np.sqrt(max(query_norm**2 - distance**2, 0)), *self.norm_range
        )
        cosine = (query_norm**2 + row_norm**2 - distance**2) / (
            2 * query_norm * row_norm
        )
        bit_collision_prob = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return (1 - bit_collision_prob**depth) ** len(self.trees)
