"""MinHash signatures and a task-local similarity join on an inverted index of their coordinates."""

import hashlib
import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quotefolio.llm.arrays import (
    run_start_mask,
    search_sorted_exact,
    mix,
    odd_multipliers,
    ranges,
    find_runs,
)
from quotefolio.llm.words import SPACE_SEPARATED, hash_words, batch_texts

# Permute shingles in batches of this size to stay within the CPU cache.
SHINGLES_PER_BATCH = 512


class MinHash:
    """Shingle texts, compute their MinHash signatures and link them by Jaccard similarity.

    A *token* packs a signature coordinate and its value into one integer, with the coordinate in
    the low bits. Two texts are compared exactly if they share at least ``min_matches`` tokens.
    ``miss_chance`` bounds the false negative probability for a pair at the ``similarity``
    threshold. More similar pairs are less likely to be missed.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.75,
        coordinates: int = 128,
        miss_chance: float = 1e-6,
    ):
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and similarity in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.similarity = Fraction(similarity).limit_denominator(1_000_000)
        self.multipliers = odd_multipliers(coordinates)
        binomial_cdf = itertools.accumulate(
            math.comb(coordinates, n)
            * similarity**n
            * (1 - similarity) ** (coordinates - n)
            for n in range(coordinates)
        )
        self.min_matches = sum(
            probability <= miss_chance for probability in binomial_cdf
        )
        if not self.min_matches:
            raise ValueError("this similarity and miss_chance need more coordinates")

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for batch in batch_texts(texts):
            hashes, word_counts = hash_words(batch, SPACE_SEPARATED)
            for words in np.split(hashes, np.cumsum(word_counts)[:-1]):
                shingle_size = min(self.shingle_words, len(words))
                shingles = words[: len(words) - shingle_size + 1]
                for offset in range(1, shingle_size):
                    shingles = (
                        shingles * 0x9E3779B97F4A7C15
                        + words[offset : offset + len(shingles)]
                    )
                shingles = np.sort(mix(shingles))
                yield shingles[run_start_mask(shingles)]

    def tokens(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set, as one token per coordinate."""
        coordinates = np.arange(len(self.multipliers), dtype=np.uint64)
        min_hashes = np.full_like(coordinates, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = (
                self.multipliers[:, None] * shingles[start : start + SHINGLES_PER_BATCH]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        coordinate_bits = (len(coordinates) - 1).bit_length()
        return (min_hashes >> coordinate_bits << coordinate_bits | coordinates).view(
            np.int64
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, digest and signature of each text's shingle set."""
        sizes, digests, tokens = [], [], []
        for shingles in self.shingle_sets(texts):
            sizes.append(len(shingles))
            digests.append(hashlib.sha256(shingles).digest()[:16])
            tokens.append(self.tokens(shingles) if len(shingles) else None)
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges between components in a bounded tile of ``(component, text, visitor)`` rows.

        Rows flagged ``visitor`` form the probe side and are compared only with unflagged rows. If
        none are flagged, the tile is self-joined, comparing each row with those before it. Pairs
        already in the same component are skipped.
        """
        tile = tile.sort_by("visitor")
        initial_components = tile["component"].to_numpy()
        components = initial_components.copy()
        shingle_sets = list(self.shingle_sets(tile["text"]))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        num_indexed = len(tile) - np.count_nonzero(tile["visitor"].to_numpy())
        index = _InvertedIndex(
            np.stack([self.tokens(shingles) for shingles in shingle_sets]), num_indexed
        )
        for probe in range(num_indexed if num_indexed < len(tile) else 1, len(tile)):
            in_other_component = components != components[probe]
            passes_size_filter = self._is_similar(
                np.minimum(sizes, sizes[probe]), sizes, sizes[probe]
            )
            candidates = index.colliding(
                probe, in_other_component & passes_size_filter, self.min_matches
            )
            # A component's best candidate usually matches, so its other candidates can be skipped.
            batch_size = 1
            while len(candidates):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                is_shared = (
                    search_sorted_exact(
                        shingle_sets[probe],
                        np.concatenate([shingle_sets[row] for row in batch]),
                    )
                    >= 0
                )
                overlaps = np.add.reduceat(
                    is_shared, np.cumsum(sizes[batch]) - sizes[batch]
                )
                matched_rows = batch[
                    self._is_similar(overlaps, sizes[batch], sizes[probe])
                ]
                for row in matched_rows:
                    low, high = sorted((components[row], components[probe]))
                    components[components == high] = low
                candidates = candidates[components[candidates] != components[probe]]
                batch_size *= 2
        is_merged = components != initial_components
        return pa.table(
            {"component": initial_components[is_merged], "other": components[is_merged]}
        )

    def _is_similar(
        self, overlaps: np.ndarray, sizes: np.ndarray, probe_size: int
    ) -> np.ndarray:
        union_sizes = sizes + probe_size - overlaps
        return (
            overlaps * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )


class _InvertedIndex:
    """An index of the first ``num_indexed`` rows, with a sorted posting list for each token."""

    def __init__(self, tokens: np.ndarray, num_indexed: int):
        order = np.argsort(tokens, axis=None, kind="stable")
        self.tokens = tokens
        self.rows = order // tokens.shape[1]
        list_starts = np.repeat(*find_runs(tokens.ravel()[order]))
        indexed_cumsum = np.append(0, np.cumsum(self.rows < num_indexed))
        # Per row and coordinate: the posting list's offset and its number of earlier indexed rows.
        self.starts = np.empty_like(tokens)
        self.lengths = np.empty_like(tokens)
        self.starts.flat[order] = list_starts
        self.lengths.flat[order] = indexed_cumsum[:-1] - indexed_cumsum[list_starts]

    def colliding(
        self, probe: int, is_eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return eligible indexed rows before ``probe`` that share at least ``min_matches`` tokens.

        Rows are sorted by match count, descending. Each must appear in a posting list other than
        the ``min_matches - 1`` longest, so only that prefix of shorter lists is merged and counted.
        The long lists are checked only for candidates that can still reach the threshold (Li, Lu
        and Lu, "Efficient merging and filtering algorithms for approximate string searches").
        """
        by_length = np.argsort(self.lengths[probe])
        prefix, long_lists = np.split(by_length, [len(by_length) - min_matches + 1])
        postings = self.rows[
            ranges(self.starts[probe, prefix], self.lengths[probe, prefix])
        ]
        match_counts = np.bincount(postings, minlength=len(is_eligible)) * is_eligible
        candidates = np.flatnonzero(match_counts)
        while len(long_lists) and len(candidates):
            batch = long_lists[:32]
            long_lists = long_lists[32:]
            is_match = (
                self.tokens[candidates[:, None], batch] == self.tokens[probe, batch]
            )
            match_counts[candidates] += is_match.sum(axis=1)
            candidates = candidates[
                match_counts[candidates] + len(long_lists) >= min_matches
            ]
        return candidates[np.argsort(-match_counts[candidates])]
