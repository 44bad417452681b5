"""Task-local steps of a depth-limited suffix sort.

A *window* is the first ``width`` bytes of a suffix, identified by its offset.
"""

import numpy as np

from quotefolio.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    odd_multipliers,
    ranges,
)

DIGIT_BYTES = 8


def sort_windows(
    data: bytes, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the windows and the sorted position where each group starts.

    Uses a most-significant-digit radix sort that stops at depth ``width``, grouping equal windows.
    Each pass reads the next digit of every window and reorders only the groups that it splits.
    """
    chunks = sliding_uint64(data)
    order = np.arange(len(windows))
    is_group_start = order == 0
    for depth in range(0, width, DIGIT_BYTES):
        excess_bits = 8 * max(depth + DIGIT_BYTES - width, 0)
        digits = chunks[depth:][windows].byteswap() >> excess_bits
        mismatches = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(mismatches):
            continue
        bounds = np.append(np.flatnonzero(is_group_start), len(windows))
        groups = np.searchsorted(bounds, mismatches) - 1
        groups = groups[run_start_mask(groups)]
        sizes = bounds[groups + 1] - bounds[groups]
        indices = ranges(bounds[groups], sizes)
        sorted_indices = indices[
            _order_within_groups(np.repeat(groups, sizes), digits[indices])
        ]
        windows = windows.copy()
        order[indices], windows[indices] = (
            order[sorted_indices],
            windows[sorted_indices],
        )
        is_group_start[indices] |= run_start_mask(digits[sorted_indices])
    return order, np.flatnonzero(is_group_start)


def min_over_equal_windows(
    data: bytes, windows: np.ndarray, width: int, values: np.ndarray
) -> np.ndarray:
    """For each window, return the minimum of ``values`` over all windows with the same bytes."""
    order, group_starts = sort_windows(data, windows, width)
    min_values = np.empty_like(values)
    sizes = np.diff(group_starts, append=len(order))
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts), sizes
    )
    return min_values


def anchor_length(width: int) -> int:
    """Return a k-mer length long enough to be rare, yet short enough to fit many per window."""
    return max(1, width * 16 // 25)


def compute_minimizers(data: bytes, width: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of its ``anchor_length``-byte k-mers.

    Equal windows have equal minimizers, and adjacent windows usually share one (Roberts et al.,
    "Reducing storage requirements for biological sequence comparison").
    """
    kmer_length = anchor_length(width)
    chunks = sliding_uint64(data) << 8 * max(DIGIT_BYTES - kmer_length, 0)
    chunks ^= chunks >> 29
    offsets = [
        *range(0, kmer_length - DIGIT_BYTES, DIGIT_BYTES),
        max(kmer_length - DIGIT_BYTES, 0),
    ]
    hashes = np.zeros(len(data) - kmer_length + 1, np.uint64)
    for offset, multiplier in zip(offsets, odd_multipliers(len(offsets)), strict=True):
        hashes += chunks[offset : offset + len(hashes)] * multiplier

    n_covered = 1
    kmers_per_window = width - kmer_length + 1
    while n_covered < kmers_per_window:
        step = min(n_covered, kmers_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _order_within_groups(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Argsort by group, then digit. Two plain sorts are several times faster than ``np.lexsort``."""
    digit_order = np.argsort(digits)
    packed = np.sort(groups[digit_order] << 32 | np.arange(len(digits)))
    return digit_order[packed & 0xFFFFFFFF]
