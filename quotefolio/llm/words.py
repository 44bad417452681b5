"""Vectorized word splitting and hashing for batches of UTF-8 texts.

Word boundaries are defined by a ``bytes.translate`` table that maps every separator to a space.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quotefolio.llm.arrays import sliding_uint64, mix, ranges

# Process texts in batches that fit in the CPU cache.
BATCH_BYTES = 1 << 18


def _build_lowercase_table(separators: bytes) -> bytes:
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Both tables lowercase A-Z. They split on ASCII whitespace and non-alphanumeric ASCII respectively.
SPACE_SEPARATED = _build_lowercase_table(string.whitespace.encode())
ALPHANUMERIC = _build_lowercase_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def batch_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches of about ``BATCH_BYTES``. Texts are never split."""
    batch, n_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        n_bytes += len(batch[-1]) + 1
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


class Words:
    """The words of a batch of texts, flattened in order. ``counts`` is the word count per text."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        data = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.pieces = sliding_uint64(data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = _hash_word_chunks(self.pieces[self.starts], self.lengths)
        long_indices = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_indices] - 1) // 8
        indices = np.repeat(long_indices, n_tail_chunks)
        offsets = 8 * ranges(np.ones_like(long_indices), n_tail_chunks)
        tail_hashes = _hash_word_chunks(
            self.pieces[self.starts[indices] + offsets], self.lengths[indices] - offsets
        )
        np.add.at(hashes, indices, tail_hashes)
        return hashes

    def stems(self, indices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``indices`` of words over ``size`` bytes (max 8) and their prefix hashes."""
        long_indices = indices[self.lengths[indices] > size]
        return long_indices, mix(
            (self.pieces[self.starts[long_indices]] << 64 - 8 * size) - size
        )


def hash_words(
    texts: list[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word hashes, flattened in order, and the word count of each text."""
    words = Words(texts, translation_table)
    return words.hashes(), words.counts


def _hash_word_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each chunk of up to eight bytes together with its offset from the end of the word."""
    remaining_bytes = remaining_bytes.astype(np.uint64)
    word_bytes = chunks << (64 - 8 * np.minimum(remaining_bytes, 8))
    return mix(word_bytes + remaining_bytes * 0x9E3779B97F4A7C15)
