"""Byte-level BPE tokenization using a published merge ranks file."""

import base64
import itertools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that splits text before BPE merging, as published with these vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# PRETOKENIZE_PATTERN starts a new pre-token at every space followed by a non-whitespace character.
_WORD_START = re.compile(r" (?=\S)")
# BPE merging takes quadratic time, so longer words are encoded in chunks of this length.
MAX_MERGE_LENGTH = 4096

# Per-task cache limits: the number of entries and the length of a cacheable word.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64


class Tokenizer:
    """BPE column functions using the ranks file at ``path`` (by default in ``$TOKENIZER_DIR``).

    The file is read on the driver and the ranks are serialized with the tasks. The functions take
    UTF-8 bytes and treat special token strings as ordinary text.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a tokenizer's ranks, or set TOKENIZER_DIR."
            )
        ranks_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        lines = map(bytes.split, ranks_file.read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def token_ids(self, text: Column) -> Column:
        """Encode ``text`` as an array of token ids."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _WordTokenCache(self.encoding(), tuple)
            for texts in batches:
                sequences = (
                    itertools.chain.from_iterable(cache.of_text(value))
                    for value in texts
                )
                yield pa.array(
                    [np.fromiter(ids, np.int32) for ids in sequences],
                    pa.list_(pa.int32()),
                )

        return encode(text)

    def token_count(self, text: Column) -> Column:
        """Count the tokens in ``text`` without materializing the ``token_ids`` array."""

        @arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _WordTokenCache(self.encoding(), len)
            for texts in batches:
                yield pa.array(
                    [sum(cache.of_text(value)) for value in texts], pa.int64()
                )

        return count(text)


class _WordTokenCache(dict):
    """Cache of ``keep(token_ids)`` per space-prefixed word, so most words are encoded only once."""

    def __init__(
        self, encoding: tiktoken.Encoding, keep: Callable[[list[int]], object]
    ):
        self.encoding, self.keep = encoding, keep

    def __missing__(self, word: str) -> object:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self._merge(" " + word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value

    def of_text(self, text: pa.BinaryScalar) -> Iterator:
        first_word, *words = _WORD_START.split(text.as_py().decode(errors="replace"))
        return itertools.chain([self._merge(first_word)], map(self.__getitem__, words))

    def _merge(self, word: str) -> object:
        chunks = (
            word[i : i + MAX_MERGE_LENGTH]
            for i in range(0, len(word), MAX_MERGE_LENGTH)
        )
        return self.keep(
            [
                token
                for chunk in chunks
                for token in self.encoding.encode_ordinary(chunk)
            ]
        )
