"""Benchmark decontamination using a generalised suffix automaton built from the test items.

Each document's words are streamed through the automaton, which tracks the longest n-gram that ends
at the current word and occurs in an item. If the benchmark fits in one automaton, this takes a
single pass over the corpus with no shuffle.
"""

import functools
import math
import re
from fractions import Fraction

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    xxhash64,
)

from quotefolio import scratch
from quotefolio.llm.automaton import SuffixAutomaton, build_automaton
from quotefolio.llm.frames import (
    document_key,
    text_bytes,
    join_document_attributes,
    with_struct_fields,
)
from quotefolio.llm.words import ALPHANUMERIC

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text binary"
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.binary(),
    }
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Flag and remove the word n-grams that documents share with ``benchmark(item_id, text)``.

    A shared n-gram matches if it has at least ``min_words`` words or covers ``min_coverage`` of its
    item's words. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. All rows are kept and these columns are added, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``spans``: the maximal ranges of matched words, zero-based and end-exclusive;
    - ``item_ids``: the distinct ids of the matched items, as strings in ascending order;
    - ``clean_text``: the text with the spans removed.

    Null and empty texts have no words and are left unchanged. Rows are processed independently,
    regardless of id or length. An item without words matches nothing, and one with a null id is
    removed from the text but not listed. A benchmark larger than ``automaton_bytes`` is
    hash-partitioned into shards of about that size, each with its own pass over the corpus. This
    bounds the data that is collected and broadcast, and does not change the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    num_shards = (
        items.agg(F.sum(length("text") + 1)).first()[0] or 0
    ) // automaton_bytes + 1

    def broadcast_automaton(shard: int) -> Broadcast:
        rows = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        ).collect()
        shard_items = [
            _prepare_benchmark_item(item_id, bytes(text), min_words, min_coverage)
            for item_id, text in rows
        ]
        return docs.sparkSession.sparkContext.broadcast(
            tuple(build_automaton(shard_items))
        )

    if num_shards > 1:
        docs = join_document_attributes(
            docs,
            _merge_matches(
                [
                    _scan_documents(docs, broadcast_automaton(n))
                    for n in range(1, num_shards)
                ]
            ),
        )
    else:
        docs = _with_null_matches(docs)
    annotated = with_struct_fields(docs, _match_column(broadcast_automaton(0)))
    return annotated.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def _prepare_benchmark_item(
    item_id: str | None, text: bytes, min_words: int, min_coverage: float
) -> tuple:
    words = text.translate(ALPHANUMERIC).split()
    return (
        item_id,
        words,
        min(min_words, math.ceil(Fraction(str(min_coverage)) * len(words))),
    )


def _with_null_matches(docs: DataFrame) -> DataFrame:
    types = {"spans": _SPANS_TYPE, "item_ids": "array<string>"}
    return docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in types.items()}
    )


def _scan_documents(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """Eagerly scan the documents, materialize the matches and destroy the broadcast automaton."""
    keyed = _with_null_matches(docs.select(document_key().alias("document"), "text"))
    matched_docs = with_struct_fields(keyed, _match_column(automaton)).filter(
        col("n_hit") > 0
    )
    matches = scratch.write_and_read(
        matched_docs.select("document", "spans", "item_ids"), "hits"
    )
    automaton.destroy()
    return matches


def _merge_matches(shard_matches: list[DataFrame]) -> DataFrame:
    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return (
        functools.reduce(DataFrame.union, shard_matches)
        .groupBy("document")
        .agg(*agg_exprs)
    )


def _match_column(automaton: Broadcast) -> Column:
    """Return the matches in ``text``, merged with the row's existing ``spans`` and ``item_ids``."""

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        matcher = SuffixAutomaton(*automaton.value)
        rows = zip(texts, spans.to_pylist(), item_ids.to_pylist(), strict=True)
        results = [
            _scan_text(matcher, text.as_py(), prior_spans or [], ids or [])
            for text, prior_spans, ids in rows
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)

    # Mark the UDF nondeterministic so a filter on one of its fields does not evaluate it twice.
    return scan.asNondeterministic()(text_bytes(), "spans", "item_ids")


def _scan_text(
    automaton: SuffixAutomaton,
    text: bytes,
    prior_spans: list[dict],
    item_ids: list[str],
) -> tuple:
    normalised = text.translate(ALPHANUMERIC)
    words = normalised.split()
    occurrences = [(span["start"], span["end"]) for span in prior_spans]
    windows = set()
    for end, size, state in automaton.matches(words):
        occurrences.append((end - size, end))
        windows.add((state, size))
    if not occurrences:
        return len(words), 0, [], [], None

    spans = []
    for start, end in sorted(occurrences):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    matched_ids = set(item_ids).union(
        *(automaton.windows[state][size] for state, size in windows)
    )

    word_offsets = [word.span() for word in re.finditer(rb"[^ ]+", normalised)]
    clean_starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    clean_ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    clean_text = b"".join(
        text[segment] for segment in map(slice, clean_starts, clean_ends)
    )
    n_hit = sum(end - start for start, end in spans)
    return len(words), n_hit, spans, sorted(matched_ids - {None}), clean_text
