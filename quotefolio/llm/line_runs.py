"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so the suffix array covers only the segments of repeated
lines between unique lines. Among identical segments only the first is indexed, since the rest are
duplicates in full. The texts are shuffled only once, to remove the duplicate lines.
"""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from quotefolio.llm.frames import (
    document_key,
    join_skewed,
    materialize,
    text_bytes,
    join_document_attributes,
    with_struct_fields,
)
from quotefolio.llm.suffix_array import (
    longest_earlier_repeats,
    rank_distinct,
    build_suffix_array,
)

_RESULT_SCHEMA = "n_lines long, removed_runs array<struct<start: long, end: long>>, clean_text binary"
_RESULT_ARROW_TYPE = pa.struct(
    {
        "n_lines": pa.int64(),
        "removed_runs": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "clean_text": pa.binary(),
    }
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove runs of lines that also start earlier in the document or in one with a smaller id.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, excluding newlines,
    so a short or blank line is removed only as part of a longer repeat. Lines are split on line
    feeds and compared exactly, before any removal. All rows are preserved, and these columns are
    added or overwritten:

    - ``n_lines``: the number of input lines.
    - ``removed_runs``: the maximal ranges of removed lines, zero-based and end-exclusive.
    - ``clean_text``: the remaining lines.

    Null and empty texts have no lines and are unchanged. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Long texts only cost extra passes, one per doubling in length.
    """
    segments = materialize(_find_repeated_segments(docs), "stretches")
    lines = materialize(_deduplicate_segments(segments), "lines")
    duplicate_segments = segments.join(
        lines.filter(col("before") == 0), ["document", "line"], "anti"
    )
    repeats = (
        longest_earlier_repeats(build_suffix_array(lines))
        .join(lines, "at")
        .select("document", "line", "repeated")
        .union(duplicate_segments.select("document", "line", size("symbols")))
        .filter(col("repeated") >= min_lines)
        .groupBy("document")
        .agg(collect_list(array("line", "repeated")).alias("removed_runs"))
    )
    cleaned = with_struct_fields(
        join_document_attributes(docs, repeats),
        _remove_runs_column(col("removed_runs"), min_chars),
    )
    return cleaned.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def _find_repeated_segments(docs: DataFrame) -> DataFrame:
    """Find segments of consecutive lines that each occur more than once in the corpus.

    Returns ``document``, the starting ``line`` and the line ids (``symbols``) of each segment.
    A line's id is the rank of its 128-bit digest.
    """
    text = col("text").cast("string")
    digests = transform(split(text, "\n"), lambda line: unhex(md5(line)))
    doc_digests = docs.filter(text != "").select(
        document_key().alias("document"), digests.alias("digests")
    )
    doc_digests = materialize(doc_digests.dropDuplicates(["document"]), "digests")
    lines = doc_digests.select(
        "document", posexplode("digests").alias("line", "digest")
    )
    repeated_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )

    row_number = F.row_number().over(Window.partitionBy("document").orderBy("line"))
    return (
        join_skewed(lines, rank_distinct(repeated_digests, "symbol"), ["digest"])
        .withColumn("stretch", col("line") - row_number)
        .groupBy("document", "stretch")
        .agg(sort_array(collect_list(struct("line", "symbol"))).alias("lines"))
        .selectExpr("document", "lines[0].line AS line", "lines.symbol AS symbols")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep each segment's first occurrence and explode its lines into suffix array input rows."""
    offset = col("before")
    return (
        segments.groupBy("symbols")
        .agg(F.min(struct("document", "line")).alias("start"))
        .orderBy("start")
        .select("start.*", size("symbols").alias("size"), posexplode("symbols"))
        .toDF("document", "line", "size", "before", "symbol")
        .withColumns({"line": col("line") + offset, "room": col("size") - offset})
        .withColumn("at", monotonically_increasing_id())
    )


def _remove_runs_column(repeats: Column, min_chars: int) -> Column:
    @arrow_udf(_RESULT_SCHEMA)
    def remove_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = zip(texts, runs.to_pylist(), strict=True)
        return pa.array(
            [
                _remove_runs(text.as_py(), doc_runs, min_chars)
                for text, doc_runs in rows
            ],
            _RESULT_ARROW_TYPE,
        )

    # Mark the UDF nondeterministic so that filtering on a result field does not evaluate it twice.
    return remove_runs_udf.asNondeterministic()(text_bytes(), repeats)


def _remove_runs(text: bytes, repeats: list[list[int]] | None, min_chars: int) -> tuple:
    """Return the line count, removed ranges and cleaned text (None if there are no repeats)."""
    lines = text.split(b"\n") if text else []
    if not repeats:
        return len(lines), [], None
    char_offsets = [
        0,
        *itertools.accumulate(len(line.decode(errors="replace")) for line in lines),
    ]
    removed = []
    for start, length in sorted(repeats):
        end = start + length
        if char_offsets[end] - char_offsets[start] < min_chars:
            continue
        if removed and start <= removed[-1][1]:
            start = removed.pop()[0]
        removed.append((start, end))
    retained_spans = map(
        slice,
        [0, *(end for _, end in removed)],
        [*(start for start, _ in removed), None],
    )
    return (
        len(lines),
        removed,
        b"\n".join(line for span in retained_spans for line in lines[span]),
    )
