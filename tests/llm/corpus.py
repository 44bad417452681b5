"""Builders and assertions for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "block",
    "document",
    "group",
    "index",
    "key_hash",
    "label",
    "node",
    "record",
    "row",
]


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate pronounceable pseudo-words deterministically from a seed."""
    rng = random.Random(str(seed))
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[Document], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition document DataFrame, filling each extra column with its own name."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in [*CONFLICTING_COLUMNS, *extra_columns]
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty, blank and very long texts, and duplicate IDs and rows."""
    shared_text = generate_text("shared", 40)
    long_text = "\n".join(generate_text(i, 30) for i in range(2000))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "é"),
        (5, shared_text),
        (5, shared_text),
        (5, generate_text("same id", 40)),
        (6, f"Ünïcode ☃ {shared_text.upper()}\n{shared_text}"),
        (-7, long_text),
        (8, long_text[100_000:] + " and more"),
        (None, shared_text),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def read_sample_rows(folder: str | Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert exact row equality, ignoring order. Supports array and struct columns."""
    actual = zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    pairs = zip(sorted(actual, key=repr), sorted(expected, key=repr), strict=True)
    mismatches = [
        (repr(left)[:300], repr(right)[:300]) for left, right in pairs if left != right
    ]
    assert not mismatches[:3]


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert len(df.columns) == len(set(df.columns))
    assert df.select(CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]


def _make_word(word_id: int) -> str:
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    quotient, remainder = divmod(word_id, len(syllables))
    return (_make_word(quotient - 1) if quotient else "") + syllables[remainder]
