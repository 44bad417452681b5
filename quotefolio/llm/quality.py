"""Grade text quality using ordinal regression on hashed features of the full text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size

from quotefolio.llm.arrays import run_start_mask, mix, find_runs
from quotefolio.llm.frames import sample_labelled_docs, text_bytes, with_struct_fields
from quotefolio.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from quotefolio.llm.words import SPACE_SEPARATED, hash_words, batch_texts

_CHARACTER_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b" ": string.whitespace.encode(),
}
# Maps a word to its shape: "Hello," becomes "Aaaaa,".
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHARACTER_CLASSES.values()),
    b"".join(symbol * len(members) for symbol, members in _CHARACTER_CLASSES.items()),
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending grades, thresholds between adjacent grades and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_chances(self, texts: list[bytes]) -> np.ndarray:
        """Return ``P(grade >= g)`` with one row per text and one column per grade ``g``."""
        features = _extract_features(texts, len(self.weights))
        scores = np.where(features.sizes > 0, features.times(self.weights), -np.inf)
        return np.insert(sigmoid(scores[:, None] - self.thresholds), 0, 1, axis=1)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 8000,
    n_features: int = 1 << 16,
    penalty: float = 0.01,
) -> QualityModel:
    """Train a quality model on ``ratings(doc_id, grade)``, where a higher grade is better.

    At most ``max_rows`` rated documents are sampled by id hash and converted to sparse vectors of
    size ``n_features``. Only these vectors are collected to the driver for fitting. Null ids, null
    grades and texts without words are ignored. A document with several ratings gets the highest.
    """

    @arrow_udf("columns array<int>, values array<float>")
    def vectorise(texts: pa.Array) -> pa.Array:
        matrices = [
            _extract_features(batch, n_features) for batch in batch_texts(texts)
        ]
        sizes, *entries = map(np.concatenate, zip(*matrices, strict=True))
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, arr) for arr in entries]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    labelled_docs = sample_labelled_docs(
        docs, ratings, col("grade").cast("double"), max_rows
    )
    vectors = labelled_docs.select("doc_id", "label", vectorise("text").alias("vector"))
    # Keep one vector per id so that duplicate ids cannot push the sample over max_rows.
    vectors = vectors.groupBy("doc_id", "label").agg(F.max("vector").alias("vector"))
    vectors = vectors.select("doc_id", "label", "vector.*").filter(size("columns") > 0)
    sample = vectors.orderBy("doc_id").toArrow()
    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if not len(grades):
        return QualityModel(grades, np.empty(0), np.zeros(n_features))
    blocks = [_to_sparse_rows(batch) for batch in sample.to_batches(max_chunksize=512)]
    weights, thresholds = fit_cumulative_link(blocks, levels, n_features, penalty)
    return QualityModel(grades, thresholds, weights)


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score the full text of each document in a single pass, without a shuffle.

    Keeps every row and adds these columns, replacing any with the same names:

    - ``expected_grade``;
    - ``tail_probability``, the probability of ``min_grade`` or better;
    - ``kept``, whether that probability is at least ``min_probability``.

    Scores depend only on the text, so identical texts score the same. Null, empty and blank texts
    get the lowest grade. A model trained on a single grade always predicts it. A model trained on
    no ratings marks every row as kept and returns null for both numeric columns.
    """
    if not len(model.grades):
        null_score = lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": lit(True),
            }
        )

    @arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def grade_texts(texts: pa.Array) -> pa.Array:
        tail_probs = np.concatenate(
            [model.tail_chances(batch) for batch in batch_texts(texts)]
        )
        expected_grades = tail_probs @ np.diff(model.grades, prepend=0)
        probs = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)
        names = ["expected_grade", "tail_probability", "kept"]
        return pa.StructArray.from_arrays(
            [expected_grades, probs, probs >= min_probability], names
        )

    # Mark the UDF nondeterministic, or filtering on an output field would evaluate it twice.
    return with_struct_fields(docs, grade_texts.asNondeterministic()(text_bytes()))


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    arrays = (
        batch["columns"].value_lengths(),
        batch["columns"].flatten(),
        batch["values"].flatten(),
    )
    return SparseRows(*(arr.to_numpy() for arr in arrays))


def _extract_features(texts: list[bytes], width: int) -> SparseRows:
    """Hash words, word shapes and repeated-trigram flags into ``width`` feature columns.

    Each value is the square root of the feature count divided by the text's word count, which
    normalises for text length.
    """
    words, word_counts = hash_words(texts, SPACE_SEPARATED)
    shapes, _ = hash_words(texts, _WORD_SHAPE_TABLE)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    hashes = np.concatenate(
        [words, mix(shapes + 1), mix(_flag_repeated_trigrams(words, text_ids) + 1)]
    )
    cells = np.sort(np.tile(text_ids * width, 3) + ((hashes >> 32) * width >> 32)).view(
        np.int64
    )
    run_starts, feature_counts = find_runs(cells)
    rows, columns = np.divmod(cells[run_starts], width)
    values = np.sqrt(feature_counts / word_counts[rows]).astype(np.float32)
    return SparseRows(
        np.bincount(rows, minlength=len(texts)), columns.astype(np.int32), values
    )


def _flag_repeated_trigrams(words: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return 0 for the first occurrence of each word trigram in a text and 1 for each repeat."""
    trigrams = words.copy()
    for lag in (1, 2):
        trigrams[lag:] += mix(words[:-lag] + lag) * (text_ids[lag:] == text_ids[:-lag])
    return (~run_start_mask(np.sort(text_ids << 40 | trigrams >> 24))).astype(np.uint64)
