"""Toxicity scoring by the likelihood ratio of toxic and non-toxic Kneser-Ney language models.

Independently estimated models differ on every word because of sampling noise, which over a full
text outweighs the signal from a few insults. Per-class counts are therefore kept only for
*discriminative* words: those in n-grams (unigrams and bigrams) with a significantly higher document
frequency in one class. All other words map to a single symbol, within which both classes share
their counts. That shared factor cancels out of the likelihood ratio and is never computed.

Insults have many inflections and compounds, most too rare to be significant individually. Word
prefixes (*stems*) are therefore also tested, and a rare word backs off to its stem's counts.

All counting runs in Spark. ``max_ngrams`` and ``max_bigrams`` bound what the driver collects.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asinh, call_function, col, lit, log, when

from quotefolio import scratch
from quotefolio.llm.arrays import run_start_mask, search_sorted_exact, find_runs
from quotefolio.llm.frames import sample_labelled_docs, text_bytes, with_struct_fields
from quotefolio.llm.kneser_ney import CLASSES, ClassModels, estimate_models
from quotefolio.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from quotefolio.llm.words import ALPHANUMERIC, Words, batch_texts

# Reserved symbols for start of text and out-of-vocabulary words. Vocabulary ids follow.
START, OTHER, FIRST_WORD = range(3)

# Stem lengths to back off to, longest first.
STEM_BYTES = (8, 7, 6, 5, 4)
# Stem counts are bursty, varying with language and topic. A stem is therefore selected only if its
# rate in toxic texts significantly exceeds this multiple of its rate in non-toxic texts.
STEM_EXCESS = 2

# Pseudo-count of neutral words added during length normalization to smooth ratios for short texts.
EXTRA_WORDS = 20
# Ratios are calibrated on an asinh scale: linear up to about this value and logarithmic beyond.
RATIO_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative word and stem hashes, per-class language models and calibration parameters."""

    words: np.ndarray
    classes: ClassModels
    slope: float = 0.0
    offset: float = 0.0

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalized log-likelihood ratio of toxic to non-toxic."""
        ratios = []
        vocab_size = len(self.words) + FIRST_WORD
        for batch in batch_texts(texts):
            contexts, symbols, lengths = _bigrams(batch, self.words)
            text_ids = np.repeat(np.arange(len(batch)), lengths)
            flat_indices, counts = _count_keys(
                (text_ids * vocab_size + contexts) * vocab_size + symbols
            )
            text_ids, contexts, symbols = np.unravel_index(
                flat_indices, (len(batch), vocab_size, vocab_size)
            )
            nontoxic_logp, toxic_logp = np.log(self.classes.chances(contexts, symbols))
            totals = np.bincount(
                text_ids, counts * (toxic_logp - nontoxic_logp), len(batch)
            )
            ratios.append(totals / (lengths + EXTRA_WORDS))
        return np.concatenate(ratios)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 1_000_000,
    max_ngrams: int = 100_000,
    max_bigrams: int = 1_000_000,
    discount: float = 0.75,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 or 0 in ``labels(doc_id, toxic)``.

    At most ``max_rows`` labelled ids are sampled by hash. Null ids and labels are ignored, and an
    id with conflicting labels is treated as toxic. The model keeps the words of the ``max_ngrams``
    most discriminative n-grams and up to ``max_bigrams`` bigrams; smoothing covers the rest.
    If no text is labelled toxic, every score is 0. If all are, every text with words scores 1.
    """
    labelled_df = sample_labelled_docs(
        docs, labels, (col("toxic").cast("int") > 0), max_rows
    )
    class_sizes = dict(labelled_df.groupBy("label").count().collect())
    class_sizes = class_sizes.get(False, 0), class_sizes.get(True, 0)
    vocab = _select_discriminative_words(labelled_df, class_sizes, max_ngrams)
    vocab_size = len(vocab) + FIRST_WORD

    def extract_bigram_keys(texts: list[bytes]) -> np.ndarray:
        contexts, symbols, _ = _bigrams(texts, vocab)
        return contexts * vocab_size + symbols

    bigram_counts = _count_by_class(labelled_df, extract_bigram_keys).select(
        call_function("div", col("key"), lit(vocab_size)).alias("context"),
        (col("key") % vocab_size).alias("symbol"),
        *CLASSES,
    )
    bigram_counts = scratch.write_and_read(bigram_counts, "bigrams")
    model = ToxicityModel(
        vocab, estimate_models(bigram_counts, vocab_size, discount, max_bigrams)
    )
    if not all(class_sizes):
        return replace(model, offset=math.inf if class_sizes[1] else -math.inf)
    return _calibrate(model, labelled_df)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document in a single pass, without a shuffle.

    Keeps all rows and adds ``log_ratio`` (the length-normalized log-likelihood ratio) and ``score``
    (the probability that the text is toxic), replacing any existing columns with those names.
    Scores depend only on the text. Null texts, empty texts and texts with no words score 0.
    """

    @arrow_udf("log_ratio double, score double")
    def score(texts: pa.Array) -> pa.Array:
        ratios = model.log_ratios(texts)
        has_words = [
            bool(text.as_py().translate(ALPHANUMERIC).strip()) for text in texts
        ]
        scores = (
            sigmoid(model.slope * np.arcsinh(ratios / RATIO_SCALE) + model.offset)
            * has_words
        )
        return pa.StructArray.from_arrays([ratios, scores], ["log_ratio", "score"])

    # Mark the UDF nondeterministic so that filtering on an output field doesn't evaluate it twice.
    return with_struct_fields(docs, score.asNondeterministic()(text_bytes()))


def _select_discriminative_words(
    labelled_df: DataFrame, class_sizes: tuple[int, int], max_ngrams: int
) -> np.ndarray:
    """Return the word hashes of n-grams whose relative document frequency differs by class.

    Uses Dunning's log-likelihood ratio test on document counts, so repetition within a text adds
    no evidence. The threshold grows with corpus size and is doubled for bigrams.
    A stem is counted once per distinct word that extends it in a document.
    """
    if not all(class_sizes):
        return np.empty(0, np.int64)
    n_present = [col(name) for name in CLASSES]
    n_absent = [
        size - count for size, count in zip(class_sizes, n_present, strict=True)
    ]
    llr = _log_likelihood_ratio(n_present, class_sizes) + _log_likelihood_ratio(
        n_absent, class_sizes
    )
    scaled_sizes = class_sizes[0], STEM_EXCESS * class_sizes[1]
    stem_llr = when(
        n_present[1] / scaled_sizes[1] > n_present[0] / scaled_sizes[0],
        _log_likelihood_ratio(n_present, scaled_sizes),
    )
    key = col("key")
    score = when(key < 0, stem_llr).when(key < 2**31, llr).otherwise(llr / 2)
    top_ngrams = (
        _count_by_class(labelled_df, _distinct_expressions)
        .filter(score > math.log(sum(class_sizes)))
        .orderBy(score.desc(), "key")
        .limit(max_ngrams)
    )
    keys = top_ngrams.select("key").toArrow()["key"].to_numpy()
    return np.setdiff1d(np.divmod(np.abs(keys), 2**31), [0])


def _log_likelihood_ratio(counts: list[Column], class_sizes: tuple[int, int]) -> Column:
    """Return the log-likelihood ratio of ``counts`` against counts proportional to class size."""
    pooled_rate = sum(counts) / sum(class_sizes)
    return sum(
        when(count > 0, count * log(count / size / pooled_rate)).otherwise(0)
        for count, size in zip(counts, class_sizes, strict=True)
    )


def _count_by_class(
    labelled_df: DataFrame, extract_keys: Callable[[list], np.ndarray]
) -> DataFrame:
    """Count each ``key`` from ``extract_keys(texts)`` per class, with map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for is_toxic in (False, True):
                for texts in batch_texts(batch["text"].filter(labels == is_toxic)):
                    keys, counts = _count_keys(extract_keys(texts))
                    class_counts = counts * (not is_toxic), counts * is_toxic
                    yield pa.record_batch([keys, *class_counts], ["key", *CLASSES])

    partial_counts = labelled_df.mapInArrow(
        count_partition, "key long, ordinary long, toxic long"
    )
    return partial_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in CLASSES]
    )


def _calibrate(model: ToxicityModel, labelled_df: DataFrame) -> ToxicityModel:
    """Fit a logistic calibration curve to the histogram of the labelled texts' log ratios."""
    scaled_ratio = F.round(asinh(col("log_ratio") / RATIO_SCALE), 2).alias("stretched")
    histogram = (
        score_toxicity(labelled_df, model)
        .groupBy(scaled_ratio, "label")
        .count()
        .collect()
    )
    values, labels, counts = np.array(sorted(histogram), float).T
    ones = np.ones(len(values), np.intp)
    [slope], [threshold] = fit_cumulative_link(
        [SparseRows(ones, ones - 1, values)],
        labels.astype(int),
        width=1,
        penalty=1,
        counts=counts,
    )
    return replace(model, slope=slope, offset=-threshold)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to the range [1, 2^31 - 1] so that two can be packed into a long."""
    return np.maximum(hashes >> 33, 1).view(np.int64)


def _distinct_expressions(texts: list[bytes]) -> np.ndarray:
    """Return keys for each text's distinct words, their stems (negated) and distinct bigrams."""
    words = Words(texts, ALPHANUMERIC)
    hashes = _truncate_hashes(words.hashes())
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    order = np.argsort(text_ids << 31 | hashes)
    distinct_indices = order[run_start_mask(text_ids, hashes[order])]
    keys = [
        hashes[distinct_indices],
        *(
            -_truncate_hashes(words.stems(distinct_indices, size)[1])
            for size in STEM_BYTES
        ),
    ]
    for word_hashes in np.split(hashes, np.cumsum(words.counts)[:-1]):
        bigrams = np.sort(word_hashes[:-1] << 31 | word_hashes[1:])
        keys.append(bigrams[run_start_mask(bigrams)])
    return np.concatenate(keys)


def _bigrams(
    texts: list[bytes], vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and symbol of each word, and the word count of each text.

    An out-of-vocabulary word backs off to its longest stem in ``vocab``. Consecutive repeats of a
    word map to ``OTHER``, since they provide no additional evidence.
    """
    words = Words(texts, ALPHANUMERIC)
    hashes = _truncate_hashes(words.hashes())
    lengths = words.counts
    vocab_indices = search_sorted_exact(vocab, hashes)
    for size in STEM_BYTES:
        word_indices, stems = words.stems(np.flatnonzero(vocab_indices < 0), size)
        vocab_indices[word_indices] = search_sorted_exact(
            vocab, _truncate_hashes(stems)
        )
    text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    is_run_start = run_start_mask(hashes)
    is_run_start[text_starts] = True
    symbols = np.where(
        is_run_start & (vocab_indices >= 0), vocab_indices + FIRST_WORD, OTHER
    )
    contexts = np.roll(symbols, 1)
    contexts[text_starts] = START
    return contexts, symbols, lengths


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    run_starts, counts = find_runs(keys)
    return keys[run_starts], counts
