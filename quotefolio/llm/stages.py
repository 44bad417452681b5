"""Pipeline stages that turn raw documents into training batches.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last preserve the columns of ``docs``, regardless of their names,
and update ``n_chars``. Empty input produces empty output. Edge cases are handled as documented by
the underlying operators, unless a stage states otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from quotefolio.llm.decontamination import decontaminate
from quotefolio.llm.line_runs import remove_repeated_lines
from quotefolio.llm.near_duplicates import drop_near_duplicates
from quotefolio.llm.packing import plan_batches
from quotefolio.llm.queries import grade_by_labels, read_table
from quotefolio.llm.tokens import Tokenizer

# Drop the entire document if more than this fraction of its words overlaps the benchmark.
MAX_CONTAMINATION_RATIO = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Keep all documents if there are no labels."""
    graded_df = grade_by_labels(
        _pack_columns(docs), read_table(spark, data_dir, "labels")
    )
    return _unpack_columns(graded_df.filter("kept"), col("text"))


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(_pack_columns(docs))
    should_keep = (size("removed_runs") == 0) | col("clean_text").rlike(r"\S")
    return _unpack_columns(deduped_df.filter(should_keep), col("clean_text"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep a single row per near-duplicate group: the document with the smallest id."""
    return drop_near_duplicates(docs)


def cut_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that exceed ``MAX_CONTAMINATION_RATIO``."""
    decontaminated_df = decontaminate(
        _pack_columns(docs), read_table(spark, data_dir, "benchmark")
    )
    should_keep = col("n_hit") <= MAX_CONTAMINATION_RATIO * col("n_words")
    return _unpack_columns(decontaminated_df.filter(should_keep), col("clean_text"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each token sequence to a bucket, batch and slot."""
    return plan_batches(docs, Tokenizer())


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output."""
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", passthrough.alias("row"))


def _unpack_columns(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the input columns with the given ``text``, updating ``n_chars`` if it changed."""
    row = col("row").withField("text", text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        n_chars = when(text != col("text"), length(text)).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return packed_df.select(row.alias("row")).select("row.*")
