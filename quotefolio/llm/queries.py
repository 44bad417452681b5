"""Queries that run each corpus operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from quotefolio.llm.decontamination import decontaminate
from quotefolio.llm.frames import text_bytes
from quotefolio.llm.licence_texts import known_licences
from quotefolio.llm.licences import scan_licences
from quotefolio.llm.line_runs import remove_repeated_lines
from quotefolio.llm.near_duplicates import group_near_duplicates
from quotefolio.llm.neighbours import build_index, nearest_neighbours
from quotefolio.llm.packing import plan_batches
from quotefolio.llm.passages import remove_repeated_passages
from quotefolio.llm.quality import fit_quality_model, grade_quality
from quotefolio.llm.sharding import assign_shards, shard_of
from quotefolio.llm.tokens import Tokenizer
from quotefolio.llm.toxicity import fit_toxicity_model, score_toxicity

SHARDS = 8
TOXIC_FROM = 0.3

# Grades derived from the quality and toxic labels. The quality filter only requires well-formed
# text; abusive content is handled by the toxicity score.
JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def grade_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade ``docs`` with a quality model fitted on the training split of ``labels``."""
    civility_grade = when(col("toxic") == 1, WELL_FORMED).otherwise(
        WELL_FORMED_AND_CIVIL
    )
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, civility_grade)
    ratings = labels.filter(~is_held_out()).select("doc_id", grade.alias("grade"))
    return grade_quality(docs, fit_quality_model(docs, ratings), min_grade=WELL_FORMED)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return removal counts and a checksum."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and return the text and removed ranges."""
    n_removed = aggregate(
        "removed_runs",
        lit(0).cast("long"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        n_removed.alias("n_removed"),
        "removed_runs",
        col("clean_text").alias("text"),
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to every sequence of every document."""
    return plan_batches(read_table(spark, data_dir, "documents"), Tokenizer())


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it passes the quality filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return grade_by_labels(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum, and its shard after adding one more."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", shard_of("doc_id", SHARDS + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "log_ratio",
    )
