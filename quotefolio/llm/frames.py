"""DataFrame helpers shared by the corpus operators."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from quotefolio import scratch
from quotefolio.operators.numbering import add_row_index

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    Resources are released immediately so they do not accumulate over an operator's many steps.
    Shuffle files are removed by temporarily enabling shuffle cleanup. Plans and broadcasts are
    freed by forcing a garbage collection, which Spark otherwise triggers only every 30 minutes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.write_and_read(df, label)
    finally:
        # A previous "true" may be a concurrent call's temporary override, so do not restore it.
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        df.sparkSession._jvm.java.lang.System.gc()


def as_arrow_function(method: Callable) -> Callable:
    """Wrap a one- or two-table method so ``applyInArrow`` does not count its ``self`` parameter."""
    if len(inspect.signature(method).parameters) == 1:
        return lambda table: method(table)
    return lambda left, right: method(left, right)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by id (nulls last), then text hash.

    The key is never null, and is equal only for rows with the same id and text.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join ``attributes``, which must have at most one row per ``document`` key.

    Its columns replace any with the same names, and are null for unmatched documents.
    """
    join_key = unique_column_name(docs, "document")
    attributes = attributes.withColumnRenamed("document", join_key)
    keyed = docs.drop(*attributes.columns).withColumn(join_key, document_key())
    return keyed.join(attributes, join_key, "left").drop(join_key)


def join_skewed(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    AQE handles skew only when both sides read directly from a shuffle. Adding a hash to the join
    keys forces that shuffle, even if ``lookup_df`` has just been grouped by ``keys``.
    """
    left, right = (
        side.withColumn("key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *keys]).drop("key_hash")


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive zero-based row numbers per non-null ``group_col`` value.

    Unlike a window function, this distributes a large group across multiple tasks.
    """
    sort_keys = [column.alias(f"order_{i}") for i, column in enumerate(order_by)]
    packed = df.select(
        col(group_col).alias("group"), *sort_keys, struct("*").alias("row")
    )
    indexed = add_row_index(packed, *packed.columns[:-1]).select(
        "group", "index", "row"
    )
    group_offsets = indexed.groupBy("group").agg(F.min("index").alias("first"))
    row = col("row").withField(output_col, col("index") - col("first"))
    return (
        join_skewed(indexed, group_offsets, ["group"])
        .select(row.alias("row"))
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: Column, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, binary ``text`` and ``label`` for at most ``max_ids`` labelled ids.

    The ids with the smallest hashes are selected, so the sample is deterministic. ``max_ids``
    bounds the size of the broadcast, which avoids shuffling the texts. Null ids and labels are
    ignored, and an id with several labels gets the highest.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"), label.alias("label")
    )
    sampled = (
        doc_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
