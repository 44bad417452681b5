"""Pack documents into token-budget batches, using length buckets that minimise padding."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from quotefolio import scratch
from quotefolio.llm.frames import document_key, add_group_row_number, text_bytes
from quotefolio.llm.tokens import Tokenizer


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket boundaries that minimise total padding.

    ``histogram`` maps each length to its sequence count. Sequences are padded up to the next
    boundary. The dynamic programme adds one bucket at a time: the optimum for a prefix of the
    sorted lengths is the optimum for a shorter prefix plus one bucket for the rest. Ties are
    broken in favour of lower boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros_like(costs)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_costs = costs.copy()
        starts = np.zeros_like(costs)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_costs[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            starts[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[starts[end]]
        backpointers.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.insert(0, lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Assign every token of every document to a batch of at most ``token_budget`` padded tokens.

    Documents longer than ``max_length`` tokens are split into several sequences. Returns one row
    per sequence: ``doc_id``, ``text_hash``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` (consecutive from 0, in bucket order) and ``slot`` (position in
    the batch). Each bucket's batches are filled in a deterministic pseudorandom order.

    Null or empty text yields one row with zero tokens and a null bucket and batch. Null ids and
    duplicate rows are packed normally, other columns are ignored, and empty input yields empty
    output. Only the length histogram, at most ``max_length`` rows, is collected to the driver.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "buckets must be at least 1, and max_length from 1 to token_budget"
        )
    key, total_tokens = document_key(), col("total")
    token_counts = docs.select(
        key["doc_id"].alias("doc_id"),
        key["text_hash"].alias("text_hash"),
        tokenizer.token_count(text_bytes()).alias("total"),
    )
    starts = sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_length))
    length = least(total_tokens - col("token_start"), lit(max_length))
    sequences = (
        scratch.write_and_read(token_counts, "lengths")
        .withColumn("token_start", explode(starts))
        .withColumn("n_tokens", length.cast("int"))
        .drop("total")
    )
    nonempty = sequences.filter("n_tokens > 0")
    empty = sequences.filter("n_tokens = 0")

    histogram = dict(nonempty.groupBy("n_tokens").count().collect())
    layout = _build_bucket_layout(
        histogram, optimal_boundaries(histogram, buckets), token_budget
    )
    layout = docs.sparkSession.createDataFrame(layout)
    bucketed = nonempty.join(broadcast(layout), "n_tokens")
    sort_keys = [xxhash64(*sequences.columns), *map(col, sequences.columns)]
    row_number = col("place")
    batch_size = col("batch_rows")
    batched = add_group_row_number(bucketed, "bucket", sort_keys, "place").select(
        *sequences.columns,
        col("bucket").cast("int"),
        col("padded_length").cast("int"),
        (col("first_batch") + call_function("div", row_number, batch_size)).alias(
            "batch_id"
        ),
        (row_number % batch_size).cast("int").alias("slot"),
    )
    return batched.unionByName(empty, allowMissingColumns=True)


def fill_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Return ``batch_id``, ``doc_ids``, ``lengths`` and padded ``input_ids`` per planned batch."""
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    token_ids = tokenizer.token_ids(col("text")).alias("ids")
    tokens = texts.dropDuplicates(["key"]).select("key", token_ids)
    sequences = plan.filter(col("batch_id").isNotNull()).withColumn(
        "key", struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    padded_ids = concat(
        F.slice("ids", (col("token_start") + 1).cast("int"), col("n_tokens")),
        array_repeat(lit(pad_id), col("padded_length") - col("n_tokens")),
    )
    row = struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids"))
    batches = sequences.join(tokens, "key").groupBy("batch_id")
    return batches.agg(sort_array(collect_list(row)).alias("rows")).select(
        "batch_id",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        col("rows.ids").alias("input_ids"),
    )


def _build_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> pa.Table:
    """Map each sequence length to its bucket, padded length, batch size and first batch id."""
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    padded_lengths = np.array(boundaries, np.int64)
    bucket_ids = np.searchsorted(padded_lengths, lengths)
    batch_sizes = token_budget // padded_lengths
    batch_counts = np.ceil(np.bincount(bucket_ids, counts) / batch_sizes).astype(
        np.int64
    )
    return pa.table(
        {
            "n_tokens": lengths,
            "bucket": bucket_ids,
            "padded_length": padded_lengths[bucket_ids],
            "batch_rows": batch_sizes[bucket_ids],
            "first_batch": (np.cumsum(batch_counts) - batch_counts)[bucket_ids],
        }
    )
