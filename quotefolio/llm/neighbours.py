"""Approximate nearest neighbour search by Euclidean distance, with one LSH forest per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exists,
    explode,
    floor,
    forall,
    hypot,
    lit,
    row_number,
    sequence,
    size,
)

from quotefolio import scratch
from quotefolio.llm.arrays import find_runs
from quotefolio.llm.forest import LSHForest, Query, compute_lsh_hashes
from quotefolio.operators.numbering import add_row_index

_RESULT_SCHEMA = "query long, query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ForestIndex:
    """The valid vectors with their shards and LSH hashes, plus the index build parameters."""

    rows: DataFrame
    shards: int
    trees: int
    seed: int


def build_index(
    vectors: DataFrame, num_trees: int = 64, shard_rows: int = 16_384, seed: int = 0
) -> ForestIndex:
    """Build an index over ``vectors(vec_id, embedding)``. No training or sampling is needed.

    Rows are skipped if the id is null, or the vector is null, empty or zero or has a null or
    non-finite component. Duplicate rows are all indexed, and other columns are ignored. A shard has
    at most ``shard_rows`` rows regardless of duplicates. It holds vectors of similar norm, for
    which angle is the best proxy for distance.
    """
    rows = _hash_and_partition(vectors, shard_rows, num_trees, seed).withColumnRenamed(
        "part", "shard"
    )
    return ForestIndex(rows, _num_partitions(rows, shard_rows), num_trees, seed)


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    block_rows: int = 4096,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each row of ``queries(vec_id, embedding)``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance). Ties
    are broken by smallest id. Each true neighbour is found with probability at least ``recall``;
    1 makes the search exact. Vectors with the query's own id or a different dimension are excluded.
    Invalid queries (see ``build_index``) return no rows, and duplicate queries each get results.

    Each block of ``block_rows`` queries searches every shard in two passes. The first considers
    only the longest hash-prefix matches, and its top results across shards bound the distance to
    the true neighbours. The second ascends the trees as far as that bound requires, so it exits
    early on shards with no nearby vectors.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall in (0, 1]")
    hashed_queries = _hash_and_partition(queries, block_rows, index.trees, index.seed)
    shard_ids = explode(sequence(lit(0), lit(index.shards - 1)))
    block_ids = explode(
        sequence(lit(0), lit(_num_partitions(hashed_queries, block_rows) - 1))
    )
    cogroup_keys = ["shard", "part", "dimensions"]

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, recall)

    def search_all_shards(queries_with_radius: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
        return (
            index.rows.withColumn("part", block_ids)
            .groupBy(cogroup_keys)
            .cogroup(
                queries_with_radius.withColumn("shard", shard_ids).groupBy(cogroup_keys)
            )
            .applyInArrow(search, _RESULT_SCHEMA)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )

    kth_neighbours = search_all_shards(
        hashed_queries.withColumn("reach", lit(0.0))
    ).filter(col("rank") == k)
    search_radii = kth_neighbours.select(
        col("query").alias("index"), col("score").alias("reach")
    )
    bounded_queries = hashed_queries.join(search_radii, "index", "left").fillna(
        {"reach": float("inf")}
    )
    return search_all_shards(bounded_queries).select(
        "query_id", "rank", "vec_id", "score"
    )


def _hash_and_partition(
    vectors: DataFrame, partition_size: int, num_trees: int, seed: int
) -> DataFrame:
    """Hash the valid vectors and split them by norm into partitions of ``partition_size`` rows."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    ).select(
        size(vector).alias("dimensions"),
        aggregate(vector, lit(0.0), lambda norm, value: hypot(norm, value)).alias(
            "norm"
        ),
        col("vec_id").cast("long"),
        vector.alias("vector"),
    )

    @arrow_udf("array<long>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        return _compute_hash_array(batch, num_trees, seed)

    partitioned = add_row_index(
        valid_vectors, "dimensions", "norm", "vec_id"
    ).withColumns(
        {
            "part": floor(col("index") / partition_size).cast("int"),
            "strings": hash_vectors("vector"),
        }
    )
    return scratch.write_and_read(partitioned.drop("norm"), "vectors")


def _num_partitions(df: DataFrame, partition_size: int) -> int:
    return max(df.count() - 1, 0) // partition_size + 1


def _compute_hash_array(vectors: pa.Array, num_trees: int, seed: int) -> pa.Array:
    dimension_runs = zip(
        *find_runs(pc.list_value_length(vectors).to_numpy()), strict=True
    )
    hashes = [
        compute_lsh_hashes(_to_matrix(vectors.slice(*run)), num_trees, seed)
        for run in dimension_runs
    ]
    flat_hashes = np.concatenate(hashes).ravel().view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat_hashes) + 1, num_trees, np.int32), flat_hashes
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, recall: float
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_ARROW_SCHEMA.empty_table()
    queries = list(
        map(Query, *_to_numpy_arrays(query_block), query_block["reach"].to_numpy())
    )
    ids, distances = zip(
        *LSHForest(*_to_numpy_arrays(shard)).search(queries, k, recall), strict=True
    )
    query_indices = np.repeat(
        np.arange(len(query_block)), [len(neighbour_ids) for neighbour_ids in ids]
    )
    queries = query_block.select(["index", "vec_id"]).take(query_indices).columns
    return pa.table(
        [*queries, np.concatenate(ids), np.concatenate(distances)],
        schema=_RESULT_ARROW_SCHEMA,
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = _to_matrix(table["strings"]).view(np.uint64)
    return table["vec_id"].to_numpy(), _to_matrix(table["vector"]), hashes


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
