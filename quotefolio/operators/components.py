"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from quotefolio import scratch
from quotefolio.operators.joins import with_group_total


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node (the root).

    Root nodes have no output row of their own. ``input_edges`` must have exactly two node columns.

    Alternates the large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond") until every component is a star. The number of iterations is roughly
    logarithmic in the graph diameter, and the edge count never increases.
    """
    src, dst = map(col, input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = scratch.write_and_read(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = scratch.write_and_read(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    return (
        with_group_total(
            symmetric_edges, ["node"], "other", lowest=(F.min, least("node", "other"))
        )
        .filter(col("other") > col("node"))
        .select(col("other").alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        with_group_total(edges, ["high"], "low", lowest=(F.min, col("low")))
        .select(child_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
