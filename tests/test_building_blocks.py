"""Tests for the generic operators used by the jobs, against plain Python reference results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from quotefolio.operators.components import connected_components
from quotefolio.operators.joins import (
    find_hot_key_hashes,
    look_up,
    with_group_total,
    without_keys,
)
from quotefolio.operators.numbering import add_row_index
from quotefolio.operators.recurrence import linear_recurrence
from tests.comparing import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffled_columns,
)


def test_row_index_is_contiguous_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000, numPartitions=7).select(
        (col("id") * 7919 % 5000).alias("value")
    )
    assert_rows(add_row_index(df, "value"), [(n, n) for n in range(5000)])


def test_recurrence_keeps_state_across_batches_and_resets_per_key(
    spark, spark_settings
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, steps, expected = random.Random(0), [], []
    for key in range(12):
        value = 0.0
        for step in range(25):
            multiplier = rng.choice([0.0, 0.5, 0.94, 1.0])
            increment = rng.uniform(-5, 5)
            value = multiplier * value + increment
            steps.append((key, step, multiplier, increment))
            expected.append((key, step, value))
    df = spark.createDataFrame(
        steps[::-1], "key int, step int, kept double, added double"
    )
    result = linear_recurrence(
        df, "key", ["step"], {"value": (col("kept"), col("added"))}
    )
    assert_rows(result.drop("kept", "added"), expected)


@pytest.mark.parametrize("shape", ["chain", "sparse"])
def test_connected_components_match_disjoint_set_reference(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(300), 300)
    if shape == "chain":
        edges = list(zip(nodes, nodes[1:], strict=False))
    else:
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)]
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_group_total_combines_partial_aggregates(spark):
    df = spark.range(1000).withColumn("key", least("id", lit(2)))
    sizes_df = with_group_total(df, ["key"], "id", size=(F.sum, lit(1)))
    assert_rows(
        sizes_df.groupBy("key", "size").count(), [(0, 1, 1), (1, 1, 1), (2, 998, 998)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_hot_keys_matches_standard_join(spark, how):
    id_col = col("id")
    join_key = when(id_col % 4 == 0, id_col).when(id_col % 4 < 3, id_col % 4)
    df = spark.range(60_000).withColumn("key", join_key)
    lookup_df = spark.range(2, 200, 2).select(
        id_col.alias("key"), (-id_col).alias("fact")
    )
    assert len(find_hot_key_hashes(df, ["key"])) == 3
    joined_df = look_up(df, lookup_df, ["key"], how)
    assert_rows(
        joined_df,
        collect_sorted_rows(df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


def test_lookup_shuffles_both_sides_without_extra_columns(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumn("key", col("id") % 10)
    joined_df = look_up(df, df.groupBy("key").count(), ["key"])
    assert get_shuffled_columns(joined_df) == {"id", "key", "count"}
    assert get_physical_plan(joined_df).count("hashpartitioning(xxhash64(") == 2


def test_anti_join_is_null_safe(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    assert_rows(
        without_keys(df, df.filter("key IS DISTINCT FROM 'b'"), ["key"]), [("b",)]
    )
