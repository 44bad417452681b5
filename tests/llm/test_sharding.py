"""Tests for jump consistent hashing against the published algorithm and its guarantees."""

import collections
import random
import zlib

import pytest
from pyspark.sql.functions import col

from quotefolio.llm import queries
from quotefolio.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    read_sample_rows,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(result):
    slots_by_shard = collections.defaultdict(list)
    for shard, slot in result.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 9, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    assert_same_rows(
        df.select(
            "key", *[jump_hash(col("key"), n).alias(f"of_{n}") for n in shard_counts]
        ),
        [(key, *[reference_jump_hash(key, n) for n in shard_counts]) for key in keys],
    )


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_df = find_moved_rows(spark.range(60_000), 10, 12, key="id")
    moved_counts = dict(moved_df.groupBy("new_shard").count().collect())
    assert moved_counts == pytest.approx({10: 5000, 11: 5000}, rel=0.05)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + [(9, "one of many")] * 50
    result = assign_shards(documents(spark, rows, "shard", "slot"), 3)
    assert_same_rows(result.select("doc_id", "text"), rows)
    assert result.select("doc_id", "shard").distinct().count() == len(dict(rows))
    assert_contiguous_slots(result)
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_write_shards_round_trips_all_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_documents())
    folder = str(tmp_path / "shards")
    write_shards(docs, folder, 3)
    columns = ["doc_id", "text", "shard"]
    expected = map(tuple, assign_shards(docs, 3).select(columns).collect())
    assert_same_rows(spark.read.parquet(folder).select(columns), expected)


def test_query_shards_sample_data(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    result = queries.document_shards(spark, sample_folder)
    assert_same_rows(
        result.select("doc_id", "size", "text_crc32", "law"),
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
            for doc_id, text in rows
        ],
    )
    transitions = {
        tuple(row) for row in result.select("shard", "grown_shard").collect()
    }
    assert transitions == {
        (shard, new_shard) for shard in range(8) for new_shard in (shard, 8)
    }
    assert_contiguous_slots(result)
    assert "Python" not in get_physical_plan(result)
