"""Tests that table writes are atomic and only touch the affected partitions."""

import functools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, input_file_name, raise_error, when

from quotefolio import scratch
from quotefolio.session import run_concurrently
from quotefolio.sources.manifests import ConcurrentChangeError
from quotefolio.sources.tables import Table
from tests.comparing import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with IDs 0 to 29 and ten rows per partition."""
    numbers_table = Table(spark, str(tmp_path / "numbers"), floor(col("id") / 10))
    numbers_table.replace(spark.range(30))
    return numbers_table


def numbers(*ranges):
    return [(value,) for values in ranges for value in values]


def test_failed_append_leaves_table_unchanged(spark, table):
    failing_col = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(30, 100, numPartitions=7).withColumn("id", failing_col)
        )
    assert_rows(table.read(), numbers(range(30)))


def test_rewrite_drops_empty_partitions_and_preserves_unaffected_ones(table):
    old_version = table.version()
    snapshot_df = table.read()
    table.delete_where(col("id") >= 15, lambda partition: partition >= 1)
    assert_rows(table.read(), numbers(range(15)))
    assert_rows(snapshot_df, numbers(range(30)))
    shared_folders = old_version.folders.items() & table.version().folders.items()
    assert [partition for _, partition in shared_folders] == [0]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]
    assert table.superseded_folders(keep=2) == []


def test_file_count_is_independent_of_task_count(spark, table):
    table.replace(spark.range(480, numPartitions=16).withColumn("id", col("id") % 30))
    assert len(table.read().inputFiles()) == 3


def test_rewrite_fails_on_concurrent_commit(spark, table):
    def truncate_after_concurrent_append(existing_df):
        table.append(spark.range(30, 32))
        return existing_df.limit(0)

    with pytest.raises(ConcurrentChangeError):
        table.rewrite(truncate_after_concurrent_append)
    assert_rows(table.read(), numbers(range(32)))


def test_concurrent_appends_commit_and_compact_to_one_folder_per_partition(
    spark, table
):
    appends = [
        functools.partial(table.append, spark.range(n, n + 1)) for n in range(30, 36)
    ]
    run_concurrently(spark, *appends)
    table.compact()
    assert_rows(table.read(), numbers(range(36)))
    assert sorted(table.version().folders.values()) == [0, 1, 2, 3]
    assert len(table.superseded_folders()) == len(appends)


def test_pinned_version_is_excluded_from_cleanup(table):
    pinned_version = table.pin()
    table.truncate()
    assert table.pin() == pinned_version
    assert table.superseded_folders() == []
    assert_rows(table.read(version=pinned_version), numbers(range(30)))


def test_truncate_preserves_schema(table):
    table.truncate()
    assert table.read().dtypes == [("id", "bigint")]
    assert_rows(table.read(), [])


def test_append_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.append_missing(spark.range(25, 35), ["id"])
    assert_rows(table.read(), numbers(range(35)))


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("pairs")
    table.replace(spark.sql("SELECT 1L AS a, 'x' AS b, 2.5D AS c"))
    table.append(spark.sql("SELECT 'y' AS B, true AS extra, 2 AS a"))
    assert_rows(table.read(), [(1, "x", 2.5), (2, "y", None)])


def test_schema_evolution_adds_columns_and_widens_types(spark, warehouse):
    table = warehouse.table("evolving")
    table.append_evolving(spark.sql("SELECT 1L AS a"))
    table.append_evolving(spark.sql("SELECT 7L AS b, 2L AS a"))
    table.append_evolving(spark.sql("SELECT 2.5D AS a, 'n/a' AS b"))
    assert_rows(table.read(), [(1.0, None), (2.0, "7"), (2.5, "n/a")])


def test_external_files_are_unmodified_and_excluded_from_cleanup(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "source")
    spark.range(20).write.parquet(source_path)
    table.adopt(source_path)
    table.delete_where(col("id") >= 15, lambda partition: partition >= 1)
    assert_rows(table.read(), numbers(range(15)))
    assert_rows(spark.read.parquet(source_path), numbers(range(20)))
    assert all(folder.startswith(table.path) for folder in table.superseded_folders())


def test_reading_unknown_table_fails(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("never_written")


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_and_split_writes_disjoint_files_and_preserves_config(spark):
    id_col = col("id")
    matched_df, unmatched_df = scratch.materialize_and_split(
        spark.range(9), when(id_col < 6, id_col % 2 == 0), "x"
    )
    assert_rows(matched_df, numbers([0, 2, 4]))
    assert_rows(unmatched_df, numbers([1, 3], range(5, 9)))
    files = [
        set(df.select(input_file_name()).collect()) for df in (matched_df, unmatched_df)
    ]
    assert files[0].isdisjoint(files[1])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
