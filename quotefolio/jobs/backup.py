"""Snapshot and restore warehouse tables.

A snapshot is committed by publishing its manifest, after every table backup has been read back and
verified. Until then, the previous snapshot in the folder remains current.
"""

import functools
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotefolio import schemas
from quotefolio.functions.money import coalesce_zero
from quotefolio.operators.columns import stack
from quotefolio.session import run_concurrently
from quotefolio.sources.files import FileSystemClient
from quotefolio.sources.manifests import ManifestStore
from quotefolio.sources.tables import Table
from quotefolio.sources.warehouse import PRODUCTION, STAGING, Warehouse, get_table_layer

_FINGERPRINT_FORMAT = "{row_count} rows, checksum {checksum}"


class InvalidSnapshotError(RuntimeError):
    """Raised when a snapshot is incomplete or a table backup fails fingerprint verification."""


def take_snapshot(
    warehouse: Warehouse, folder: str, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Back up the given tables (all by default), staging first and then production.

    Returns one row per table with its row, distinct row and null value counts.
    """
    spark, table_names = warehouse.spark, table_names or warehouse.table_names()
    if not table_names:
        raise FileNotFoundError(f"{warehouse.root} holds no tables")
    manifests = _manifests(spark, folder)
    snapshot_version = manifests.latest() + 1
    run_id = uuid.uuid4().hex
    backups = {}
    for layer in (STAGING, PRODUCTION):
        names = [name for name in table_names if get_table_layer(name) == layer]
        tasks = [
            functools.partial(
                _copy_table, warehouse.table(name), folder, f"{run_id}/{layer}/{name}"
            )
            for name in names
        ]
        backups.update(zip(names, run_concurrently(spark, *tasks), strict=True))
    manifests.publish(snapshot_version, backups)
    summary_rows = [
        {"area": get_table_layer(name), "table_name": name, **backup["profile"]}
        for name, backup in backups.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summary_rows))


def restore_table(warehouse: Warehouse, folder: str, table_name: str) -> None:
    """Restore a table from the latest snapshot in the folder, after verifying its fingerprint."""
    manifests = _manifests(warehouse.spark, folder)
    snapshot_version = manifests.latest()
    backup = (
        manifests.read(snapshot_version).get(table_name) if snapshot_version else None
    )
    if backup is None:
        raise InvalidSnapshotError(
            f"{folder} holds no finished snapshot of {table_name}"
        )
    df = _read_copy(warehouse.spark, folder, backup)
    _verify_fingerprint(backup, fingerprint(df))
    warehouse.table(table_name).replace(df, backup["tags"])


def restore_quotes(warehouse: Warehouse, folder: str) -> DataFrame:
    """Restore the quotes table. Returns each ticker's row count and latest date before and after."""
    pre_restore = warehouse.read(schemas.QUOTES)
    restore_table(warehouse, folder, schemas.QUOTES)
    states = {"damaged": pre_restore, "restored": warehouse.read(schemas.QUOTES)}
    return (
        stack(
            df.select("ticker", struct("date").alias(name))
            for name, df in states.items()
        )
        .groupBy("ticker")
        .agg(
            *[count(name).alias(f"rows_{name}") for name in states],
            *[F.max(f"{name}.date").alias(f"last_{name}") for name in states],
        )
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a fingerprint from the row count and an order-independent checksum."""
    return _FINGERPRINT_FORMAT.format(
        **df.agg(*_fingerprint_aggregates(_row_hash(df), lit(1))).first().asDict()
    )


def _row_hash(df: DataFrame, seed: int = 0) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (col(name), col(name).isNull())
    ]
    return xxhash64(lit(seed), *hash_inputs) if seed else xxhash64(*hash_inputs)


def _fingerprint_aggregates(row_hash: Column, occurrences: Column) -> list[Column]:
    checksum = coalesce_zero(F.sum(row_hash.cast("decimal(38,0)") * occurrences)).cast(
        "string"
    )
    return [
        coalesce_zero(F.sum(occurrences)).alias("row_count"),
        checksum.alias("checksum"),
    ]


def _manifests(spark: SparkSession, folder: str) -> ManifestStore:
    return ManifestStore(FileSystemClient(spark.sparkContext), f"{folder}/snapshots")


def _copy_table(table: Table, folder: str, path: str) -> dict:
    """Copy and checksum a table in one scan, then verify and profile the backup in another."""
    version = table.version()
    observation = Observation()
    df = table.read(version=version.number)
    df.observe(
        observation, *_fingerprint_aggregates(_row_hash(df), lit(1))
    ).write.parquet(f"{folder}/{path}")
    backup = {
        "path": path,
        "schema": df.schema.jsonValue(),
        "tags": version.content_tags,
        "fingerprint": _FINGERPRINT_FORMAT.format(**observation.get),
    }
    profile = _profile(_read_copy(table.spark, folder, backup))
    _verify_fingerprint(backup, _FINGERPRINT_FORMAT.format(**profile))
    del profile["checksum"]
    return backup | {"profile": profile}


def _read_copy(spark: SparkSession, folder: str, backup: dict) -> DataFrame:
    schema = StructType.fromJson(backup["schema"])
    return spark.read.schema(schema).parquet(f"{folder}/{backup['path']}")


def _verify_fingerprint(backup: dict, actual: str) -> None:
    if actual != backup["fingerprint"]:
        raise InvalidSnapshotError(
            f"{backup['path']} has {actual} instead of {backup['fingerprint']}"
        )


def _profile(df: DataFrame) -> dict:
    """Compute the checksum and row, distinct and null counts, shuffling rows as 128-bit digests."""
    null_count = size(
        array_remove(array(*[isnull(name) for name in df.columns]), False)
    )
    digests = df.select(
        _row_hash(df).alias("hash"),
        _row_hash(df, seed=1).alias("other"),
        null_count.alias("nulls"),
    )
    aggregates = (
        *_fingerprint_aggregates(col("hash"), col("count")),
        count("*").alias("distinct_rows"),
        coalesce_zero(F.sum(col("count") * col("nulls"))).alias("null_cells"),
    )
    return digests.groupBy(digests.columns).count().agg(*aggregates).first().asDict()
