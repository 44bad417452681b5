"""Versioned Parquet tables with atomic, manifest-based commits.

An in-place Parquet overwrite loses data if the job fails midway, and cannot read the data it
replaces. Instead, each change is written to a new folder and then committed with a small manifest
listing the table's folders. Readers never see a partial change, and files are never deleted.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from quotefolio import scratch
from quotefolio.functions.logic import is_not_true
from quotefolio.operators.columns import (
    conform_to_schema,
    merge_schemas,
    create_empty_df,
    is_additive_change,
)
from quotefolio.operators.joins import without_keys
from quotefolio.sources.files import FileSystemClient
from quotefolio.sources.manifests import ConcurrentChangeError, ManifestStore

PartitionFilter = Callable[[int], bool]
Tags = Mapping[str, int | str]

_PARTITION_COLUMN = "part"
_PINNED_VERSION_KEY = "pinned_version"


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 represents a table that does not exist yet."""

    number: int = 0
    schema: StructType | None = None
    # Maps each folder to its partition value, or to None if it may contain any partition.
    folders: Mapping[str, int | None] = field(default_factory=dict)
    tags: Tags = field(default_factory=dict)

    @property
    def content_tags(self) -> Tags:
        """Tags that describe the data and should be carried over when it is copied."""
        return {
            name: value
            for name, value in self.tags.items()
            if name != _PINNED_VERSION_KEY
        }

    def folders_in(self, partition_filter: PartitionFilter | None) -> list[str]:
        """Return the folders that may contain rows from the matching partitions."""
        return [
            folder
            for folder, partition in self.folders.items()
            if partition_filter is None
            or partition is None
            or partition_filter(partition)
        ]


class Table:
    """A versioned table at ``path``. Appends may be concurrent; other writes need exclusive access.

    ``partition_by`` is a low-cardinality integer expression, such as a day. It lets an update read
    and write only the affected partitions. ``schema`` is used for reads until the first write.
    Tags are small metadata values committed with a change, such as the ID of the micro-batch that
    produced it; they persist across versions until overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.is_partitioned = partition_by is not None
        self._partition_by = partition_by
        self._first_schema = schema
        self._files = FileSystemClient(spark.sparkContext)
        self._manifests = ManifestStore(self._files, f"{self.path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the snapshot for a version number, defaulting to the latest."""
        number = self._manifests.latest() if number is None else number
        if number == 0:
            return TableVersion(schema=self._first_schema)
        manifest = self._manifests.read(number)
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(number, schema, manifest["folders"], manifest["tags"])

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifests.latest() > 0

    def read(
        self,
        partition_filter: PartitionFilter | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, isolated from later writes.

        ``partition_filter`` only prunes folders: rows from other partitions may still be returned.
        """
        return self._read(self.version(version), partition_filter)

    def read_last_partition(self, version: int | None = None) -> DataFrame:
        """Read the highest partition. Rows from other partitions may also be returned."""
        snapshot = self.version(version)
        latest = max(
            (part for part in snapshot.folders.values() if part is not None),
            default=None,
        )
        return self._read(snapshot, lambda partition: partition == latest)

    def partitions_of(self, df: DataFrame) -> PartitionFilter | None:
        """Return a filter for the partitions in ``df``, or None if pruning does not apply."""
        if self._partition_by is None or not self.exists():
            return None
        return self._partitions_in(df).__contains__

    def stored_partitions(self, version: int | None = None) -> list[int]:
        """List the non-empty partitions. Only folders registered by ``adopt`` need a scan."""
        snapshot = self.version(version)
        partitions = set(snapshot.folders.values())
        if None in partitions:
            partitions |= self._partitions_in(
                self._read(snapshot, lambda partition: False)
            )
        return sorted(partitions - {None})

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> None:
        """Register external Parquet data as the table's content without copying or modifying it."""
        schema = schema or self.spark.read.parquet(parquet_path).schema
        self._publish(
            self.version(), schema, {self._files.full_address(parquet_path): None}
        )

    def branch_from(self, source: "Table") -> None:
        """Shallow-clone the current data of ``source``, which must have the same partitioning."""
        snapshot = source.version()
        folders = {
            self._files.full_address(source._located(folder)): partition
            for folder, partition in snapshot.folders.items()
        }
        self._publish(self.version(), snapshot.schema, folders)

    def replace(self, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Overwrite the table's data and schema, and return the rows as stored."""
        base = self.version()
        self._publish(base, df.schema, self._write(df), tags)
        return self.read(version=base.number + 1)

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        base = self.version()
        if base.folders:
            self._publish(base, base.schema, {})

    def append(self, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Append by column name using the table's schema, and return the new rows as stored."""
        base = self.version()
        return self._append(base, base.schema or df.schema, df, tags)

    def append_evolving(self, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Append with schema evolution: add new columns and fields, and widen differing types."""
        base = self.version()
        current_schema = base.schema or df.schema
        merged_schema = merge_schemas(current_schema, df.schema)
        if not is_additive_change(current_schema, merged_schema):
            self.replace(conform_to_schema(self._read(base), merged_schema))
        return self._append(self.version(), merged_schema, df, tags)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        if self.exists():
            df = without_keys(df, self.read(), keys)
        return self.append(df)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partition_filter: PartitionFilter | None = None,
        tags: Tags | None = None,
    ) -> None:
        """Atomically rewrite the matching partitions by applying ``transform`` to their rows.

        ``transform`` must preserve any rows it receives from other partitions.
        """
        base = self.version()
        replaced = set(base.folders_in(partition_filter))
        retained = {
            folder: part
            for folder, part in base.folders.items()
            if folder not in replaced
        }
        new_folders = self._write(
            conform_to_schema(
                transform(self._read(base, partition_filter)), base.schema
            )
        )
        self._publish(base, base.schema, retained | new_folders, tags)

    def delete_where(
        self, condition: Column, partition_filter: PartitionFilter | None = None
    ) -> None:
        """Delete rows in the matching partitions where ``condition`` is true."""
        self.rewrite(lambda df: df.filter(is_not_true(condition)), partition_filter)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by ``keys``, which must determine each row's partition."""
        if not self.exists():
            self.replace(df)
            return
        df = scratch.checkpoint(df)
        self.rewrite(
            lambda existing_df: without_keys(existing_df, df, keys).unionByName(df),
            self.partitions_of(df),
        )

    def compact(self) -> None:
        """Compact partitions that appends have fragmented across multiple folders."""
        folders_per_partition = Counter(self.version().folders.values())

        def rebalance(df: DataFrame) -> DataFrame:
            return df.hint("rebalance") if self._partition_by is None else df

        self.rewrite(rebalance, lambda partition: folders_per_partition[partition] > 1)

    def pin(self) -> int:
        """Pin the current version for permanent retention, unless a version is already pinned.

        Return the pinned version number.
        """
        base = self.version()
        if _PINNED_VERSION_KEY not in base.tags:
            self._publish(
                base, base.schema, base.folders, {_PINNED_VERSION_KEY: base.number}
            )
        return base.tags.get(_PINNED_VERSION_KEY, base.number)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List managed folders not referenced by the last ``keep`` versions or the pinned one."""
        current = self.version()
        retained, expired = set(), set()
        for number in range(1, current.number + 1):
            is_recent = number > current.number - max(keep, 1)
            is_retained = is_recent or number == current.tags.get(_PINNED_VERSION_KEY)
            (retained if is_retained else expired).update(self.version(number).folders)
        return sorted(
            self._located(folder)
            for folder in expired - retained
            if _is_managed_folder(folder)
        )

    def _read(
        self, version: TableVersion, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table was published at {self.path}")
        paths = [
            self._located(folder) for folder in version.folders_in(partition_filter)
        ]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _partitions_in(self, df: DataFrame) -> set[int]:
        return set(df.agg(collect_set(self._partition_by)).first()[0])

    def _append(
        self, base: TableVersion, schema: StructType, df: DataFrame, tags: Tags | None
    ) -> DataFrame:
        new_folders = self._write(conform_to_schema(df, schema))
        while True:
            try:
                self._publish(base, schema, {**base.folders, **new_folders}, tags)
                return self._read(TableVersion(schema=schema, folders=new_folders))
            except ConcurrentChangeError:
                base = self.version()
                if base.schema != schema.toNullable():
                    raise

    def _write(self, df: DataFrame) -> dict[str, int | None]:
        """Write ``df`` to a new folder and return a mapping of output folders to partitions."""
        folder = f"data/{uuid.uuid4().hex}"
        path = self._located(folder)
        if self._partition_by is None:
            df.write.parquet(path)
            return {folder: None}
        # Without clustering, every task would write a file to every partition.
        clustered_df = df.withColumn(_PARTITION_COLUMN, self._partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        clustered_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        partition_folders = self._files.names(f"{path}/{_PARTITION_COLUMN}=*")
        return {
            f"{folder}/{name}": int(name.partition("=")[2])
            for name in partition_folders
        }

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        folders: Mapping[str, int | None],
        tags: Tags | None = None,
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "tags": {**base.tags, **(tags or {})},
        }
        self._manifests.publish(base.number + 1, manifest)

    def _located(self, folder: str) -> str:
        return f"{self.path}/{folder}" if _is_managed_folder(folder) else folder


def _is_managed_folder(folder: str) -> bool:
    """Return whether a folder is managed (table-relative path) rather than external (full path)."""
    return folder.startswith("data/")
