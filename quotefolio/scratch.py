"""Materialize intermediate results in shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from quotefolio.sources.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _get_app_dir(context: SparkContext, parent: str) -> str:
    """Return this application's scratch directory under ``parent``. It is deleted on exit."""
    return FileSystemClient(context).temporary_folder(parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for data that is deleted on application exit."""
    return f"{_get_app_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def write_and_read(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back.

    Unlike ``checkpoint``, this gives downstream steps accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_split(
    rows: DataFrame, condition: Column, label: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` once and return the rows matching ``condition`` and the remaining rows.

    Each result has its own partition directory, so reading one does not scan the other.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    flagged_df = rows.withColumn("met", condition.eqNullSafe(True))
    # Allow more concurrent writers than output partitions to avoid a sort by the partition column.
    spark.conf.set(_OPEN_FILES_SETTING, "3")
    try:
        flagged_df.write.partitionBy("met").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)
    materialized_df = spark.read.schema(flagged_df.schema).parquet(path)
    return materialized_df.filter("met").drop("met"), materialized_df.filter(
        "NOT met"
    ).drop("met")
