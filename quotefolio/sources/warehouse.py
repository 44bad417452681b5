"""Warehouse layout: staging tables in ``stg`` and all other tables in ``prod``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, day, lit, month, year
from pyspark.sql.types import StructType

from quotefolio import schemas
from quotefolio.functions.times import parse_iso
from quotefolio.session import REQUIRED_SETTINGS
from quotefolio.sources.files import FileSystemClient
from quotefolio.sources.tables import PartitionFilter, Table

STAGING = "stg"
PRODUCTION = "prod"

UNDATED_PARTITION = 0


def month_partition(time_col: Column | str) -> Column:
    """Return the month partition value for ``time_col``, such as 202503, or 0 if null."""
    return coalesce(year(time_col) * 100 + month(time_col), lit(UNDATED_PARTITION))


def month_filter_from(start_date: date) -> PartitionFilter:
    """Return a filter for ``month_partition`` values from the month of ``start_date`` onward."""
    min_partition = start_date.year * 100 + start_date.month
    return lambda partition: partition >= min_partition


def day_partition(time_col: Column | str) -> Column:
    """Return the day partition value for ``time_col``, such as 20250308, or 0 if null."""
    return month_partition(time_col) * 100 + coalesce(
        day(time_col), lit(UNDATED_PARTITION)
    )


def day_filter_from(start_date: date) -> PartitionFilter:
    """Return a filter for ``day_partition`` values on or after ``start_date``."""
    min_partition = (start_date.year * 100 + start_date.month) * 100 + start_date.day
    return lambda partition: partition >= min_partition


def get_table_layer(table_name: str) -> str:
    """Return a table's warehouse layer based on its name prefix."""
    return STAGING if table_name.startswith(f"{STAGING}_") else PRODUCTION


class Warehouse:
    """A catalog of the tables under ``root``. Core tables read as empty until first written.

    Creating an instance applies ``REQUIRED_SETTINGS`` to the Spark session.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for key, value in REQUIRED_SETTINGS.items():
            spark.conf.set(key, value)

    def table(
        self,
        name: str,
        partition_by: Column | None = None,
        schema: StructType | None = None,
    ) -> Table:
        """Return the named table.

        Quotes are partitioned by day; news, daily positions and daily returns by month.
        """
        if name == schemas.QUOTES:
            partition_by = day_partition("date")
        elif name == schemas.NEWS:
            partition_by = month_partition(parse_iso("pubdate"))
        elif name in (schemas.POSITIONS, schemas.RETURNS):
            partition_by = month_partition("dt")
        path = f"{self.root}/{get_table_layer(name)}/{name}"
        return Table(
            self.spark, path, partition_by, schemas.TABLE_SCHEMAS.get(name, schema)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the names of all tables with a committed version."""
        folder_names = FileSystemClient(self.spark.sparkContext).names(
            f"{self.root}/{{{STAGING},{PRODUCTION}}}/*"
        )
        return [name for name in folder_names if self.table(name).exists()]

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{name}"
