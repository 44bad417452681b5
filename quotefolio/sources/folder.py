"""Read-only access to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotefolio import schemas, scratch
from quotefolio.operators.columns import conform_to_schema
from quotefolio.sources.warehouse import Warehouse


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet data at ``path`` as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class InputFolder:
    """Reader for input tables stored as ``<name>.parquet`` files or directories.

    The input directory may also be a warehouse, in which case its tables take precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._warehouse = Warehouse(spark, path)
        self._published = self._warehouse.table_names()

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        if name in self._published:
            return conform_to_schema(
                self._warehouse.read(name), schemas.TABLE_SCHEMAS[name]
            )
        return read_parquet(self.spark, self._location(name), name)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read the named tables and return them in the given order."""
        return [self.read(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Read ``<name>.parquet`` as a streaming DataFrame."""
        return stream_parquet(self.spark, self._location(name), name)

    def working_copy(self, *names: str) -> Warehouse:
        """Shallow-clone the named tables into a new warehouse in the shared scratch directory.

        The clones reference the source files until a job modifies the tables, so no data is copied.
        """
        clone = Warehouse(self.spark, scratch.new_scratch_path(self.spark, "warehouse"))
        for name in names:
            if name in self._published:
                clone.table(name).branch_from(self._warehouse.table(name))
            else:
                clone.table(name).adopt(
                    self._location(name), schemas.TABLE_SCHEMAS[name]
                )
        return clone

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
