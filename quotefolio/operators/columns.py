"""Schema evolution helpers that align columns by name across batches."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        [
            (
                col(f"`{field.name}`")
                if field.name.lower() in existing_columns
                else lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas, keeping columns in first-seen order and widening conflicting types."""
    merged_fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing_field = merged_fields.get(field.name.lower(), field)
            widened_type = _widen_type(existing_field.dataType, field.dataType)
            merged_fields[field.name.lower()] = StructField(
                existing_field.name, widened_type
            )
    return StructType(list(merged_fields.values()))


def is_additive_change(old: DataType, new: DataType) -> bool:
    """Return whether Parquet files written with the ``old`` type can be read as ``new``."""
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return is_additive_change(old.elementType, new.elementType)
    if isinstance(old, StructType) and isinstance(new, StructType):
        return all(
            field.name in new.names
            and is_additive_change(field.dataType, new[field.name].dataType)
            for field in old
        )
    return old == new


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def _widen_type(left: DataType, right: DataType) -> DataType:
    if is_additive_change(left, right):
        return right
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()
