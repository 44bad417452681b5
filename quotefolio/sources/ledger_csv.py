"""Read and write the trade ledger as CSV with a header, ISO dates and times, and empty nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quotefolio.functions.times import parse_iso
from quotefolio.schemas import REQUIRED_TRADE_COLUMNS, TRADE_SCHEMA

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COLUMN = "malformed_line"


def cast_to_strings(trades: DataFrame) -> DataFrame:
    """Cast the ledger columns to strings that round-trip losslessly."""
    return trades.select([col(name).cast("string") for name in TRADE_SCHEMA.names])


def write_ledger_csv(trades: DataFrame, path: str) -> None:
    """Write trades as CSV to ``path``, which must not already exist."""
    cast_to_strings(trades).write.options(**CSV_OPTIONS).csv(path)


def read_ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all records as strings, adding the source ``file`` and any rejection ``reason``.

    The ``trade`` struct holds the typed fields, so downstream steps need not parse them again.

    Spark can split a large file across tasks only if no value contains a newline. An embedded
    newline leaves a line with an odd number of quotes, so a quick scan checks for that first.
    """
    quote_count = regexp_count("value", lit('"'))
    multi_line = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    column_names = [*TRADE_SCHEMA.names, _CORRUPT_RECORD_COLUMN]
    raw_df = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
        .options(
            **CSV_OPTIONS,
            multiLine=multi_line,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        .csv(path)
    )
    reason = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong number of fields")
    for field in TRADE_SCHEMA:
        is_empty = coalesce(col(field.name) == "", lit(True))
        parsed_value = col("trade")[field.name]
        reason = reason.when(
            ~is_empty & parsed_value.isNull(), f"unreadable {field.name}"
        )
        if field.name in ("transac_id", *REQUIRED_TRADE_COLUMNS):
            reason = reason.when(is_empty, f"missing {field.name}")
    parsed_df = raw_df.withColumns(
        {"file": col("_metadata.file_path"), "trade": parse_trade()}
    )
    return parsed_df.withColumn("reason", reason)


def parse_trade() -> Column:
    """Parse a record's string fields into a struct matching ``TRADE_SCHEMA``."""
    return struct([_cast_strict(field).alias(field.name) for field in TRADE_SCHEMA])


def _cast_strict(field: StructField) -> Column:
    """Cast a string column to the field's type, returning null for invalid values.

    This is stricter than the CSV reader, which parses '1,5' as 15 and drops excess decimal places.
    """
    raw_value = col(field.name)
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return parse_iso(raw_value).cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        raw_value = when(
            ~raw_value.rlike(rf"\.\d{{{field.dataType.scale}}}0*[1-9]"), raw_value
        )
    return raw_value.try_cast(field.dataType)
