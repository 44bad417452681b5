"""Consecutive row numbering without a single-partition shuffle."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quotefolio import scratch


def add_row_index(df: DataFrame, *order_by: str) -> DataFrame:
    """Prepend a consecutive, zero-based ``index`` column in the given sort order.

    Rows are range-partitioned and numbered within each partition, then offset by the number of
    rows in earlier partitions. This needs only one offset per shuffle partition.
    """
    sorted_df = scratch.checkpoint(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        sorted_df.groupBy("range").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partitions[-1]["range"] + 1 if partitions else 0)
    preceding_rows = 0
    for partition_id, first_serial, row_count in partitions:
        offsets[partition_id] = preceding_rows - first_serial
        preceding_rows += row_count
    # Serialize the list as JSON so it reaches the JVM in one call instead of one per element.
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("range")]
    return sorted_df.select((col("serial") + offset).alias("index"), *df.columns)
