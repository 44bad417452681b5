"""Deduplication and change detection for each ticker's company attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, min_by, struct

COMPARED_FIELDS = ("longname", "sector", "industry", "website")


def get_primary_records(companies: DataFrame, *columns: str) -> DataFrame:
    """Return ``ticker`` and ``columns`` from each ticker's first row, as later rows are sparse."""
    return (
        companies.groupBy("ticker")
        .agg(min_by(struct(*columns), "index").alias("record"))
        .select("ticker", "record.*")
    )


def get_changed_fields(stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return one row per ticker and changed field. Both inputs must have one record per ticker."""
    old_df = stored_df.select("ticker", struct(*COMPARED_FIELDS).alias("old"))
    new_df = fetched_df.select("ticker", struct(*COMPARED_FIELDS).alias("new"))
    comparisons = [
        struct(
            lit(field).alias("field"),
            col("old")[field].alias("old_value"),
            col("new")[field].alias("new_value"),
        )
        for field in COMPARED_FIELDS
    ]
    return (
        old_df.join(new_df, "ticker")
        .select("ticker", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
