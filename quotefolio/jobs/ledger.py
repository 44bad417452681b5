"""Ingest the trade ledger, which is maintained manually or by an external system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from quotefolio import schemas, scratch
from quotefolio.operators.columns import stack
from quotefolio.sources.ledger_csv import read_ledger_lines
from quotefolio.sources.warehouse import Warehouse

REJECTED_LINES = "rejected_ledger_lines"


def import_ledger_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append trades from a folder of CSV files to the ledger, and return the ledger.

    Malformed or incomplete lines are quarantined with a reason. Trades are deduplicated, so
    overlapping exports and repeated imports are safe. Lines with conflicting values for the same
    ``transac_id`` are also quarantined, and existing entries are never modified.
    """
    lines = read_ledger_lines(warehouse.spark, folder)
    valid_lines, rejected_lines = scratch.materialize_and_split(
        lines, col("reason").isNull(), "ledger-lines"
    )
    ledger = warehouse.table(schemas.TRADES)
    trade = col("trade")
    existing = ledger.read().select(struct(*schemas.TRADE_SCHEMA.names).alias("stored"))
    entries = scratch.write_and_read(
        stack([valid_lines.select(trade), existing])
        .groupBy(coalesce(trade, "stored")["transac_id"].alias("entry"))
        .agg(
            F.min(trade).alias("new"),
            F.max(trade).alias("other"),
            F.max("stored").alias("stored"),
        )
        .filter(col("new").isNotNull())
        .withColumn("disputed", expr("new != other OR new != coalesce(stored, new)"))
        .drop("other"),
        "ledger-entries",
    )
    conflicts = entries.filter("disputed").select("entry", "stored")
    if not conflicts.isEmpty():
        rejected_lines = rejected_lines.unionByName(
            _get_conflicting_lines(valid_lines, conflicts)
        )
    rejected_lines = rejected_lines.drop("trade")
    warehouse.table(REJECTED_LINES).append_missing(
        rejected_lines, rejected_lines.columns
    )
    ledger.append(entries.filter("NOT disputed AND stored IS NULL").select("new.*"))
    return ledger.read()


def _get_conflicting_lines(valid_lines: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the lines of conflicting entries, excluding those that match the existing trade."""
    # Materialize for accurate size statistics, so a small set is broadcast without shuffling lines.
    conflicts = scratch.write_and_read(conflicts, "ledger-disputes")
    trade = col("trade")
    return (
        valid_lines.join(conflicts, trade["transac_id"] == col("entry"))
        .filter(~trade.eqNullSafe(col("stored")))
        .withColumn("reason", lit("transac_id used with other values"))
        .select(valid_lines.columns)
    )
