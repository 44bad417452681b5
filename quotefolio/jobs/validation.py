"""Run data quality checks on the stored quotes and the ledger, and store the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from quotefolio import schemas
from quotefolio.operators.quality import (
    summarize_rule_violations,
    ledger_findings,
    with_rule_violations,
)
from quotefolio.session import run_concurrently
from quotefolio.sources.warehouse import Warehouse

CLEAN_QUOTES = "clean_quotes"
QUARANTINED_QUOTES = "quarantined_quotes"
LEDGER_FINDINGS = "ledger_findings"


def validate_quotes(warehouse: Warehouse) -> DataFrame:
    """Split the stored bars into clean and quarantine tables, and return a violation summary."""
    validated = with_rule_violations(warehouse.read(schemas.QUOTES))
    is_clean = size("rules") == 0
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CLEAN_QUOTES).replace(
            validated.filter(is_clean).drop("rules")
        ),
        lambda: warehouse.table(QUARANTINED_QUOTES).replace(
            validated.filter(~is_clean)
        ),
    )
    return summarize_rule_violations(quarantined)


def validate_ledger(warehouse: Warehouse) -> DataFrame:
    """Store and return one finding per trade and violated rule."""
    findings = ledger_findings(
        warehouse.read(schemas.TRADES), warehouse.read(schemas.ASSETS)
    )
    return warehouse.table(LEDGER_FINDINGS).replace(findings)
