"""Portfolio total returns, accounting for splits and dividends."""

from pyspark.sql import DataFrame

from quotefolio import schemas, scratch
from quotefolio.operators.corporate_actions import (
    booked_actions,
    build_daily_ledger,
    total_returns,
)
from quotefolio.sources.warehouse import Warehouse

BOOKED_ACTIONS = "booked_actions"
TOTAL_RETURNS = "total_returns"


def build_total_returns(warehouse: Warehouse) -> DataFrame:
    """Apply all splits and dividends to the ledger's holdings and rebuild the total returns.

    ``booked_actions`` stores every booked action, even for tickers without quotes. The returned
    ``total_returns`` table stores shares, dividend income and gain per ticker and quoted day.
    """
    tables = map(warehouse.read, (schemas.TRADES, schemas.ACTIONS, schemas.QUOTES))
    daily_ledger = scratch.checkpoint(build_daily_ledger(*tables))
    warehouse.table(BOOKED_ACTIONS).replace(booked_actions(daily_ledger))
    return warehouse.table(TOTAL_RETURNS).replace(total_returns(daily_ledger))
