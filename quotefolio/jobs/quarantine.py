"""Quarantine failed responses and record unanswered requests so that loads can continue."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotefolio import schemas, scratch
from quotefolio.operators.requests import request_outcomes
from quotefolio.operators.responses import filter_valid_responses, with_failure_reason
from quotefolio.session import run_concurrently
from quotefolio.sources.warehouse import Warehouse

FAILED_RESPONSES = "failed_responses"
RETRY_REQUESTS = "retry_requests"

T = TypeVar("T")


def set_aside(warehouse: Warehouse, responses: DataFrame) -> None:
    """Quarantine each failed response once, with its body and failure reason."""
    _write_failed_responses(warehouse, with_failure_reason(responses))


def load_and_quarantine(
    warehouse: Warehouse, decoded: DataFrame, load: Callable[[DataFrame], T]
) -> T:
    """Pass the valid decoded responses to ``load`` and quarantine the failed ones.

    The responses are checkpointed to shared storage so that each body is decoded only once.
    """
    decoded = scratch.checkpoint(decoded)
    result, _ = run_concurrently(
        warehouse.spark,
        lambda: load(filter_valid_responses(decoded)),
        lambda: _write_failed_responses(warehouse, decoded),
    )
    return result


def write_retry_list(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Store the failed and unanswered requests, and return the outcome of every request."""
    outcomes = scratch.checkpoint(
        request_outcomes(responses, warehouse.read(schemas.ASSETS))
    )
    warehouse.table(RETRY_REQUESTS).replace(outcomes.filter(col("status") != "ok"))
    return outcomes


def _write_failed_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    failed = responses.dropna(subset="reason").select(
        *schemas.RESPONSE_SCHEMA.names, "reason"
    )
    warehouse.table(FAILED_RESPONSES).append_missing(failed, ["response_id"])
