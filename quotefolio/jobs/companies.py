"""Company data jobs: the monthly full refresh, and a flattened table of all fetched records."""

from datetime import datetime

from pyspark.sql import DataFrame

from quotefolio import schemas, scratch
from quotefolio.jobs.quarantine import load_and_quarantine
from quotefolio.operators.feeds import COMPANY_FIELDS
from quotefolio.operators.numbering import add_row_index
from quotefolio.operators.records import (
    assemble_flat_records,
    explode_leaves,
    expand_record_fields,
    with_typed_values,
)
from quotefolio.operators.requests import get_listed_stock_responses
from quotefolio.operators.responses import (
    INFO,
    ResponseIdRange,
    decode_responses,
    explode_records,
    decode_valid_responses,
    filter_by_fetch,
)
from quotefolio.sources.warehouse import Warehouse

FLAT_COMPANIES = "stock_info_flat"


def refresh_stock_info(
    warehouse: Warehouse,
    responses: DataFrame,
    run_at: datetime | None = None,
    arrivals: ResponseIdRange | None = None,
) -> bool:
    """Overwrite the company table with listed stocks from one fetch (the latest by default).

    Every field present in any record becomes a column. A fetch with no records leaves the table
    unchanged. Returns whether the table was overwritten.
    """
    decoded = decode_responses(filter_by_fetch(responses, INFO, run_at, arrivals), INFO)
    assets = warehouse.read(schemas.ASSETS)

    def load(valid_responses: DataFrame) -> bool:
        listed_responses = get_listed_stock_responses(valid_responses, assets, INFO)
        records = add_row_index(explode_records(listed_responses), "ticker", "place")
        if records.isEmpty():
            return False
        companies = expand_record_fields(
            records, ["index", "ticker"], COMPANY_FIELDS, overridden=["ticker"]
        )
        warehouse.table(schemas.COMPANIES).replace(companies)
        return True

    return load_and_quarantine(warehouse, decoded, load)


def flatten_stock_info(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write all fetched company records with one column per JSON path. Returns one row per leaf."""
    keys = ["response_id", "place", "ticker"]
    leaf_rows = explode_leaves(
        explode_records(decode_valid_responses(responses, INFO)).select(*keys, "record")
    )
    flat_records = scratch.checkpoint(assemble_flat_records(leaf_rows, keys))
    warehouse.table(FLAT_COMPANIES).replace(expand_record_fields(flat_records, keys))
    return with_typed_values(leaf_rows)
