"""Build the three models: daily positions, returns, and companies flagged as ever owned."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from quotefolio import schemas, scratch
from quotefolio.functions.money import coalesce_zero
from quotefolio.functions.times import day_of
from quotefolio.jobs.descriptions import (
    COMMENT,
    DESCRIPTION_TAG,
    MODEL_DESCRIPTIONS,
    described,
)
from quotefolio.operators.columns import stack
from quotefolio.operators.position_changes import (
    apply_changes,
    get_recompute_start_date,
    position_changes,
)
from quotefolio.operators.positions import daily_positions, flag_owned
from quotefolio.operators.quality import not_null_report
from quotefolio.operators.valuation import portfolio_returns
from quotefolio.schemas import OWNED, POSITIONS, RETURNS
from quotefolio.session import run_concurrently
from quotefolio.sources.warehouse import Warehouse, day_partition, month_filter_from

MODEL_TESTS = "model_tests"
POSITION_CHANGES = "position_changes"

NOT_NULL_COLUMNS = {POSITIONS: ("dt", "ticker"), RETURNS: ("dt", "ticker")}
# The column summed as a control total to sanity-check each model's build.
CONTROL_TOTALS = {
    POSITIONS: "total_quantity",
    RETURNS: "total_quantity",
    OWNED: "owned",
}

_COVERED_UNTIL = "covered_until"

log = logging.getLogger(__name__)


def build_positions(warehouse: Warehouse, until: date | None = None) -> DataFrame:
    """Rebuild the positions table up to ``until``, which defaults to the latest quote date."""
    until = until or get_latest_quote_date(warehouse)
    positions = daily_positions(warehouse.read(schemas.TRADES), lit(until).cast("date"))
    return write_positions(warehouse, positions, until)


def write_positions(
    warehouse: Warehouse, positions: DataFrame, until: date | None
) -> DataFrame:
    """Overwrite the positions table and tag it with the date ``update_positions`` resumes from."""
    return _write_model(warehouse, POSITIONS, positions, **_coverage_tags(until))


def build_returns(warehouse: Warehouse, positions: DataFrame) -> DataFrame:
    """Rebuild the returns table from the given positions and the stored quotes."""
    quotes = warehouse.table(schemas.QUOTES)
    version = quotes.version().number
    # Positions include weekends and holidays, so filter out days with no bars before the join.
    quoted_positions = positions.filter(
        day_partition("dt").isin(quotes.stored_partitions(version))
    )
    returns = portfolio_returns(quoted_positions, quotes.read(version=version))
    return _write_model(warehouse, RETURNS, returns)


def build_owned(warehouse: Warehouse) -> DataFrame:
    """Rebuild the company table with its ``owned`` flag."""
    owned = flag_owned(
        warehouse.read(schemas.COMPANIES), warehouse.read(schemas.TRADES)
    )
    return _write_model(warehouse, OWNED, owned)


def build_models(warehouse: Warehouse) -> DataFrame:
    """Rebuild all three models, run their data tests, and return one summary row per model.

    A build failure fails the job and skips downstream models. A failed data test is stored and
    logged, but does not fail the job.
    """
    run_concurrently(
        warehouse.spark,
        lambda: build_returns(warehouse, build_positions(warehouse)),
        lambda: build_owned(warehouse),
    )
    tested_models = {name: warehouse.read(name) for name in NOT_NULL_COLUMNS}
    results = scratch.checkpoint(run_model_tests(tested_models, with_summary=True))
    for result in (
        warehouse.table(MODEL_TESTS).replace(results.drop("summary")).collect()
    ):
        level = logging.INFO if result.passed else logging.WARNING
        log.log(level, "Not-null test: %s", result.asDict())
    untested_summaries = [
        warehouse.read(name).agg(_model_summary(name).alias("summary"))
        for name in CONTROL_TOTALS
        if name not in tested_models
    ]
    return stack([results.select("summary").distinct(), *untested_summaries]).select(
        "summary.*"
    )


def run_model_tests(
    models: Mapping[str, DataFrame], with_summary: bool = False
) -> DataFrame:
    """Return the result of every declared not-null test, without stopping at a failure.

    ``with_summary`` adds each model's ``summary``, computed in the same scan.
    """
    reports = []
    for name, columns in NOT_NULL_COLUMNS.items():
        extra_aggs = {"summary": _model_summary(name)} if with_summary else {}
        report = not_null_report(models[name], columns, **extra_aggs)
        reports.append(report.select(lit(name).alias("model"), "*"))
    return stack(reports)


def model_catalog(warehouse: Warehouse) -> DataFrame:
    """List every stored model column with its description, test flag, and row and null counts."""
    return stack(_build_catalog_rows(warehouse, name) for name in MODEL_DESCRIPTIONS)


def update_positions(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the positions table to the latest quote date and return the changes.

    The result matches a full rebuild as long as trades are append-only and carry their booking
    time. Only monthly partitions that may have changed are read, and only those that did are
    rewritten, atomically with the table's coverage date.
    """
    table = warehouse.table(POSITIONS)
    until = get_latest_quote_date(warehouse)
    trades = warehouse.read(schemas.TRADES)
    coverage_tag = table.version().tags.get(_COVERED_UNTIL)
    stored_until = (
        min(date.fromisoformat(coverage_tag), until) if coverage_tag and until else None
    )
    stored = table.read(
        stored_until
        and month_filter_from(get_recompute_start_date(trades, stored_until))
    )
    changes = position_changes(
        stored, trades, stored_until, end=lit(until).cast("date")
    )
    changes = warehouse.table(POSITION_CHANGES).replace(changes)
    changed_months = table.partitions_of(changes)
    table.rewrite(
        lambda df: apply_changes(df, changes), changed_months, _coverage_tags(until)
    )
    return changes


def get_latest_quote_date(warehouse: Warehouse) -> date | None:
    """Return the date of the latest stored bar, reading only the latest partition."""
    latest_partition = warehouse.table(schemas.QUOTES).read_last_partition()
    return latest_partition.agg(day_of(F.max("date"))).first()[0]


def _write_model(
    warehouse: Warehouse, name: str, df: DataFrame, **tags: str
) -> DataFrame:
    return warehouse.table(name).replace(
        described(df), {DESCRIPTION_TAG: MODEL_DESCRIPTIONS[name], **tags}
    )


def _model_summary(model: str) -> Column:
    return struct(
        lit(model).alias("model"),
        count("*").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        count_if(col("ticker").isNull()).alias("null_tickers"),
        coalesce_zero(F.sum(CONTROL_TOTALS[model])).alias("total"),
    )


def _build_catalog_rows(warehouse: Warehouse, model: str) -> DataFrame:
    table = warehouse.table(model)
    version = table.version()
    entries = [
        struct(
            lit(model).alias("model"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("place"),
            lit(version.tags[DESCRIPTION_TAG]).alias("model_description"),
            lit(field.metadata[COMMENT]).alias("description"),
            lit(field.name in NOT_NULL_COLUMNS.get(model, ())).alias("not_null_test"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
        )
        for ordinal, field in enumerate(version.schema)
    ]
    column_stats = table.read(version=version.number).agg(
        array(*entries).alias("lines")
    )
    return column_stats.select(inline("lines"))


def _coverage_tags(until: date | None) -> dict[str, str]:
    return {_COVERED_UNTIL: until.isoformat() if until else ""}
