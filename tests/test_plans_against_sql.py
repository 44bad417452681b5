"""Every plan that SQL can state gives the same columns, types and rows as its statement."""

import importlib
import re

import pytest

from quotefolio.jobs import catch_up, models
from quotefolio.plans import (
    estimates,
    load_steps,
    loads,
    loads_sql,
    portfolio,
    portfolio_sql,
)
from quotefolio.plans.catalog import all_plans
from quotefolio.schemas import (
    ASSETS,
    COMPANIES,
    NEWS,
    QUOTES,
    RESPONSES,
    TABLE_SCHEMAS,
    TRADES,
)
from quotefolio.sources.folder import InputFolder
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    load_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)

ESTIMATE_PLANS = [
    plan for plan in all_plans().values() if plan.__module__ == estimates.__name__
]
PLANS_WITHOUT_SQL = [
    *ESTIMATE_PLANS,
    loads.run_all_jobs,
    load_steps.flat_companies,
    portfolio.model_catalog,
]
PLANS_WITH_SQL = [
    plan for plan in all_plans().values() if plan not in PLANS_WITHOUT_SQL
]

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

LOAD_STATEMENTS = {
    "assets": (ASSETS, loads_sql.REFRESH_ASSETS),
    "history": (QUOTES, loads_sql.REFRESH_QUOTE_WINDOW),
    "info": (COMPANIES, loads_sql.REFRESH_STOCK_INFO),
    "news": (NEWS, loads_sql.APPEND_NEW_NEWS),
}


@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_equals_its_statement(spark, on_every_folder, stored_plans, plan):
    statement = getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper()
    )

    def check(folder):
        result = plan(spark, folder)
        assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result))
        return assert_matches_sql(result, statement, folder)

    sample_rows, awkward_rows, _ = on_every_folder(check)
    assert sample_rows and awkward_rows
    assert not re.search(UNSCALABLE_OPERATORS, "".join(stored_plans))


def test_catching_up_equals_the_loads_statements_run_fetch_by_fetch(
    spark, on_every_folder
):
    on_every_folder(lambda path: assert_catch_up_matches_sql(InputFolder(spark, path)))


def assert_catch_up_matches_sql(folder):
    warehouse = folder.working_copy(ASSETS, COMPANIES, QUOTES, NEWS, TRADES)
    catch_up.run_all_jobs(warehouse, folder.read(RESPONSES))

    database = load_duckdb(folder.path)
    database.execute("ALTER TABLE responses RENAME TO landed")
    fetches = database.execute(
        "SELECT DISTINCT run_at, feed FROM landed ORDER BY ALL"
    ).fetchall()
    for run_at, feed in fetches:
        if feed in LOAD_STATEMENTS:
            table, statement = LOAD_STATEMENTS[feed]
            fetch = f"FROM landed WHERE run_at = '{run_at}'"
            database.execute(f"CREATE OR REPLACE VIEW responses AS {fetch}")
            if database.execute(statement).fetchall():
                database.execute(f"CREATE OR REPLACE TABLE {table} AS {statement}")
    for table, _ in LOAD_STATEMENTS.values():
        stored = warehouse.read(table).select(TABLE_SCHEMAS[table].names)
        assert_rows(stored, database.execute(f"FROM {table}").fetchall())
    returns = database.execute(portfolio_sql.PORTFOLIO_RETURNS).fetchall()
    assert_rows(warehouse.read(models.RETURNS), returns)


@pytest.mark.parametrize("plan", ESTIMATE_PLANS)
def test_estimate_copes_with_odd_and_empty_tables(
    spark, awkward_folder, empty_folder, plan
):
    odd = plan(spark, awkward_folder)
    empty = plan(spark, empty_folder)
    assert all(value == value for row in collect_sorted_rows(odd) for value in row)
    assert collect_sorted_rows(empty) == []
    assert empty.dtypes == odd.dtypes
