"""Command-line interface: one subcommand per job and stream, plus ``report`` to run a plan."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotefolio import schemas
from quotefolio.jobs import (
    assets,
    backup,
    catch_up,
    companies,
    database_sync,
    ledger,
    merging,
    models,
    news,
    quarantine,
    quotes,
    total_returns,
    upkeep,
    validation,
)
from quotefolio.plans.catalog import all_plans
from quotefolio.session import build_session
from quotefolio.sources.database import Database
from quotefolio.sources.folder import read_parquet, stream_parquet
from quotefolio.sources.warehouse import Warehouse
from quotefolio.streaming import loads as load_streams
from quotefolio.streaming import news as news_streams
from quotefolio.streaming import portfolio as portfolio_streams

JOBS = (
    assets.refresh_assets,
    assets.archive_asset_lists,
    assets.update_asset_history,
    companies.refresh_stock_info,
    companies.flatten_stock_info,
    quotes.refresh_quote_window,
    quotes.promote_staged_quotes,
    quotes.add_quote_column,
    merging.upsert_quotes,
    quotes.backfill_quotes,
    quotes.decode_quote_archive,
    news.append_new_news,
    news.promote_staged_news,
    merging.upsert_news,
    news.decode_news_archive,
    ledger.import_ledger_files,
    database_sync.sync_database,
    models.build_models,
    models.update_positions,
    models.model_catalog,
    total_returns.build_total_returns,
    catch_up.run_all_jobs,
    quarantine.set_aside,
    quarantine.write_retry_list,
    validation.validate_quotes,
    validation.validate_ledger,
    backup.take_snapshot,
    backup.restore_table,
    backup.restore_quotes,
    upkeep.adopt_table,
    upkeep.compact_table,
    upkeep.list_superseded,
)
STREAMS = (
    load_streams.stream_quote_refresh,
    load_streams.stream_news_append,
    news_streams.stream_news_dedup,
    news_streams.stream_news_bursts,
    news_streams.stream_trades_after_news,
    portfolio_streams.stream_positions,
    portfolio_streams.stream_latest_valuation,
    portfolio_streams.stream_trade_windows,
)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


# argparse options by parameter name. Each subcommand gets those in its function's signature.
OPTIONS = {
    "warehouse": {"metavar": "FOLDER", "help": "the warehouse to work on"},
    "responses": {"metavar": "PARQUET", "help": "the landed responses"},
    "trades": {"metavar": "PARQUET", "help": "the arriving trades"},
    "quotes": {"metavar": "PARQUET", "help": "the arriving bars"},
    "news": {"metavar": "PARQUET", "help": "the arriving stories"},
    "run_at": {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "an earlier fetch",
    },
    "window": {
        "metavar": "DAYS",
        "type": _days,
        "help": "how far back bars are replaced",
    },
    "staged_tickers_only": {
        "action": "store_true",
        "help": "spare tickers whose fetch failed",
    },
    "folder": {"help": "the folder with the files, or with the snapshots"},
    "table_name": {"metavar": "NAME", "help": "the table"},
    "column": {
        "metavar": "NAME",
        "help": "the column, spelt as the field is in the responses",
    },
    "sql_type": {"metavar": "TYPE", "help": "its type in Spark SQL, such as double"},
    "keep": {
        "metavar": "COUNT",
        "type": int,
        "help": "how many versions stay readable",
    },
    "database": {
        "metavar": "URL",
        "help": "a JDBC URL, or @FILE to read it from a file",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute' or so",
    },
}
INPUT_TABLES = {
    "responses": schemas.RESPONSES,
    "trades": schemas.TRADES,
    "quotes": schemas.QUOTES,
    "news": schemas.NEWS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each function's docstring as its subcommand's help."""
    parser = argparse.ArgumentParser(prog="quotefolio", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *STREAMS):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if name in OPTIONS:
                required = parameter.default is parameter.empty
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(flag, required=required, **OPTIONS[name])

    subparser = subparsers.add_parser(
        "report", help=report.__doc__, description=report.__doc__
    )
    subparser.set_defaults(function=report)
    subparser.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of Parquet tables"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def report(spark: SparkSession, name: str, data: str, output: str | None) -> DataFrame:
    """Compute a report, or dry-run a job on a scratch copy of the tables."""
    result = all_plans()[name](spark, data)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result. The process exits with an error on failure."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotefolio").setLevel(logging.INFO)
    spark = build_session()
    result = (
        report(spark, **arguments)
        if function is report
        else _run_command(spark, function, arguments)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)


def _run_command(spark: SparkSession, function: Callable, arguments: dict) -> object:
    """Call a job or stream after resolving its path and URL arguments to data sources."""

    def resolve_argument(name: str, value: object) -> object:
        if name == "warehouse":
            return Warehouse(spark, value)
        if name == "database":
            return Database(spark, value)
        if name in INPUT_TABLES and function in STREAMS:
            return stream_parquet(spark, value, INPUT_TABLES[name])
        if name in INPUT_TABLES:
            return read_parquet(spark, value, INPUT_TABLES[name])
        return value

    return function(
        **{name: resolve_argument(name, value) for name, value in arguments.items()}
    )
