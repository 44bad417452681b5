"""End-to-end CLI tests, from loading an empty warehouse to generating a report."""

import inspect

import pytest

from quotefolio import cli
from quotefolio.schemas import ASSETS, QUOTES, RESPONSES, TRADES
from tests.building import (
    make_history_body,
    make_response_rows,
    ledger,
    listed,
    write_input_folder,
)
from tests.comparing import assert_rows


@pytest.mark.parametrize("function", [*cli.JOBS, *cli.STREAMS])
def test_every_required_parameter_has_an_option(function):
    parameters = inspect.signature(function).parameters.values()
    assert {p.name for p in parameters if p.default is p.empty} <= set(cli.OPTIONS)


def test_load_stream_and_report(spark, warehouse, tmp_path):
    history_body = make_history_body(("2025-01-07", 11), ("2025-01-09", 12))
    tables = {
        ASSETS: listed("AAA"),
        TRADES: ledger(("AAA", "2025-01-02", 10, 10)),
        RESPONSES: make_response_rows(("history", "AAA", "2025-01-10", history_body)),
    }
    folder = write_input_folder(tmp_path, tables)
    output = str(tmp_path / "holdings")

    def run_cli(command: str) -> None:
        cli.main([*command.split(), "--warehouse", warehouse.root])

    for name in (ASSETS, TRADES):
        run_cli(f"adopt-table --table-name {name} --folder {folder}/{name}.parquet")
    fetch_options = f"--responses {folder}/responses.parquet --run-at 2025-01-10"
    run_cli(f"refresh-quote-window {fetch_options} --window 2")
    run_cli(f"stream-positions --trades {folder}/transac.parquet")
    cli.main(
        ["report", "positions_with_bars", "--data", warehouse.root, "--output", output]
    )

    assert_rows(warehouse.read(QUOTES).select("close"), [(12.0,)])
    assert_rows(
        warehouse.read("live_positions").select("ticker", "pm"), [("AAA", 10.0)]
    )
    assert_rows(
        spark.read.parquet(output).select("total_quantity", "close"), [(10, 12.0)]
    )
