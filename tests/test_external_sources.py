"""Test ingestion of ledger CSV files and database tables. All test data is synthetic."""

from pathlib import Path

import pytest
from quotefolio.jobs.ledger import REJECTED_LINES, import_ledger_files
from quotefolio.schemas import QUOTES, STAGED_QUOTES, TRADE_SCHEMA, TRADES
from quotefolio.sources.ledger_csv import write_ledger_csv
from tests.building import make_df, ledger
from tests.comparing import assert_rows, collect_sorted_rows

EDGE_CASE_TICKERS = [
    " a ",
    " ",
    'say "x"',
    '"',
    "a,b",
    "a\\b\\",
    "a\nb",
    "a\r\nb",
    "#ÇÃO\U0001f4c8",
]


def test_csv_round_trip_is_lossless_and_import_is_idempotent(
    spark, warehouse, tmp_path
):
    trades = ledger(
        *[
            (ticker, "2025-01-02", "-0.000001", "999999999999.999999")
            for ticker in EDGE_CASE_TICKERS
        ],
        ("NULL", "2025-03-09", 0, 0, "2025-03-09T02:30:00.000001"),
    )
    trades = make_df(spark, TRADES, trades)
    folder = str(tmp_path / "csv")
    write_ledger_csv(trades, folder)
    for _ in range(2):
        assert_rows(import_ledger_files(warehouse, folder), collect_sorted_rows(trades))


def test_invalid_lines_are_quarantined_once_with_reason(warehouse, tmp_path):
    reason_by_line = {
        "1,2025-01-02,AAA,1,10.50000000,": None,
        "2,2025-01-02,AAA,1,n/a,": "unreadable price",
        '3,2025-01-02,AAA,"1,5",10,': "unreadable quantity",
        "4,2025,AAA,1,10,": "unreadable transac_date",
        "5,2025-01-02,AAA,1,10,soon": "unreadable booked_at",
        '6,2025-01-02,"",1,10,': "missing ticker",
        "7,2025-01-02,AAA": "wrong number of fields",
        "8,2025-01-02,AAA,1,10,,extra": "wrong number of fields",
        "9,2025-01-02,AAA,1,0.0000001,": "unreadable price",
    }
    folder = Path(tmp_path, "csv")
    folder.mkdir()
    Path(folder, "ledger.csv").write_text(
        "\r\n".join([",".join(TRADE_SCHEMA.names), *reason_by_line])
    )
    for _ in range(2):
        assert_rows(
            import_ledger_files(warehouse, str(folder)).select("transac_id"), [(1,)]
        )
    assert_rows(
        warehouse.read(REJECTED_LINES).select("transac_id", "reason"),
        [(line[0], reason) for line, reason in reason_by_line.items() if reason],
    )


def test_overlapping_exports_are_deduplicated_and_conflicts_rejected(
    warehouse, tmp_path
):
    folder = Path(tmp_path, "csv")
    folder.mkdir()

    def write_export(name, *entries):
        lines = [
            f"{transac_id},2025-01-02,AAA,1,{price}," for transac_id, price in entries
        ]
        Path(folder, f"{name}.csv").write_text(
            "\n".join([",".join(TRADE_SCHEMA.names), *lines])
        )

    write_export("first", (1, 10), (2, 20))
    write_export("second", (1, "10.0"), (2, 21), (3, 30))
    import_ledger_files(warehouse, str(folder))
    write_export("third", (3, 31), (4, 40))
    stored = import_ledger_files(warehouse, str(folder)).select("transac_id", "price")
    assert_rows(stored, [(1, 10), (3, 30), (4, 40)])
    rejected = warehouse.read(REJECTED_LINES).select("transac_id", "price")
    assert_rows(rejected, [("2", "20"), ("2", "21"), ("3", "31")])


def write_csv_folder(tmp_path, lines):
    folder = Path(tmp_path, "csv")
    folder.mkdir()
    Path(folder, "ledger.csv").write_text(
        "\n".join([",".join(TRADE_SCHEMA.names), *lines])
    )
    return str(folder)


def test_import_parses_lines_once_and_skips_join_without_conflicts(
    warehouse, tmp_path, stored_plans
):
    folder = write_csv_folder(
        tmp_path, ["1,2025-01-02,AAA,1,10,", "2,2025-01-02,AAA,1,n/a,"]
    )
    import_ledger_files(warehouse, folder)
    parsing_plans = [plan for plan in stored_plans if "regexp_replace(" in plan]
    assert [plan.count("regexp_replace(transac_date") for plan in parsing_plans] == [1]
    assert not any("Join" in plan for plan in stored_plans)


def test_single_conflict_uses_broadcast_join(
    warehouse, tmp_path, stored_plans, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    lines = [f"{i},2025-01-02,AAA,1,{i}," for i in range(20_000)]
    stored = import_ledger_files(
        warehouse, write_csv_folder(tmp_path, [*lines, "7,2025-01-02,AAA,1,8,"])
    )
    assert stored.count() == len(lines) - 1
    assert_rows(warehouse.read(REJECTED_LINES).select("price"), [("7",), ("8",)])
    assert ["BroadcastHashJoin" in plan for plan in stored_plans if "Join" in plan] == [
        True
    ]


@pytest.mark.parametrize(
    ("lines", "entries", "reasons"),
    [
        ([], [], []),
        ([",2025-01-02,AAA,1,10,", ",,,,,"] * 2, [], ["missing transac_id"] * 4),
        (
            ["1,2025-01-02,AAA,1,10,"] * 2 + ["1,2025-01-02,,1,11,"],
            [1],
            ["missing ticker"],
        ),
    ],
)
def test_empty_and_duplicate_lines_do_not_conflict(
    warehouse, tmp_path, lines, entries, reasons
):
    stored = import_ledger_files(warehouse, write_csv_folder(tmp_path, lines))
    assert_rows(stored.select("transac_id"), [(transac_id,) for transac_id in entries])
    rejected = warehouse.read(REJECTED_LINES)
    assert rejected.columns == [*TRADE_SCHEMA.names, "malformed_line", "file", "reason"]
    assert_rows(rejected.select("reason"), [(reason,) for reason in reasons])
