"""Tests for building, updating and validating the stored models."""

import pytest

from quotefolio.jobs import backup, models, validation
from quotefolio.operators import valuation
from quotefolio.operators.position_changes import is_booked_after
from quotefolio.schemas import COMPANIES, QUOTES, TRADES
from quotefolio.sources.folder import InputFolder
from tests.building import bar, day, make_df, ledger, write_table, write_input_folder
from tests.comparing import assert_rows, collect_sorted_rows


@pytest.fixture
def filled(spark, awkward_folder):
    return InputFolder(spark, awkward_folder).working_copy(TRADES, QUOTES, COMPANIES)


def test_model_failure_aborts_job_before_downstream_model(
    filled, stop_before_publishing
):
    with stop_before_publishing(models.POSITIONS):
        models.build_models(filled)
    assert not filled.table(models.RETURNS).exists()


def test_failed_data_test_is_recorded_without_failing_build(filled):
    first_report = collect_sorted_rows(models.build_models(filled))
    assert_rows(models.build_models(filled), first_report)
    failed_df = (
        filled.read(models.MODEL_TESTS)
        .filter("NOT passed")
        .select("model", "column_name")
    )
    assert_rows(failed_df, [(models.POSITIONS, "ticker")])


def test_build_report_does_not_rescan_tested_models(warehouse):
    trades = [("AAA", "2025-01-02", 1, 1)] * 2 + [(None, "2025-01-03", 1, None)]
    write_table(warehouse, TRADES, ledger(*trades))
    write_table(warehouse, QUOTES, [bar("AAA", "2025-01-03", 1.0)] * 2)
    report_df = models.build_models(warehouse)
    assert_rows(
        report_df,
        [
            (models.POSITIONS, 3, 1, 1, 5),
            (models.RETURNS, 2, 1, 0, 4),
            (models.OWNED, 0, 0, 0, 0),
        ],
    )
    test_results_df = warehouse.read(models.MODEL_TESTS)
    assert test_results_df.columns == [
        "model",
        "column_name",
        "checked",
        "failures",
        "passed",
    ]
    for model_name in models.NOT_NULL_COLUMNS:
        assert set(warehouse.read(model_name).inputFiles()).isdisjoint(
            report_df.inputFiles()
        )


def test_positions_are_filtered_to_quote_dates_before_join(
    spark, tmp_path, monkeypatch
):
    trades = ledger(*[("AAA", "2025-01-02", 1, 1)] * 2, (None, "2025-01-02", 1, 1))
    initial_bars = [*[bar("AAA", "2025-01-03T23:59", 2.0)] * 2, bar("AAA", None, 9.0)]
    folder = write_input_folder(tmp_path, {TRADES: trades, QUOTES: initial_bars})
    warehouse = InputFolder(spark, folder).working_copy(TRADES, QUOTES)
    appended_bars = [bar("AAA", "2025-02-01", None), bar(None, "2025-02-01", 9.0)]
    warehouse.table(QUOTES).append(make_df(spark, QUOTES, appended_bars))
    join_inputs = []
    original_join = valuation.positions_with_bars

    def spy_on_join(positions, quotes):
        join_inputs.append(positions)
        return original_join(positions, quotes)

    monkeypatch.setattr(valuation, "positions_with_bars", spy_on_join)
    returns_df = models.build_returns(warehouse, models.build_positions(warehouse))
    friday = day("2025-01-03")
    saturday = day("2025-02-01")
    assert_rows(
        returns_df.select("dt", "pl_close"),
        [(friday, -2), (friday, -2), (saturday, None)],
    )
    assert_rows(join_inputs[0].select("dt").distinct(), [(friday,), (saturday,)])


def test_returns_are_empty_without_quotes(warehouse):
    write_table(warehouse, TRADES, ledger(("AAA", "2025-01-02", 1, 1)))
    positions_df = models.build_positions(warehouse, until=day("2025-01-05"))
    assert_rows(models.build_returns(warehouse, positions_df), [])


def test_incremental_update_matches_full_rebuild_after_failure(
    filled, stop_before_publishing
):
    rebuilt_rows = collect_sorted_rows(models.build_positions(filled))
    trades_table = filled.table(TRADES)
    last_build_date = day("2025-01-15")
    new_trades_df = trades_table.read().filter(is_booked_after(last_build_date))
    trades_table.delete_where(is_booked_after(last_build_date))
    models.build_positions(filled, until=last_build_date)
    trades_table.append(new_trades_df)

    with stop_before_publishing(models.POSITIONS):
        models.update_positions(filled)
    actions_df = models.update_positions(filled).select("action").distinct()
    assert_rows(actions_df, [("inserted",), ("updated",), ("deleted",)])
    assert_rows(models.update_positions(filled), [])
    assert_rows(filled.read(models.POSITIONS), rebuilt_rows)


def test_first_update_after_build_preserves_unaffected_partitions(warehouse):
    trades = [("AAA", "2024-11-30", 1, 1), ("AAA", "2025-01-02", 1, 1, "2025-01-06")]
    write_table(warehouse, QUOTES, [bar("AAA", "2025-01-07", 1.0)])
    write_table(warehouse, TRADES, ledger(*trades[:1]))
    original_files = set(
        models.build_positions(warehouse, until=day("2025-01-05")).inputFiles()
    )
    write_table(warehouse, TRADES, ledger(*trades))
    assert models.update_positions(warehouse).count() == 6
    updated_df = warehouse.read(models.POSITIONS)
    unchanged_files = original_files & set(updated_df.inputFiles())
    assert sorted(path.split("/")[-2] for path in unchanged_files) == [
        "part=202411",
        "part=202412",
    ]
    assert all(field.metadata["comment"] for field in updated_df.schema)


def test_catalog_has_descriptions_and_counts_for_every_column(warehouse):
    write_table(
        warehouse,
        TRADES,
        ledger(("AAA", "2025-01-02", 1, 1), (None, "2025-01-03", 1, None)),
    )
    write_table(warehouse, QUOTES, [bar("AAA", "2025-01-03", 1.0, high=None)])
    for _ in range(2):
        models.build_models(warehouse)
    catalog_df = models.model_catalog(warehouse)
    assert_rows(
        catalog_df.filter("not_null_test OR null_count > 0").drop(
            "model_description", "description"
        ),
        [
            (models.POSITIONS, "dt", 0, True, 3, 0),
            (models.POSITIONS, "ticker", 1, True, 3, 1),
            (models.POSITIONS, "total_position", 2, False, 3, 1),
            (models.POSITIONS, "pm", 4, False, 3, 1),
            (models.RETURNS, "dt", 0, True, 1, 0),
            (models.RETURNS, "ticker", 1, True, 1, 0),
            (models.RETURNS, "position_high", 7, False, 1, 1),
            (models.RETURNS, "pl_high", 10, False, 1, 1),
        ],
    )
    docs_df = (
        catalog_df.select("model", "model_description", "description")
        .dropna()
        .distinct()
    )
    assert_rows(
        docs_df.groupBy("model", "model_description").count().drop("model_description"),
        [(models.POSITIONS, 5), (models.RETURNS, 11), (models.OWNED, 10)],
    )


def test_update_after_restore_resumes_from_snapshot_date(filled, tmp_path):
    models.write_positions(
        filled, models.build_positions(filled).limit(0), day("2020-01-01")
    )
    backup.take_snapshot(filled, str(tmp_path), [models.POSITIONS])
    rebuilt_rows = collect_sorted_rows(models.build_positions(filled))
    backup.restore_table(filled, str(tmp_path), models.POSITIONS)
    models.update_positions(filled)
    assert_rows(filled.read(models.POSITIONS), rebuilt_rows)


def test_union_of_clean_and_quarantined_quotes_equals_input(filled):
    validation.validate_quotes(filled)
    quarantined_df = filled.read(validation.QUARANTINED_QUOTES)
    assert quarantined_df.filter("size(rules) = 0").isEmpty()
    combined_df = filled.read(validation.CLEAN_QUOTES).union(
        quarantined_df.drop("rules")
    )
    assert_rows(combined_df, collect_sorted_rows(filled.read(QUOTES)))
