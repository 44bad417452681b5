"""Tests that only completed snapshots are restorable and that they are validated before restore."""

import pyarrow.parquet as pq
import pytest

from quotefolio.jobs import backup
from quotefolio.schemas import QUOTES, STAGED_NEWS
from quotefolio.sources.folder import InputFolder
from tests.comparing import assert_rows, collect_sorted_rows


@pytest.fixture
def filled(spark, awkward_folder):
    return InputFolder(spark, awkward_folder).working_copy(QUOTES, STAGED_NEWS)


def test_restore_recovers_all_rows_and_is_idempotent(filled, tmp_path):
    original_rows = collect_sorted_rows(filled.read(QUOTES))
    backup.take_snapshot(filled, str(tmp_path))
    filled.table(QUOTES).truncate()
    for _ in range(2):
        backup.restore_table(filled, str(tmp_path), QUOTES)
        assert_rows(filled.read(QUOTES), original_rows)


def test_restore_ignores_incomplete_snapshots(filled, tmp_path, stop_before_publishing):
    folder = str(tmp_path)
    original_rows = collect_sorted_rows(filled.read(QUOTES))
    with stop_before_publishing("snapshots"):
        backup.take_snapshot(filled, folder)
    with pytest.raises(backup.InvalidSnapshotError):
        backup.restore_table(filled, folder, QUOTES)

    backup.take_snapshot(filled, folder)
    filled.table(QUOTES).truncate()
    with stop_before_publishing("snapshots"):
        backup.take_snapshot(filled, folder)
    backup.restore_table(filled, folder, QUOTES)
    assert_rows(filled.read(QUOTES), original_rows)


def test_restore_rejects_corrupted_snapshot(filled, tmp_path):
    backup.take_snapshot(filled, str(tmp_path))
    part_file = next(tmp_path.glob(f"*/prod/{QUOTES}/*.parquet"))
    pq.write_table(
        pq.read_table(part_file).slice(0, 1), part_file.with_name("stray.parquet")
    )
    version = filled.table(QUOTES).version()
    with pytest.raises(backup.InvalidSnapshotError):
        backup.restore_table(filled, str(tmp_path), QUOTES)
    assert filled.table(QUOTES).version() == version


def test_fingerprint_distinguishes_null_positions(spark):
    left = spark.sql("SELECT 'x' AS a, NULL AS b")
    right = spark.sql("SELECT NULL AS a, 'x' AS b")
    assert backup.fingerprint(left) != backup.fingerprint(right)
