"""Shared pytest fixtures, including the Spark session and input data folders."""

import contextlib
import functools
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quotefolio import scratch
from quotefolio.session import build_session, run_concurrently
from quotefolio.sources.manifests import ManifestStore
from quotefolio.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseMarketGenerator
from tests.building import write_input_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour offset with daylight saving exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseMarketGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_folder(awkward_tables, tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_folder(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def on_every_folder(spark, sample_folder, awkward_folder, empty_folder):
    """Run a check concurrently on the sample, edge-case and empty datasets; return the results."""

    def run_check(check):
        folders = (sample_folder, awkward_folder, empty_folder)
        return run_concurrently(
            spark, *[functools.partial(check, folder) for folder in folders]
        )

    return run_check


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Provide a context manager that simulates a crash just before the named table is published."""

    @contextlib.contextmanager
    def simulate_crash(table_name):
        original_publish = ManifestStore.publish

        def publish_or_fail(store, version, content):
            if table_name in store.folder.split("/"):
                raise OSError("made-up stop")
            original_publish(store, version, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(ManifestStore, "publish", publish_or_fail)
            yield

    return simulate_crash


@pytest.fixture
def stored_plans(monkeypatch):
    """Record the physical plan of every DataFrame written or checkpointed during the test."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = scratch.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def record_and_write(writer, path):
        record_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(
        scratch, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch, spark_settings):
    """Record the physical plan, with untruncated paths, of every DataFrame the test collects."""
    spark_settings({"spark.sql.maxMetadataStringLength": "2000"})
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_and_collect)
    return plans


@pytest.fixture
def spark_settings(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
