"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import contextlib
import io
import math
import re
import threading
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quotefolio.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

_STDOUT_LOCK = threading.Lock()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert row equality, ignoring order, with a relative tolerance of 1e-9 for doubles."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def load_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Load the folder's tables into an in-memory DuckDB database and return the connection."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> list[tuple]:
    """Assert that the schema and rows match the DuckDB query result, and return its rows."""
    with load_duckdb(folder) as connection:
        result = connection.execute(sql)
        column_types = [
            (name, str(sql_type).lower()) for name, sql_type, *_ in result.description
        ]
        assert df.dtypes == [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in column_types
        ]
        expected = result.fetchall()
    assert_rows(df, expected)
    return expected


def get_physical_plan(df: DataFrame) -> str:
    """Capture the output of ``explain``, holding a lock because threads share stdout."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
