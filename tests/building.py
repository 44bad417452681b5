"""Builders for small test tables. All tickers, stories and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotefolio.schemas import TABLE_SCHEMAS
from quotefolio.sources.warehouse import Warehouse

Rows = Iterable[Mapping]


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def time(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def epoch(text: str) -> int:
    return int(time(text).replace(tzinfo=UTC).timestamp())


def to_decimal(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def ledger(*trades: tuple) -> list[dict]:
    """Build trade rows in entry order from (ticker, date, quantity, price[, booked_at]) tuples."""
    return [
        {
            "transac_id": trade_id,
            "ticker": ticker,
            "transac_date": day(trade_date),
            "quantity": to_decimal(quantity),
            "price": to_decimal(price),
            "booked_at": time(booked_at[0]) if booked_at else None,
        }
        for trade_id, (ticker, trade_date, quantity, price, *booked_at) in enumerate(
            trades, 1
        )
    ]


def bar(
    ticker: str,
    at: str | None,
    close: float | None,
    loaded: str = "2025-01-01",
    **overrides,
) -> dict:
    """Build an OHLC bar whose open, high and low default to its close."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    base_fields = {
        "ticker": ticker,
        "date": time(at),
        "loaded_at": time(loaded),
        "volume": 1,
    }
    return base_fields | prices | overrides


def story(story_id: str | None, ticker: str, pubdate: str | None, **overrides) -> dict:
    return {
        "index": 0,
        "id": story_id,
        "ticker": ticker,
        "pubdate": pubdate,
    } | overrides


def listed(*tickers: str) -> list[dict]:
    return [
        {"index": n, "stock": ticker, "type": "stock"}
        for n, ticker in enumerate(tickers)
    ]


def make_response_rows(*responses: tuple) -> list[dict]:
    """Build response rows in arrival order from (feed, ticker, run_at, body) tuples.

    String and null bodies are passed through unchanged; others are serialised to JSON.
    """
    return [
        {
            "response_id": response_id,
            "feed": feed,
            "ticker": ticker,
            "run_at": time(run_at),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for response_id, (feed, ticker, run_at, body) in enumerate(responses, 1)
    ]


def make_history_body(*bars: tuple) -> dict:
    """Build a quote history response body from (timestamp, close) tuples."""
    prices = [
        {"date": bar_time and epoch(bar_time), "close": close}
        for bar_time, close in bars
    ]
    return {"results": [{"historicalDataPrice": prices}]}


def make_news_body(*stories: tuple) -> list[dict]:
    """Build a news response body from (id, publication time) tuples."""
    return [
        {"content": {"id": story_id, "pubDate": pubdate}}
        for story_id, pubdate in stories
    ]


def to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing columns default to null."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(warehouse: Warehouse, table_name: str, rows: Rows) -> None:
    warehouse.table(table_name).replace(
        make_df(warehouse.spark, table_name, rows).coalesce(1)
    )


def write_input_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
