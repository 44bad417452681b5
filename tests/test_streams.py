"""The streams give the same tables whatever the batches, their order and the stops in between."""

import contextlib
import functools
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from quotefolio.jobs.news import append_new_news
from quotefolio.plans import streams_sql
from quotefolio.schemas import ASSETS, NEWS, QUOTES, RESPONSES, TRADES
from quotefolio.sources.folder import InputFolder, stream_parquet
from quotefolio.streaming import loads, news, portfolio
from tests.building import (
    to_arrow_table,
    bar,
    make_history_body,
    make_response_rows,
    listed,
    make_news_body,
    write_table,
    story,
    time,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows


@dataclass(frozen=True)
class StreamCase:
    inputs: tuple[str, ...]
    output: str
    # The table that a batch writes last. Stopping there leaves all its other writes to repeat.
    last_written: str | None = None
    compared_columns: str = "*"


CASES = {
    loads.stream_quote_refresh: StreamCase((RESPONSES,), QUOTES),
    loads.stream_news_append: StreamCase(
        (RESPONSES,), loads.APPENDED_NEWS, NEWS, "run_at index ticker id title pubdate"
    ),
    news.stream_news_dedup: StreamCase((RESPONSES,), news.SEEN_STORIES),
    news.stream_news_bursts: StreamCase((NEWS,), news.NEWS_BURSTS),
    news.stream_trades_after_news: StreamCase((NEWS, TRADES), news.TRADES_AFTER_NEWS),
    portfolio.stream_positions: StreamCase(
        (TRADES,), portfolio.LIVE_POSITIONS, portfolio.TRADE_DAYS
    ),
    portfolio.stream_latest_valuation: StreamCase((QUOTES,), portfolio.LIVE_VALUATIONS),
    portfolio.stream_trade_windows: StreamCase(
        (TRADES,),
        portfolio.TRADE_WINDOWS,
        None,
        "ticker window_start trades bought sold vwap",
    ),
}


class StreamHarness:
    """Folders into which files arrive, and a stream that is started anew to catch up with them."""

    def __init__(self, warehouse, folder, stream):
        self.warehouse = warehouse
        self.folder = folder
        self.stream = stream
        for name in CASES[stream].inputs:
            (folder / name).mkdir()

    def land(self, name, rows):
        number = len(list((self.folder / name).iterdir()))
        pq.write_table(
            to_arrow_table(name, rows), self.folder / name / f"{number}.parquet"
        )

    def catch_up(self):
        spark = self.warehouse.spark
        names = CASES[self.stream].inputs
        sources = [
            stream_parquet(spark, str(self.folder / name), name, 1) for name in names
        ]
        self.stream(self.warehouse, *sources).awaitTermination()


@pytest.mark.parametrize("stream", CASES)
def test_batches_out_of_order_and_two_stops(
    spark,
    awkward_tables,
    awkward_folder,
    tmp_path,
    monkeypatch,
    stop_before_publishing,
    stream,
):
    case = CASES[stream]
    warehouse = InputFolder(spark, awkward_folder).working_copy(
        ASSETS, QUOTES, NEWS, TRADES
    )
    landing = StreamHarness(warehouse, tmp_path, stream)

    def land_third(third):
        for name in case.inputs:
            landing.land(name, awkward_tables[name][third::3])

    land_third(0)
    landing.catch_up()
    land_third(1)
    with stop_before_publishing(case.last_written or case.output):
        landing.catch_up()
    with stop_after_a_batch(monkeypatch):
        landing.catch_up()
    land_third(2)
    landing.land(case.inputs[0], [])
    landing.catch_up()

    statement = getattr(streams_sql, stream.__name__.upper())
    stored = warehouse.read(case.output).select(case.compared_columns.split())
    assert_matches_sql(stored, statement, awkward_folder)


@contextlib.contextmanager
def stop_after_a_batch(monkeypatch):
    """The process seems to die when a batch has written everything but is not marked as done."""
    for_each_batch = DataStreamWriter.foreachBatch

    def stopping(writer, apply_batch):
        def apply_and_stop(batch, batch_id):
            apply_batch(batch, batch_id)
            raise OSError("made-up stop")

        return for_each_batch(writer, apply_and_stop)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(DataStreamWriter, "foreachBatch", stopping)
        yield


@pytest.mark.parametrize(
    ("stream", "table", "load"),
    [
        (loads.stream_news_append, NEWS, append_new_news),
    ],
)
def test_a_streamed_load_equals_the_batch_job_run_per_fetch(
    spark, awkward_tables, awkward_folder, tmp_path, stream, table, load
):
    tables = InputFolder(spark, awkward_folder)
    responses = awkward_tables[RESPONSES]
    batch = tables.working_copy(ASSETS, table)
    streamed = tables.working_copy(ASSETS, table)
    landing = StreamHarness(streamed, tmp_path, stream)
    for run_at in sorted({response["run_at"] for response in responses}):
        load(batch, tables.read(RESPONSES), run_at)
        landing.land(RESPONSES, [row for row in responses if row["run_at"] == run_at])
        landing.catch_up()
        assert_rows(streamed.read(table), collect_sorted_rows(batch.read(table)))


def test_a_late_try_without_bars_gives_the_stored_ones_back(warehouse, tmp_path):
    write_table(warehouse, ASSETS, listed("AAA"))
    write_table(warehouse, QUOTES, [bar("AAA", "2025-01-09", 1.0)])
    landing = StreamHarness(warehouse, tmp_path, loads.stream_quote_refresh)
    tries = make_response_rows(
        ("history", "AAA", "2025-01-10", make_history_body(("2025-01-09", 2.0))),
        ("history", "AAA", "2025-01-10", make_history_body()),
    )
    for response, close in zip(tries, [2.0, 1.0], strict=True):
        landing.land(RESPONSES, [response])
        landing.catch_up()
        assert_rows(warehouse.read(QUOTES).select("close"), [(close,)])


def test_a_withdrawn_refresh_falls_back_on_the_one_before_and_spares_others(
    warehouse, tmp_path
):
    write_table(warehouse, ASSETS, listed("AAA", "BBB"))
    landing = StreamHarness(warehouse, tmp_path, loads.stream_quote_refresh)
    fetches = [
        ("AAA", "2025-01-31", 1.0),
        ("AAA", "2025-02-03", 2.0),
        ("BBB", "2025-02-03", 3.0),
    ]
    answers = [
        ("history", t, at, make_history_body(("2025-01-30", close)))
        for t, at, close in fetches
    ]
    *in_time, late = make_response_rows(
        *answers, ("history", "AAA", "2025-02-03", make_history_body())
    )
    for responses in (in_time, [late]):
        landing.land(RESPONSES, responses)
        landing.catch_up()
    assert_rows(
        warehouse.read(QUOTES).select("ticker", "close"), [("AAA", 1.0), ("BBB", 3.0)]
    )


def test_a_late_try_corrects_its_own_fetch_but_not_a_later_one(warehouse, tmp_path):
    write_table(warehouse, ASSETS, listed("AAA"))
    landing = StreamHarness(warehouse, tmp_path, loads.stream_quote_refresh)
    answers = [
        (
            "history",
            "AAA",
            run_at,
            make_history_body(("2025-01-28", close), ("2025-01-31", close)),
        )
        for run_at, close in [
            ("2025-01-31", 1.0),
            ("2025-02-06", 2.0),
            ("2025-01-31", 3.0),
        ]
    ]
    for response in make_response_rows(*answers):
        landing.land(RESPONSES, [response])
        landing.catch_up()
    stored = warehouse.read(QUOTES).select("date", "close")
    assert_rows(stored, [(time("2025-01-28"), 3.0), (time("2025-01-31"), 2.0)])


def test_a_late_answer_takes_back_what_a_later_fetch_appended(warehouse, tmp_path):
    write_table(warehouse, ASSETS, listed("AAA"))
    landing = StreamHarness(warehouse, tmp_path, loads.stream_news_append)
    answers = make_response_rows(
        (
            "news",
            "AAA.SA",
            "2025-01-11",
            make_news_body(("older", "2025-01-08T00:00:00Z")),
        ),
        (
            "news",
            "AAA.SA",
            "2025-01-10",
            make_news_body(("newer", "2025-01-09T00:00:00Z")),
        ),
    )
    for response, stored in zip(answers, ["older", "newer"], strict=True):
        landing.land(RESPONSES, [response])
        landing.catch_up()
        assert_rows(warehouse.read(NEWS).select("id"), [(stored,)])


def test_a_late_story_joins_two_sessions_across_a_month_end(warehouse, tmp_path):
    landing = StreamHarness(warehouse, tmp_path, news.stream_news_bursts)
    times = ["2024-11-05T00:00"] * 3 + ["2025-01-31T20:00"] + ["2025-02-01T08:00"] * 3
    landing.land(
        NEWS, [story(str(number), "AAA.SA", at) for number, at in enumerate(times)]
    )
    landing.catch_up()
    landing.land(NEWS, [story("bridge", "AAA.SA", "2025-02-01T02:00")])
    landing.catch_up()
    assert_rows(
        warehouse.read(news.NEWS_BURSTS).drop("ticker"),
        [(time(times[0]), time(times[0]), 3), (time(times[3]), time(times[4]), 5)],
    )
