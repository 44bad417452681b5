"""Test the load jobs' output and their idempotency when rerun or resumed."""

import pytest

from quotefolio.jobs import (
    assets,
    catch_up,
    companies,
    merging,
    models,
    news,
    quarantine,
)
from quotefolio.jobs.upkeep import adopt_table
from quotefolio.schemas import (
    ASSETS,
    COMPANIES,
    NEWS,
    QUOTES,
    RESPONSES,
    STAGED_NEWS,
    STAGED_QUOTES,
    TRADES,
)
from quotefolio.sources.folder import InputFolder
from tests.building import (
    bar,
    make_df,
    make_history_body,
    make_response_rows,
    ledger,
    listed,
    make_news_body,
    write_table,
    story,
    time,
    write_input_folder,
)
from tests.comparing import assert_rows, collect_sorted_rows

RUN_AT = "2025-01-10T13:00"


def make_assets_body(*tickers, **fields):
    return {
        "stocks": [{"stock": ticker, "type": "stock", **fields} for ticker in tickers]
    }


def test_asset_refresh_overwrites_schema_and_skips_empty_fetch(spark, warehouse):
    write_table(warehouse, ASSETS, listed("OLD"))
    responses = make_response_rows(
        ("assets", None, RUN_AT, make_assets_body("BBB", "AAA", logo="x.png")),
        ("assets", None, RUN_AT, "<html>"),
        ("assets", None, "2025-01-17", make_assets_body()),
    )
    responses = make_df(spark, RESPONSES, responses)
    for _ in range(2):
        assert assets.refresh_assets(warehouse, responses, time(RUN_AT))
    assert not assets.refresh_assets(warehouse, responses, time("2025-01-17"))
    stored = warehouse.read(ASSETS).select("index", "stock", "logo")
    assert_rows(stored, [(0, "BBB", "x.png"), (1, "AAA", "x.png")])
    failed = warehouse.read(quarantine.FAILED_RESPONSES).select("body", "reason")
    assert_rows(failed, [("<html>", "not_json")])


def test_company_refresh_uses_latest_successful_attempt_per_listed_stock(
    spark, warehouse
):
    write_table(warehouse, ASSETS, listed("BBB", "AAA", "CCC"))
    second_attempt = {"longName": "late", "pe": "n/a", "ticker": "X"}
    responses = make_response_rows(
        ("info", "BBB", RUN_AT, {"results": [{"longName": "early"}]}),
        ("info", "BBB", RUN_AT, {"results": [second_attempt, {}]}),
        ("info", "BBB", RUN_AT, ""),
        ("info", "AAA", RUN_AT, {"results": [{"pe": 7.5}]}),
        ("info", "ZZZ", RUN_AT, {"results": [{"longName": "unlisted"}]}),
    )
    companies.refresh_stock_info(
        warehouse, make_df(spark, RESPONSES, responses), time(RUN_AT)
    )
    assert_rows(
        warehouse.read(COMPANIES).select("index", "ticker", "longname", "pe"),
        [(0, "AAA", None, "7.5"), (1, "BBB", "late", "n/a"), (2, "BBB", None, None)],
    )


STAGED_STORIES = [
    story("late", "AAA.SA", "2025-01-05T09:00:00Z"),
    story("tied", "AAA.SA", "2025-01-05T10:00:00-03:00"),
    story("new", "AAA.SA", "2025-01-05T10:00:00.001Z"),
    story("new", "BBB.SA", "2025-02-01T11:00:00Z"),
    story("undated", "AAA.SA", None),
]


@pytest.mark.parametrize("stopped_at", [NEWS, STAGED_NEWS])
def test_news_promotion_resumes_without_duplicates(
    warehouse, stop_before_publishing, stopped_at
):
    stored = [story("old", "CCC.SA", "2025-01-05T10:00:00Z"), story("odd", "A", "n/a")]
    write_table(warehouse, NEWS, stored)
    write_table(warehouse, STAGED_NEWS, STAGED_STORIES)
    with stop_before_publishing(stopped_at):
        news.promote_staged_news(warehouse)
    assert warehouse.read(STAGED_NEWS).count() == len(STAGED_STORIES)
    news.promote_staged_news(warehouse)
    assert_rows(
        warehouse.read(NEWS).select("id"), [("old",), ("odd",), ("new",), ("new",)]
    )
    assert warehouse.read(STAGED_NEWS).isEmpty()


def test_initial_news_load_inserts_all_dated_stories(warehouse):
    write_table(warehouse, STAGED_NEWS, STAGED_STORIES)
    assert news.promote_staged_news(warehouse) == news.NewsLoadResult(
        4, None, time("2025-02-01T11:00")
    )


@pytest.mark.parametrize(
    ("merge", "table", "staging", "set_aside"),
    [
        (merging.upsert_quotes, QUOTES, STAGED_QUOTES, merging.UNDATED_QUOTES),
        (merging.upsert_news, NEWS, STAGED_NEWS, merging.NEWS_WITHOUT_ID),
    ],
)
def test_upsert_is_idempotent(
    spark, awkward_folder, stop_before_publishing, merge, table, staging, set_aside
):
    warehouse = InputFolder(spark, awkward_folder).working_copy(table, staging)
    with stop_before_publishing(table):
        merge(warehouse)
    quarantined = collect_sorted_rows(warehouse.read(set_aside))
    merged = collect_sorted_rows(merge(warehouse).select(warehouse.read(table).columns))
    assert_rows(merge(warehouse).select("action").distinct(), [("kept",)])
    assert_rows(warehouse.read(table), merged)
    assert_rows(warehouse.read(set_aside), quarantined)
    assert quarantined


def test_upsert_moves_story_to_new_month_partition_and_preserves_others(warehouse):
    write_table(
        warehouse,
        NEWS,
        [story("calm", "A", "2024-12-05"), story("edited", "A", "2025-01-31")],
    )
    merging.upsert_news(warehouse)
    write_table(warehouse, STAGED_NEWS, [story("edited", "A", "2025-02-01")])
    assert_rows(
        merging.upsert_news(warehouse).select("id", "action"), [("edited", "updated")]
    )
    stored = warehouse.read(NEWS).select("id", "pubdate")
    assert_rows(stored, [("calm", "2024-12-05"), ("edited", "2025-02-01")])


def test_asset_history_and_archive_load_each_snapshot_once(spark, warehouse):
    write_table(warehouse, ASSETS, listed("OLD"))
    weeks = ["2025-01-05", "2025-01-12", "2025-01-19"]
    responses = make_response_rows(
        ("assets", None, weeks[0], make_assets_body("AAA", "BBB")),
        ("assets", None, weeks[1], make_assets_body("AAA", lot=100)),
        ("assets", None, weeks[2], make_assets_body("AAA", "BBB")),
    )
    for received in (responses[:1], responses, responses):
        assets.update_asset_history(warehouse, make_df(spark, RESPONSES, received))
        assets.archive_asset_lists(warehouse, make_df(spark, RESPONSES, received))
        assert ("lot" in warehouse.read(assets.ASSET_ARCHIVE).columns) == (
            len(received) > 1
        )
    first_run, second_run, third_run = map(time, weeks)
    assert_rows(
        warehouse.read(assets.ASSET_HISTORY).select("stock", "valid_from", "valid_to"),
        [
            ("AAA", first_run, None),
            ("BBB", first_run, second_run),
            ("BBB", third_run, None),
        ],
    )
    assert warehouse.read(assets.ASSET_ARCHIVE).count() == 6


def test_asset_history_and_archive_load_late_arriving_page(spark, warehouse):
    weeks = ["2025-01-05", "2025-01-12", "2025-01-19"]
    responses = make_response_rows(
        ("assets", None, weeks[0], make_assets_body("AAA", "BBB")),
        ("assets", None, weeks[1], make_assets_body("AAA")),
        ("assets", None, weeks[2], make_assets_body("BBB")),
        ("assets", None, weeks[1], make_assets_body("BBB")),
    )
    for received in (responses[:3], responses):
        assets.update_asset_history(warehouse, make_df(spark, RESPONSES, received))
        assets.archive_asset_lists(warehouse, make_df(spark, RESPONSES, received))
    first_run, second_run, third_run = map(time, weeks)
    assert_rows(
        warehouse.read(assets.ASSET_HISTORY).select("stock", "valid_from", "valid_to"),
        [("AAA", first_run, third_run), ("BBB", first_run, None)],
    )
    archive_counts = warehouse.read(assets.ASSET_ARCHIVE).groupBy("run_at").count()
    assert_rows(archive_counts, [(first_run, 2), (second_run, 2), (third_run, 1)])


def test_retry_list_includes_failed_and_missing_requests(spark, warehouse):
    write_table(warehouse, ASSETS, listed("AAA", "BBB", "CCC"))
    responses = make_response_rows(
        ("news", "AAA.SA", RUN_AT, []), ("news", "BBB.SA", RUN_AT, "{}")
    )
    quarantine.write_retry_list(warehouse, make_df(spark, RESPONSES, responses))
    retries = warehouse.read(quarantine.RETRY_REQUESTS).select("ticker", "status")
    assert_rows(retries, [("BBB.SA", "failed"), ("CCC.SA", "missing")])


@pytest.mark.parametrize(
    "stopped_at", [NEWS, catch_up.COMPLETED_FETCHES, models.RETURNS]
)
def test_catch_up_tracks_asset_list_changes_and_resumes_after_failure(
    spark, warehouse, stop_before_publishing, stopped_at
):
    write_table(warehouse, ASSETS, listed("AAA"))
    write_table(
        warehouse,
        TRADES,
        ledger(("AAA", "2025-01-01", 1, 1), ("BBB", "2025-01-19", 1, 1)),
    )
    responses = [
        ("assets", None, "2025-01-20", make_assets_body("BBB")),
        ("other", None, RUN_AT, ""),
    ]
    for run_at in ("2025-01-20", "2025-01-02"):
        for ticker in ("AAA", "BBB"):
            responses += [
                ("history", ticker, run_at, make_history_body((run_at, 5))),
                ("info", ticker, run_at, {"results": [{}]}),
                ("news", f"{ticker}.SA", run_at, make_news_body((run_at, run_at))),
            ]
    responses = make_df(spark, RESPONSES, make_response_rows(*responses))

    with stop_before_publishing(stopped_at):
        catch_up.run_all_jobs(warehouse, responses)
    assert_rows(
        catch_up.run_all_jobs(warehouse, responses),
        [
            (ASSETS, 1, 1),
            (COMPANIES, 1, 1),
            (QUOTES, 2, 2),
            (NEWS, 2, 2),
            (models.POSITIONS, 22, 2),
            (models.RETURNS, 2, 2),
            (models.OWNED, 1, 1),
        ],
    )
    stories = warehouse.read(NEWS).select("ticker", "id")
    assert_rows(stories, [("AAA.SA", "2025-01-02"), ("BBB.SA", "2025-01-20")])
    assert catch_up.get_pending_fetches(warehouse, responses) == []


def test_catch_up_with_late_responses_matches_on_time_result(
    spark, warehouse, stop_before_publishing
):
    write_table(
        warehouse,
        QUOTES,
        [bar("AAA", "2025-01-01", 1.0), bar("AAA", "2025-02-01", 1.0)],
    )
    on_time = [
        ("assets", None, "2025-01-09", make_assets_body("AAA")),
        ("history", "BBB", RUN_AT, ""),
        ("news", "AAA.SA", RUN_AT, ""),
        ("news", "AAA.SA", "2025-01-11", make_news_body(("older", "2025-01-08"))),
    ]
    late = [
        ("assets", None, "2025-01-09", make_assets_body("BBB")),
        ("history", "BBB", RUN_AT, make_history_body(("2025-01-09", 2.0))),
        ("news", "AAA.SA", RUN_AT, make_news_body(("newer", "2025-01-09"))),
    ]
    catch_up.run_all_jobs(
        warehouse, make_df(spark, RESPONSES, make_response_rows(*on_time))
    )
    responses = make_df(spark, RESPONSES, make_response_rows(*on_time, *late))
    with stop_before_publishing(NEWS):
        catch_up.run_all_jobs(warehouse, responses)
    catch_up.run_all_jobs(warehouse, responses)
    assert_rows(warehouse.read(ASSETS).select("stock"), [("AAA",), ("BBB",)])
    assert_rows(
        warehouse.read(QUOTES).select("ticker", "close"), [("AAA", 1.0), ("BBB", 2.0)]
    )
    assert_rows(warehouse.read(NEWS).select("id"), [("newer",)])
    assert catch_up.get_pending_fetches(warehouse, responses) == []


def test_catch_up_restores_original_bars_after_late_empty_attempt(spark, warehouse):
    write_table(warehouse, ASSETS, listed("AAA"))
    write_table(warehouse, QUOTES, [bar("AAA", "2025-01-09", 1.0)])
    attempts = make_response_rows(
        ("history", "AAA", RUN_AT, make_history_body(("2025-01-09", 2.0))),
        ("history", "AAA", RUN_AT, make_history_body()),
    )
    for received, expected_close in [(attempts[:1], 2.0), (attempts, 1.0)]:
        catch_up.run_all_jobs(warehouse, make_df(spark, RESPONSES, received))
        assert_rows(warehouse.read(QUOTES).select("close"), [(expected_close,)])


def test_catch_up_queries_fetches_and_watermark_once(spark, tmp_path, collected_plans):
    def make_news_response(ticker, run_at, *stories):
        return "news", ticker, run_at, make_news_body(*stories)

    # Responses from different fetches are interleaved, and the second fetch adds no rows.
    responses = make_response_rows(
        make_news_response(
            "AAA.SA",
            "2025-01-12",
            ("tied", "2025-01-09"),
            *[("twice", "2025-02-01")] * 2,
        ),
        make_news_response("AAA.SA", "2025-01-10", ("superseded", "2025-03-01")),
        make_news_response(
            "AAA.SA", "2025-01-11", ("late", "2025-01-08"), ("undated", None)
        ),
        make_news_response(
            "AAA.SA", "2025-01-10", ("first", "2025-01-09"), ("known", "2025-01-04")
        ),
        make_news_response(None, "2025-01-12", ("unasked", "2025-03-01")),
        ("news", "AAA.SA", "2025-01-11", None),
    )
    stored = [story("stored", "AAA.SA", "2025-01-05"), story(None, "AAA.SA", None)]
    folder = write_input_folder(
        tmp_path, {RESPONSES: responses, ASSETS: listed("AAA"), NEWS: stored}
    )
    tables = InputFolder(spark, folder)
    warehouse = tables.working_copy(ASSETS, NEWS)
    catch_up.run_all_jobs(warehouse, tables.read(RESPONSES))
    expected = ["stored", None, "first", "twice", "twice"]
    assert_rows(
        warehouse.read(NEWS).select("id"), [(story_id,) for story_id in expected]
    )
    assert_rows(
        warehouse.read(quarantine.FAILED_RESPONSES).select("response_id"), [(6,)]
    )
    for table_name in (RESPONSES, NEWS):
        assert sum(f"{table_name}.parquet" in plan for plan in collected_plans) == 1


@pytest.mark.parametrize(
    "load",
    [
        assets.refresh_assets,
        companies.refresh_stock_info,
        news.append_new_news,
    ],
)
def test_load_parses_response_bodies_once(spark, awkward_folder, stored_plans, load):
    tables = InputFolder(spark, awkward_folder)
    load(tables.working_copy(ASSETS), tables.read(RESPONSES))
    parsing_plans = [
        plan
        for plan in stored_plans
        if "responses.parquet" in plan or "parseJson" in plan
    ]
    assert [plan.count("from_json(") for plan in parsing_plans] == [1]
