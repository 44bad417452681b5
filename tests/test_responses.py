"""Tests for response validation and decoding. Bodies are synthetic, some deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from quotefolio.jobs.companies import FLAT_COMPANIES, flatten_stock_info
from quotefolio.operators import feeds, records, responses
from quotefolio.plans import load_steps
from quotefolio.plans import feeds as feed_plans
from quotefolio.schemas import RESPONSES
from tests.building import make_df, make_response_rows, time
from tests.comparing import assert_rows, collect_sorted_rows

BODIES = [
    ("assets", '{"stocks":[]}', None),
    ("assets", ' {"stocks":[{},{"stock":5,"new":[1]}]}\n', None),
    ("assets", '{"stocks":null,"stocks":[{"a":1,"a":2}]}', None),
    ("history", '{"results":[{"historicalDataPrice":[{"close":"high"}]},7]}', None),
    ("news", '[{"content":{"provider":"text"}}]', None),
    ("Assets", '{"stocks":[]}', "unknown_feed"),
    ("other", None, "unknown_feed"),
    ("info", None, "empty"),
    ("info", " \r\n\t", "empty"),
    ("info", '{"results":[]} and more', "not_json"),
    ("info", '{"results":[]}]', "not_json"),
    ("info", '{"results":[]},{"results":[]}', "not_json"),
    ("info", '{"results":[{"a":NaN}]}', "not_json"),
    ("info", '{"results":[{},]}', "not_json"),
    ("info", "{'results':[]}", "not_json"),
    ("news", "[", "not_json"),
    ("assets", '{"stocks":[{"stock":"X"}]}],"x":[1', "not_json"),
    ("assets", '{"stocks":[]}],"values":[{"stocks":[]}', "not_json"),
    ("news", "[],[{}]]}", "not_json"),
    ("info", "null", "wrong_shape"),
    ("info", '{"Results":[]}', "wrong_shape"),
    ("info", '{"results":"[]"}', "wrong_shape"),
    ("info", '{"results":{}}', "wrong_shape"),
    ("info", '{"results":[{},null]}', "wrong_shape"),
    ("info", '[{"results":[]}]', "wrong_shape"),
    ("history", '{"results":[]}', "wrong_shape"),
    ("history", '{"results":[{},{"historicalDataPrice":[]}]}', "wrong_shape"),
    ("news", '{"content":{}}', "wrong_shape"),
    ("news", '[{"content":{}},{"content":[]}]', "wrong_shape"),
]


def make_company_responses(spark, *results):
    return make_df(
        spark,
        RESPONSES,
        make_response_rows(("info", "AAA", "2025-01-01", {"results": results})),
    )


def make_company_records(spark, *results):
    valid_df = responses.decode_valid_responses(
        make_company_responses(spark, *results), responses.INFO
    )
    return responses.explode_records(valid_df)


def test_every_response_is_valid_or_has_failure_reason(spark):
    df = make_df(
        spark,
        RESPONSES,
        make_response_rows(*[(f, "AAA", "2025-01-01", b) for f, b, _ in BODIES]),
    )
    assert_rows(
        responses.with_failure_reason(df).select("feed", "body", "reason"), BODIES
    )
    typed_dfs = {
        responses.HISTORY: feeds.get_valid_history_responses(df),
        responses.NEWS: feeds.get_valid_news_responses(df),
    }
    for feed in responses.FEEDS:
        cases = enumerate(BODIES, 1)
        valid_ids = [
            (i,) for i, (name, _, reason) in cases if name == feed.name and not reason
        ]
        assert_rows(
            responses.decode_valid_responses(df, feed).select("response_id"), valid_ids
        )
        if feed in typed_dfs:
            assert_rows(typed_dfs[feed].select("response_id"), valid_ids)


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng, bodies = random.Random(1), set()
    snippets = ["", *'[]{},:"\\ 0e-.', "\n", '],"x":[1', "}]", "null", '"stocks":']
    while len(bodies) < 2000:
        body = '{"stocks":[{"stock":"X","lot":[1,2.5]},{}],"more":true}'
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset]
                + rng.choice(snippets)
                + body[offset + rng.randint(0, 1) :]
            )
        bodies.add(body)

    def get_expected_reason(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return "not_json"
        stocks = parsed.get("stocks") if isinstance(parsed, dict) else None
        is_valid = isinstance(stocks, list) and all(
            isinstance(stock, dict) for stock in stocks
        )
        return None if is_valid else "wrong_shape"

    df = make_df(
        spark,
        RESPONSES,
        make_response_rows(*[("assets", b, "2025-01-01", b) for b in bodies]),
    )
    decoded_df = responses.decode_responses(df, responses.ASSETS)
    for result_df in (decoded_df, responses.with_failure_reason(df)):
        assert_rows(
            result_df.select("ticker", "reason"),
            [(body, get_expected_reason(body)) for body in bodies],
        )


def test_duplicate_json_key_counts_once_with_last_value(spark):
    rows = make_response_rows(
        ("info", "AAA", "2025-01-01", '{"results":[{"a":1,"a":2,"b":3,"b":"x"}]}')
    )
    profile_df = records.profile_fields(make_df(spark, RESPONSES, rows))
    assert_rows(
        profile_df.select("field", "kind", "records", "share"),
        [("a", "number", 1, 1.0), ("b", "string", 1, 1.0)],
    )


def test_extract_bars_uses_first_result_and_requested_ticker(spark):
    bars = [
        {
            "date": 86400,
            "open": 1,
            "close": "high",
            "volume": 2**60 + 1,
            "ticker": "OWN",
        },
        {},
    ]
    body = {
        "results": [
            {"historicalDataPrice": bars},
            {"historicalDataPrice": [{"open": 9}]},
        ]
    }
    df = make_df(
        spark, RESPONSES, make_response_rows(("history", "AAA", "2025-01-01", body))
    )
    assert_rows(
        feeds.extract_bars(feeds.get_valid_history_responses(df)).drop(
            "response_id", "high", "low", "loaded_at"
        ),
        [
            (0, time("1970-01-02"), 1.0, None, 2**60 + 1, "AAA"),
            (1, None, None, None, None, "AAA"),
        ],
    )


def test_expand_record_fields_infers_column_type_per_field(spark):
    records_df = make_company_records(
        spark,
        {
            "count": 1,
            "price": 1,
            "mixed": 1.5,
            "flag": True,
            "Name": "A",
            "name": "a",
            "place": 7,
        },
        {"count": None, "price": 2.5, "mixed": "n/a", "odd key.`": {"x": [1]}},
    )
    wide_df = records.expand_record_fields(records_df, ["place"])
    assert wide_df.dtypes == [
        ("place", "int"),
        ("name", "string"),
        ("count", "bigint"),
        ("flag", "boolean"),
        ("mixed", "string"),
        ("name_2", "string"),
        ("odd_key__", "string"),
        ("place_2", "bigint"),
        ("price", "double"),
    ]
    assert_rows(
        wide_df,
        [
            (0, "A", 1, True, "1.5", "a", None, 7, 1.0),
            (1, None, None, None, "n/a", None, '{"x":[1]}', None, 2.5),
        ],
    )


def test_expand_record_fields_handles_over_1000_fields(spark):
    record = {f"a{i}": i for i in range(1003)}
    records_df = make_company_records(
        spark, record, record | {"close": 2.5, "lot": 100}
    )
    wide_df = records.expand_record_fields(
        records_df, [], optional=feeds.OPTIONAL_ASSET_FIELDS
    )
    assert len(wide_df.columns) == 1005
    assert_rows(
        wide_df.select("a1002", "close", "lot"), [(1002, None, None), (1002, 2.5, 100)]
    )


def test_flatten_handles_deep_nesting_and_preserves_colliding_paths(spark, warehouse):
    record = {
        "a": {"b": 1, "c": {"d": {"e": {"f": "deep"}}}, "none": {}},
        "a.b": 2,
        "list": [1, 2],
    }
    leaves_df = flatten_stock_info(warehouse, make_company_responses(spark, record))
    assert_rows(
        leaves_df.select("path", "text_value", "number_value"),
        [
            ("a.b", None, 1.0),
            ("a.b", None, 2.0),
            ("a.c.d.e.f", "deep", None),
            ("list", None, 2.0),
        ],
    )
    flat_df = warehouse.read(FLAT_COMPANIES).select(
        "ticker", "a_b", "a_b_2", "a_c_d_e_f", "list"
    )
    assert_rows(flat_df, [("AAA", 1, 2, "deep", "[1,2]")])


def test_flat_table_contains_every_leaf_of_edge_case_records(spark, awkward_folder):
    leaf_counts_df = (
        feed_plans.flatten_stock_info(spark, awkward_folder).groupBy("path").count()
    )
    flat_df = load_steps.flat_companies(spark, awkward_folder).drop(
        "response_id", "place", "ticker"
    )
    non_null_counts = (
        flat_df.agg(*[F.count(name).alias(name) for name in flat_df.columns])
        .first()
        .asDict()
    )
    assert non_null_counts == {
        path.lower().replace(".", "_"): count
        for path, count in collect_sorted_rows(leaf_counts_df)
    }
