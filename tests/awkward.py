"""Synthetic market data with a high proportion of edge cases.

Values are drawn from short lists so that ties, duplicates and boundary values occur frequently.
The malformed response bodies are intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from quotefolio import schemas
from tests.building import epoch, to_decimal, make_response_rows

START = datetime(2024, 11, 20)
DAYS = 110
LAST_LOAD = START + timedelta(days=DAYS, hours=13)

# The last two sort differently by code point than by UTF-16 code unit.
TICKERS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "aaa",
    " AAA",
    "A.SA",
    "",
    "ÇÃO3",
    "Ａ",
    "\U0001f4c8",
]
QUANTITIES = [10, 12, -10, -9, 2.5, -0.5, 0.333333]
VALID_RESPONSE_COUNTS = {"assets": 4, "history": 20, "info": 20, "news": 20, "News": 1}
EDGE_CASE_PRICES = [None, 0.0, -1.5, math.nan, math.inf, -math.inf, 0.1234565, 250.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025",
    "2025-02-30T10:00:00Z",
    "2025-03-01T10:00:00Z and more",
]
# Sentinel value that some systems use for an unknown timestamp.
ZERO_TIME = "0001-01-01T00:00:00Z"
MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "<html>busy</html>",
    '{"results":[{"symbol":',
    '{"stocks":[],"results":[]} trailing',
    "[][]",
    "[],[]",
    "{'stocks':[]}",
    "null",
    "7",
    "{}",
    '{"error":true,"message":"made-up refusal"}',
    '{"stocks":[{},3],"results":[null,{}]}',
    '{"stocks":{},"results":"none"}',
    '{"stocks":[[]],"results":[{"historicalDataPrice":[{},"x"]},4]}',
    '[{"content":{"id":"lost"}},{"advert":true}]',
    '[{"content":"text"}]',
]


class EdgeCaseMarketGenerator:
    """Generate edge-case market tables deterministically from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        quotes = self._quotes(range(DAYS - 4), START)
        restaged_quotes = [
            bar | {"loaded_at": LAST_LOAD} for bar in self.random.sample(quotes, 150)
        ]
        return {
            schemas.TRADES: self._trades(),
            schemas.QUOTES: quotes,
            schemas.STAGED_QUOTES: [
                bar | {"loaded_at": LAST_LOAD}
                for bar in self._quotes(range(DAYS - 15, DAYS + 3), LAST_LOAD)
                + restaged_quotes
                if bar["ticker"] != "CCC"
            ],
            schemas.ASSETS: self._numbered(self._asset() for _ in range(30)),
            schemas.COMPANIES: self._numbered(
                self._stored_company() for _ in range(16)
            ),
            schemas.NEWS: self._numbered(
                self._stored_story(DAYS - 9, 40) for _ in range(260)
            ),
            schemas.STAGED_NEWS: self._numbered(
                self._stored_story(DAYS - 7, 60) for _ in range(150)
            ),
            schemas.RESPONSES: self._responses(),
            schemas.ACTIONS: [self._action(action_id) for action_id in range(150)],
        }

    def _pick(self, *values):
        return self.random.choice(values)

    def _rarely(self, default, *edge_cases):
        return self._pick(*edge_cases) if self.random.random() < 0.08 else default

    def _ticker(self):
        return self._pick("AAA", "AAA", "AAA", *TICKERS)

    @staticmethod
    def _numbered(rows):
        return [row | {"index": index} for index, row in enumerate(rows)]

    def _trades(self):
        trades = []
        for _ in range(700):
            traded_at = START + timedelta(days=self.random.randrange(-5, DAYS + 5))
            near_news_time = START + timedelta(
                days=DAYS - 9, hours=3 * self.random.randrange(40)
            )
            booked_at = self._pick(
                near_news_time, traded_at + timedelta(days=self._pick(0, 0, 7, 8, 40))
            )
            trade = {
                "transac_date": self._rarely(traded_at.date(), None, None, date.max),
                "ticker": self._rarely(self._ticker(), None, "UNLISTED"),
                "quantity": to_decimal(self._rarely(self._pick(*QUANTITIES), None, 0)),
                "price": to_decimal(
                    self._rarely(self._pick(10, 11.5, 9.999999), None, 0, -2)
                ),
            }
            for _ in range(self._pick(1, 1, 1, 2, 4)):
                booked_at += timedelta(
                    seconds=self._pick(0, 0, 1, 120, 120.000001, 900, 900.000001)
                )
                trades.append(
                    trade | {"booked_at": self._rarely(booked_at, None, datetime.min)}
                )
        trade_ids = self.random.sample(range(-(10**6), 10**6), len(trades))
        return [
            trade | {"transac_id": n}
            for trade, n in zip(trades, trade_ids, strict=True)
        ]

    def _quotes(self, day_offsets, first_loaded_at):
        bars = []
        for ticker in TICKERS[:-1]:
            close = 10.0
            for day_offset in day_offsets:
                if ticker != "BBB":
                    close = round(
                        close * self._rarely(self.random.uniform(0.97, 1.03), 0.5, 2), 2
                    )
                for _ in range(self._pick(0, 1, 1, 1, 2) if day_offset % 17 else 0):
                    bar_time = START + timedelta(
                        days=day_offset, hours=self._rarely(13, 0, 20)
                    )
                    prices = {
                        "open": close,
                        "high": close + 1,
                        "low": close / 2,
                        "close": close,
                    }
                    bars.append(
                        {
                            name: self._rarely(price, *EDGE_CASE_PRICES)
                            for name, price in prices.items()
                        }
                        | {
                            "ticker": ticker,
                            "date": self._rarely(
                                bar_time, None, None, datetime(1970, 1, 1)
                            ),
                            "volume": self._rarely(100, None, -1, 0, 7),
                            "loaded_at": first_loaded_at
                            + timedelta(days=self._pick(0, DAYS - 3)),
                        }
                    )
        return bars

    def _action(self, action_id):
        ex_date = START + timedelta(days=3 * self.random.randrange(-2, DAYS // 3 + 2))
        return {
            "action_id": action_id,
            "ticker": self._rarely(self._ticker(), None, "UNLISTED"),
            "ex_date": self._rarely(ex_date.date(), None),
            "split_ratio": to_decimal(self._pick(None, None, None, 2, 0.5, 1.05, 1, 0)),
            "dividend": to_decimal(self._pick(None, 0.25, 0.000001, 0, -1)),
        }

    def _asset(self):
        return {
            "stock": self._rarely(self._pick(*TICKERS), None),
            "type": self._pick(
                "stock", "stock", "stock", "stock", "fund", "Stock", None
            ),
            "name": self._rarely("Name", "Renamed", None),
        }

    def _company(self):
        return {
            "longName": self._pick("One S.A.", "Two S.A.", None),
            "sector": self._pick("Energy", "Retail", "energy", "unknown", None),
            "marketCap": self._pick(10**12, None),
            "longBusinessSummary": self._pick(
                "oil wells", "shops and stores", "", "!", None
            ),
        }

    def _stored_company(self):
        fields = {name.lower(): value for name, value in self._company().items()}
        return fields | {"ticker": self._pick(*TICKERS)}

    def _story(self, first_day, stories):
        published_at = START + timedelta(
            days=first_day, hours=3 * self.random.randrange(40)
        )
        suffix = self._pick("Z", "Z", "Z", "-03:00", "+0530", "", ".250Z")
        return {
            "id": self._rarely(f"s{self.random.randrange(stories)}", None, ""),
            "title": self._pick("Up", "Down", 'Say "é"\n\U0001f4c8', None),
            "pubDate": self._rarely(
                published_at.isoformat() + suffix, ZERO_TIME, *EDGE_CASE_TIMESTAMPS
            ),
        }

    def _stored_story(self, first_day, stories):
        fields = {
            name.lower(): value
            for name, value in self._story(first_day, stories).items()
        }
        return fields | {"ticker": self._ticker() + self._rarely(".SA", "")}

    def _responses(self):
        responses = []
        for run_index in range(3):
            run_at = (LAST_LOAD + timedelta(days=2 * run_index)).isoformat()
            for feed, count in VALID_RESPONSE_COUNTS.items():
                for _ in range(count):
                    requested_ticker = self._ticker() + (
                        ".SA" if feed == "news" else ""
                    )
                    ticker = (
                        None
                        if feed == "assets"
                        else self._rarely(requested_ticker, None)
                    )
                    responses.append(
                        (feed, ticker, run_at, json.dumps(self._body(feed, run_index)))
                    )
                malformed_bodies = self.random.sample(MALFORMED_BODIES, 12)
                responses += [
                    (feed, self._ticker(), run_at, body) for body in malformed_bodies
                ]
        self.random.shuffle(responses)
        return make_response_rows(*responses)

    def _body(self, feed, run_index):
        item_range = range(self._pick(0, 1, 3, 8, 8))
        if feed == "assets":
            extra_fields = {"close": self._pick(3, 2.5, None)} | (
                {"lot": 100} if run_index else {}
            )
            return {
                "stocks": [
                    self._rarely(self._asset() | extra_fields, {}) for _ in item_range
                ]
            }
        if feed == "history":
            first_result = {
                "historicalDataPrice": [
                    self._rarely(self._fetched_bar(), {}) for _ in item_range
                ]
            }
            return {
                "results": [
                    first_result,
                    *self._rarely([], [5], [{"historicalDataPrice": [{}]}]),
                ]
            }
        if feed == "info":
            return {
                "results": [self._company() | self._open_fields() for _ in item_range]
            }
        metadata = {
            "provider": self._pick({"displayName": "Wire"}, {}, None),
            "ticker": "OWN",
        }
        return [
            {"content": self._story(DAYS - 7 + 2 * run_index, 20) | metadata}
            for _ in item_range
        ]

    def _fetched_bar(self):
        bar_time = LAST_LOAD + timedelta(
            days=self.random.randrange(-9, 3), hours=self._rarely(0, -1, 5)
        )
        return {
            "date": self._rarely(epoch(bar_time.isoformat()), None),
            "close": self._pick(10, 10.5, None),
            "volume": self._rarely(5, None, 6),
            "ticker": "OWN",
            "adjusted": [True, False, None][bar_time.day % 3],
        }

    def _open_fields(self):
        return {
            "earnings": self._pick(1.5, 2, "n/a", True, None),
            "ranges": self._pick([], ["1d", {"a": 1}]),
            "address": self._pick(
                {}, None, "here", {"city": "X", "region": {"deep": {"code": 5}}}
            ),
        }
