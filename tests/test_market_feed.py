"""The provider feed source reads one partition per request on executors."""

from __future__ import annotations

import json
import os

from tickerflow.sources import feeds
from tickerflow.sources.market_feed import MarketFeedSource


def _record(folder: str, dataset: str, key: str, payload) -> None:
    os.makedirs(f"{folder}/{dataset}", exist_ok=True)
    with open(f"{folder}/{dataset}/{key}.json", "w", encoding="utf-8") as f:
        f.write(payload if isinstance(payload, str) else json.dumps(payload))


def test_recorded_responses_become_typed_records(spark, scratch):
    # Made-up recorded responses.
    _record(scratch, "stock", "AAA", [{"date": "2024-01-02", "close": 1.5, "volume": 10},
                                      {"date": "2024-01-03", "close": "2.5", "volume": 11}])
    _record(scratch, "stock", "BBB", "[]")
    _record(scratch, "stock", "CCC", '[{"date": "2024-01-0')
    spark.dataSource.register(MarketFeedSource)
    raw = (
        spark.read.format("market_feed")
        .option("dataset", "stock")
        .option("keys", "AAA,BBB,CCC,DDD")
        .option("transport", "files")
        .option("folder", scratch)
        .load()
    )
    assert raw.rdd.getNumPartitions() == 4
    classified = feeds.classify(raw)
    states = {r.request_key: (r.http_status, r.state) for r in feeds.response_states(classified).collect()}
    assert states == {"AAA": (200, "parsed"), "BBB": (200, "empty"), "CCC": (200, "malformed"),
                      "DDD": (404, "error")}
    records = feeds.typed_records(classified, feeds.RECORD_SPECS["stock"]).orderBy("pos").collect()
    assert [(r.symbol, r.pos, r.close, r.volume) for r in records] == [("AAA", 0, 1.5, 10), ("AAA", 1, 2.5, 11)]


def test_request_url_fills_the_template(monkeypatch):
    from tickerflow.sources.market_feed import request_url

    # A made-up key for the test, read from the environment as in production.
    monkeypatch.setenv("FEED_TEST_KEY", "k&y")
    options = {
        "url": "https://feed.example/{key}?from={start}&limit={limit}&key={apikey}",
        "start": "2004-02-10",
        "limit": "80",
        "api_key_env": "FEED_TEST_KEY",
    }
    assert request_url(options, "BRK.B") == "https://feed.example/BRK.B?from=2004-02-10&limit=80&key=k%26y"
    assert request_url(options, "A B,C").startswith("https://feed.example/A%20B,C?")
