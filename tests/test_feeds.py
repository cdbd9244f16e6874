"""Classification of provider responses and typed records."""

from __future__ import annotations

import datetime as dt

from tickerflow.schemas import FEED_RESPONSES
from tickerflow.sources import feeds

# Made-up provider payloads covering each outcome.
PAYLOADS = [
    (1, "stock", "AAA", 200, '[{"date":"2024-01-02","open":1.5,"close":"2.5","volume":7}]', "parsed", 1),
    (2, "stock", "AAA", 200, "[]", "empty", 0),
    (3, "stock", "AAA", 200, '[{"date":"2024-01-02",', "malformed", None),
    (4, "stock", "AAA", 200, '[{"a":1}] trailing', "malformed", None),
    (5, "stock", "AAA", 200, "[1, 2]", "malformed", None),
    (6, "stock", "AAA", 200, "[null]", "malformed", None),
    (7, "stock", "AAA", 200, '{"Error Message":"limit"}', "malformed", None),
    (8, "stock", "AAA", 429, None, "error", None),
    (9, "stock", "AAA", 404, '{"Error Message":"no symbol"}', "error", None),
    (10, "stock", "AAA", 200, None, "error", None),
    (11, "stock", "AAA", 200, "[{'date':'2024-01-02'}]", "malformed", None),
    (12, "stock", "BBB", 200, '[{"date":"2024-13-02","close":"n/a","volume":null},{"open":3}]', "parsed", 2),
]


def _responses(spark):
    rows = [(i, d, k, dt.datetime(2024, 1, 1), s, p) for i, d, k, s, p, _, _ in PAYLOADS]
    return spark.createDataFrame(rows, FEED_RESPONSES)


def test_states_and_counts(spark):
    got = {r.response_id: (r.state, r.records) for r in feeds.response_states(feeds.classify(_responses(spark))).collect()}
    assert got == {i: (state, n) for i, _, _, _, _, state, n in PAYLOADS}


def test_quarantine_holds_unusable_responses(spark):
    q = feeds.quarantined(feeds.classify(_responses(spark)))
    assert {r.response_id for r in q.collect()} == {3, 4, 5, 6, 7, 8, 9, 10, 11}


def test_whole_numbers_in_any_notation(spark):
    texts = ["123", "123.0", "1e3", "-2.50e2", "9223372036854775807", "123.5", "1e30", "n/a", "", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = dict(table.select("i", feeds._typed(table["t"], "bigint")).collect())
    assert list(found.values()) == [123, 123, 1000, -250, 2**63 - 1, None, None, None, None, None]


def test_typed_records_cast_each_field_alone(spark):
    rec = feeds.typed_records(feeds.classify(_responses(spark)), feeds.RECORD_SPECS["stock"])
    got = {(r.response_id, r.pos): r for r in rec.collect()}
    first = got[(1, 0)]
    assert (first.symbol, first.date, first.open, first.close, first.volume) == (
        "AAA", dt.date(2024, 1, 2), 1.5, 2.5, 7)
    bad = got[(12, 0)]
    assert (bad.date, bad.close, bad.volume) == (None, None, None)
    assert got[(12, 1)].open == 3.0 and got[(12, 1)].date is None
    assert len(got) == 3
