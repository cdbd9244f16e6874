"""Custom operators against brute-force Python versions on random inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickerflow.schemas import FEED_RESPONSES
from tickerflow.sources import feeds

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=5),
)
json_values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=8,
)


def expected_state(payload: str) -> tuple[str, int | None]:
    try:
        value = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
        return "malformed", None
    return ("empty" if not value else "parsed"), len(value)


@SETTINGS
@given(
    documents=st.lists(
        st.tuples(st.one_of(json_values, st.lists(st.dictionaries(st.text(max_size=3), scalars, max_size=3),
                                                  max_size=3)),
                  st.integers(0, 3)),
        min_size=1, max_size=8,
    )
)
def test_classification_matches_a_strict_json_parser(spark, documents):
    payloads = []
    for value, cut in documents:
        text = json.dumps(value, allow_nan=False)
        # Some payloads are cut short to make them invalid.
        payloads.append(text[: len(text) - cut] if cut and len(text) > cut else text)
    rows = [(i, "stock", "K", dt.datetime(2024, 1, 1), 200, p) for i, p in enumerate(payloads)]
    got = {
        r.response_id: (r.state, r.records)
        for r in feeds.response_states(feeds.classify(spark.createDataFrame(rows, FEED_RESPONSES))).collect()
    }
    assert got == {i: expected_state(p) for i, p in enumerate(payloads)}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3), st.integers(0, 2),
                  st.one_of(st.none(), st.integers(0, 5))),
        min_size=1, max_size=25,
    ),
    cuts=st.lists(st.integers(0, 25), max_size=3),
    replay=st.booleans(),
)
def test_keyed_merges_are_split_and_order_free(spark, tmp_path_factory, rows, cuts, replay):
    from tickerflow.operators.versions import winners
    from tickerflow.sources.stores import KeyedTable

    schema = "k string, d int, t int, v int"
    order = [F.col("t").desc_nulls_last(), F.col("v").desc_nulls_last()]

    def pick(df):
        return winners(df, ["k", "d"], order)

    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if rows[a:b]]
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("keyed")), pick)
    for batch in reversed(batches):
        table.merge(spark.createDataFrame(batch, schema))
    if replay:
        table.merge(spark.createDataFrame(batches[0], schema))
    got = sorted(tuple(r) for r in table.current().select("k", "d", "t", "v").collect())
    best = {}
    for k, d, t, v in rows:
        rank = (t, v is not None, v if v is not None else 0)
        if (k, d) not in best or rank > best[(k, d)][0]:
            best[(k, d)] = (rank, (k, d, t, v))
    assert [tuple(x[1]) for x in sorted(best.values(), key=lambda x: x[1])] == got
