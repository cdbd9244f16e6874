"""The as-of join against a brute-force search on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerflow.operators import positioning

BASE = dt.datetime(2024, 1, 1)

days = st.lists(st.integers(0, 40), min_size=1, max_size=12)
reports = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 40),  # day
        st.sampled_from([0, 0, 0, 12]),  # hour: most at midnight, some after
        st.integers(0, 3),  # fetch order
        st.one_of(st.none(), st.integers(-50, 50)),
    ),
    max_size=12,
)


def brute_force(price_rows, report_rows):
    out = []
    for key, day in price_rows:
        when = BASE + dt.timedelta(days=day)
        candidates = [r for r in report_rows if r[0] == key and r[1] <= when]
        if not candidates:
            out.append((key, when, None, None))
            continue
        latest = max(r[1] for r in candidates)
        same = [r for r in candidates if r[1] == latest]
        best = max(same, key=lambda r: (r[2], r[3] is not None, r[3] if r[3] is not None else 0))
        out.append((key, when, latest, best[3]))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(days=days, reports=reports, keys=st.lists(st.sampled_from(["A", "B"]), min_size=12, max_size=12))
def test_asof_matches_brute_force(spark, days, reports, keys):
    price_rows = [(keys[i], d) for i, d in enumerate(days)]
    report_rows = [
        (k, BASE + dt.timedelta(days=d, hours=h), BASE + dt.timedelta(minutes=f), v)
        for k, d, h, f, v in reports
    ]
    prices = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=d)) for k, d in price_rows], "key string, date timestamp_ntz"
    )
    reps = spark.createDataFrame(
        report_rows, "key string, date timestamp_ntz, fetched_at timestamp_ntz, v bigint"
    )
    got = positioning.asof_daily_join(prices, reps, "v", "value", by="key").collect()
    got = sorted(((r.key, r.date, r.report_date, r.value) for r in got), key=repr)
    assert got == brute_force(price_rows, report_rows)
