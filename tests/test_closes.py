"""Summaries of closes and histories of statements against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same_rows, rows_of
from tickerflow.operators import closes
from tickerflow.plans import closes as plans
from tickerflow.plans import coverage, history
from tickerflow.sources.tables import read_table


@pytest.mark.parametrize("years", [1, 7])
def test_falls_do_not_depend_on_the_blocks(spark, sf001, years):
    found = closes.deepest_falls(plans.latest_closes(spark, sf001), years)
    assert_same_rows(found, sf001, plans.DEEPEST_FALLS_SQL)


def test_falls_with_ties_and_without_a_fall(spark):
    start = dt.date(2023, 12, 28)
    series = {"TIES": [10, 10, 5, 10, 5, 12], "RISE": [1, 2, 2, 3], "ONE": [4], "DOWN": [9, 8, 7, 6, 1, 2]}
    rows = [(s, start + dt.timedelta(i), float(c)) for s, own in series.items() for i, c in enumerate(own)]
    made = spark.createDataFrame(rows, "symbol string, date date, close double")
    found = {r["symbol"]: tuple(r)[1:] for r in closes.deepest_falls(made).collect()}
    day = [start + dt.timedelta(i) for i in range(6)]
    assert found == {
        "TIES": (0.5, day[1], day[2], day[3]),
        "RISE": (0.0, None, None, None),
        "ONE": (0.0, None, None, None),
        "DOWN": (1 - 1 / 9, day[0], day[4], None),
    }


def test_closest_symbols_in_any_blocks(spark, monkeypatch):
    chosen = np.random.default_rng(4)
    start = dt.date(2024, 1, 1)
    market = chosen.normal(size=120)
    rows, series = [], {}
    for i in range(40):
        own = market * chosen.random() + chosen.normal(size=120) * 0.5
        own = {start + dt.timedelta(d): 1 + v / 100 for d, v in enumerate(own) if chosen.random() < 0.8}
        series[f"S{i}"] = own if i else dict.fromkeys(own, 1.01)
        rows += [(f"S{i}", d, float(r)) for d, r in series[f"S{i}"].items()]
    expected = {}
    for a, x in series.items():
        found = []
        for b, y in series.items():
            days = sorted(set(x) & set(y))
            if a != b and len(days) >= 60 and "S0" not in (a, b):
                found.append((-np.corrcoef([x[d] for d in days], [y[d] for d in days])[0, 1], b, len(days)))
        for rank, (value, b, n) in enumerate(sorted(found)[:10], 1):
            expected[a, rank] = (b, n, pytest.approx(-value, abs=1e-9))
    made = spark.createDataFrame(rows, "symbol string, date date, ratio double")
    for size in (256, 7):
        monkeypatch.setattr(closes, "SYMBOLS_PER_BLOCK", size)
        found = closes.closest_symbols(made).collect()
        assert {(r.symbol, r.rank): (r.other_symbol, r.days, r.correlation) for r in found} == expected


def test_comparing_symbols_takes_little_memory():
    """Batches of returns are kept as small numbers and laid out some days at a time."""
    chosen, days, symbols = np.random.default_rng(6), 4000, 120
    names = np.array([f"SYMBOL-{i}" for i in range(symbols)], object)

    def batches():
        for day in range(0, days, 50):
            yield pd.DataFrame(
                {
                    "symbol": np.tile(names, 50),
                    "day": np.repeat(np.arange(day, day + 50), symbols),
                    "ratio": 1 + chosen.normal(size=50 * symbols) / 100,
                    "other_side": np.tile(np.arange(symbols) % 2 == 1, 50),
                }
            )

    tracemalloc.start()
    found = pd.concat(closes._correlations(60, 10)((0, 1), batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10 * symbols and set(found["days"]) == {days}
    assert peak < 80 * days * symbols


def test_pruned_cuts_are_the_cheapest():
    chosen = np.random.default_rng(8)
    for n in (20, 39, 40, 41, 150, 300):
        spread = np.repeat(chosen.choice([0.005, 0.01, 0.04], n // 20 + 1), 20)[:n]
        squares = (chosen.normal(size=n) * spread) ** 2
        ends = closes.best_cuts(squares, 20)
        assert ends == closes.best_cuts(squares, 20, prune=False)
        best = [0.0] + [np.inf] * n
        for end in range(20, n + 1):
            for start in range(end - 19):
                cost = (end - start) * np.log(squares[start:end].mean() + 1e-12) + 2 * np.log(n)
                best[end] = min(best[end], best[start] + cost)
        cuts = [0, *ends]
        assert min(np.diff(cuts)) >= 20 and cuts[-1] == n
        cost = sum((b - a) * np.log(squares[a:b].mean() + 1e-12) + 2 * np.log(n) for a, b in zip(cuts, ends))
        assert cost == pytest.approx(best[n], abs=1e-6)


def test_regimes_cover_every_return(spark, sf001):
    changes = closes.daily_changes(plans.latest_closes(spark, sf001))
    lengths = {r["symbol"]: r["count"] for r in changes.groupBy("symbol").count().collect()}
    found: dict[str, int] = {}
    for r in plans.price_regimes(spark, sf001).collect():
        assert r["days"] >= 20 and r["volatility"] >= 0
        found[r["symbol"]] = found.get(r["symbol"], 0) + r["days"]
    assert found == {s: n for s, n in lengths.items() if n >= 20}


def test_statement_history_for_any_order_of_arrival(spark, sf001, scratch):
    statements = read_table(spark, sf001, "income_reports")
    rows = statements.collect()
    random.Random(6).shuffle(rows)
    table = history.statement_history(spark, f"{scratch}/history")
    for i in range(0, len(rows), 12):
        table.merge(spark.createDataFrame(rows[i : i + 12], statements.schema))
    current = table.current()
    shown = current.selectExpr(
        "symbol", "date", "accepted_date AS known_from", "known_to", "revenue", "net_income", "eps"
    )
    assert_same_rows(shown, sf001, history.STATEMENT_VALIDITY_SQL)
    for moment in (dt.datetime(2025, 8, 1), dt.datetime(2026, 6, 1)):
        known = history.known_at(current, moment)
        latest = statements.where(statements["accepted_date"] <= moment).groupBy("symbol", "date").count()
        assert known.count() == latest.count() == known.select("symbol", "date").distinct().count()


def test_stored_sketches_answer_any_period(spark, sf001, scratch):
    news = read_table(spark, sf001, "news_items")
    table = coverage.sketch_table(spark, f"{scratch}/sketches")
    for part in news.randomSplit([0.5, 0.5], seed=1):
        table.merge(coverage.daily_sketches(part))
    periods = [(dt.date(2026, 3, 2), dt.date(2026, 3, 20)), (dt.date(2026, 3, 20), dt.date(2026, 12, 31))]
    found = rows_of(coverage.shared_symbols(table.current(), periods).collect())
    articles = [(r.published_at.date(), r.site, r.symbol) for r in news.collect() if r.symbol is not None]
    expected = []
    for first, last in periods:
        sites: dict[str, set] = {}
        for day, site, symbol in articles:
            if first <= day <= last:
                sites.setdefault(site, set()).add(symbol)
        expected += [
            (first, last, a, b, float(len(sites[a] & sites[b]))) for a in sites for b in sites if a < b
        ]
    assert found == rows_of(expected)
