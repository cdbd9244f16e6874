"""Sketch accuracy, the wide panel, and load failure handling."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.missing import is_missing
from tickerflow.plans import prices, summaries
from tickerflow.sources.tables import read_table


def test_quantiles_within_rank_band(spark, sf001):
    bars = read_table(spark, sf001, "daily_bars").filter(~is_missing("close"))
    closes: dict[str, list[float]] = {}
    for r in bars.select("symbol", "close").collect():
        closes.setdefault(r.symbol, []).append(r.close)
    got = summaries.approx_close_quantiles(spark, sf001).collect()
    assert {r.symbol for r in got} == set(closes)
    for r in got:
        values = sorted(closes[r.symbol])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            band = max(1, 0.01 * n)
            assert ranks and any(abs(k - math.ceil(q * n)) <= band for k in ranks)


def test_distinct_estimate_within_error(spark, sf001):
    news = read_table(spark, sf001, "news_items")
    exact = {r.site: r.n for r in news.groupBy("site").agg(F.count_distinct("symbol").alias("n")).collect()}
    for r in summaries.approx_distinct_news_symbols(spark, sf001).collect():
        n = exact[r.site]
        assert abs(r.symbols_est - n) <= (1 if n < 100 else 0.05 * n)


def test_wide_panel_has_one_column_per_symbol(spark, sf001):
    panel = prices.wide_price_panel(spark, sf001)
    symbols = sorted(r.symbol for r in read_table(spark, sf001, "watchlist").select("symbol").distinct().collect())
    assert panel.columns == ["date", *symbols]
    assert panel.count() == panel.select("date").distinct().count()
    latest = prices.latest_bars(read_table(spark, sf001, "daily_bars"))
    some = symbols[0]
    want = {(r.date, r.close) for r in latest.filter(F.col("symbol") == some).collect()}
    have = {(r.date, r[some]) for r in panel.select("date", F.col(f"`{some}`")).collect()}
    assert {h for h in have if h[1] is not None} == {w for w in want if w[1] is not None} != set()
