"""Universe membership, exclusion, ordering operators and latest versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerflow.operators import audit, series, universe
from tickerflow.operators.versions import bar_order, first_fetched_order, winners

D = dt.date


def test_symbols_outside_universe_lists_variants_and_null(spark):
    data = spark.createDataFrame([("AAPL",), ("XOM",), ("XOM",), (None,), ("aapl",), ("AAPL ",)], "symbol string")
    watch = spark.createDataFrame([("AAPL",), ("MSFT",), ("AAPL",)], "symbol string")
    got = {r.symbol for r in universe.symbols_outside(data, universe.universe(watch)).collect()}
    assert got == {"XOM", None, "aapl", "AAPL "}


def test_restrict_keeps_multiplicity_once(spark):
    data = spark.createDataFrame([("AAPL", 1), ("AAPL", 1), ("XOM", 2)], "symbol string, v int")
    watch = spark.createDataFrame([("AAPL",), ("AAPL",)], "symbol string")
    assert universe.restrict_to_universe(data, universe.universe(watch)).count() == 2


def test_exclusion_is_exact_and_keeps_null(spark):
    data = spark.createDataFrame([("ON",), ("on",), (None,), ("XOM",), ("AAPL",)], "symbol string")
    got = {r.symbol for r in universe.exclude_symbols(data, ["XOM", "ON", "CVX"]).collect()}
    assert got == {"on", None, "AAPL"}


def test_rows_per_symbol_reports_empty_series(spark):
    bars = spark.createDataFrame([("AAPL", D(2024, 1, 2)), ("AAPL", D(2024, 1, 2)), ("XOM", D(2024, 1, 2))],
                                 "symbol string, date date")
    symbols = spark.createDataFrame([("AAPL",), ("MSFT",)], "symbol string")
    got = {r.symbol: r.rows for r in audit.rows_per_symbol(bars, symbols).collect()}
    assert got == {"AAPL": 2, "MSFT": 0}
    counts = audit.symbol_counts(bars, symbols).first()
    assert (counts.requested, counts.fetched) == (2, 1)


def test_valid_filter_drops_nan_and_null_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "sentiment double")
    assert sorted(r[0] for r in series.filter_valid(df).collect()) == [1.0, float("inf")]


def test_latest_bar_wins_and_nan_loses_ties(spark):
    ts = dt.datetime
    rows = [
        ("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 10, ts(2024, 1, 2, 9)),
        ("A", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2.0, 10, ts(2024, 1, 3, 9)),
        ("A", D(2024, 1, 3), 1.0, 1.0, 1.0, float("nan"), 1.0, 10, ts(2024, 1, 3, 9)),
        ("A", D(2024, 1, 3), 1.0, 1.0, 1.0, 0.5, 1.0, 10, ts(2024, 1, 3, 9)),
    ]
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "adj_close double, volume bigint, ingested_at timestamp_ntz")
    got = {r.date: r.close for r in winners(spark.createDataFrame(rows, schema), ["symbol", "date"], bar_order()).collect()}
    assert got == {D(2024, 1, 2): 2.0, D(2024, 1, 3): 0.5}


def test_first_fetched_article_is_order_independent(spark, sf001):
    from tickerflow.sources.tables import read_table

    news = read_table(spark, sf001, "news_items")
    a = winners(news, ["news_id"], first_fetched_order())
    b = winners(news.repartition(13).orderBy(F.rand(7)), ["news_id"], first_fetched_order())
    assert sorted(a.collect()) == sorted(b.collect())
    again = winners(a, ["news_id"], first_fetched_order())
    assert sorted(again.collect()) == sorted(a.collect())


def test_symbol_series_names_columns_after_the_symbol(spark):
    long_form = spark.createDataFrame(
        [("BRK.B", D(2024, 1, 2), 10.0, 5, 0.5), ("AAPL", D(2024, 1, 2), 1.0, 7, None)],
        "symbol string, date date, close double, volume bigint, sentiment double",
    )
    pv = series.price_volume_series(long_form, "BRK.B")
    assert pv.columns == ["Date", "BRK.B", "BRK.B_vol"]
    row = pv.select(F.col(series.quoted("BRK.B")), F.col(series.quoted("BRK.B_vol"))).first()
    assert (row[0], row[1]) == (10.0, 5)
    ps = series.price_sentiment_series(long_form, "AAPL")
    assert ps.columns == ["date", "AAPL", "sentiment"]
    assert ps.first().sentiment is None
