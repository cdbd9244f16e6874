"""Stores, extracts and per-key fan-out: round trips, quoting and write-once rules."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tickerflow.schemas import NEWS_ITEMS
from tickerflow.sources.extracts import (
    CSV_WRITE_OPTIONS,
    JSON_OPTIONS,
    read_csv_extract,
    read_json_extract,
)
from tickerflow.sources.stores import (
    DocumentStore,
    FileStore,
    JdbcStore,
    TargetExists,
    embedded_database_url,
    quote_table,
    write_per_key,
)

TS = dt.datetime


def _odd_news(spark):
    # Made-up articles with awkward text: separators, quotes, breaks, padding, Unicode.
    rows = [
        (1, "AAPL", TS(2024, 1, 2, 3, 4, 5, 123456), TS(2024, 1, 2, 4, 0, 0, 1), "s", "t,1", 'say "hi", ok', "u1"),
        (2, "ON", TS(2024, 1, 2), TS(2024, 1, 3), "s", "t2", "line one\nline two\r\n", "u2"),
        (3, None, TS(2024, 1, 2), TS(2024, 1, 3), "s", "", "", "u3"),
        (4, "BRK.B", TS(2024, 1, 2), TS(2024, 1, 3), "s", None, None, "u4"),
        (5, "abc ", TS(2024, 1, 2), TS(2024, 1, 3), "s", "  padded  ", "株式 ‘quoted’ ümlaut \\ back", "u5"),
        (5, "abc ", TS(2024, 1, 2), TS(2024, 1, 3), "s", "  padded  ", "株式 ‘quoted’ ümlaut \\ back", "u5"),
    ]
    return spark.createDataFrame(rows, NEWS_ITEMS)


def test_csv_round_trip_is_exact(spark, scratch):
    news = _odd_news(spark)
    news.write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/csv")
    back = read_csv_extract(spark, f"{scratch}/csv", NEWS_ITEMS)
    assert rows_of(back.collect()) == rows_of(news.collect())


def test_json_round_trip_is_exact(spark, scratch):
    news = _odd_news(spark)
    news.write.options(**JSON_OPTIONS).json(f"{scratch}/json")
    back = read_json_extract(spark, f"{scratch}/json", NEWS_ITEMS)
    assert rows_of(back.collect()) == rows_of(news.collect())


def test_document_store_round_trip_and_write_once(spark, scratch):
    store = DocumentStore(spark, scratch)
    news = _odd_news(spark)
    store.create(news, "news")
    with pytest.raises(TargetExists):
        store.create(news.limit(1), "news")
    assert rows_of(store.read("news", NEWS_ITEMS).collect()) == rows_of(news.collect())


def test_file_store_second_create_fails_unchanged(spark, scratch):
    store = FileStore(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "v int")
    store.create(df, "t")
    with pytest.raises(TargetExists):
        store.create(df.limit(1), "t")
    assert store.count("t") == 2


@pytest.mark.parametrize(
    "url,expected",
    [
        ("jdbc:mysql://h/db", "`ON`"),
        ("jdbc:sqlserver://h;databaseName=db", "[ON]"),
        ("jdbc:postgresql://h/db", '"ON"'),
        ("jdbc:derby:memory:x", '"ON"'),
    ],
)
def test_table_names_are_quoted_per_dialect(url, expected):
    assert quote_table(url, "ON") == expected
    assert quote_table("jdbc:postgresql://h/db", 'a"b') == '"a""b"'
    assert quote_table("jdbc:mysql://h/db", "BRK.B") == "`BRK.B`"


def _derby(spark):
    return JdbcStore(spark, embedded_database_url(f"t{uuid.uuid4().hex[:8]}"))


def test_jdbc_per_key_tables(spark):
    store = _derby(spark)
    data = spark.createDataFrame(
        [("AAPL", 1.0), ("ON", float("nan")), ("BRK.B", 3.0), ("XOM", 4.0)], "symbol string, close double"
    )
    status = write_per_key(store, data, "symbol", ["AAPL", "ON", "BRK.B", "MSFT"])
    got = {r.target: (r.rows, r.status) for r in status.collect()}
    assert got == {"AAPL": (1, "ok"), "ON": (1, "ok"), "BRK.B": (1, "ok"), "MSFT": (0, "ok")}
    assert store.exists("MSFT") and not store.exists("XOM")
    assert store.read("ON").first().close is None  # NaN is stored as NULL
    again = {r.target: r.status for r in write_per_key(store, data, "symbol", ["AAPL"]).collect()}
    assert again == {"AAPL": "failed"}
    assert store.count("AAPL") == 1


def test_jdbc_create_fails_second_time_unchanged(spark):
    store = _derby(spark)
    df = spark.createDataFrame([(1, "a"), (2, None)], "v int, s string")
    store.create(df, "btc_data")
    with pytest.raises(TargetExists):
        store.create(df, "btc_data")
    assert store.count("btc_data") == 2


def test_jdbc_parallel_read_is_complete(spark, sf001):
    from tickerflow.functions.missing import normalize_nans
    from tickerflow.schemas import DAILY_BARS
    from tickerflow.sources.tables import read_table

    store = _derby(spark)
    bars = normalize_nans(read_table(spark, sf001, "daily_bars"))
    store.create(bars, "daily_bars")
    expected = rows_of(bars.collect())
    for parts in (2, 5):
        store.read_partitions = parts
        df = store.read("daily_bars", DAILY_BARS, partition_column="volume")
        assert df.rdd.getNumPartitions() == parts
        assert rows_of(df.collect()) == expected


def test_fan_out_reads_only_its_partition(spark, scratch):
    store = FileStore(spark, scratch)
    data = spark.createDataFrame([("A", i) for i in range(5)] + [("B", 1)], "symbol string, v int")
    status = write_per_key(store, data, "symbol", ["A", "B", "C"],
                           shape=lambda rows, k: rows.select(F.col("v").alias(k)))
    assert {r.target: r.rows for r in status.collect()} == {"A": 5, "B": 1, "C": 0}
    assert store.read("A").columns == ["A"]
    assert store.read("C").count() == 0


def test_jdbc_ranges_of_time_are_even_and_keep_nulls(spark):
    store = _derby(spark)
    days = [TS(2024, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    rows = [(None if i % 50 else i, day) for i, day in enumerate(days)] + [(7, None), (7, None)]
    store.create(spark.createDataFrame(rows, "v int, date timestamp_ntz"), "reports")
    assert store.range_column("reports") == "date"
    df = store.read("reports", partition_column="date")
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 2 * len(rows) / store.read_partitions
    assert rows_of(df.collect()) == rows_of(spark.createDataFrame(rows, df.schema).collect())


def test_filters_reach_the_sql_scan(spark, sf001):
    from tickerflow.functions.missing import normalize_nans
    from tickerflow.sources.tables import read_table

    store = _derby(spark)
    store.create(normalize_nans(read_table(spark, sf001, "daily_bars")), "bars")
    df = store.read("bars", partition_column="volume").filter(F.col("volume") > 1000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(volume,1000)" in plan
    assert df.count() == read_table(spark, sf001, "daily_bars").filter(F.col("volume") > 1000).count()


def test_extracts_accept_timestamps_with_fewer_digits(spark, scratch):
    from tickerflow.schemas import schema

    with open(f"{scratch}/x.csv", "w", encoding="utf-8") as f:
        f.write("t,s\n2024-01-02 03:04:05,a\n2024-01-02 03:04:05.5,b\n2024-01-02 03:04:05.123456,\"\"\n")
    got = read_csv_extract(spark, f"{scratch}/x.csv", schema("t timestamp_ntz, s string")).collect()
    assert [r.t.microsecond for r in got] == [0, 500000, 123456]
    assert [r.s for r in got] == ["a", "b", ""]
