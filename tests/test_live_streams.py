"""Streams whose results depend on time: the same for any batch split and after restarts."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows, rows_of
from tickerflow.sources.market_feed import MarketFeedSource, MarketFeedStreamReader
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table
from tickerflow.streaming import market_feed, reactions, stale
from tickerflow.streaming.common import FileFeed, StreamPaths, run_available
from tickerflow.streaming.replay import replayed


class Arrivals:
    """A table's rows in the order of a time column, landing in a folder part by part."""

    def __init__(self, source: str, time: str, folder: str, parts: int):
        os.makedirs(folder)
        table = pq.read_table(source)
        self.table = table.take(pc.sort_indices(table, sort_keys=[(time, "ascending")]))
        times = self.table[time].to_pylist()
        cuts = {0, len(times)}
        for i in range(1, parts):
            cut = i * len(times) // parts
            while 0 < cut < len(times) and times[cut] == times[cut - 1]:
                cut += 1
            cuts.add(cut)
        self.cuts = sorted(cuts)
        self.folder, self.landed = folder, 0
        self.feed = FileFeed(folder, "*.parquet", files_per_batch=1)

    def land(self, parts: int) -> None:
        for _ in range(parts):
            start, end = self.cuts[self.landed : self.landed + 2]
            path = f"{self.folder}/part-{self.landed:03d}.parquet"
            pq.write_table(self.table.slice(start, end - start), path)
            self.landed += 1
            os.utime(path, (self.landed, self.landed))


def test_replay_is_in_order(spark, sf001):
    feed = replayed(read_table(spark, sf001, "news_items"), "fetched_at")
    names = sorted(os.listdir(feed.folder), key=lambda n: os.stat(f"{feed.folder}/{n}").st_mtime)
    files = [pq.read_table(f"{feed.folder}/{n}")["fetched_at"].to_pylist() for n in names if n.endswith(".parquet")]
    times = [t for file in files for t in file]
    assert files and times == sorted(times) and len(times) == read_table(spark, sf001, "news_items").count()


def test_market_feed_in_small_batches(spark, sf001, scratch):
    arrivals = Arrivals(f"{sf001}/feed_responses.parquet", "requested_at", f"{scratch}/land", 9)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    for parts in (5, 4):
        arrivals.land(parts)
        run_available(market_feed.market_feed_writer(spark, arrivals.feed, paths))
    found = market_feed.finished_requests(spark, paths.output)
    assert_same_rows(found, sf001, market_feed.STREAM_MARKET_FEED_SQL)
    assert found.where("attempts > 1").count() > 0
    records = spark.read.parquet(*(f"{paths.output}/records/{d}" for d in ("stock",)))
    assert records.select("response_id").distinct().join(found, "response_id", "left_anti").count() == 0


def _record(folder: str, key: str, payload) -> None:
    os.makedirs(f"{folder}/stock", exist_ok=True)
    with open(f"{folder}/stock/{key}.json", "w", encoding="utf-8") as file:
        json.dump(payload, file)


def test_a_repeated_batch_does_not_ask_again(spark, scratch):
    # Made-up recorded responses.
    _record(f"{scratch}/provider", "AAA", [{"date": "2024-01-02", "close": 1.5}])
    _record(f"{scratch}/provider", "BBB", [])
    spark.dataSource.register(MarketFeedSource)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")

    def run(end: str):
        feed = (
            spark.readStream.format("market_feed")
            .options(dataset="stock", keys="AAA,BBB", transport="files", folder=f"{scratch}/provider")
            .options(start="2024-01-01", end=end)
            .load()
        )
        run_available(market_feed.market_feed_writer(spark, feed, paths))
        return rows_of(market_feed.finished_requests(spark, paths.output).collect())

    first = run("2024-02-01")
    assert [r[6] for r in first] == ["parsed", "empty"] or [r[6] for r in first] == ["empty", "parsed"]
    # As if the job had stopped before it could note the batch as done and its results.
    for name in ("0", ".0.crc"):
        os.remove(f"{scratch}/ckpt/commits/{name}")
    shutil.rmtree(f"{scratch}/out/requests")
    _record(f"{scratch}/provider", "AAA", [])
    assert run("2024-02-01") == first
    assert len(run("2024-03-01")) == 4


def test_the_source_asks_for_the_time_since_the_last_batch():
    options = {"dataset": "stock", "keys": "AAA,BBB", "start": "2024-01-01", "end": "2024-02-01"}
    reader = MarketFeedStreamReader(options)
    first = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [(r.key, r.start, r.end) for r in first] == [
        ("AAA", "2024-01-01", "2024-02-01"),
        ("BBB", "2024-01-01", "2024-02-01"),
    ]
    later = MarketFeedStreamReader(options | {"end": "2024-03-01"})
    assert later.partitions(reader.latestOffset(), later.latestOffset())[0].start == "2024-02-01"


@pytest.mark.parametrize("runs", [(5,), (2, 2)])
def test_stale_series_for_any_split(spark, sf001, scratch, runs):
    arrivals = Arrivals(f"{sf001}/feed_responses.parquet", "requested_at", f"{scratch}/land", sum(runs))
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    for parts in runs:
        arrivals.land(parts)
        alerts = stale.watch_series(spark, arrivals.feed, paths)
    assert_same_rows(alerts.current(), sf001, stale.STREAM_STALE_SERIES_SQL)


def test_a_series_is_reported_while_it_is_stale(spark, scratch):
    # Made-up responses: one series stops, while another keeps the clock running.
    payload = '[{"date": "2024-01-02"}]'
    rows = [(1, "A", "2024-01-01", 200), (2, "B", "2024-01-01", 200), (3, "A", "2024-01-20", 500)]
    rows += [(4, "B", "2024-02-02", 200), (5, "A", "2024-02-03", 500), (6, "A", "2024-02-09", 200)]
    os.makedirs(f"{scratch}/land")
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    seen = []
    for i, (response, key, day, status) in enumerate(rows):
        made = spark.createDataFrame(
            [(response, "stock", key, day, status, payload)],
            "response_id long, dataset string, request_key string, day string, http_status int, payload string",
        ).selectExpr("*", "CAST(day AS timestamp_ntz) AS requested_at").drop("day")
        made.toPandas().to_parquet(f"{scratch}/land/{i}.parquet", coerce_timestamps="us")
        alerts = stale.watch_series(spark, FileFeed(f"{scratch}/land", "*.parquet"), paths, 30)
        found = [] if alerts.current() is None else alerts.current().where("request_key = 'A'").collect()
        seen.append([(r["failures"], r["resumed_at"] is not None) for r in found])
    assert seen == [[], [], [], [(1, False)], [(2, False)], [(2, True)]]


def test_news_reactions_whichever_stream_is_ahead(spark, sf001, scratch):
    news = Arrivals(f"{sf001}/news_items.parquet", "fetched_at", f"{scratch}/news", 6)
    bars = Arrivals(f"{sf001}/daily_bars.parquet", "ingested_at", f"{scratch}/bars", 6)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    states = []
    for n, m in [(4, 1), (1, 4), (1, 1)]:
        news.land(n)
        bars.land(m)
        writer, table = reactions.reaction_writer(spark, news.feed, bars.feed, paths)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        states.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert_same_rows(reactions.reactions(table.current()), sf001, reactions.STREAM_NEWS_REACTION_SQL)
    arrived = 3 * news.table.num_rows + bars.table.num_rows
    assert states[-1] < arrived / 2
    late = spark.read.parquet(*(f"{paths.output}/late/{n}" for n in os.listdir(f"{paths.output}/late")))
    assert late.count() > 0


def test_news_reactions_shuffle_the_stored_prices_once(spark, sf001):
    found = reactions.stream_news_reaction(spark, sf001)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_reactions_to_odd_and_repeated_rows(spark, scratch):
    # Made-up articles: one without an id, one whose close is corrected and one without a bar.
    def batch(*rows):
        made = spark.createDataFrame(rows, "news_id long, day string, close double, ingested string")
        return made.selectExpr(
            "news_id", "'A' AS symbol", "TIMESTAMP_NTZ '2024-01-02 10:00:00' AS published_at",
            "CAST(day AS date) AS date", "close AS open", "close AS high", "close AS low", "close",
            "close AS adj_close", "1L AS volume", "CAST(ingested AS timestamp_ntz) AS ingested_at",
        )

    table = KeyedTable(spark, f"{scratch}/t", reactions.latest_prices)
    first = [(None, "2024-01-02", 2.0, "2024-01-02"), (None, "2024-01-03", 3.0, "2024-01-03")]
    first += [(1, "2024-01-01", 1.0, "2024-01-01"), (1, "2024-01-02", 4.0, "2024-01-02"), (2, None, None, None)]
    table.merge(batch(*first, *first))
    again = [(1, "2024-01-02", float("nan"), "2024-01-05"), (1, "2024-01-04", 1.5, "2024-01-05")]
    table.merge(batch(*again, *first[:1], (2, None, None, None)))
    table.merge(batch(first[0]).limit(0))
    found = reactions.reactions(table.current(group_by=reactions.ARTICLE))
    got = found.selectExpr("news_id", "string(before_date)", "string(after_date)", "reaction")
    assert rows_of(got.collect()) == rows_of([
        (None, "2024-01-02", "2024-01-03", 0.5),
        (1, "2024-01-01", "2024-01-04", 0.5),
        (2, None, None, None),
    ])
    assert rows_of(found.collect()) == rows_of(reactions.reactions(table.current()).collect())
