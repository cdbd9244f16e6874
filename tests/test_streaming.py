"""Streaming jobs: results equal the batch jobs whatever the micro-batch split, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq

from tests.oracle import rows_of
from tickerflow.plans import feeds as feed_plans
from tickerflow.plans import versions as version_plans
from tickerflow.schemas import NEWS_ITEMS
from tickerflow.sources.tables import read_table
from tickerflow.streaming import feeds, news
from tickerflow.streaming.common import FileFeed, StreamPaths


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Cut one table file into ``parts`` files, in row order, under ``folder``."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _staged(src: str, scratch: str, parts: int):
    """Input files in a holding folder and an empty landing folder fed from it."""
    hold = f"{scratch}/hold"
    land = f"{scratch}/land"
    import os

    os.makedirs(hold)
    os.makedirs(land)
    return _split(src, hold, parts), land


def _land(files, land):
    for f in files:
        shutil.copy(f, land)


def test_news_ingest_survives_restart(spark, sf001, scratch):
    files, land = _staged(f"{sf001}/news_items.parquet", scratch, 4)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    feed = FileFeed(land, "*.parquet", files_per_batch=1)
    _land(files[:2], land)
    news.ingest_news_stream(spark, feed, paths)
    _land(files[2:], land)
    table = news.ingest_news_stream(spark, feed, paths)
    expected = version_plans.dedupe_news_items(spark, sf001)
    assert rows_of(table.current(NEWS_ITEMS).collect()) == rows_of(expected.collect())


def test_feed_stream_classifies_each_response_once(spark, sf001, scratch):
    files, land = _staged(f"{sf001}/feed_responses.parquet", scratch, 3)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    feed = FileFeed(land, "*.parquet", files_per_batch=1)
    _land(files[:2], land)
    feeds.responses_stream(spark, feed, paths)
    _land(files[2:], land)
    root = feeds.responses_stream(spark, feed, paths)
    got = feeds.read_states(spark, root)
    expected = feed_plans.parse_feed_responses(spark, sf001)
    assert rows_of(got.collect()) == rows_of(expected.collect())
    records = spark.read.parquet(f"{root}/records/stock").drop("batch")
    assert rows_of(records.collect()) == rows_of(feed_plans.source_stock_prices(spark, sf001).collect())


def test_stream_jobs_take_any_streaming_frame(spark, sf001, scratch):
    files, land = _staged(f"{sf001}/news_items.parquet", scratch, 2)
    _land(files, land)
    stream = spark.readStream.schema(NEWS_ITEMS).parquet(land)
    table = news.ingest_news_stream(spark, stream, StreamPaths(f"{scratch}/out", f"{scratch}/ckpt"))
    expected = version_plans.dedupe_news_items(spark, sf001)
    assert rows_of(table.current(NEWS_ITEMS).collect()) == rows_of(expected.collect())


def test_writers_run_on_a_continuous_trigger(spark, sf001, scratch):
    files, land = _staged(f"{sf001}/feed_responses.parquet", scratch, 2)
    _land(files, land)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    query = feeds.responses_writer(spark, FileFeed(land, "*.parquet"), paths).trigger(
        processingTime="1 second"
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = feeds.read_states(spark, paths.output)
    assert rows_of(got.collect()) == rows_of(feed_plans.parse_feed_responses(spark, sf001).collect())
