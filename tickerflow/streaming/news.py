"""Streaming news jobs: idempotent article storage and live per-symbol sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.functions.scoring import FunctionWordScorer, argmax
from tickerflow.operators.sentiment import scored_rows, with_label
from tickerflow.plans.versions import first_fetched_articles
from tickerflow.schemas import NEWS_ITEMS
from tickerflow.sources.stores import KeyedTable, VersionedTable
from tickerflow.sources.tables import read_table
from tickerflow.streaming.common import (
    FileFeed,
    StreamPaths,
    run_available,
    stream_of,
    table_feed,
)


def news_store_writer(
    spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths
) -> tuple[DataStreamWriter, KeyedTable]:
    """The article-store stream, ready to start with any trigger, and its table.

    See :func:`ingest_news_stream` for what it does; start it continuously with
    e.g. ``writer.trigger(processingTime="1 minute").start()``.
    """
    table = KeyedTable(spark, paths.output, first_fetched_articles)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    stream = stream_of(spark, feed, NEWS_ITEMS)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint)
    return writer, table


def ingest_news_stream(
    spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths
) -> KeyedTable:
    """Store each arriving article once per news_id, keeping the first one fetched.

    Every micro-batch is merged into a table with one row per news_id; the merge writes
    the batch, not the table. It is idempotent and order-free, so a batch replayed after
    a restart, a repeated article or a late one all leave the same table. Late articles
    are never dropped: no watermark limits how old a row may be. Processes what has
    arrived, then stops.
    """
    writer, table = news_store_writer(spark, feed, paths)
    run_available(writer)
    return table


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news table into the article store, in the end one document per article."""
    table = ingest_news_stream(
        spark, table_feed(data_dir, "news_items"), StreamPaths.fresh(spark, "news-stream")
    )
    table.compact(NEWS_ITEMS)
    return table.current(NEWS_ITEMS)


def sentiment_writer(
    spark: SparkSession,
    feed: FileFeed | DataFrame,
    classes: DataFrame,
    paths: StreamPaths,
    scorer=None,
) -> tuple[DataStreamWriter, VersionedTable]:
    """The live-sentiment stream, ready to start with any trigger, and its result table.

    See :func:`sentiment_stream` for what it does.
    """
    scorer = scorer or FunctionWordScorer()
    k = scorer.num_classes
    stream = stream_of(spark, feed, NEWS_ITEMS).select("symbol", "text")
    sums = scored_rows(stream, scorer).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("probs").getItem(i)).alias(f"s{i}") for i in range(k)],
    )
    table = VersionedTable(spark, paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        means = F.array(*[F.col(f"s{i}") / F.col("n") for i in range(k)])
        picked = batch.select("symbol", argmax(means).alias("class_id"))
        table.publish(with_label(picked, classes).select("symbol", "class_id", "label"))

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
    )
    return writer, table


def sentiment_stream(
    spark: SparkSession,
    feed: FileFeed | DataFrame,
    classes: DataFrame,
    paths: StreamPaths,
    scorer=None,
) -> VersionedTable:
    """Keep each symbol's sentiment class current as articles stream in.

    Running per-symbol sums of class probabilities and row counts are streaming
    aggregation state, kept in the checkpoint and restored on restart. After
    every micro-batch the class of every symbol (largest mean probability, ties
    to the smallest id) replaces the result table. Processes what has arrived,
    then stops.
    """
    writer, table = sentiment_writer(spark, feed, classes, paths, scorer)
    run_available(writer)
    return table


def stream_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news table through the sentiment state; returns the final classes."""
    classes = read_table(spark, data_dir, "sentiment_classes")
    table = sentiment_stream(
        spark, table_feed(data_dir, "news_items"), classes, StreamPaths.fresh(spark, "sentiment-stream")
    )
    return table.current()
