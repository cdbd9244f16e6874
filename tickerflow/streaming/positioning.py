"""Streaming flagship join: new daily crypto bars joined to stored positioning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.operators import positioning
from tickerflow.plans.positioning import price_positioning, stored_reports
from tickerflow.schemas import CRYPTO_BARS
from tickerflow.streaming.common import (
    FileFeed,
    StreamPaths,
    run_available,
    stream_of,
    table_feed,
)

JOINED = "date timestamp_ntz, BTC double, btc_com_spread bigint"


def price_positioning_writer(
    spark: SparkSession, feed: FileFeed | DataFrame, reports: DataFrame, paths: StreamPaths
) -> DataStreamWriter:
    """The flagship-join stream, ready to start with any trigger (see below)."""
    bars = stream_of(spark, feed, CRYPTO_BARS)
    joined = price_positioning(positioning.pair_history(bars), reports)
    return (
        joined.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def price_positioning_stream(
    spark: SparkSession, feed: FileFeed | DataFrame, reports: DataFrame, paths: StreamPaths
) -> str:
    """Append each arriving BTCUSD bar, joined to BT net positions of the same timestamp.

    Reports are a static table joined to every micro-batch (a stream-static left
    join keeps every price row). The Parquet file sink records committed batches
    in its own log, so a batch replayed after a restart is not written twice.
    Processes what has arrived, then stops; returns the output folder.
    """
    run_available(price_positioning_writer(spark, feed, reports, paths))
    return paths.output


def stream_price_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crypto table through the flagship join; returns the appended rows."""
    out = price_positioning_stream(
        spark,
        table_feed(data_dir, "crypto_bars"),
        stored_reports(spark, data_dir),
        StreamPaths.fresh(spark, "positioning-stream"),
    )
    return spark.read.schema(JOINED).parquet(out)
