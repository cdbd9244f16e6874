"""Streaming provider-response parsing with quarantine and per-dataset records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.schemas import FEED_RESPONSES
from tickerflow.sources import feeds, fs
from tickerflow.streaming.common import (
    FileFeed,
    StreamPaths,
    run_available,
    stream_of,
    table_feed,
)

STATES = "response_id bigint, dataset string, request_key string, http_status int, state string, records int"


def responses_writer(spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """The response-routing stream, ready to start with any trigger (see below)."""
    root = paths.output

    def route(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:09d}"
        outputs = {
            f"{root}/states/{part}": feeds.response_states,
            f"{root}/quarantine/{part}": feeds.quarantined,
            **{
                f"{root}/records/{name}/{part}": (lambda c, spec=spec: feeds.typed_records(c, spec))
                for name, spec in feeds.RECORD_SPECS.items()
            },
        }
        todo = {p: f for p, f in outputs.items() if not fs.exists(spark, f"{p}/_SUCCESS")}
        if not todo:
            return
        classified = feeds.classify(batch).persist()
        try:
            for path, output in todo.items():
                output(classified).write.mode("overwrite").parquet(path)
        finally:
            classified.unpersist()

    return (
        stream_of(spark, feed, FEED_RESPONSES)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", paths.checkpoint)
    )


def responses_stream(spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths) -> str:
    """Classify arriving responses, quarantine unusable ones and route typed records.

    Each micro-batch is parsed once (cached for its outputs) and written to
    folders named after the batch id. A batch replayed after a restart finds its
    committed folders and skips them (and rewrites one an interrupted attempt
    left uncommitted), so no response is recorded twice.
    Processes what has arrived, then stops. Returns the output root: ``states/``,
    ``quarantine/`` and ``records/<dataset>/``.
    """
    run_available(responses_writer(spark, feed, paths))
    return paths.output


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """All recorded response states."""
    cols = [c.split()[0] for c in STATES.split(", ")]
    return spark.read.parquet(f"{root}/states").select(*cols)


def stream_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response table through classification; returns every response's state."""
    root = responses_stream(
        spark, table_feed(data_dir, "feed_responses"), StreamPaths.fresh(spark, "responses-stream")
    )
    return read_states(spark, root)
