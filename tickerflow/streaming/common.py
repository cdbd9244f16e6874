"""Shared pieces of the streaming jobs: file-stream sources and run control."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.session import fresh_path


@dataclass(frozen=True)
class FileFeed:
    """Files of one table arriving in ``folder``; ``pattern`` selects them by name.

    Files are taken oldest first. A micro-batch takes about ``bytes_per_batch``, or
    ``files_per_batch`` files where that is set.
    """

    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None
    bytes_per_batch: int = 1 << 30

    def read(self, spark: SparkSession, schema) -> DataFrame:
        limit = ("maxBytesPerTrigger", str(self.bytes_per_batch))
        if self.files_per_batch is not None:
            limit = ("maxFilesPerTrigger", str(self.files_per_batch))
        return (
            spark.readStream.schema(schema)
            .option("pathGlobFilter", self.pattern)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(self.folder)
        )


def stream_of(spark: SparkSession, source: FileFeed | DataFrame, schema) -> DataFrame:
    """The streaming rows of ``source``: a file feed, or any streaming DataFrame
    (e.g. a message-bus topic already parsed to ``schema``'s columns)."""
    if isinstance(source, DataFrame):
        if not source.isStreaming:
            raise ValueError("expected a streaming DataFrame")
        return source.select(*[f.name for f in schema.fields])
    return source.read(spark, schema)


def table_feed(data_dir: str, table: str) -> FileFeed:
    """The feed of one table in a data folder: ``<data_dir>/<table>.parquet``, which is
    either a file or a folder of files."""
    # As a pattern that fits this name alone, the path may be a file as well.
    return FileFeed(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def microseconds(time: str) -> Column:
    """A zone-less time column as microseconds since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time})")


def zoneless_clock(time: str) -> Column:
    """A zone-less time as the clock of a stream, the same in every session time zone."""
    return F.timestamp_micros(microseconds(time))


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job; reuse them to resume it."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, purpose: str) -> "StreamPaths":
        root = fresh_path(spark, purpose)
        return StreamPaths(f"{root}/output", f"{root}/checkpoint")


def run_available(writer: DataStreamWriter, name: str | None = None) -> None:
    """Process every file present now, in micro-batches, then stop."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that timers and several states per key need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    package = "org.apache.spark.sql.execution.streaming.state"
    spark.conf.set(name, f"{package}.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)
