"""Watching all provider series for data that stops arriving.

A series (dataset and requested key) is stale once more than a limit of time has passed
since its latest usable response. The clock is the time of the requests themselves, of
whichever series, so a replay of old responses raises the same alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from tickerflow.operators.versions import winners
from tickerflow.plans.feeds import PARSE_FEED_RESPONSES_SQL
from tickerflow.schemas import FEED_RESPONSES
from tickerflow.sources import feeds
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table
from tickerflow.streaming.common import (
    FileFeed,
    StreamPaths,
    keyed_state,
    microseconds,
    run_available,
    stream_of,
)
from tickerflow.streaming.replay import replayed

STALE_DAYS = 30
SPELLS = (
    "dataset string, request_key string, last_delivery timestamp_ntz, "
    "resumed_at timestamp_ntz, failures bigint"
)
_CHANGES = "dataset string, request_key string, last bigint, resumed bigint, failures bigint"


class StaleWatch(StatefulProcessor):
    """Per series: its latest delivery, the failures since then, and whether it is reported.

    A timer at the end of the limit raises the alert while the series is still stale.
    Later failures update the alert, and the next delivery ends it. Times are
    microseconds.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.series = handle.getValueState("series", "last bigint, failures bigint, reported boolean")

    def _timer(self, last: int) -> int:
        # Timers count milliseconds and fire once the clock is past them.
        return (last + self.limit) // 1000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, failures, reported = self.series.get() or (None, 0, False)
        first, changes = last, []
        answers = pd.concat(rows).groupby("at")["delivered"].agg(["any", "size"])
        for at, delivered, n in answers.itertuples():
            if not delivered:
                failures += int(n) if last is not None else 0
                continue
            if last is not None and at - last > self.limit:
                changes.append((*key, last, at, failures))
            last, failures, reported = int(at), 0, False
        if last is None:
            return
        if reported:
            changes.append((*key, last, None, failures))
        if last != first:
            if first is not None:
                self.handle.deleteTimer(self._timer(first))
            self.handle.registerTimer(self._timer(last))
        self.series.update((last, failures, reported))
        yield _frame(changes)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, failures, reported = self.series.get()
        self.series.update((last, failures, True))
        yield _frame([(*key, last, None, failures)])

    def close(self) -> None:
        pass


def _frame(changes: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in _CHANGES.split(", ")]
    frame = pd.DataFrame(changes, columns=names)
    return frame.astype({"last": "Int64", "resumed": "Int64", "failures": "int64"})


def _time(micros: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')")


def latest_state(spells: DataFrame) -> DataFrame:
    """One row per spell: its end if it has one, else the report with the most failures."""
    order = [F.col("resumed_at").desc_nulls_last(), F.col("failures").desc()]
    return winners(spells, ["dataset", "request_key", "last_delivery"], order)


def stale_series_writer(
    spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths, stale_days: int = STALE_DAYS
) -> tuple[DataStreamWriter, KeyedTable]:
    """The watch over arriving responses, ready to start with any trigger, and its alerts.

    Responses must arrive in the order of ``requested_at``. The alerts hold one row per
    stale spell, with a NULL ``resumed_at`` while it lasts. Changes are merged by spell, so
    a batch that is repeated after a restart leaves them as they are.
    """
    answers = feeds.classify(stream_of(spark, feed, FEED_RESPONSES)).select(
        "dataset",
        "request_key",
        microseconds("requested_at").alias("at"),
        (F.col("state") == feeds.PARSED).alias("delivered"),
    )
    changes = (
        answers.withColumn("clock", F.timestamp_micros("at"))
        .withWatermark("clock", "0 seconds")
        .groupBy("dataset", "request_key")
        .transformWithStateInPandas(
            StaleWatch(stale_days * 86_400_000_000), _CHANGES, outputMode="Update", timeMode="EventTime"
        )
    )
    alerts = KeyedTable(spark, paths.output, latest_state)

    def merge(batch: DataFrame, batch_id: int) -> None:
        alerts.merge(
            batch.select(
                "dataset",
                "request_key",
                _time("last").alias("last_delivery"),
                _time("resumed").alias("resumed_at"),
                "failures",
            )
        )

    writer = changes.writeStream.outputMode("update").foreachBatch(merge)
    return writer.option("checkpointLocation", paths.checkpoint), alerts


def watch_series(
    spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths, stale_days: int = STALE_DAYS
) -> KeyedTable:
    """Take in what has arrived, then stop; returns the alerts so far."""
    with keyed_state(spark):
        writer, alerts = stale_series_writer(spark, feed, paths, stale_days)
        run_available(writer)
    return alerts


def stream_stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged responses through the watch; one row per stale spell."""
    responses = read_table(spark, data_dir, "feed_responses")
    alerts = watch_series(
        spark, replayed(responses, "requested_at"), StreamPaths.fresh(spark, "stale-series")
    )
    found = alerts.current()
    return spark.createDataFrame([], SPELLS) if found is None else found


STREAM_STALE_SERIES_SQL = f"""
WITH clock AS (SELECT max(requested_at) AS now FROM feed_responses),
answers AS (
  SELECT f.dataset, f.request_key, f.requested_at AS moment, s.state = 'parsed' AS delivered
  FROM feed_responses f JOIN ({PARSE_FEED_RESPONSES_SQL}) s USING (response_id)
), deliveries AS (
  SELECT dataset, request_key, moment, lead(moment) OVER (PARTITION BY dataset, request_key ORDER BY moment) AS next
  FROM answers WHERE delivered
)
SELECT d.dataset, d.request_key, d.moment AS last_delivery, d.next AS resumed_at,
       (SELECT count(*) FROM answers a
        WHERE a.dataset = d.dataset AND a.request_key = d.request_key AND NOT a.delivered
          AND a.moment > d.moment AND (d.next IS NULL OR a.moment < d.next)) AS failures
FROM deliveries d, clock
WHERE coalesce(d.next, clock.now) > d.moment + INTERVAL {STALE_DAYS} DAY
"""
