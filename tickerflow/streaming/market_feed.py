"""Fetching from the provider without end, each finished request stored exactly once.

The answers come from the streaming ``market_feed`` source, or from any stream of answers
in the order they were given, such as a replayed response log. A refused request (status
429, or 500 and above) is asked again, so one request may take several answers, which may
lie in several batches.

Every batch first stores its answers; all else is derived from what is stored. A batch
that is repeated after a stop finds its answers and doesn't ask the provider again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.plans.feeds import PARSE_FEED_RESPONSES_SQL
from tickerflow.schemas import FEED_RESPONSES
from tickerflow.sources import feeds, fs
from tickerflow.sources.tables import read_table
from tickerflow.streaming.common import FileFeed, StreamPaths, run_available, stream_of
from tickerflow.streaming.replay import replayed

REQUESTS = (
    "response_id bigint, dataset string, request_key string, attempts bigint, "
    "first_requested_at timestamp_ntz, finished_at timestamp_ntz, state string, records int"
)
_SERIES = ["dataset", "request_key"]
_ASKED = [*_SERIES, "requested_at", "response_id", "refused"]


def asked(answers: DataFrame) -> DataFrame:
    """What tells requests apart: each answer's series, time, id and whether it refused."""
    status = F.col("http_status")
    refused = F.coalesce((status == 429) | (status >= 500), F.lit(False))
    return answers.withColumn("refused", refused).select(*_ASKED)


def requests(answers: DataFrame) -> DataFrame:
    """Number the requests of each series: the answers up to one that isn't a refusal."""
    before = (
        Window.partitionBy(*_SERIES)
        .orderBy("requested_at", "response_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return answers.withColumn("request", F.coalesce(F.count_if(~F.col("refused")).over(before), F.lit(0)))


def finished(numbered: DataFrame) -> DataFrame:
    """One row per finished request, with the answer that finished it."""
    return (
        numbered.groupBy(*_SERIES, "request")
        .agg(
            F.max(F.when(~F.col("refused"), F.col("response_id"))).alias("response_id"),
            F.count("*").alias("attempts"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("finished_at"),
        )
        .where("response_id IS NOT NULL")
        .select("response_id", "attempts", "first_requested_at", "finished_at")
    )


def unfinished(numbered: DataFrame) -> DataFrame:
    """The answers of requests that were only refused so far."""
    last = Window.partitionBy(*_SERIES, "request")
    return numbered.withColumn("open", F.bool_and("refused").over(last)).where("open").select(*_ASKED)


def market_feed_writer(
    spark: SparkSession, feed: FileFeed | DataFrame, paths: StreamPaths
) -> DataStreamWriter:
    """The endless fetch, ready to start with any trigger.

    Under the output folder lie ``answers`` (all responses), ``requests`` (one row per
    finished request), ``records/<dataset>`` (typed records), ``quarantine`` (finished
    requests without usable records) and ``unfinished`` (what the next batch goes on with).
    """
    root = paths.output

    def part(name: str, batch_id: int) -> str:
        return f"{root}/{name}/batch={batch_id:09d}"

    def store(rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows`` unless an earlier attempt did; they aren't computed then."""
        if not fs.exists(spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def route(batch: DataFrame, batch_id: int) -> None:
        answers = store(batch, part("answers", batch_id))
        known = asked(answers)
        if batch_id and fs.exists(spark, f"{part('unfinished', batch_id - 1)}/_SUCCESS"):
            earlier = spark.read.schema(known.schema).parquet(part("unfinished", batch_id - 1))
            known = known.unionByName(earlier)
        numbered = requests(known)
        done = feeds.classify(answers).join(finished(numbered), "response_id")
        names = [c.split()[0] for c in REQUESTS.split(", ")]
        store(done.select(*names), part("requests", batch_id))
        extra = ["attempts", "first_requested_at", "finished_at"]
        store(feeds.quarantined(done).drop(*extra), part("quarantine", batch_id))
        for name, spec in feeds.RECORD_SPECS.items():
            store(feeds.typed_records(done, spec), part(f"records/{name}", batch_id))
        store(unfinished(numbered), part("unfinished", batch_id))

    return (
        stream_of(spark, feed, FEED_RESPONSES)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", paths.checkpoint)
    )


def finished_requests(spark: SparkSession, root: str) -> DataFrame:
    """All finished requests under an output folder of `market_feed_writer`."""
    names = [c.split()[0] for c in REQUESTS.split(", ")]
    return spark.read.schema(REQUESTS).parquet(f"{root}/requests").select(*names)


def stream_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch with the response log as the provider; one row per finished request."""
    answers = replayed(read_table(spark, data_dir, "feed_responses"), "requested_at")
    paths = StreamPaths.fresh(spark, "market-feed")
    run_available(market_feed_writer(spark, answers, paths))
    return finished_requests(spark, paths.output)


STREAM_MARKET_FEED_SQL = f"""
WITH answers AS (
  SELECT *, coalesce(http_status = 429 OR http_status >= 500, false) AS refused FROM feed_responses
), numbered AS (
  SELECT *, coalesce(sum(CASE WHEN refused THEN 0 ELSE 1 END) OVER (
    PARTITION BY dataset, request_key ORDER BY requested_at, response_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS request
  FROM answers
), finished AS (
  SELECT max(response_id) FILTER (NOT refused) AS response_id, count(*) AS attempts,
         min(requested_at) AS first_requested_at, max(requested_at) AS finished_at
  FROM numbered GROUP BY dataset, request_key, request
)
SELECT f.response_id, s.dataset, s.request_key, f.attempts, f.first_requested_at, f.finished_at,
       s.state, s.records
FROM finished f JOIN ({PARSE_FEED_RESPONSES_SQL}) s USING (response_id)
"""
