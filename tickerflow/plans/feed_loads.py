"""From provider responses to stored tables in one job.

Responses come from the response log or straight from the ``market_feed`` source; both
have the same columns. They are parsed once, every dataset is stored with one table per
target, and what cannot be used is set aside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.dates import report_timestamp, text_date
from tickerflow.functions.positions import (
    COMMERCIAL_SPREAD,
    NONCOMMERCIAL_SPREAD,
    commercial_spread,
    noncommercial_spread,
)
from tickerflow.plans.feeds import (
    PARSE_FEED_RESPONSES_SQL,
    SOURCE_COT_REPORTS_SQL,
    SOURCE_CRYPTO_PRICES_SQL,
    SOURCE_INCOME_STATEMENTS_SQL,
    SOURCE_STOCK_NEWS_SQL,
    SOURCE_STOCK_PRICES_SQL,
    classified,
)
from tickerflow.plans.ingest import CRYPTO_TABLE, NEWS_COLLECTION, Warehouse, new_warehouse
from tickerflow.sources import feeds
from tickerflow.sources.stores import TargetExists, write_per_key
from tickerflow.sources.tables import read_table

#: Feed datasets and the warehouse's names for them.
DATASETS = {
    "cot": "cot",
    "crypto": "crypto",
    "income": "fundamentals",
    "stock": "stock_prices",
    "news": "news",
}
STATUS = (
    "dataset string, target string, unusable bigint, rows bigint, "
    "first_date date, last_date date, status string"
)


def target_name(dataset: Column, key: Column) -> Column:
    """The table that a request's records belong to; all news shares one collection."""
    return (
        F.when(dataset == "news", NEWS_COLLECTION)
        .when((dataset == "crypto") & (key == "BTCUSD"), CRYPTO_TABLE)
        .otherwise(key)
    )


def dated_reports(records: DataFrame) -> DataFrame:
    """Positioning records with net positions and ``date`` as a timestamp, NULL if unreadable."""
    return records.withColumns(
        {
            "date": report_timestamp("date", lenient=True),
            COMMERCIAL_SPREAD: commercial_spread(),
            NONCOMMERCIAL_SPREAD: noncommercial_spread(),
        }
    )


def _day(dataset: str) -> Column:
    if dataset == "crypto":
        return text_date("date", lenient=True)
    return F.to_date("published_at" if dataset == "news" else "date")


def _store(records: DataFrame, warehouse: Warehouse, dataset: str, targets: list[str]) -> set[str]:
    """Store the records of ``targets``; returns those that were new and are now written."""
    if dataset == "news":
        try:
            warehouse.documents.create(records.drop("target"), NEWS_COLLECTION)
        except TargetExists:
            return set()
        return {NEWS_COLLECTION}
    store = warehouse.stores[DATASETS[dataset]]
    status = write_per_key(store, records, "target", targets).collect()
    return {row["target"] for row in status if row["status"] == "ok"}


def load_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the records of all usable responses; returns one status row per target.

    A target fails if none of its responses is usable, and nothing is written then; or if
    it exists already, and it stays as it was. Failures don't stop other targets. Unusable
    responses and positioning records without a readable date go to the quarantine, to
    tables of their own for every run. What reaches the driver is one row per target.
    """
    spark = responses.sparkSession
    run = uuid.uuid4().hex[:12]
    parsed = classified(responses)
    warehouse.quarantine.create(feeds.quarantined(parsed), f"responses-{run}")
    target = target_name(F.col("dataset"), F.col("request_key"))
    answers = (
        parsed.groupBy("dataset", target.alias("target"))
        .agg(
            F.count_if(F.col("state").isin(*feeds.UNUSABLE)).alias("unusable"),
            F.count("*").alias("n"),
        )
        .collect()
    )
    status = []
    for dataset, spec in feeds.RECORD_SPECS.items():
        own = [a for a in answers if a["dataset"] == dataset]
        records = feeds.typed_records(parsed, spec)
        if dataset == "cot":
            undated = report_timestamp("date", lenient=True).isNull()
            warehouse.quarantine.create(records.where(undated), f"cot-{run}")
            records = dated_reports(records).where("date IS NOT NULL")
        records = records.withColumn("target", target_name(F.lit(dataset), F.col(spec.key)))
        usable = [a["target"] for a in own if a["unusable"] < a["n"]]
        written = _store(records, warehouse, dataset, usable) if usable else set()
        spans = {
            row["target"]: row[1:]
            for row in records.groupBy("target")
            .agg(F.count("*"), F.min(_day(dataset)), F.max(_day(dataset)))
            .collect()
        }
        for a in own:
            done = a["target"] in written
            span = spans.get(a["target"], (0, None, None)) if done else (0, None, None)
            status.append(
                (DATASETS[dataset], a["target"], a["unusable"], *span, "ok" if done else "failed")
            )
    return spark.createDataFrame(status, STATUS)


def load_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all logged responses into a fresh warehouse; one status row per target."""
    return load_responses(read_table(spark, data_dir, "feed_responses"), new_warehouse(spark))


_TARGET_SQL = """
CASE WHEN dataset = 'news' THEN 'news'
     WHEN dataset = 'crypto' AND request_key = 'BTCUSD' THEN 'btc_data' ELSE request_key END
"""

LOAD_FROM_FEEDS_SQL = f"""
WITH answers AS (
  SELECT dataset, {_TARGET_SQL} AS target, count(*) AS n,
         count(*) FILTER (state IN ('error', 'malformed')) AS unusable
  FROM ({PARSE_FEED_RESPONSES_SQL}) GROUP BY ALL
), records AS (
  SELECT 'cot' AS dataset, contract AS request_key, TRY_CAST(TRY_CAST(date AS TIMESTAMP) AS DATE) AS day
  FROM ({SOURCE_COT_REPORTS_SQL}) WHERE TRY_CAST(date AS TIMESTAMP) IS NOT NULL
  UNION ALL SELECT 'crypto', pair, TRY_CAST(date AS DATE) FROM ({SOURCE_CRYPTO_PRICES_SQL})
  UNION ALL SELECT 'income', symbol, date FROM ({SOURCE_INCOME_STATEMENTS_SQL})
  UNION ALL SELECT 'stock', symbol, date FROM ({SOURCE_STOCK_PRICES_SQL})
  UNION ALL SELECT 'news', symbol, CAST(published_at AS DATE) FROM ({SOURCE_STOCK_NEWS_SQL})
), stored AS (
  SELECT dataset, {_TARGET_SQL} AS target, count(*) AS n, min(day) AS first_date, max(day) AS last_date
  FROM records GROUP BY ALL
)
SELECT CASE a.dataset WHEN 'income' THEN 'fundamentals' WHEN 'stock' THEN 'stock_prices'
                      ELSE a.dataset END AS dataset,
       a.target, a.unusable, coalesce(s.n, 0) AS rows, s.first_date, s.last_date,
       CASE WHEN a.unusable = a.n THEN 'failed' ELSE 'ok' END AS status
FROM answers a LEFT JOIN stored s ON s.dataset = a.dataset AND s.target = a.target
"""
