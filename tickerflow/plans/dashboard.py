"""Jobs for the people who watch the prices: the dashboard table, and holes to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import text_date
from tickerflow.functions.missing import is_missing, normalize_nans
from tickerflow.operators.series import missing_runs
from tickerflow.operators.universe import restrict_to_universe, universe
from tickerflow.plans.sql import nan_as_null
from tickerflow.plans.versions import UPSERT_DAILY_BARS_SQL, latest_bars
from tickerflow.session import fresh_path
from tickerflow.sources.stores import VersionedTable
from tickerflow.sources.tables import read_table

#: What decides between statements, most important first; the largest wins, NULL loses.
STATEMENT_RANK = (
    "date", "accepted_date", "revenue", "net_income", "operating_income", "cost_of_revenue", "eps",
)


def with_known_statement(days: DataFrame, statements: DataFrame) -> DataFrame:
    """Add to each (symbol, date) row the newest statement known by the end of that day.

    A statement is known from the day it was accepted, so a later restatement never
    changes earlier days. Days and acceptances are put in one order per symbol and the
    best statement so far is carried along. A symbol has one row per day there, however
    many statements it files.
    """
    known = (
        normalize_nans(statements)
        .groupBy("symbol", F.to_date("accepted_date").alias("date"))
        .agg(F.max(F.struct(*STATEMENT_RANK)).alias("_statement"))
    )
    events = days.withColumn("_day", F.lit(True)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("symbol").orderBy("date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.withColumn("_known", F.max("_statement").over(so_far))
        .where("_day")
        .select(
            *days.columns,
            F.col("_known.date").alias("statement_date"),
            *(F.col(f"_known.{c}").alias(c) for c in ("revenue", "net_income", "eps")),
        )
    )


def daily_sentiment(history: DataFrame) -> DataFrame:
    """Mean sentiment per symbol and date; rows equal in every column count once."""
    scored = history.where(~is_missing("sentiment"))
    # A digest stands for the text, so that articles are not shuffled.
    different = scored.withColumn("text", F.sha2("text", 256)).distinct()
    return different.groupBy("symbol", "date").agg(F.avg("sentiment").alias("sentiment"))


def dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days of the watch list with price, news, sentiment and known statement."""
    symbols = universe(read_table(spark, data_dir, "watchlist"))

    def watched(name: str) -> DataFrame:
        return restrict_to_universe(read_table(spark, data_dir, name), symbols)

    days = latest_bars(watched("daily_bars")).select("symbol", "date", "close", "volume")
    articles = (
        watched("news_items")
        .groupBy("symbol", F.to_date("published_at").alias("date"))
        .agg(F.count_distinct("news_id").alias("articles"))
    )
    facts = (
        days.join(articles, ["symbol", "date"], "left")
        .join(daily_sentiment(watched("sentiment_history")), ["symbol", "date"], "left")
        .select(
            "symbol", "date", "close", "volume",
            F.coalesce("articles", F.lit(0)).alias("articles"), "sentiment",
        )
    )
    return with_known_statement(facts, watched("income_reports"))


def dashboard_facts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the dashboard table and put it in the place of the earlier one at ``path``."""
    table = VersionedTable(spark, path or fresh_path(spark, "dashboard"))
    rows = dashboard_rows(spark, data_dir)
    table.publish(rows)
    return table.current(rows.schema)


def stock_holes(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Runs of trading days without a close, per symbol from its first row on.

    Trading days are the dates of any bar; a symbol without rows misses all of them.
    They are numbered, so that weekends don't break a run.
    """
    calendar = (
        bars.select("date").distinct()
        .withColumn("place", F.row_number().over(Window.orderBy("date")))
    )
    placed = (
        restrict_to_universe(bars, symbols)
        .groupBy("symbol", "date").agg(F.max(~is_missing("close")).alias("held"))
        .join(calendar, "date")
    )
    firsts = placed.groupBy("symbol").agg(F.min("place").alias("first"))
    bounds = symbols.join(firsts, "symbol", "left").select(
        "symbol",
        (F.coalesce("first", F.lit(1)) - 1).alias("before"),
        (calendar.agg(F.count("*")).scalar() + 1).alias("after"),
    )
    runs = missing_runs(placed.where("held").select("symbol", "place"), bounds)
    first = calendar.select(F.col("place").alias("first"), F.col("date").alias("from_date"))
    last = calendar.select(F.col("place").alias("last"), F.col("date").alias("to_date"))
    return runs.join(first, "first").join(last, "last").select(
        F.lit("stock").alias("dataset"), F.col("symbol").alias("request_key"),
        "from_date", "to_date", (F.col("last") - F.col("first") + 1).cast("long").alias("days"),
    )


def crypto_holes(bars: DataFrame) -> DataFrame:
    """Runs of calendar days without a close, per pair from its first row to the latest of any."""
    day = F.unix_date(text_date("date", lenient=True))
    placed = (
        bars.withColumn("place", day).where("place IS NOT NULL")
        .groupBy("pair", "place").agg(F.max(~is_missing("close")).alias("held"))
    )
    bounds = placed.groupBy("pair").agg((F.min("place") - 1).alias("before")).withColumn(
        "after", placed.agg(F.max("place")).scalar() + 1
    )
    runs = missing_runs(placed.where("held").select("pair", "place"), bounds)
    return runs.select(
        F.lit("crypto").alias("dataset"), F.col("pair").alias("request_key"),
        F.date_from_unix_date(F.col("first").cast("int")).alias("from_date"),
        F.date_from_unix_date(F.col("last").cast("int")).alias("to_date"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("days"),
    )


def price_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that would fill all holes in the stored prices, one per run of days."""
    bars = read_table(spark, data_dir, "daily_bars").select("symbol", "date", "close")
    symbols = universe(read_table(spark, data_dir, "watchlist"))
    crypto = read_table(spark, data_dir, "crypto_bars").select("pair", "date", "close")
    return stock_holes(bars, symbols).unionByName(crypto_holes(crypto))


DASHBOARD_FACTS_SQL = f"""
WITH days AS (
  SELECT symbol, date, close, volume FROM ({UPSERT_DAILY_BARS_SQL})
  WHERE symbol IN (SELECT symbol FROM watchlist)
), articles AS (
  SELECT symbol, CAST(published_at AS DATE) AS date, count(DISTINCT news_id) AS articles
  FROM news_items GROUP BY ALL
), moods AS (
  SELECT symbol, date, avg(sentiment) AS sentiment
  FROM (SELECT DISTINCT * FROM sentiment_history)
  WHERE {nan_as_null("sentiment")} IS NOT NULL GROUP BY ALL
), known AS (
  SELECT d.symbol, d.date, i.date AS statement_date, i.revenue, i.net_income,
         {nan_as_null("i.eps")} AS eps,
         row_number() OVER (
           PARTITION BY d.symbol, d.date
           ORDER BY i.date DESC, i.accepted_date DESC, i.revenue DESC NULLS LAST,
                    i.net_income DESC NULLS LAST, i.operating_income DESC NULLS LAST,
                    i.cost_of_revenue DESC NULLS LAST, {nan_as_null("i.eps")} DESC NULLS LAST) AS rn
  FROM days d JOIN income_reports i
    ON i.symbol = d.symbol AND CAST(i.accepted_date AS DATE) <= d.date
)
SELECT d.symbol, d.date, d.close, d.volume, coalesce(a.articles, 0) AS articles, m.sentiment,
       k.statement_date, k.revenue, k.net_income, k.eps
FROM days d
LEFT JOIN articles a ON a.symbol = d.symbol AND a.date = d.date
LEFT JOIN moods m ON m.symbol = d.symbol AND m.date = d.date
LEFT JOIN known k ON k.symbol = d.symbol AND k.date = d.date AND k.rn = 1
"""

PRICE_BACKFILL_REQUESTS_SQL = f"""
WITH expected AS (
  SELECT 'stock' AS dataset, s.symbol AS request_key, c.date
  FROM (SELECT w.symbol, min(b.date) AS first FROM watchlist w
        LEFT JOIN daily_bars b ON b.symbol = w.symbol GROUP BY w.symbol) s,
       (SELECT DISTINCT date FROM daily_bars) c
  WHERE s.first IS NULL OR c.date >= s.first
  UNION ALL
  SELECT 'crypto', pair, CAST(unnest(generate_series(
    min(CAST(date AS DATE)), (SELECT max(CAST(date AS DATE)) FROM crypto_bars), INTERVAL 1 DAY)) AS DATE)
  FROM crypto_bars GROUP BY pair
), held AS (
  SELECT DISTINCT 'stock' AS dataset, symbol AS request_key, date FROM daily_bars
  WHERE {nan_as_null("close")} IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'crypto', pair, CAST(date AS DATE) FROM crypto_bars
  WHERE {nan_as_null("close")} IS NOT NULL
), marked AS (
  SELECT e.*, h.date IS NULL AS missing,
         count(h.date) OVER (PARTITION BY e.dataset, e.request_key ORDER BY e.date) AS run
  FROM expected e LEFT JOIN held h USING (dataset, request_key, date)
)
SELECT dataset, request_key, min(date) AS from_date, max(date) AS to_date, count(*) AS days
FROM marked WHERE missing GROUP BY dataset, request_key, run
"""
