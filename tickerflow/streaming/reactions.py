"""How each stock moved after a news article: articles joined to prices that arrive later.

Articles and daily bars are two streams. Either may be ahead; the join remembers both until
the other has passed the time in which they can still match, and then forgets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.functions.missing import normalize_nans
from tickerflow.operators.versions import bar_order, winners
from tickerflow.plans.sql import nan_as_null
from tickerflow.schemas import DAILY_BARS, NEWS_ITEMS
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table
from tickerflow.streaming.common import FileFeed, StreamPaths, run_available, stream_of, zoneless_clock
from tickerflow.streaming.replay import replayed

#: Articles and bars count if they arrive at most so many days after the publication.
ARRIVAL_DAYS = 14
#: Bars count if they are dated at most so many days before or after the publication.
PRICE_DAYS = 7

ARTICLE = ["news_id", "symbol", "published_at"]
_BAR = [f for f in DAILY_BARS.fieldNames() if f != "symbol"]


def _on_time(arrived_at: str) -> Column:
    return F.expr(f"{arrived_at} <= published_at + INTERVAL '{ARRIVAL_DAYS}' DAY")


def _week(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-05").cast("date")) / 7)


def matched_prices(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Pairs of an article and a bar that counts for it, from two streams.

    Both sides carry their time of arrival as ``clock``. It bounds how long they are kept:
    a bar arrives on its date or later, and an article on its publication or later.
    """
    day = F.to_date("published_at")
    weeks = F.sequence(_week(F.date_sub(day, PRICE_DAYS)), _week(F.date_add(day, PRICE_DAYS)))
    asked = articles.select(*ARTICLE, F.col("clock").alias("fetched"), F.explode(weeks).alias("week"))
    prices = bars.select(
        F.col("symbol").alias("own"), *_BAR, F.col("clock").alias("ingested"), _week(F.col("date")).alias("own_week")
    )
    longest = ARRIVAL_DAYS + PRICE_DAYS + 1
    return asked.join(
        prices,
        (F.col("symbol") == F.col("own"))
        & (F.col("week") == F.col("own_week"))
        & (F.abs(F.datediff("date", day)) <= PRICE_DAYS)
        & _on_time("ingested_at")
        & F.expr(f"ingested <= fetched + INTERVAL '{ARRIVAL_DAYS}' DAY")
        & F.expr(f"ingested >= fetched - INTERVAL '{longest}' DAY"),
    ).select(*ARTICLE, *_BAR)


def latest_prices(matches: DataFrame) -> DataFrame:
    """One bar per article and date; an article also keeps a row without a bar."""
    return winners(normalize_nans(matches), [*ARTICLE, "date"], bar_order())


def reaction_writer(
    spark: SparkSession, news: FileFeed | DataFrame, prices: FileFeed | DataFrame, paths: StreamPaths
) -> tuple[DataStreamWriter, KeyedTable]:
    """The join, ready to start with any trigger, and the table of articles with their prices.

    Articles must arrive in the order of ``fetched_at`` and bars in that of ``ingested_at``.
    Articles without a symbol are ignored. Late ones are set aside under ``late`` in the
    output folder. Matches are merged by article and date, so that repeated rows and
    batches change nothing.
    """
    arrived = stream_of(spark, news, NEWS_ITEMS).where("symbol IS NOT NULL")
    arrived = arrived.withColumn("clock", zoneless_clock("fetched_at")).withWatermark("clock", "0 seconds")
    bars = stream_of(spark, prices, DAILY_BARS)
    bars = bars.withColumn("clock", zoneless_clock("ingested_at")).withWatermark("clock", "0 seconds")
    articles = arrived.select(
        *ARTICLE,
        *(F.lit(None).cast(DAILY_BARS[c].dataType).alias(c) for c in _BAR),
        (~_on_time("fetched_at")).alias("late"),
    )
    matches = matched_prices(arrived.where(_on_time("fetched_at")), bars).withColumn("late", F.lit(False))
    table = KeyedTable(spark, f"{paths.output}/matches", latest_prices)
    late = KeyedTable(spark, f"{paths.output}/late", lambda found: found.select(*ARTICLE).distinct())

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table.merge(batch.where("NOT late").drop("late"))
            late.merge(batch.where("late").drop("late"))
        finally:
            batch.unpersist()

    writer = articles.unionByName(matches).writeStream.foreachBatch(merge)
    return writer.option("checkpointLocation", paths.checkpoint), table


def reactions(matches: DataFrame) -> DataFrame:
    """(news_id, symbol, published_at, before_date, after_date, reaction) of every article.

    The reaction is the close of the first day after the publication against that of the
    last day up to it, among days with a finite close above 0; NULL if either is missing.
    """
    day, close = F.to_date("published_at"), F.col("close")
    sound = (close > 0) & (close < float("inf"))
    price = F.struct("date", "close")
    found = matches.groupBy(*ARTICLE).agg(
        F.max(F.when(sound & (F.col("date") <= day), price)).alias("before"),
        F.min(F.when(sound & (F.col("date") > day), price)).alias("after"),
    )
    return found.select(
        *ARTICLE,
        F.col("before.date").alias("before_date"),
        F.col("after.date").alias("after_date"),
        (F.col("after.close") / F.col("before.close") - 1).alias("reaction"),
    )


def stream_news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all news and prices through the join; one row per article that was on time."""
    news = replayed(read_table(spark, data_dir, "news_items"), "fetched_at")
    prices = replayed(read_table(spark, data_dir, "daily_bars"), "ingested_at")
    writer, table = reaction_writer(spark, news, prices, StreamPaths.fresh(spark, "reactions"))
    run_available(writer)
    return reactions(table.current(group_by=ARTICLE))


STREAM_NEWS_REACTION_SQL = f"""
WITH articles AS (
  SELECT DISTINCT news_id, symbol, published_at FROM news_items
  WHERE symbol IS NOT NULL AND fetched_at <= published_at + INTERVAL {ARRIVAL_DAYS} DAY
), prices AS (
  SELECT a.*, b.date, {nan_as_null("b.close")} AS close, row_number() OVER (
    PARTITION BY news_id, a.symbol, published_at, b.date
    ORDER BY ingested_at DESC, {nan_as_null("b.close")} DESC NULLS LAST) AS version
  FROM articles a JOIN daily_bars b ON b.symbol = a.symbol
    AND abs(date_diff('day', b.date, CAST(published_at AS DATE))) <= {PRICE_DAYS}
    AND ingested_at <= published_at + INTERVAL {ARRIVAL_DAYS} DAY
), sound AS (
  SELECT *, date <= CAST(published_at AS DATE) AS before FROM prices
  WHERE version = 1 AND close > 0 AND isfinite(close)
), found AS (
  SELECT news_id, symbol, published_at, max(date) FILTER (before) AS before_date,
         min(date) FILTER (NOT before) AS after_date,
         arg_max(close, date) FILTER (before) AS before_close,
         arg_min(close, date) FILTER (NOT before) AS after_close
  FROM sound GROUP BY ALL
)
SELECT a.*, before_date, after_date, after_close / before_close - 1 AS reaction
FROM articles a LEFT JOIN found USING (news_id, symbol, published_at)
"""
