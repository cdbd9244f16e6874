"""How many symbols news sites share, from small daily summaries of the articles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import fresh_path
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table

#: Sketches keep up to 2 ** 14 symbols: exact below, with an error of about 1% above.
SKETCH_BITS = 14


def daily_sketches(news: DataFrame) -> DataFrame:
    """(site, day, symbols): a theta sketch of the symbols that a site covers on a day."""
    return (
        news.where("symbol IS NOT NULL")
        .groupBy("site", F.to_date("published_at").alias("day"))
        .agg(F.theta_sketch_agg("symbol", SKETCH_BITS).alias("symbols"))
    )


def united(sketches: DataFrame) -> DataFrame:
    """One sketch per site and day from several, as batches of articles arrive."""
    return sketches.groupBy("site", "day").agg(
        F.theta_union_agg("symbols", SKETCH_BITS).alias("symbols")
    )


def sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Stored daily sketches; merge those of new articles, in any batches."""
    return KeyedTable(spark, path, united)


def shared_symbols(sketches: DataFrame, periods: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """(from_date, to_date, site_a, site_b, shared_est) of every two sites in every period.

    Reads the stored sketches only. Both days of a period are inclusive; sites without a
    symbol in it are left out.
    """
    asked = sketches.sparkSession.createDataFrame(list(periods), "from_date date, to_date date")
    days = F.explode(F.sequence("from_date", "to_date")).alias("day")
    of_period = (
        sketches.join(asked.distinct().select("*", days), "day")
        .groupBy("from_date", "to_date", "site")
        .agg(F.theta_union_agg("symbols", SKETCH_BITS).alias("symbols"))
    )
    span = ["from_date", "to_date"]
    a = of_period.select(*span, F.col("site").alias("site_a"), F.col("symbols").alias("a"))
    b = of_period.select(*span, F.col("site").alias("site_b"), F.col("symbols").alias("b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return a.join(b, span).where("site_a < site_b").select(*span, "site_a", "site_b", shared.alias("shared_est"))


def site_symbol_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared symbols of every two news sites in each calendar year with articles."""
    table = sketch_table(spark, fresh_path(spark, "symbol-sketches"))
    table.merge(daily_sketches(read_table(spark, data_dir, "news_items")))
    sketches = table.current()
    years = [row[0] for row in sketches.select(F.year("day")).distinct().collect()]
    return shared_symbols(sketches, [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in years])


# The exact counts; the estimates equal them while two sites cover fewer than 2 ** 14 symbols.
SITE_SYMBOL_OVERLAP_SQL = """
WITH covered AS (
  SELECT DISTINCT year(published_at) AS year, site, symbol FROM news_items WHERE symbol IS NOT NULL
), sites AS (SELECT DISTINCT year, site FROM covered)
SELECT make_date(a.year, 1, 1) AS from_date, make_date(a.year, 12, 31) AS to_date,
       a.site AS site_a, b.site AS site_b,
       (SELECT CAST(count(*) AS DOUBLE) FROM covered x JOIN covered y USING (year, symbol)
        WHERE x.year = a.year AND x.site = a.site AND y.site = b.site) AS shared_est
FROM sites a JOIN sites b ON a.year = b.year AND a.site < b.site
"""
