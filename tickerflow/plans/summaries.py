"""Approximate per-group summaries of news coverage and closing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import approx
from tickerflow.sources.tables import read_table


def approx_distinct_news_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct symbols each news site covers (1% standard error)."""
    news = read_table(spark, data_dir, "news_items").select("site", "symbol")
    return approx.approx_distinct(news, "site", "symbol")


# The exact counts the estimate approximates; below a few hundred symbols per
# site the estimate equals them.
APPROX_DISTINCT_NEWS_SYMBOLS_SQL = """
SELECT site, CAST(count(DISTINCT symbol) AS DOUBLE) AS symbols_est FROM news_items GROUP BY site
"""


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: number of valid closes and estimated median and 95th percentile."""
    bars = read_table(spark, data_dir, "daily_bars").select("symbol", "close")
    return approx.approx_quantiles(bars, "symbol", "close", (0.5, 0.95))
