"""Jobs over daily closes: falls, similar symbols, calm and nervous periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import closes
from tickerflow.plans.versions import UPSERT_DAILY_BARS_SQL, latest_bars
from tickerflow.sources.tables import read_table


def latest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every day's close, where it is finite and above 0."""
    return closes.sound_closes(latest_bars(read_table(spark, data_dir, "daily_bars")))


def deepest_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's largest fall from a high to a later low, and when it had recovered."""
    return closes.deepest_falls(latest_closes(spark, data_dir))


def closest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol, the ten others whose daily returns move most closely with it."""
    return closes.closest_symbols(closes.daily_changes(latest_closes(spark, data_dir)))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's history divided into calm and nervous periods."""
    return closes.price_regimes(closes.daily_changes(latest_closes(spark, data_dir)))


_CLOSES_SQL = f"""
SELECT symbol, date, close FROM ({UPSERT_DAILY_BARS_SQL}) WHERE close > 0 AND isfinite(close)
"""

DEEPEST_FALLS_SQL = f"""
WITH closes AS ({_CLOSES_SQL}),
falls AS (
  SELECT t.symbol, 1 - t.close / p.close AS fall, p.date AS peak_date, p.close AS peak, t.date AS low_date
  FROM closes t JOIN closes p ON p.symbol = t.symbol AND p.date < t.date AND t.close < p.close
), deepest AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, low_date, peak_date DESC) AS rank
  FROM falls
)
SELECT s.symbol, coalesce(d.fall, 0) AS fall, d.peak_date, d.low_date,
       (SELECT min(c.date) FROM closes c
        WHERE c.symbol = d.symbol AND c.date > d.low_date AND c.close >= d.peak) AS recovered_on
FROM (SELECT DISTINCT symbol FROM closes) s LEFT JOIN deepest d ON d.symbol = s.symbol AND d.rank = 1
"""

CLOSEST_SYMBOLS_SQL = f"""
WITH returns AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change
  FROM ({_CLOSES_SQL})
), pairs AS (
  SELECT a.symbol, b.symbol AS other_symbol, corr(a.change, b.change) AS correlation, count(*) AS days
  FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
  WHERE a.change IS NOT NULL AND b.change IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 60 AND max(a.change) > min(a.change) AND max(b.change) > min(b.change)
), ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS rank
  FROM pairs
)
SELECT symbol, rank, other_symbol, correlation, days FROM ranked WHERE rank <= 10
"""
