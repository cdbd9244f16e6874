"""Jobs over daily prices, the watch list and the price-and-sentiment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.missing import normalize_nans
from tickerflow.operators import audit, ranking, series, universe
from tickerflow.plans.sql import nan_as_null
from tickerflow.plans.versions import latest_bars
from tickerflow.sources.tables import read_table

BAR_ORDER_COLUMNS = [
    "symbol", "date", "ingested_at", "open", "high", "low", "close", "adj_close", "volume",
]
HISTORY_ORDER_COLUMNS = ["date", "close", "sentiment", "text"]
DEFAULT_EXCLUDED = ("XOM", "ON", "CVX")

# Float columns of daily bars written out with NaN as NULL.
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def _symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.universe(read_table(spark, data_dir, "watchlist"))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_history")


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbol values of the news table, compared exactly."""
    return universe.distinct_symbols(read_table(spark, data_dir, "news_items"))


DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM news_items"


def symbols_outside_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """News symbol values that are not on the watch list (case and spaces count)."""
    news = read_table(spark, data_dir, "news_items")
    return universe.symbols_outside(news, _symbols(spark, data_dir))


SYMBOLS_OUTSIDE_UNIVERSE_SQL = """
SELECT DISTINCT symbol FROM news_items
WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM watchlist)
"""


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history length of every watch-list symbol, 0 when nothing was fetched."""
    return audit.rows_per_symbol(_bars(spark, data_dir), _symbols(spark, data_dir))


ROWS_PER_SYMBOL_SQL = """
SELECT u.symbol, CAST(count(b.symbol) AS BIGINT) AS rows
FROM (SELECT DISTINCT symbol FROM watchlist) u LEFT JOIN daily_bars b ON b.symbol = u.symbol
GROUP BY u.symbol
"""


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols requested and symbols that returned price rows."""
    return audit.symbol_counts(_bars(spark, data_dir), _symbols(spark, data_dir))


SYMBOL_COUNTS_SQL = """
SELECT count(*) AS requested,
       count(*) FILTER (WHERE symbol IN (SELECT symbol FROM daily_bars)) AS fetched
FROM (SELECT DISTINCT symbol FROM watchlist)
"""


def price_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage audit of each watch-list symbol's prices."""
    listings = read_table(spark, data_dir, "listings")
    return audit.price_coverage(_bars(spark, data_dir), _symbols(spark, data_dir), listings)


PRICE_COVERAGE_REPORT_SQL = """
SELECT u.symbol,
       CAST(count(b.symbol) AS BIGINT) AS rows,
       CAST(count(DISTINCT b.date) AS BIGINT) AS days,
       min(b.date) AS first_date, max(b.date) AS last_date,
       CAST(count(b.symbol) FILTER (WHERE b.close IS NULL OR NOT (isfinite(b.close) OR isinf(b.close)))
            AS BIGINT) AS missing_close,
       u.symbol IN (SELECT symbol FROM listings) AS listed
FROM (SELECT DISTINCT symbol FROM watchlist) u LEFT JOIN daily_bars b ON b.symbol = u.symbol
GROUP BY u.symbol
"""


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` daily bars in a total order over all columns."""
    return ranking.first_rows(_bars(spark, data_dir), BAR_ORDER_COLUMNS, n)


FIRST_ROWS_SQL = """
SELECT * FROM daily_bars
ORDER BY symbol NULLS FIRST, date NULLS FIRST, ingested_at NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST,
         volume NULLS FIRST
LIMIT 20
"""


def last_rows(spark: SparkSession, data_dir: str, symbol: str = "VANTR", n: int = 3) -> DataFrame:
    """The last ``n`` rows of one symbol's price-and-sentiment series."""
    rows = series.filter_symbol(_history(spark, data_dir), symbol).select(*HISTORY_ORDER_COLUMNS)
    return ranking.last_rows(rows, HISTORY_ORDER_COLUMNS, n)


LAST_ROWS_SQL = """
SELECT date, close, sentiment, text FROM sentiment_history WHERE symbol = 'VANTR'
ORDER BY date DESC NULLS LAST, close DESC NULLS LAST, sentiment DESC NULLS LAST,
         text DESC NULLS LAST
LIMIT 3
"""


def row_at_position(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Per symbol, date and text of the row at zero-based position ``k`` of its series."""
    rows = ranking.row_at_position(_history(spark, data_dir), "symbol", HISTORY_ORDER_COLUMNS, k)
    return rows.select("symbol", "date", "text")


ROW_AT_POSITION_SQL = """
SELECT symbol, date, text FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol
      ORDER BY date NULLS FIRST, close NULLS FIRST, sentiment NULLS FIRST, text NULLS FIRST) AS rn
  FROM sentiment_history)
WHERE rn = 1
"""


def filter_symbol(spark: SparkSession, data_dir: str, symbol: str = "VANTR") -> DataFrame:
    """One symbol's daily bars, matched exactly."""
    return series.filter_symbol(_bars(spark, data_dir), symbol)


FILTER_SYMBOL_SQL = "SELECT * FROM daily_bars WHERE symbol = 'VANTR'"


def filter_valid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a sentiment value (neither NULL nor NaN)."""
    return series.filter_valid(_history(spark, data_dir), "sentiment")


FILTER_VALID_SENTIMENT_SQL = """
SELECT * FROM sentiment_history WHERE isfinite(sentiment) OR isinf(sentiment)
"""


def exclude_symbols(spark: SparkSession, data_dir: str, excluded=DEFAULT_EXCLUDED) -> DataFrame:
    """History rows without the excluded symbols (exact match; NULL symbols kept)."""
    return universe.exclude_symbols(_history(spark, data_dir), excluded)


EXCLUDE_SYMBOLS_SQL = """
SELECT * FROM sentiment_history WHERE symbol IS NULL OR symbol NOT IN ('XOM', 'ON', 'CVX')
"""


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2004, 2, 10),
    end: dt.date = dt.date(2026, 12, 31),
) -> DataFrame:
    """Crypto bars of every pair dated within [start, end]."""
    return series.filter_date_range(read_table(spark, data_dir, "crypto_bars"), start, end)


FILTER_DATE_RANGE_SQL = """
SELECT * FROM crypto_bars
WHERE CAST(date AS DATE) BETWEEN DATE '2004-02-10' AND DATE '2026-12-31'
"""


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of watch-list symbols only, each row as often as it occurs."""
    return universe.restrict_to_universe(_bars(spark, data_dir), _symbols(spark, data_dir))


RESTRICT_TO_UNIVERSE_SQL = """
SELECT * FROM daily_bars WHERE symbol IN (SELECT symbol FROM watchlist)
"""


def price_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of every watch-list symbol's (date, close, volume) series.

    :func:`tickerflow.operators.series.price_volume_series` cuts one symbol's
    series out of it with columns Date, <symbol> and <symbol>_vol.
    """
    bars = universe.restrict_to_universe(_bars(spark, data_dir), _symbols(spark, data_dir))
    return bars.select("symbol", "date", "close", "volume")


PRICE_VOLUME_SERIES_SQL = """
SELECT symbol, date, close, volume FROM daily_bars
WHERE symbol IN (SELECT symbol FROM watchlist)
"""


def price_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of every observed symbol's (date, close, sentiment) series.

    :func:`tickerflow.operators.series.price_sentiment_series` cuts one symbol's
    series out of it with columns date, <symbol> and sentiment.
    """
    return _history(spark, data_dir).select("symbol", "date", "close", "sentiment")


PRICE_SENTIMENT_SERIES_SQL = "SELECT symbol, date, close, sentiment FROM sentiment_history"


def wide_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date with the latest close of each watch-list symbol in its own column.

    Column names are the symbols, in sorted order. The symbol list is read from the
    watch list, whose distinct symbols become columns, so it is bounded by what
    was requested rather than by the data.
    """
    symbols = _symbols(spark, data_dir)
    names = sorted(r.symbol for r in symbols.collect())
    bars = universe.restrict_to_universe(_bars(spark, data_dir), symbols)
    return series.wide_panel(latest_bars(bars), names)


def normalize_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with NaN price markers turned into NULL, ready for SQL stores."""
    return normalize_nans(_bars(spark, data_dir), PRICE_COLUMNS)


def _nan_as_null_sql(c: str) -> str:
    return f"{nan_as_null(c)} AS {c}"


NORMALIZE_MISSING_PRICES_SQL = f"""
SELECT symbol, date, {", ".join(_nan_as_null_sql(c) for c in PRICE_COLUMNS)}, volume, ingested_at
FROM daily_bars
"""


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how a day's news sentiment relates to the next trading day's return.

    Daily sentiment is the mean of the history's valid (non-NULL, non-NaN)
    sentiment values for the symbol and day; returns come from the latest version
    of each daily bar. One row per symbol with at least one day having both:
    symbol, n (such days) and their Pearson correlation (NULL below three days
    or without variation).
    """
    history = series.filter_valid(_history(spark, data_dir), "sentiment")
    daily = history.groupBy("symbol", "date").agg(F.avg("sentiment").alias("sentiment"))
    returns = series.next_day_returns(latest_bars(_bars(spark, data_dir)).select("symbol", "date", "close"))
    pairs = daily.join(returns, on=["symbol", "date"], how="inner")
    return series.correlation_by_symbol(pairs, "sentiment", "next_return")


SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH daily AS (
  SELECT symbol, date, avg(sentiment) AS sentiment FROM sentiment_history
  WHERE isfinite(sentiment) OR isinf(sentiment) GROUP BY symbol, date
), latest AS (
  SELECT symbol, date, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY ingested_at DESC NULLS LAST,
        CASE WHEN isfinite(close) OR isinf(close) THEN close END DESC NULLS LAST,
        CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END DESC NULLS LAST,
        CASE WHEN isfinite(open) OR isinf(open) THEN open END DESC NULLS LAST,
        CASE WHEN isfinite(high) OR isinf(high) THEN high END DESC NULLS LAST,
        CASE WHEN isfinite(low) OR isinf(low) THEN low END DESC NULLS LAST,
        volume DESC NULLS LAST) AS rn
    FROM daily_bars)
  WHERE rn = 1
), returns AS (
  SELECT symbol, date,
         CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1 END
           AS next_return
  FROM latest
), pairs AS (
  SELECT d.symbol, d.sentiment, r.next_return FROM daily d JOIN returns r USING (symbol, date)
  WHERE d.sentiment IS NOT NULL AND r.next_return IS NOT NULL
)
SELECT symbol, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_samp(sentiment) > 0 AND stddev_samp(next_return) > 0
            THEN corr(sentiment, next_return) END AS correlation
FROM pairs GROUP BY symbol
"""


def news_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each watch-list symbol's news: volume, span, late arrivals and empty texts."""
    news = read_table(spark, data_dir, "news_items")
    return audit.news_coverage(news, _symbols(spark, data_dir))


NEWS_COVERAGE_REPORT_SQL = """
SELECT u.symbol,
       CAST(count(n.symbol) AS BIGINT) AS articles,
       CAST(count(DISTINCT n.news_id) AS BIGINT) AS distinct_articles,
       min(n.published_at) AS first_published, max(n.published_at) AS last_published,
       CAST(count(n.symbol) FILTER (WHERE n.fetched_at > n.published_at + INTERVAL 1 DAY) AS BIGINT)
         AS late_articles,
       CAST(count(n.symbol) FILTER (WHERE n.text IS NULL OR length(n.text) = 0) AS BIGINT) AS missing_text
FROM (SELECT DISTINCT symbol FROM watchlist) u LEFT JOIN news_items n ON n.symbol = u.symbol
GROUP BY u.symbol
"""
