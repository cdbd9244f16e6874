"""Row-count and coverage audits of loaded data against the requested universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.missing import is_missing
from tickerflow.operators.universe import restrict_to_universe


def count_rows(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each named frame, e.g. ``count_rows(a=df1, b=df2)``.

    Each count is a scalar subquery over a partial aggregate, so every input is
    scanned once in parallel and nothing is joined.
    """
    first, *_ = frames.values()
    counts = [df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in frames.items()]
    return first.sparkSession.range(1).select(*counts)


def all_null(df: DataFrame, column: str) -> DataFrame:
    """One row: true when no row holds a non-NULL ``column`` (also with no rows).

    This is a probe for a join that matched nothing, not a count of NULLs.
    """
    return df.agg((F.count(column) == 0).alias("all_null"))


def _counts_by_symbol(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    return restrict_to_universe(bars.select("symbol"), symbols).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows")
    )


def rows_per_symbol(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """History length of every universe symbol, 0 when it has no rows.

    Counting is a partial (map-side) aggregate, so a symbol holding a large share
    of the rows never lands whole in one task.
    """
    counts = _counts_by_symbol(bars, symbols)
    return symbols.join(counts, "symbol", "left").select(
        "symbol", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def symbol_counts(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row: symbols requested and requested symbols that have at least one row."""
    fetched = _counts_by_symbol(bars, symbols).select("symbol", F.lit(True).alias("_has"))
    return symbols.join(fetched, "symbol", "left").agg(
        F.count(F.lit(1)).alias("requested"), F.count("_has").alias("fetched")
    )


def price_coverage(bars: DataFrame, symbols: DataFrame, listings: DataFrame) -> DataFrame:
    """Coverage audit per universe symbol.

    rows (repeats counted), days (distinct dates), first and last date, closes
    missing as NULL or NaN, and whether the symbol is listed. ``listings`` must
    hold each symbol at most once.
    """
    stats = (
        restrict_to_universe(bars.select("symbol", "date", "close"), symbols)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.when(is_missing("close"), True)).alias("missing_close"),
        )
    )
    # Listings hold each symbol once, so this join cannot repeat universe rows.
    listed = listings.select("symbol", F.lit(True).alias("_listed"))
    return (
        symbols.join(stats, "symbol", "left")
        .join(listed, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
            "first_date",
            "last_date",
            F.coalesce("missing_close", F.lit(0)).cast("bigint").alias("missing_close"),
            F.coalesce("_listed", F.lit(False)).alias("listed"),
        )
    )


def news_coverage(news: DataFrame, symbols: DataFrame, late_after: str = "1 day") -> DataFrame:
    """News audit per universe symbol.

    articles (rows, repeats counted), distinct article ids, first and last
    publication time, articles fetched more than ``late_after`` after publication,
    and articles with NULL or empty text. Symbols without news get zeros.
    """
    late = F.col("fetched_at") > F.col("published_at") + F.expr(f"INTERVAL {late_after}")
    missing = F.col("text").isNull() | (F.length("text") == 0)
    stats = (
        restrict_to_universe(news.select("symbol", "news_id", "published_at", "fetched_at", "text"), symbols)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count_distinct("news_id").alias("distinct_articles"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            F.count(F.when(late, True)).alias("late_articles"),
            F.count(F.when(missing, True)).alias("missing_text"),
        )
    )
    counts = ["articles", "distinct_articles", "late_articles", "missing_text"]
    return symbols.join(stats, "symbol", "left").select(
        "symbol",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[:2]],
        "first_published",
        "last_published",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[2:]],
    )
