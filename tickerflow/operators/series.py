"""Per-symbol series: filters, projections named after the symbol, and a wide panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import date_literal, text_date
from tickerflow.functions.missing import is_missing


def filter_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Rows whose symbol equals ``symbol`` exactly; pushed down to the Parquet scan."""
    return df.filter(F.col("symbol") == symbol)


def filter_valid(df: DataFrame, column: str = "sentiment") -> DataFrame:
    """Rows whose ``column`` is neither NULL nor NaN; infinities are kept."""
    return df.filter(~is_missing(column))


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "date") -> DataFrame:
    """Rows whose 'YYYY-MM-DD' text ``column`` lies in [start, end]; NULL dates are left out."""
    return df.filter(text_date(column).between(date_literal(start), date_literal(end)))


def quoted(name: str) -> str:
    """A column reference string that resolves any name, dots and spaces included."""
    return "`" + name.replace("`", "``") + "`"


def symbol_series(
    long_form: DataFrame,
    symbol: str,
    date_name: str,
    value_columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """One symbol's series with columns renamed after the symbol.

    ``value_columns`` pairs a source column with a name pattern, where ``{}``
    stands for the symbol, e.g. ``[("close", "{}"), ("volume", "{}_vol")]``. Names
    are applied last and never altered; refer to them with :func:`quoted`.
    """
    rows = filter_symbol(long_form, symbol)
    return rows.select(
        F.col("date").alias(date_name),
        *[F.col(src).alias(pattern.format(symbol)) for src, pattern in value_columns],
    )


def price_volume_series(long_form: DataFrame, symbol: str) -> DataFrame:
    """(Date, <symbol>, <symbol>_vol) for one symbol."""
    return symbol_series(long_form, symbol, "Date", [("close", "{}"), ("volume", "{}_vol")])


def price_sentiment_series(long_form: DataFrame, symbol: str) -> DataFrame:
    """(date, <symbol>, sentiment) for one symbol."""
    return symbol_series(long_form, symbol, "date", [("close", "{}"), ("sentiment", "sentiment")])


def wide_panel(
    prices: DataFrame, symbols: Sequence[str], value: str = "close", key: str = "date"
) -> DataFrame:
    """One row per ``key`` with one ``value`` column per symbol, named after it.

    ``prices`` must hold one row per (symbol, key), e.g. the latest version of each
    bar. The symbol list is given explicitly, so the pivot needs no extra pass to
    discover values and its columns do not depend on the data; it runs as a
    partial aggregate on ``key``.
    """
    return (
        prices.groupBy(key)
        .pivot("symbol", list(symbols))
        .agg(F.first(value))
        .orderBy(key)
    )


def next_day_returns(prices: DataFrame) -> DataFrame:
    """(symbol, date, next_return): close-to-close return to the symbol's next trading day.

    ``prices`` holds one close per (symbol, date). The return is NULL for the last
    day, or when either close is NULL or the first is zero. The window orders
    one symbol's days, so its size follows the length of the series, not the
    number of raw rows.
    """
    following = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("close").over(following)
    ret = F.when(F.col("close") != 0, nxt / F.col("close") - 1)
    return prices.select("symbol", "date", ret.alias("next_return"))


def correlation_by_symbol(pairs: DataFrame, x: str, y: str, min_pairs: int = 3) -> DataFrame:
    """(symbol, n, correlation): Pearson correlation of ``x`` and ``y`` per symbol.

    Only rows with both values count. The correlation is NULL with fewer than
    ``min_pairs`` pairs or when either side does not vary. It is a partial
    aggregate (co-moments merged across partitions).
    """
    both = pairs.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = both.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("_corr"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    varies = (F.col("n") >= min_pairs) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select("symbol", "n", F.when(varies, F.col("_corr")).alias("correlation"))


def missing_runs(held: DataFrame, bounds: DataFrame) -> DataFrame:
    """(key, first, last) of every unbroken run of places that a series does not hold.

    ``held`` has (key, place), places being whole numbers; ``bounds`` has (key, before,
    after), the places just outside the series. A run lies between two held places, or
    bounds, that don't follow each other.
    """
    key = held.columns[0]
    ends = bounds.select(key, F.explode(F.array("before", "after")).alias("place"))
    previous = F.lag("place").over(Window.partitionBy(key).orderBy("place"))
    return (
        held.unionByName(ends)
        .select(key, (previous + 1).alias("first"), (F.col("place") - 1).alias("last"))
        .where("first <= last")
    )
