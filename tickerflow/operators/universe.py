"""The requested symbol universe and membership filters against it.

The universe is the set of distinct watch-list symbols, compared exactly: case and
spaces count, so 'abc', 'ABC' and 'ABC ' are three symbols.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def universe(watchlist: DataFrame) -> DataFrame:
    """One row per distinct requested symbol."""
    return watchlist.select("symbol").distinct()


def restrict_to_universe(df: DataFrame, symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``symbols``, each kept as often as it occurs.

    A left semi join: repeated universe entries never repeat rows, and the symbol
    filter becomes a runtime filter on the large side's scan.
    """
    keys = symbols.select(F.col("symbol").alias(column))
    return df.join(keys, on=column, how="left_semi")


def symbols_outside(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct symbol values of ``df`` that are not in ``symbols`` (NULL included).

    EXCEPT DISTINCT compares NULLs as equal, so a NULL symbol is listed once.
    """
    return df.select("symbol").subtract(symbols.select("symbol"))


def distinct_symbols(df: DataFrame) -> DataFrame:
    """The distinct symbol values present, NULL included."""
    return df.select("symbol").distinct()


def exclude_symbols(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Drop rows whose symbol is exactly one of ``excluded``; NULL symbols stay."""
    excluded = list(excluded)
    if not excluded:
        return df
    sym = F.col("symbol")
    return df.filter(sym.isNull() | ~sym.isin(excluded))
