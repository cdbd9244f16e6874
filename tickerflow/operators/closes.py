"""Summaries of daily closes: returns, falls, calm and nervous periods, similar symbols."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Symbols per side of one block of the correlation matrix.
SYMBOLS_PER_BLOCK = 256
#: Days whose returns are laid out as a matrix at a time.
DAYS_TOGETHER = 500
NEIGHBOURS = "symbol string, other_symbol string, correlation double, days bigint"
PERIODS = "symbol string, from_date date, to_date date, days bigint, volatility double"


def sound_closes(bars: DataFrame) -> DataFrame:
    """(symbol, date, close) of bars with a finite close above 0."""
    close = F.col("close")
    return bars.where((close > 0) & (close < float("inf"))).select("symbol", "date", "close")


def daily_changes(closes: DataFrame) -> DataFrame:
    """(symbol, date, ratio) of each close to the one before; a symbol's first has none."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return closes.select("symbol", "date", (F.col("close") / before).alias("ratio")).where("ratio IS NOT NULL")


def deepest_falls(closes: DataFrame, years_per_block: int = 1) -> DataFrame:
    """(symbol, fall, peak_date, low_date, recovered_on): the largest fall of every symbol.

    The highest close so far is found in blocks of years: each block is summed up by its
    highest close, these run on from block to block, and only then does each block look at
    its own days. So no task sorts a whole history, and any block size gives the same.
    Equal falls go to the earliest low, then the latest peak. Without a fall, ``fall`` is 0
    and the dates are NULL.
    """
    block = F.floor(F.year("date") / years_per_block)
    price = F.struct("close", "date")
    days = closes.withColumn("block", block)
    earlier = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        days.groupBy("symbol", "block")
        .agg(F.max(price).alias("high"))
        .select("symbol", "block", F.max("high").over(earlier).alias("high"))
    )
    within = Window.partitionBy("symbol", "block").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.greatest(F.col("high"), F.max(price).over(within))
    lows = (
        days.join(blocks, ["symbol", "block"])
        .withColumn("peak", peak)
        .withColumn("fall", F.coalesce(1 - F.col("close") / F.col("peak.close"), F.lit(0.0)))
    )
    deepest = lows.groupBy("symbol").agg(
        F.min(F.struct((-F.col("fall")).alias("rise"), "date", "peak")).alias("low")
    )
    fell = F.col("low.rise") < 0
    found = deepest.select(
        "symbol",
        F.when(fell, -F.col("low.rise")).otherwise(0.0).alias("fall"),
        F.when(fell, F.col("low.peak.date")).alias("peak_date"),
        F.when(fell, F.col("low.date")).alias("low_date"),
        F.when(fell, F.col("low.peak.close")).alias("peak_close"),
    )
    recovered = (
        closes.join(found.where("peak_close IS NOT NULL"), "symbol")
        .where("date > low_date AND close >= peak_close")
        .groupBy("symbol")
        .agg(F.min("date").alias("recovered_on"))
    )
    return found.drop("peak_close").join(recovered, "symbol", "left")


def _gathered(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, ...]:
    """Symbols in order, whether each is on the other side; then of each return, by day,
    the day, the place of its symbol and its size.
    """
    places: dict[str, int] = {}
    sides: list[bool] = []
    parts = []
    for batch in batches:
        codes, names = pd.factorize(batch["symbol"])
        for name, side in zip(names, batch["other_side"].to_numpy()[np.unique(codes, return_index=True)[1]]):
            if name not in places:
                places[name] = len(places)
                sides.append(side)
        own = np.array([places[name] for name in names], np.int32)[codes]
        parts.append((batch["day"].to_numpy(np.int32), own, batch["ratio"].to_numpy(float)))
    day, own, ratio = (np.concatenate(column) for column in zip(*parts))
    del parts
    symbols = np.array(list(places))
    order = np.argsort(symbols)
    by_day = np.argsort(day, kind="stable")
    place = np.argsort(order).astype(np.int32)[own]
    return symbols[order], np.array(sides, bool)[order], day[by_day], place[by_day], ratio[by_day]


def _best_partners(a: np.ndarray, b: np.ndarray, found: np.ndarray, n: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` symbols of ``b`` with the highest finite correlation for each of ``a``."""
    best = np.argsort(-found, axis=1, kind="stable")[:, :most]
    own = np.repeat(np.arange(len(a)), best.shape[1])
    best = best.ravel()
    keep = np.isfinite(found[own, best])
    own, best = own[keep], best[keep]
    return pd.DataFrame(
        {
            "symbol": a[own],
            "other_symbol": b[best],
            "correlation": found[own, best].clip(-1, 1),
            "days": n[own, best].astype(int),
        }
    )


def _correlations(least_days: int, most: int):
    """The ``most`` best partners of each symbol within one block of the matrix."""

    def compare(block: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, other_side, day, own, returns = _gathered(batches)
        # Around each symbol's mean, so that sums of squares stay exact.
        means = np.bincount(own, returns) / np.bincount(own)
        within = block[0] == block[1]
        left, right = (slice(None), slice(None)) if within else (~other_side, other_side)
        a, b = symbols[left], symbols[right]
        n, sum_x, sum_y, squares_x, squares_y, products = np.zeros((6, len(a), len(b)))
        starts = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
        for first in range(0, len(starts), DAYS_TOGETHER):
            start, end = starts[first], np.append(starts, len(day))[min(first + DAYS_TOGETHER, len(starts))]
            row = np.searchsorted(day[starts[first : first + DAYS_TOGETHER]], day[start:end])
            values, known = np.zeros((2, row[-1] + 1, len(symbols)))
            values[row, own[start:end]] = returns[start:end] - means[own[start:end]]
            known[row, own[start:end]] = 1
            x, in_x, y, in_y = values[:, left], known[:, left], values[:, right], known[:, right]
            n += in_x.T @ in_y
            sum_x += x.T @ in_y
            sum_y += in_x.T @ y
            squares_x += (x * x).T @ in_y
            squares_y += in_x.T @ (y * y)
            products += x.T @ y
        with np.errstate(divide="ignore", invalid="ignore"):
            spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
            found = (products - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        # Rounding leaves a little spread where all returns are equal.
        varied = (spread_x > 1e-12 * squares_x) & (spread_y > 1e-12 * squares_y)
        valid = (n >= least_days) & varied & (a[:, None] != b[None, :])
        found = np.where(valid, found, -np.inf)
        yield _best_partners(a, b, found, n, most)
        if not within:
            yield _best_partners(b, a, found.T, n.T, most)

    return compare


def closest_symbols(changes: DataFrame, least_days: int = 60, most: int = 10) -> DataFrame:
    """(symbol, rank, other_symbol, correlation, days): the partners that move most alike.

    Correlations of daily returns over the days that both symbols have, at least
    ``least_days``. The matrix of all pairs is computed in blocks of symbols, of which only
    each symbol's best partners leave; all pairs are never written. A block takes its
    returns in batches and sums up some days at a time, so its memory does not grow with
    the number of symbols. Equal correlations go to the smaller symbol.
    """
    changes = changes.where("symbol IS NOT NULL AND date IS NOT NULL")
    n = changes.select("symbol").distinct().count()
    blocks = -(-n // SYMBOLS_PER_BLOCK) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = changes.select("symbol", F.unix_date("date").alias("day"), "ratio", own.alias("own"))
    pairs = rows.withColumn("other", all_blocks).select(
        F.least("own", "other").alias("a"),
        F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).alias("other_side"),
        "symbol",
        "day",
        "ratio",
    )
    best = pairs.groupBy("a", "b").applyInPandas(_correlations(least_days, most), NEIGHBOURS)
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("symbol", "rank", "other_symbol", "correlation", "days")


def best_cuts(squares: np.ndarray, shortest: int, prune: bool = True) -> list[int]:
    """Where the periods of the cheapest division of squared returns end.

    A period of m returns with mean square v costs m * ln(v + 1e-12) + 2 * ln(n). A start
    that can't win against a later one any more is pruned, once the later one is far enough
    back for a period of its own.
    """
    n = len(squares)
    total = np.append(0.0, np.cumsum(squares))
    best, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    penalty = 2 * np.log(n)
    starts, doomed = np.array([0]), {}
    for end in range(shortest, n + 1):
        new = end - shortest
        if new >= shortest:
            starts = np.append(starts, new)
        if new in doomed:
            starts = np.setdiff1d(starts, doomed.pop(new), assume_unique=True)
        length = end - starts
        mean = np.maximum(total[end] - total[starts], 0) / length
        costs = best[starts] + length * np.log(mean + 1e-12)
        least = costs.argmin()
        best[end], start_of[end] = costs[least] + penalty, starts[least]
        if prune:
            doomed[end] = starts[costs >= best[end] + 1e-9]
    ends = [n]
    while start_of[ends[-1]]:
        ends.append(start_of[ends[-1]])
    return ends[::-1]


def _periods(shortest: int):
    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        squares = np.log(series["ratio"].to_numpy()) ** 2
        dates, rows = series["date"].tolist(), []
        if len(squares) >= shortest:
            start = 0
            for end in best_cuts(squares, shortest):
                volatility = np.sqrt(squares[start:end].mean())
                rows.append((series["symbol"].iloc[0], dates[start], dates[end - 1], end - start, volatility))
                start = end
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PERIODS.split(", ")])

    return divide


def price_regimes(changes: DataFrame, shortest: int = 20) -> DataFrame:
    """(symbol, from_date, to_date, days, volatility): calm and nervous periods.

    Each symbol's returns are cut where the mean square of their logarithms changes, into
    periods of at least ``shortest`` returns. Symbols with fewer returns give no row.
    """
    return changes.groupBy("symbol").applyInPandas(_periods(shortest), PERIODS)
