"""Futures positioning: net positions, loading rules and joins to daily prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import (
    date_literal,
    midnight_timestamp,
    ntz_literal,
    report_timestamp,
    text_date,
)
from tickerflow.functions.missing import normalize_nans
from tickerflow.functions.positions import (
    COMMERCIAL_SPREAD,
    NONCOMMERCIAL_SPREAD,
    commercial_spread,
    noncommercial_spread,
)
from tickerflow.schemas import POSITION_COLUMNS

REPORT_START = dt.datetime(2004, 1, 31)
REPORT_END = dt.datetime(2026, 12, 31, 23, 59, 59)
CRYPTO_START = dt.date(2004, 2, 10)


def net_positions(reports: DataFrame) -> DataFrame:
    """Commercial and non-commercial net positions of every report row, dates untouched."""
    return reports.select(
        "contract",
        "report_date",
        "fetched_at",
        commercial_spread().alias(COMMERCIAL_SPREAD),
        noncommercial_spread().alias(NONCOMMERCIAL_SPREAD),
    )


def with_report_time(reports: DataFrame, lenient: bool = False) -> DataFrame:
    """Adds ``date``, the parsed report timestamp (strict unless ``lenient``)."""
    return reports.withColumn("date", report_timestamp("report_date", lenient))


def positions_in_range(
    reports: DataFrame,
    start: dt.datetime = REPORT_START,
    end: dt.datetime = REPORT_END,
    lenient: bool = False,
) -> DataFrame:
    """Stored form of positioning reports.

    Keeps reports dated within [start, end] (inclusive; NULL dates are left out),
    the four long/short positions and both net positions. Repeated rows and
    revisions are all kept. Bad date text raises unless ``lenient``.
    """
    dated = with_report_time(reports, lenient)
    return dated.filter(F.col("date").between(ntz_literal(start), ntz_literal(end))).select(
        "contract",
        F.col("date").cast("timestamp_ntz").alias("date"),
        *POSITION_COLUMNS,
        commercial_spread().alias(COMMERCIAL_SPREAD),
        noncommercial_spread().alias(NONCOMMERCIAL_SPREAD),
    )


def unparseable_reports(reports: DataFrame) -> DataFrame:
    """Report rows whose date is NULL or is not a valid date text, unchanged."""
    return reports.filter(report_timestamp("report_date", lenient=True).isNull())


def pair_history(bars: DataFrame, pair: str = "BTCUSD", start: dt.date = CRYPTO_START) -> DataFrame:
    """Stored form of one crypto pair: its rows dated on or after ``start``, NaN as NULL.

    The date text is kept as sent; it is compared as a date.
    """
    rows = bars.filter((F.col("pair") == pair) & (text_date("date") >= date_literal(start)))
    return normalize_nans(rows)


def close_series(prices: DataFrame, name: str = "BTC") -> DataFrame:
    """(date, <name>): the close under ``name``, date text as a midnight timestamp."""
    return prices.select(midnight_timestamp("date").alias("date"), F.col("close").alias(name))


def spread_series(positions: DataFrame, contract: str = "BT", name: str = "btc_com_spread") -> DataFrame:
    """(date, <name>): one contract's commercial net position by report timestamp."""
    return positions.filter(F.col("contract") == contract).select(
        "date", F.col(COMMERCIAL_SPREAD).alias(name)
    )


def exact_date_join(prices: DataFrame, spreads: DataFrame) -> DataFrame:
    """Left equi-join on the exact timestamp.

    Every price row survives; a row with no report keeps NULL; repeated reports
    multiply rows. Nothing is filled forward.
    """
    return prices.join(spreads, on="date", how="left")


def asof_daily_join(
    prices: DataFrame,
    reports: DataFrame,
    value: str = COMMERCIAL_SPREAD,
    name: str = "btc_com_spread",
    by: str | None = None,
) -> DataFrame:
    """Each daily price row with the latest report dated on or before its day.

    ``prices`` has a midnight ``date`` timestamp; ``reports`` has ``date``,
    ``fetched_at`` and ``value``; with ``by``, both carry that instrument key and
    rows only match within an instrument. Reports sharing a timestamp are reduced
    to one: latest ``fetched_at``, then larger ``value`` (NULL last).

    Spark has no as-of join, and a range condition would plan as a nested loop.
    Instead each report is turned into the days it governs — from its own day
    (the next day when stamped after midnight) up to the day before the next
    report, the last one running to the instrument's latest price day — and
    prices equi-join that day table. The day table grows with the calendar span,
    not with the data, and the large price side is never sorted or gathered.
    """
    keys = [by] if by else []
    by_time = Window.partitionBy(*keys, "date").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col(value).desc_nulls_last()
    )
    winners = (
        reports.filter(F.col("date").isNotNull())
        .withColumn("_rank", F.row_number().over(by_time))
        .filter(F.col("_rank") == 1)
        .select(*keys, F.col("date").alias("report_date"), F.col(value).alias(name))
    )
    if by:
        last_days = prices.groupBy(by).agg(F.max(F.to_date("date")).alias("_last_day"))
        winners = winners.join(last_days, on=by, how="inner")
        last_day = F.col("_last_day")
    else:
        # The latest price day, as a scalar subquery rather than a joined row.
        last_day = prices.agg(F.max(F.to_date("date"))).scalar()
    # An instrument's reports are a few per week, so ordering them in one window
    # partition stays small whatever the size of the price side.
    following = Window.partitionBy(*keys).orderBy("report_date")
    day = F.to_date("report_date")
    first_covered = F.when(F.col("report_date") == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1)
    )
    next_report = F.col("_next")
    next_day = F.to_date(next_report)
    last_covered = F.when(next_report.isNull(), last_day).when(
        next_report == next_day.cast("timestamp_ntz"), F.date_sub(next_day, 1)
    ).otherwise(next_day)
    governed = (
        winners.withColumn("_next", F.lead("report_date").over(following))
        .withColumn("_first", first_covered)
        .withColumn("_last", last_covered)
        .filter(F.col("_first") <= F.col("_last"))
        .select(
            *keys,
            F.explode(F.sequence("_first", "_last")).alias("_day"),
            "report_date",
            name,
        )
    )
    return (
        prices.withColumn("_day", F.to_date("date"))
        .join(governed, on=[*keys, "_day"], how="left")
        .select(*[c for c in prices.columns], "report_date", name)
    )


def position_changes(reports: DataFrame) -> DataFrame:
    """Net positions of one-per-date reports and their change since the contract's previous report."""
    previous = Window.partitionBy("contract").orderBy("date")
    nets = reports.select(
        "contract",
        "date",
        commercial_spread().alias(COMMERCIAL_SPREAD),
        noncommercial_spread().alias(NONCOMMERCIAL_SPREAD),
    )
    return nets.select(
        "*",
        (F.col(COMMERCIAL_SPREAD) - F.lag(COMMERCIAL_SPREAD).over(previous)).alias("comm_change"),
        (F.col(NONCOMMERCIAL_SPREAD) - F.lag(NONCOMMERCIAL_SPREAD).over(previous)).alias(
            "non_comm_change"
        ),
    )
