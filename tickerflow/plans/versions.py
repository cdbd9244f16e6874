"""Keyed merges: fetched rows folded into tables holding the latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.dates import report_timestamp
from tickerflow.functions.missing import normalize_nans
from tickerflow.operators.versions import (
    bar_order,
    first_fetched_order,
    income_order,
    report_order,
    winners,
)
from tickerflow.session import fresh_path
from tickerflow.sources.stores import FileStore, KeyedTable
from tickerflow.plans.sql import nan_as_null
from tickerflow.sources.tables import read_table


def latest_bars(rows: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest ingested, remaining ties by larger values."""
    return winners(normalize_nans(rows), ["symbol", "date"], bar_order())


def latest_statements(rows: DataFrame) -> DataFrame:
    """One statement per (symbol, date): the latest accepted version."""
    return winners(normalize_nans(rows), ["symbol", "date"], income_order())


def latest_reports(rows: DataFrame) -> DataFrame:
    """One report per (contract, date): the latest fetched revision."""
    return winners(rows, ["contract", "date"], report_order())


def first_fetched_articles(rows: DataFrame) -> DataFrame:
    """One row per article id: the first one fetched."""
    return winners(rows, ["news_id"], first_fetched_order())


def keyed_reports(reports: DataFrame) -> DataFrame:
    """Reports with their key timestamp ``date`` first, rows without a report date left out."""
    dated = reports.filter(F.col("report_date").isNotNull())
    return dated.select("contract", report_timestamp("report_date").alias("date"),
                        *[c for c in reports.columns if c != "contract"])


def _merge_into_new_table(
    spark: SparkSession, rows: DataFrame, select_winners, purpose: str
) -> DataFrame:
    table = KeyedTable(spark, fresh_path(spark, purpose), select_winners)
    table.merge(rows)
    return table.current(rows.schema)


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetched bars into a price table keyed by (symbol, date); returns the table."""
    bars = read_table(spark, data_dir, "daily_bars")
    return _merge_into_new_table(spark, bars, latest_bars, "daily-prices")


def upsert_cot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reports and revisions into a table keyed by (contract, report timestamp).

    Rows without a report date cannot be keyed; they are set aside in a
    ``cot_undated`` table beside the merged one.
    """
    reports = read_table(spark, data_dir, "cot_reports")
    root = fresh_path(spark, "positioning")
    FileStore(spark, root).create(reports.filter(F.col("report_date").isNull()), "cot_undated")
    table = KeyedTable(spark, f"{root}/reports", latest_reports)
    keyed = keyed_reports(reports)
    table.merge(keyed)
    return table.current(keyed.schema)


def upsert_income_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge statements and restatements into a table keyed by (symbol, period date)."""
    statements = read_table(spark, data_dir, "income_reports")
    return _merge_into_new_table(spark, statements, latest_statements, "statements")


def dedupe_news_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per news article id, the first one fetched."""
    return first_fetched_articles(read_table(spark, data_dir, "news_items"))


UPSERT_DAILY_BARS_SQL = f"""
SELECT symbol, date, {nan_as_null("open")} AS open, {nan_as_null("high")} AS high,
       {nan_as_null("low")} AS low, {nan_as_null("close")} AS close,
       {nan_as_null("adj_close")} AS adj_close, volume, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY ingested_at DESC NULLS LAST, {nan_as_null("close")} DESC NULLS LAST,
             {nan_as_null("adj_close")} DESC NULLS LAST, {nan_as_null("open")} DESC NULLS LAST,
             {nan_as_null("high")} DESC NULLS LAST, {nan_as_null("low")} DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM daily_bars)
WHERE rn = 1
"""

UPSERT_COT_REPORTS_SQL = """
SELECT contract, date, market_and_exchange_names, report_date, open_interest_all,
       noncomm_positions_long_all, noncomm_positions_short_all, noncomm_positions_spread_all,
       comm_positions_long_all, comm_positions_short_all, nonrept_positions_long_all,
       nonrept_positions_short_all, fetched_at
FROM (
  SELECT *, CAST(report_date AS TIMESTAMP) AS date, row_number() OVER (
    PARTITION BY contract, CAST(report_date AS TIMESTAMP)
    ORDER BY fetched_at DESC NULLS LAST, open_interest_all DESC NULLS LAST,
             noncomm_positions_long_all DESC NULLS LAST, noncomm_positions_short_all DESC NULLS LAST,
             noncomm_positions_spread_all DESC NULLS LAST, comm_positions_long_all DESC NULLS LAST,
             comm_positions_short_all DESC NULLS LAST, nonrept_positions_long_all DESC NULLS LAST,
             nonrept_positions_short_all DESC NULLS LAST, report_date ASC NULLS FIRST) AS rn
  FROM cot_reports WHERE report_date IS NOT NULL)
WHERE rn = 1
"""

UPSERT_INCOME_REPORTS_SQL = f"""
SELECT symbol, date, period, calendar_year, reported_currency, filling_date, accepted_date,
       revenue, cost_of_revenue, operating_income, net_income, {nan_as_null("eps")} AS eps,
       weighted_average_shs_out, link
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY accepted_date DESC NULLS LAST, revenue DESC NULLS LAST, net_income DESC NULLS LAST,
             operating_income DESC NULLS LAST, cost_of_revenue DESC NULLS LAST,
             {nan_as_null("eps")} DESC NULLS LAST, link ASC NULLS FIRST) AS rn
  FROM income_reports)
WHERE rn = 1
"""

DEDUPE_NEWS_ITEMS_SQL = """
SELECT news_id, symbol, published_at, fetched_at, site, title, text, url
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY news_id
    ORDER BY fetched_at ASC NULLS FIRST, published_at ASC NULLS FIRST, symbol ASC NULLS FIRST,
             site ASC NULLS FIRST, title ASC NULLS FIRST, text ASC NULLS FIRST,
             url ASC NULLS FIRST) AS rn
  FROM news_items)
WHERE rn = 1
"""
