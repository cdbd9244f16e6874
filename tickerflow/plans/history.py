"""Every version of the quarterly statements, with the time in which it was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.missing import normalize_nans
from tickerflow.operators.versions import income_order, winners
from tickerflow.plans.sql import nan_as_null
from tickerflow.session import fresh_path
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table

STATEMENT = ["symbol", "date"]


def statement_periods(rows: DataFrame) -> DataFrame:
    """One row per version, valid from ``accepted_date`` until ``known_to``, exclusive.

    ``known_to`` is the next version's date, NULL for the latest. Rows may already carry
    periods: these are drawn anew, so a version that turns up late splits the period in
    which it falls.
    """
    versions = winners(normalize_nans(rows), [*STATEMENT, "accepted_date"], income_order())
    later = F.lead("accepted_date").over(Window.partitionBy(*STATEMENT).orderBy("accepted_date"))
    return versions.withColumn("known_to", later)


def statement_history(spark: SparkSession, path: str) -> KeyedTable:
    """The stored history; merging any batch of statements brings it up to date."""
    return KeyedTable(spark, path, statement_periods)


def known_at(history: DataFrame, moment) -> DataFrame:
    """The statements as they were known at ``moment``: at most one version of each."""
    later = F.col("known_to").isNull() | (F.lit(moment) < F.col("known_to"))
    return history.where((F.col("accepted_date") <= F.lit(moment)) & later)


def statement_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every quarterly statement, and from when until when it was known."""
    history = statement_history(spark, fresh_path(spark, "statement-history"))
    history.merge(read_table(spark, data_dir, "income_reports"))
    return history.current().select(
        *STATEMENT, F.col("accepted_date").alias("known_from"), "known_to", "revenue", "net_income", "eps"
    )


STATEMENT_VALIDITY_SQL = f"""
WITH versions AS (
  SELECT *, {nan_as_null("eps")} AS own_eps, row_number() OVER (
    PARTITION BY symbol, date, accepted_date
    ORDER BY revenue DESC NULLS LAST, net_income DESC NULLS LAST, operating_income DESC NULLS LAST,
             cost_of_revenue DESC NULLS LAST, {nan_as_null("eps")} DESC NULLS LAST,
             link ASC NULLS FIRST) AS version
  FROM income_reports
)
SELECT symbol, date, accepted_date AS known_from,
       lead(accepted_date) OVER (PARTITION BY symbol, date ORDER BY accepted_date) AS known_to,
       revenue, net_income, own_eps AS eps
FROM versions WHERE version = 1
"""
