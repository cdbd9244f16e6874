"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later reach the Parquet scan (pushed filters,
    pruned read schema), so callers select only what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
