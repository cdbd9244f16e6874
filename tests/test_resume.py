"""Full loads: their end date, and finishing them after a stop at any point."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickerflow.plans import lasting
from tickerflow.sources import fs

TABLES = ("cot_reports", "crypto_bars", "income_reports", "daily_bars", "news_items", "watchlist")


def changed_copy(source: str, folder: str, contract: str, report_date: str) -> str:
    """The loads' tables, with one more report that is made up for the test."""
    os.makedirs(folder)
    for name in TABLES:
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    reports = pq.read_table(f"{source}/cot_reports.parquet")
    new = reports.slice(0, 1).to_pylist()[0] | {"contract": contract, "report_date": report_date}
    os.remove(f"{folder}/cot_reports.parquet")
    more = pa.Table.from_pylist([new], schema=reports.schema)
    pq.write_table(pa.concat_tables([reports, more]), f"{folder}/cot_reports.parquet")
    return folder


def rows_of(status) -> dict:
    return {(r.dataset, r.target): r.rows for r in status.collect()}


FIRST_RUN = """
import datetime as dt, sys
from pyspark.sql import SparkSession
from tickerflow.plans import lasting
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
lasting.extend_warehouse(spark, sys.argv[2], sys.argv[3], dt.date(2026, 6, 30)).collect()
"""


def test_a_lasting_warehouse_needs_a_lasting_folder():
    session = SimpleNamespace(conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lasting.LastingWarehouse(session, "any").root
    assert lasting.LastingWarehouse(session, "any", "/shared/").root == "/shared/tickerflow/warehouses/any"
