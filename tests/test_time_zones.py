"""Results do not depend on the session time zone: all timestamps are zone-less."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickerflow.functions.dates import ntz_literal


@pytest.fixture()
def eastern(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_less_literal_keeps_wall_clock(eastern):
    df = eastern.createDataFrame(
        [(dt.datetime(2004, 1, 31),), (dt.datetime(2004, 1, 30, 23),)], "t timestamp_ntz"
    )
    kept = df.filter(F.col("t") >= ntz_literal(dt.datetime(2004, 1, 31))).collect()
    assert [r.t for r in kept] == [dt.datetime(2004, 1, 31)]
