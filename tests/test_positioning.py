"""Net positions, report-date parsing and the exact-date and as-of joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.dates import midnight_timestamp, report_timestamp
from tickerflow.operators import audit, positioning
from tickerflow.schemas import COT_REPORTS

TS = dt.datetime


def _reports(spark, rows):
    """rows: (report_date text, comm long, comm short, noncomm long, noncomm short, fetched_at)."""
    data = [
        ("BT", "CME", d, None, nl, ns, None, cl, cs, None, None, f or TS(2024, 1, 1))
        for d, cl, cs, nl, ns, f in rows
    ]
    return spark.createDataFrame(data, COT_REPORTS)


def test_net_positions_and_missing_operand(spark):
    df = _reports(spark, [("2024-01-02", 100, 140, 70, 20, None), ("2024-01-09", None, 5, 1, None, None)])
    got = positioning.net_positions(df).orderBy("report_date").collect()
    assert (got[0].comm_spread, got[0].non_comm_spred) == (-40, 50)
    assert (got[1].comm_spread, got[1].non_comm_spred) == (None, None)


def test_report_dates_parse_strictly(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02 12:00:00",), (None,)], "t string")
    got = [r.d for r in df.select(report_timestamp("t").alias("d")).collect()]
    assert got == [TS(2024, 1, 2), TS(2024, 1, 2, 12), None]
    for bad in ("2024-13-01", "2024-01", "2024-01-02T00:00:00", " 2024-01-02"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(report_timestamp("t")).collect()
    lenient = spark.createDataFrame([("2024-13-01",), ("junk",)], "t string")
    assert [r[0] for r in lenient.select(report_timestamp("t", lenient=True)).collect()] == [None, None]


def test_price_dates_become_midnight(spark):
    df = spark.createDataFrame([("2024-01-02",)], "t string")
    assert df.select(midnight_timestamp("t")).first()[0] == TS(2024, 1, 2)
    with pytest.raises(Exception):
        spark.createDataFrame([("01/02/2024",)], "t string").select(midnight_timestamp("t")).collect()


def _prices(spark, days):
    return spark.createDataFrame([(TS(2024, 1, d), float(d)) for d in days], "date timestamp_ntz, BTC double")


def _spreads(spark, rows):
    return spark.createDataFrame(rows, "date timestamp_ntz, btc_com_spread bigint")


def test_exact_date_join_keeps_every_price_row(spark):
    prices = _prices(spark, [1, 2, 3])
    spreads = _spreads(spark, [(TS(2024, 1, 2), -40), (TS(2024, 1, 9), 5)])
    got = sorted(positioning.exact_date_join(prices, spreads).collect(), key=lambda r: r.date)
    assert [r.btc_com_spread for r in got] == [None, -40, None]


def test_duplicate_report_multiplies_rows(spark):
    prices = _prices(spark, [1, 2, 3])
    spreads = _spreads(spark, [(TS(2024, 1, 2), -40), (TS(2024, 1, 2), -40), (TS(2024, 1, 9), 5)])
    assert positioning.exact_date_join(prices, spreads).count() == 4


def test_report_after_midnight_matches_no_day(spark):
    prices = _prices(spark, [2])
    spreads = _spreads(spark, [(TS(2024, 1, 2, 12), -40)])
    assert positioning.exact_date_join(prices, spreads).first().btc_com_spread is None


def test_asof_join_carries_latest_report(spark):
    prices = _prices(spark, [1, 2, 3, 9, 10])
    reports = spark.createDataFrame(
        [
            (TS(2024, 1, 2), TS(2024, 1, 5), -40),
            (TS(2024, 1, 2), TS(2024, 1, 4), 99),  # older revision loses
            (TS(2024, 1, 9, 12), TS(2024, 1, 9), 5),  # after midnight: from the next day
        ],
        "date timestamp_ntz, fetched_at timestamp_ntz, comm_spread bigint",
    )
    got = sorted(positioning.asof_daily_join(prices, reports).collect(), key=lambda r: r.date)
    assert [r.btc_com_spread for r in got] == [None, -40, -40, -40, 5]
    assert got[4].report_date == TS(2024, 1, 9, 12)


def test_asof_join_ties_go_to_larger_value(spark):
    prices = _prices(spark, [3])
    reports = spark.createDataFrame(
        [(TS(2024, 1, 2), TS(2024, 1, 5), None), (TS(2024, 1, 2), TS(2024, 1, 5), 7),
         (TS(2024, 1, 2), TS(2024, 1, 5), 3)],
        "date timestamp_ntz, fetched_at timestamp_ntz, comm_spread bigint",
    )
    assert positioning.asof_daily_join(prices, reports).first().btc_com_spread == 7


def test_asof_join_keeps_repeated_price_rows(spark):
    prices = _prices(spark, [2, 2, 3])
    reports = spark.createDataFrame(
        [(TS(2024, 1, 2), TS(2024, 1, 5), 1)], "date timestamp_ntz, fetched_at timestamp_ntz, comm_spread bigint"
    )
    assert positioning.asof_daily_join(prices, reports).count() == 3


@pytest.mark.parametrize(
    "values,expected", [([1, None], False), ([None], True), ([], True)]
)
def test_all_null_probe(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    assert audit.all_null(df, "x").first().all_null is expected


def test_positions_in_range_drops_undated_and_out_of_range(spark):
    df = _reports(spark, [("2003-12-30", 1, 1, 1, 1, None), (None, 1, 1, 1, 1, None),
                          ("2024-01-02", 3, 1, 1, 1, None), ("2027-01-05", 1, 1, 1, 1, None)])
    got = positioning.positions_in_range(df).collect()
    assert [(r.date, r.comm_spread) for r in got] == [(TS(2024, 1, 2), 2)]
    assert positioning.positions_in_range(df).filter(F.col("contract") != "BT").count() == 0
