"""Comparison of a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "listings", "watchlist", "daily_bars", "crypto_bars", "cot_reports", "income_reports",
    "news_items", "sentiment_history", "feed_responses", "sentiment_classes",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the SQL result's rows (as a multiset) and columns."""
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    names = [d[0].lower() for d in con.description]
    assert [c.lower() for c in df.columns] == names
    got = rows_of(df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
