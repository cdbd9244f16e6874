"""Physical plans: filters and projections reach the scan, joins against the watch
list do not shuffle the large side, and merges are idempotent."""

from __future__ import annotations

from tests.oracle import rows_of
from tickerflow.plans import prices, versions
from tickerflow.sources.stores import KeyedTable
from tickerflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(prices.filter_symbol(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,VANTR)]" in plan


def test_projection_prunes_the_read_schema(spark, sf001):
    plan = _plan(prices.price_sentiment_series(spark, sf001))
    assert "ReadSchema: struct<symbol:string,date:date,close:double,sentiment:double>" in plan


def test_universe_join_broadcasts_the_watch_list(spark, sf001):
    plan = _plan(prices.restrict_to_universe(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_merge_is_idempotent_and_split_free(spark, sf001, scratch):
    bars = read_table(spark, sf001, "daily_bars")
    one = KeyedTable(spark, f"{scratch}/one", versions.latest_bars)
    one.merge(bars)
    split = KeyedTable(spark, f"{scratch}/split", versions.latest_bars)
    a, b = bars.randomSplit([0.5, 0.5], seed=3)
    split.merge(b)
    split.merge(a)
    split.merge(bars)
    assert rows_of(one.current(bars.schema).collect()) == rows_of(split.current(bars.schema).collect())


def test_merge_writes_its_batch_and_not_the_table(spark, sf001, scratch):
    """Twenty merges write each row twice at most: once on arrival, once in a fold."""
    from pyspark.sql import functions as F

    bars = read_table(spark, sf001, "daily_bars").cache()
    table = KeyedTable(spark, f"{scratch}/t", versions.latest_bars)
    part = F.pmod(F.xxhash64("date"), F.lit(20))
    for k in range(20):
        table.merge(bars.where(part == k))
    expected = versions.latest_bars(bars)
    assert rows_of(table.current(bars.schema).collect()) == rows_of(expected.collect())
    written = spark.read.schema(bars.schema).parquet(f"{scratch}/t/*").count()
    assert written <= 2 * expected.count()
    assert [f[:3] for f in table.live()] == [
        (1, 1, 8), (1, 9, 16), (0, 17, 17), (0, 18, 18), (0, 19, 19), (0, 20, 20)
    ]
    table.compact(bars.schema)
    assert len(table.live()) == 1
    assert rows_of(table.current(bars.schema).collect()) == rows_of(expected.collect())


def _before_shuffle(plan: str, marker: str) -> bool:
    """True when ``marker`` appears below (is computed before) the first shuffle."""
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    marks = [i for i, line in enumerate(lines) if marker in line]
    return bool(shuffles) and any(i > shuffles[0] for i in marks)


def test_rank_filters_limit_rows_before_the_shuffle(spark, sf001):
    for df in (prices.row_at_position(spark, sf001), versions.dedupe_news_items(spark, sf001)):
        assert _before_shuffle(_plan(df), "WindowGroupLimit"), _plan(df)
