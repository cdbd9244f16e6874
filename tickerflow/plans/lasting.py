"""A lasting warehouse that grows day by day.

The warehouse is found by its name in the shared folder, so a later process can go on
where an earlier one stopped. Every run adds only rows of the days that a target does not
hold yet, as a new batch beside the earlier ones; nothing that is stored is written again.
A batch counts once the days it reaches are on record, so a run that was cut off leaves no
trace. Limits, such as the latest 80 quarters, apply when the tables are read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerflow.functions.dates import date_literal, text_date
from tickerflow.functions.missing import normalize_nans
from tickerflow.operators import positioning, ranking, universe
from tickerflow.plans.ingest import (
    CRYPTO_TABLE,
    NEWS_COLLECTION,
    NEWS_LIMIT,
    STATEMENT_LIMIT,
    news_order,
)
from tickerflow.sources import fs
from tickerflow.sources.extracts import JSON_OPTIONS, JSON_READ_OPTIONS
from tickerflow.sources.tables import read_table

ONE_DAY = dt.timedelta(days=1)


def _watched(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    return normalize_nans(universe.restrict_to_universe(rows, symbols))


@dataclass(frozen=True)
class Dataset:
    """How one dataset is stored: its source, the form of its rows and their limits."""

    name: str
    table: str
    #: Stored form of the table's rows, given the last day and the watched symbols.
    form: Callable[[DataFrame, dt.date, DataFrame], DataFrame]
    #: Column with a target's name, or the name of the only target.
    key: str | None = None
    target: str | None = None
    day: Callable[[], Column] = lambda: F.col("date")
    limited: Callable[[DataFrame], DataFrame] = lambda rows: rows
    documents: bool = False


DATASETS = (
    Dataset(
        "cot", "cot_reports",
        lambda rows, until, _: positioning.positions_in_range(
            rows, end=dt.datetime.combine(until, dt.time.max)
        ),
        key="contract",
    ),
    Dataset(
        "crypto", "crypto_bars", lambda rows, *_: positioning.pair_history(rows),
        target=CRYPTO_TABLE, day=lambda: text_date("date"),
    ),
    Dataset(
        "fundamentals", "income_reports", lambda rows, *_: normalize_nans(rows), key="symbol",
        limited=lambda rows: ranking.latest_per_key(rows, "symbol", "date", STATEMENT_LIMIT),
    ),
    Dataset(
        "stock_prices", "daily_bars", lambda rows, _, symbols: _watched(rows, symbols), key="symbol"
    ),
    Dataset(
        "news", "news_items", lambda rows, _, symbols: _watched(rows, symbols),
        target=NEWS_COLLECTION, day=lambda: F.col("published_at"),
        limited=lambda rows: ranking.top_distinct(rows, news_order(), NEWS_LIMIT), documents=True,
    ),
)


@dataclass
class LastingWarehouse:
    """The stored batches of all datasets, and up to which day each target is loaded."""

    spark: SparkSession
    name: str
    #: Where warehouses lie; by default the folder that spark.checkpoint.dir names.
    folder: str | None = None

    @property
    def root(self) -> str:
        folder = self.folder or self.spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            # A session's own folder would do for this run, but no later one looks there.
            raise RuntimeError("a lasting warehouse needs a folder or spark.checkpoint.dir")
        return f"{folder.rstrip('/')}/tickerflow/warehouses/{self.name}"

    def _record(self) -> DataFrame:
        """(dataset, target, until, batch) of every finished batch."""
        columns = "dataset string, target string, until date, batch string"
        path = f"{self.root}/loaded"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(path)

    def loaded_until(self, dataset: str) -> dict[str, dt.date]:
        """The last day that each target of a dataset holds; one row per target is collected."""
        own = self._record().where(F.col("dataset") == dataset)
        return dict(own.groupBy("target").agg(F.max("until")).collect())

    def read(self, dataset: Dataset, schema: StructType) -> DataFrame:
        """All rows of a dataset, within its limits, with the ``target`` each belongs to."""
        path = f"{self.root}/{dataset.name}"
        own = self._record().where(F.col("dataset") == dataset.name)
        batches = [row[0] for row in own.select("batch").distinct().collect()]
        named = [StructField(c, StringType()) for c in ("batch", "target")]
        layout = StructType([*schema.fields, *named])
        if not batches:
            return self.spark.createDataFrame([], layout).drop("batch")
        reader = self.spark.read.schema(layout)
        if dataset.documents:
            stored = reader.options(**JSON_READ_OPTIONS).json(path)
        else:
            stored = reader.parquet(path)
        return dataset.limited(stored.where(F.col("batch").isin(batches)).drop("batch"))

    def add(self, dataset: Dataset, rows: DataFrame, targets: list[str], until: dt.date) -> None:
        """Store ``rows``, then put on record that ``targets`` are loaded up to ``until``."""
        batch = f"{until}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{dataset.name}/batch={batch}"
        writer = rows.hint("rebalance", "target").write.partitionBy("target")
        if dataset.documents:
            writer.options(**JSON_OPTIONS).json(path)
        else:
            writer.parquet(path)
        record = self.spark.createDataFrame(
            [(dataset.name, target, until, batch) for target in targets],
            "dataset string, target string, until date, batch string",
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/loaded")


def missing_days(
    target: Column, day: Column, loaded: dict[str, dt.date | None], until: dt.date
) -> Column:
    """True for rows up to ``until`` of days that their target does not hold yet."""
    by_day: dict[dt.date | None, list[str]] = {}
    for name, last in loaded.items():
        by_day.setdefault(last, []).append(name)
    due = [
        target.isin(names) if last is None
        else target.isin(names) & (day >= date_literal(last + ONE_DAY))
        for last, names in by_day.items()
    ]
    return reduce(or_, due) & (day < date_literal(until + ONE_DAY))


def _counts(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("target").agg(F.count("*")).collect())


def extend_warehouse(
    spark: SparkSession, data_dir: str, name: str, until: dt.date, folder: str | None = None
) -> DataFrame:
    """Bring the warehouse called ``name`` up to the day ``until``, that day included.

    A warehouse that does not exist yet is created and loaded from the first day on.
    Returns (dataset, target, rows_before, rows) of every target. To repeat a run, or to
    name an earlier day, changes nothing.
    """
    warehouse = LastingWarehouse(spark, name, folder)
    symbols = universe.universe(read_table(spark, data_dir, "watchlist"))
    status = []
    for dataset in DATASETS:
        source = read_table(spark, data_dir, dataset.table)
        rows = dataset.form(source, until, symbols)
        schema = rows.schema
        rows = rows.withColumn("target", F.col(dataset.key) if dataset.key else F.lit(dataset.target))
        before = _counts(warehouse.read(dataset, schema))
        loaded = warehouse.loaded_until(dataset.name)
        if dataset.target:
            names = [dataset.target]
        else:
            # Every name gets a target, also if none of its rows is in time or kept.
            wanted = symbols if dataset.name == "stock_prices" else source.select(dataset.key)
            names = [row[0] for row in wanted.distinct().collect() if row[0] is not None]
        due = {n: loaded.get(n) for n in names if n not in loaded or loaded[n] < until}
        if due:
            new = rows.where(missing_days(F.col("target"), dataset.day(), due, until))
            warehouse.add(dataset, dataset.limited(new), list(due), until)
        after = _counts(warehouse.read(dataset, schema)) if due else before
        status += [
            (dataset.name, target, before.get(target, 0), after.get(target, 0))
            for target in sorted({*loaded, *names})
        ]
    return spark.createDataFrame(
        status, "dataset string, target string, rows_before bigint, rows bigint"
    )
