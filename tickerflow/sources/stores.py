"""Targets the jobs publish to: a file warehouse, SQL databases over JDBC, and a
document collection store; plus versioned tables for results replaced as a
whole and keyed tables for merges, and the manifest of a multi-target load.

All stores share one small interface — ``exists``, ``create`` (fails if the
target exists and leaves it unchanged), ``replace``, ``read`` and ``count`` — so
jobs are written once and pointed at any of them. :func:`write_per_key` fans one
long table out into one target per key.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickerflow.functions.missing import normalize_nans
from tickerflow.sources.extracts import JSON_OPTIONS, JSON_READ_OPTIONS
from tickerflow.session import fresh_path
from tickerflow.sources import fs

STATUS_SCHEMA = "target string, rows bigint, status string"
_log = logging.getLogger(__name__)


class TargetExists(Exception):
    """Raised when a create would overwrite an existing target."""


# Characters Spark percent-encodes in partition folder names (as %XX), so a
# target folder written by a partitioned write has exactly the name computed here.
_PATH_ESCAPES = {chr(c) for c in range(1, 32)} | set('"#%\'*/:=?\\\x7f{[]^')


def escape_path_name(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if c in _PATH_ESCAPES else c for c in value)


@dataclass
class FileStore:
    """Tables as Parquet folders under ``root``, one ``target=<name>`` folder each.

    The folders use Spark's partition layout, so many targets can be written by
    one partitioned job (:meth:`create_many`) while each stays a table of its own
    that reads, counts and replaces independently. Any name works as a target:
    'ON', 'BRK.B', 'abc '.
    """

    spark: SparkSession
    root: str

    PARTITION = "target"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.PARTITION}={escape_path_name(name)}"

    def exists(self, name: str) -> bool:
        return fs.exists(self.spark, self.path(name))

    def create(self, df: DataFrame, name: str) -> None:
        if self.exists(name):
            raise TargetExists(name)
        df.write.mode("errorifexists").parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def create_many(
        self, df: DataFrame, key: str, names: list[str], replace: set[str] = frozenset()
    ) -> dict[str, int | None]:
        """Fill one target per name from the rows whose ``key`` equals it, in one job.

        Existing targets not in ``replace`` are left unchanged and reported as
        None; the others get their rows (an empty table when there are none).
        Dynamic partition overwrite replaces only the targets being written.
        A ``key`` column called 'target' names the targets and is not stored.
        Returns rows written per name.
        """
        stored = StructType([f for f in df.schema.fields if f.name != self.PARTITION])
        present = set(self.names())
        todo = [n for n in names if n not in present or n in replace]
        result: dict[str, int | None] = {n: None for n in names if n not in todo}
        if not todo:
            return result
        wanted = self.spark.createDataFrame([(n,) for n in todo], f"{self.PARTITION} string")
        rows = df.withColumn(self.PARTITION, F.col(key)).join(wanted, self.PARTITION, "left_semi")
        replaced = [n for n in todo if n in present]
        if replaced:
            # The partitioned write leaves targets without new rows as they were.
            filled = {r[0] for r in rows.select(self.PARTITION).distinct().collect()}
            for name in replaced:
                if name not in filled:
                    self.replace(self.spark.createDataFrame([], stored), name)
        # Group each target's rows into few tasks so it gets few files; adaptive
        # execution splits a target too large for one task and merges small ones.
        (
            rows.hint("rebalance", self.PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.PARTITION)
            .parquet(self.root)
        )
        counts = self._counts(stored, todo)
        for name in todo:
            if name not in counts:
                self.replace(self.spark.createDataFrame([], stored), name)
            result[name] = counts.get(name, 0)
        return result

    def _counts(self, schema: StructType, names: list[str]) -> dict[str, int]:
        layout = StructType(schema.fields + [StructField(self.PARTITION, StringType())])
        written = self.spark.read.schema(layout).parquet(self.root)
        per_target = (
            written.filter(F.col(self.PARTITION).isin(names))
            .groupBy(self.PARTITION)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return {r[0]: int(r[1]) for r in per_target.collect()}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_many(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """All rows of the named tables in one scan."""
        paths = [self.path(n) for n in names]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def names(self) -> list[str]:
        prefix = f"{self.PARTITION}="
        return [
            urllib.parse.unquote(n[len(prefix):])
            for n in fs.list_names(self.spark, self.root)
            if n.startswith(prefix)
        ]


def quote_table(url: str, name: str) -> str:
    """``name`` as a quoted SQL identifier in the dialect of the JDBC ``url``.

    Table names are passed to the database verbatim, so keys such as 'ON' (a
    keyword) or 'BRK.B' (a dot) must be quoted to name a table at all. Column
    names in hand-written queries are quoted the same way, as Spark quotes them
    when it creates a table.
    """
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return "`" + name.replace("`", "``") + "`"
    if url.startswith("jdbc:sqlserver:"):
        return "[" + name.replace("]", "]]") + "]"
    return '"' + name.replace('"', '""') + '"'


def time_ranges(column: str, lo: dt.datetime, hi: dt.datetime, ranges: int) -> list[str]:
    """Conditions that split a table into equal spans of a quoted timestamp column.

    Every row meets exactly one of them: the first and last span are open, and NULLs
    have a condition of their own. Spark can't split zone-less timestamps by itself.
    """
    cuts = [f"{{ts '{lo + (hi - lo) * k / ranges:%Y-%m-%d %H:%M:%S}'}}" for k in range(1, ranges)]
    starts = ["", *(f"{column} >= {cut}" for cut in cuts)]
    ends = [*(f"{column} < {cut}" for cut in cuts), ""]
    spans = [" AND ".join(filter(None, span)) for span in zip(starts, ends)]
    return [*(span or f"{column} IS NOT NULL" for span in spans), f"{column} IS NULL"]


@dataclass
class JdbcStore:
    """Tables in a SQL database reached over JDBC.

    ``properties`` carries the driver and credentials (take secrets from the
    environment, never from code). NaN has no SQL form, so float NaN is written
    as NULL. Reads are split into ``read_partitions`` parallel ranges over a
    numeric, date or timestamp column; a write opens at most ``write_connections``
    connections, however large the cluster.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    read_partitions: int = 8
    write_connections: int = 32

    def _qualified(self, name: str) -> str:
        return quote_table(self.url, name)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        reader = reader.option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader

    def _writer(self, df: DataFrame, name: str, mode: str):
        writer = (
            normalize_nans(df)
            .write.format("jdbc")
            .mode(mode)
            .option("url", self.url)
            .option("dbtable", self._qualified(name))
            .option("batchsize", str(self.batch_size))
            .option("numPartitions", str(self.write_connections))
        )
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        return writer

    # How the supported databases report a missing table.
    _MISSING_TABLE = ("does not exist", "doesn't exist", "not found", "invalid object name")

    def exists(self, name: str) -> bool:
        query = f"SELECT 1 FROM {self._qualified(name)} WHERE 1 = 0"
        try:
            self._reader().option("query", query).load()
            return True
        except Exception as err:
            if any(text in str(err).lower() for text in self._MISSING_TABLE):
                return False
            raise

    def create(self, df: DataFrame, name: str) -> None:
        """Create and fill ``name``; raises if it exists, leaving it unchanged."""
        if self.exists(name):
            raise TargetExists(name)
        self._writer(df, name, "errorifexists").save()

    def replace(self, df: DataFrame, name: str) -> None:
        self._writer(df, name, "overwrite").save()

    def read(
        self, name: str, schema: StructType | None = None, partition_column: str | None = None
    ) -> DataFrame:
        """The whole table, read in parallel ranges of ``partition_column`` when given.

        Range bounds come from one MIN/MAX query; rows outside them or with NULL in
        the column still land in some range, so no row is lost.
        """
        reader = self._reader()
        predicates = None
        if partition_column is not None:
            column = quote_table(self.url, partition_column)
            bounds = (
                self._reader()
                .option(
                    "query",
                    f"SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                    f"FROM {self._qualified(name)}",
                )
                .load()
                .first()
            )
            lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
            if isinstance(lo, dt.datetime) and hi != lo:
                predicates = time_ranges(column, lo, hi, self.read_partitions)
            elif lo is not None and hi != lo:
                reader = (
                    reader.option("partitionColumn", partition_column)
                    .option("lowerBound", str(lo))
                    .option("upperBound", str(hi))
                    .option("numPartitions", str(self.read_partitions))
                )
        if predicates is not None:
            df = reader.jdbc(self.url, self._qualified(name), predicates=predicates)
        else:
            df = reader.option("dbtable", self._qualified(name)).load()
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def range_column(self, name: str) -> str | None:
        """A column that can split the table into parallel ranges.

        That is its first date or timestamp, as rows spread evenly over time, else
        its first integral column, which may be mostly NULL or bunched up.
        """
        columns = self._reader().option("dbtable", self._qualified(name)).load().schema.fields
        for types in ((DateType, TimestampNTZType), (IntegerType, LongType, ShortType)):
            for f in columns:
                if isinstance(f.dataType, types):
                    return f.name
        return None

    def read_many(self, names: Iterable[str], schema: StructType) -> DataFrame:
        out = self.spark.createDataFrame([], schema)
        for n in names:
            out = out.unionByName(self.read(n, schema))
        return out

    def count(self, name: str) -> int:
        row = self._reader().option("query", f"SELECT COUNT(*) AS n FROM {self._qualified(name)}").load().first()
        return int(row[0])


def embedded_database_url(name: str) -> str:
    """URL of an in-memory Derby database, created on first use.

    It lives inside the driver JVM, so it serves local sessions and tests only;
    a cluster uses a real database server.
    """
    return f"jdbc:derby:memory:{name};create=true"


JDBC_URL_CONF = "tickerflow.jdbc.{role}.url"


def sql_store(spark: SparkSession, role: str) -> JdbcStore:
    """The SQL store configured for ``role`` (e.g. 'staging', 'warehouse', 'prices').

    The URL comes from the session setting ``tickerflow.jdbc.<role>.url``;
    credentials, if any, from ``tickerflow.jdbc.<role>.user`` and ``.password``.
    A local session without the setting gets a fresh embedded database.
    """
    url = spark.conf.get(JDBC_URL_CONF.format(role=role), None)
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {JDBC_URL_CONF.format(role=role)} to the {role} database")
        url = embedded_database_url(f"{role}_{uuid.uuid4().hex[:12]}")
    props = {}
    for item in ("user", "password", "driver"):
        value = spark.conf.get(f"tickerflow.jdbc.{role}.{item}", None)
        if value:
            props[item] = value
    return JdbcStore(spark, url, props)


@dataclass
class DocumentStore:
    """Document collections as folders of JSON lines, one document per row.

    NULL fields are written as JSON null, and timestamps keep their microseconds,
    so a collection reads back with its declared schema exactly as written.
    """

    spark: SparkSession
    root: str

    _OPTIONS = JSON_OPTIONS

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{urllib.parse.quote(name, safe='')}"

    def exists(self, name: str) -> bool:
        return fs.exists(self.spark, self.path(name))

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        df.write.mode(mode).options(**self._OPTIONS).json(self.path(name))

    def create(self, df: DataFrame, name: str) -> None:
        if self.exists(name):
            raise TargetExists(name)
        self._write(df, name, "errorifexists")

    def replace(self, df: DataFrame, name: str) -> None:
        self._write(df, name, "overwrite")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.options(**JSON_READ_OPTIONS).option("mode", "FAILFAST")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(self.path(name))

    def read_many(self, names: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.path(n) for n in names]
        return self.spark.read.options(**JSON_READ_OPTIONS).schema(schema).json(*paths)

    def count(self, name: str) -> int:
        return self.read(name).count()


def write_per_key(
    store,
    df: DataFrame,
    key: str,
    keys: Iterable[str],
    shape: Callable[[DataFrame, str], DataFrame] | None = None,
    replace: Iterable[str] = (),
    parallelism: int = 8,
    on_written: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Write one target per requested key, named after the key, from one long table.

    A store with ``create_many`` (the file warehouse) writes every target in one
    partitioned job. For other stores the input is scanned once and staged as
    Parquet partitioned by ``key``; each target is then filled from its own
    partition only (partition pruning), several at a time. Every requested key gets a target, empty when it has no rows; rows
    of other keys are not written. A target that already exists fails and is left
    unchanged unless its key is in ``replace``. ``shape`` turns a key's rows into
    the target's columns (e.g. naming a column after the key).

    Returns (target, rows, status) per key: rows written, and 'ok' or 'failed'.
    ``on_written`` is called after each successful target with its row count.
    """
    spark = df.sparkSession
    keys = list(dict.fromkeys(keys))
    replace = set(replace)
    if shape is None and hasattr(store, "create_many"):
        # Stores that can write many targets in one partitioned job skip staging.
        written = store.create_many(df, key, keys, replace)
        statuses = []
        for k in keys:
            n = written.get(k)
            if n is None:
                statuses.append((k, 0, "failed"))
                continue
            if on_written is not None:
                on_written(k, n)
            statuses.append((k, n, "ok"))
        return spark.createDataFrame(statuses, STATUS_SCHEMA)
    stage = fresh_path(spark, "fan-out")
    df.hint("rebalance", key).write.partitionBy(key).parquet(stage)
    staged = spark.read.schema(df.schema).parquet(stage)
    counts = {r[key]: r["n"] for r in staged.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}

    def one(k: str):
        rows = staged.filter(F.col(key) == k)
        if key == FileStore.PARTITION:
            rows = rows.drop(key)
        if shape is not None:
            rows = shape(rows, k)
        try:
            if k in replace:
                store.replace(rows, k)
            else:
                store.create(rows, k)
        except Exception as err:
            _log.warning("target %r failed: %s", k, err)
            return (k, 0, "failed")
        n = int(counts.get(k, 0))
        if on_written is not None:
            on_written(k, n)
        return (k, n, "ok")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            statuses = list(pool.map(one, keys))
    finally:
        fs.delete(spark, stage)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


@dataclass
class LoadManifest:
    """Completion records of a multi-target load, one small file per finished target.

    A target is recorded only after its write has committed, so on restart a
    target that exists without a record was interrupted and must be rewritten.
    """

    spark: SparkSession
    root: str

    def _path(self, dataset: str, target: str) -> str:
        return (
            f"{self.root.rstrip('/')}/{urllib.parse.quote(dataset, safe='')}/"
            f"{urllib.parse.quote(target, safe='')}.json"
        )

    def record(self, dataset: str, target: str, rows: int) -> None:
        fs.write_text(self.spark, self._path(dataset, target), json.dumps({"rows": rows}))

    def completed(self, dataset: str) -> dict[str, int]:
        folder = f"{self.root.rstrip('/')}/{urllib.parse.quote(dataset, safe='')}"
        done = {}
        for name in fs.list_names(self.spark, folder):
            if name.endswith(".json"):
                target = urllib.parse.unquote(name[: -len(".json")])
                done[target] = json.loads(fs.read_text(self.spark, f"{folder}/{name}"))["rows"]
        return done


@dataclass
class VersionedTable:
    """A table replaced as a whole by :meth:`publish`, one version folder per replacement.

    Spark's commit marker (``_SUCCESS``) makes a version visible, so readers see
    the newest complete version and never a half-written one.
    """

    spark: SparkSession
    path: str

    def _all_versions(self) -> list[int]:
        return sorted(int(n[2:]) for n in fs.list_names(self.spark, self.path) if n.startswith("v="))

    def _committed(self) -> list[int]:
        return [v for v in self._all_versions() if fs.exists(self.spark, f"{self._version_path(v)}/_SUCCESS")]

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v:06d}"

    def _next_version(self) -> int:
        # Never reuse a number, not even one left by an interrupted write.
        versions = self._all_versions()
        return (versions[-1] + 1) if versions else 1

    def current(self, schema: StructType | None = None) -> DataFrame | None:
        versions = self._committed()
        if not versions:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version_path(versions[-1]))

    def publish(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows`` as a new version."""
        rows.write.mode("errorifexists").parquet(self._version_path(self._next_version()))


@dataclass
class KeyedTable:
    """A table of one row per key, updated by merges that cost their batch, not the table.

    A merge appends its batch, reduced by ``select_winners`` to one row per key, as a
    folder of its own. Eight folders of one level are folded into one of the next level,
    so a row is rewritten only a few times however many batches arrive. Readers get the
    winners of all folders that count. Merging the same rows again changes nothing, the
    result does not depend on how rows are split into batches, and a merge or fold that
    was cut off is never read. Folders that a larger one covers stay until someone
    removes them, as a reader may still be using them.
    """

    spark: SparkSession
    path: str
    select_winners: Callable[[DataFrame], DataFrame]

    FOLDERS_PER_FOLD = 8

    def _folders(self) -> list[tuple[int, int, int, str]]:
        """(level, first batch, last batch, name) of every folder, also of unfinished ones."""
        names = [n for n in fs.list_names(self.spark, self.path) if n.startswith("level-")]
        return [(*map(int, n.split("-")[1:4]), n) for n in names]

    def live(self) -> list[tuple[int, int, int, str]]:
        """The finished folders that no larger one covers, oldest batches first."""
        done = [f for f in self._folders() if fs.exists(self.spark, f"{self.path}/{f[3]}/_SUCCESS")]
        return sorted(
            (
                f for f in done
                if not any(g[0] > f[0] and g[1] <= f[1] and f[2] <= g[2] for g in done)
            ),
            key=lambda f: f[1],
        )

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        name = f"level-{level}-{first}-{last}-{uuid.uuid4().hex[:12]}"
        self.select_winners(rows).write.parquet(f"{self.path}/{name}")

    def _read(self, folders: list[tuple[int, int, int, str]], schema: StructType | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(f"{self.path}/{f[3]}" for f in folders))

    def merge(self, batch: DataFrame) -> None:
        """Add a batch to the table."""
        number = max((f[2] for f in self._folders()), default=0) + 1
        self._write(batch, 0, number, number)
        level, live = 0, self.live()
        while len(same := [f for f in live if f[0] == level]) >= self.FOLDERS_PER_FOLD:
            self._fold(same, level + 1, batch.schema)
            level, live = level + 1, self.live()

    def _fold(self, folders: list[tuple[int, int, int, str]], level: int, schema: StructType) -> None:
        self._write(self._read(folders, schema), level, folders[0][1], folders[-1][2])

    def compact(self, schema: StructType) -> None:
        """Fold everything, so that exactly one row per key is stored in the live table."""
        live = self.live()
        if len(live) > 1:
            self._fold(live, max(f[0] for f in live) + 1, schema)

    def current(
        self, schema: StructType | None = None, group_by: Sequence[str] = ()
    ) -> DataFrame | None:
        """The table's rows, or None before the first merge.

        A reader that groups the rows by some of the key's columns can name them in
        ``group_by``: then the shuffle that brings versions together also does for the groups.
        """
        live = self.live()
        if not live:
            return None
        rows = self._read(live, schema)
        if len(live) == 1:
            return rows
        return self.select_winners(rows.repartition(*group_by) if group_by else rows)
