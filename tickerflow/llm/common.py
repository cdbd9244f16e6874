"""Helpers shared by the corpus jobs: words, stable splits, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import fresh_path
from tickerflow.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The characters that separate words: the space and tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Whether Spark removes the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the corpus tables (documents, labels, embeddings, pages)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Cuts lineage: what follows survives lost executors without recomputing ``df``. Nothing
    reads the shuffles behind it again, so their files are removed once it is written.
    """
    path = fresh_path(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN)
    )


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for NULL."""
    return F.size(word_array(text)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """A row's stable fold, 0 to ``folds`` - 1, from the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def words_of(text: str | None) -> list[bytes]:
    """The same words as `word_array`, as UTF-8 bytes with A-Z in lower case."""
    return utf8(text).lower().split()


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name
