"""Stored history as a stream: a table's rows arrive again in the order of a time column.

A streaming job that is started today has to catch up with what is already stored. Its
results may depend on the order of arrival, which a stored table need not keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerflow.session import fresh_path
from tickerflow.sources import fs
from tickerflow.streaming.common import FileFeed


def replayed(history: DataFrame, time: str, files_per_batch: int = 8) -> FileFeed:
    """A feed of ``history`` in the order of ``time``; rows of equal time arrive together.

    The rows are sorted across the cluster into files of consecutive spans of time, which
    a file stream then takes in that order.
    """
    spark = history.sparkSession
    folder = fresh_path(spark, "replay")
    history.repartitionByRange(time).sortWithinPartitions(time).write.parquet(folder)
    names = sorted(n for n in fs.list_names(spark, folder) if n.endswith(".parquet"))
    for second, name in enumerate(sorted(names, key=lambda n: int(n.split("-")[1]))):
        fs.set_modified(spark, f"{folder}/{name}", 1_000 * (second + 1))
    return FileFeed(folder, "*.parquet", files_per_batch=files_per_batch)
