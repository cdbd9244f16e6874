"""Connected components of a link table that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the smallest id reached.

    Large-star and small-star steps take turns (Kiveris et al., 2014): each node's
    larger neighbours, then its smaller ones, are tied to its smallest neighbour, until
    every component is a star around its smallest id. A node with very many links is
    only ever summed up by its minimum or joined, never gathered.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(least, "a")
        small = stored(
            tied.select("a", F.col("low").alias("b"))
            .union(tied.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
        # A star forest: no node has two smaller neighbours or is itself one.
        heads = small.select(F.col("b").alias("a")).distinct()
        several = small.groupBy("a").count().where("count > 1").select("a")
        inner = small.select("a").distinct().join(heads, "a", "left_semi")
        edges = small
        if several.union(inner).isEmpty():
            return small.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                small.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
