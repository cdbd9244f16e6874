"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of all
rates that meet the token constraints, entropy balancing picks those that stray least
from taking everything once. They are exponentially tilted: the exponential of the tilt
of the document's source. Newton steps on the convex dual find the tilts. Each step is a
Spark job that sums gradient and curvature over cells of documents, so neither the number
of documents nor that of sources is bound to what one machine holds. Rates are then
rounded into whole copies, the rounding errors of large documents being made good by
smaller ones of the same source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, free_name, stored, word_count

WEIGHTS = (1, 2, 3)
#: Neither a source nor a document is repeated more often than this.
MAX_COPIES = 3
#: Rounding works on classes of similar size, each dealt evenly into slices.
CLASSES_PER_DOUBLING = 4
SLICES = 256


def weighted_targets(
    totals: dict[str | None, int],
    weights: Sequence[float] = WEIGHTS,
    most: float = MAX_COPIES,
) -> dict[str | None, float]:
    """Share the sum of ``totals`` among the sources.

    In the order of their code points, None last, they weigh ``weights`` in turn. No
    target exceeds ``most`` times its source's total; the excess is shared again among
    the others by weight.
    """
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    waiting = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = float(sum(totals.values())), {}
    while waiting:
        unit = left / sum(waiting.values())
        full = [s for s, w in waiting.items() if w * unit > most * totals[s]]
        for source in full or list(waiting):
            weight = waiting.pop(source)
            targets[source] = float(most * totals[source]) if full else weight * unit
            left -= targets[source]
    return targets


def balanced_rates(cells: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(source, source_size, target, rate) from ``cells`` (source, target, tokens).

    The rates of a source's cells make their tokens add up to its target, within
    ``tolerance`` of it. Sources are tilted apart from each other, as no document counts
    for two. A source without tokens keeps the rate 1.
    """
    tilted = F.sum(F.col("tokens") * F.exp("tilt"))
    gap, curvature = F.col("target") - F.col("tilted"), F.col("tilted")
    step = F.when(curvature > 0, gap / curvature).otherwise(0.0)
    tilts = cells.select("source").distinct().withColumn("tilt", F.lit(0.0))
    while True:
        of = tilts.withColumnRenamed("source", "of")
        sums = stored(
            cells.join(of, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                F.sum("tokens").alias("source_size"),
                F.first("target").alias("target"),
                F.first("tilt").alias("tilt"),
                tilted.alias("tilted"),
            ),
            "tilts",
        )
        if sums.where(curvature > 0).where(F.abs(gap) > tolerance * F.col("target")).isEmpty():
            return sums.select("source", "source_size", "target", F.exp("tilt").alias("rate"))
        tilts = sums.select("source", (F.col("tilt") + step).alias("tilt"))


def source_rates(cells: DataFrame) -> DataFrame:
    """(source, source_size, target, rate) of every source in ``cells`` (source, tokens).

    Sharing out the targets takes one row per source to the driver.
    """
    rows = cells.groupBy("source").agg(F.sum("tokens").alias("n")).collect()
    targets = weighted_targets({r["source"]: r["n"] for r in rows})
    shared = cells.sparkSession.createDataFrame(list(targets.items()), "of string, target double")
    wanted = cells.join(shared, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rates = balanced_rates(wanted)
    return rates.withColumn("rate", F.least("rate", F.lit(float(MAX_COPIES))))


def _size_class(size: Column) -> Column:
    doublings = F.log2(F.greatest(size, F.lit(1)))
    return F.floor(doublings * CLASSES_PER_DOUBLING).cast("int")


def _slice(key: Column, size: Column) -> Column:
    return F.pmod(F.xxhash64(key, size), F.lit(SLICES)).cast("int")


def _round_source(cells: pd.DataFrame) -> pd.DataFrame:
    """Decide for one source how many slices of each size class get one copy more.

    The classes take turns from the largest documents to the smallest, each aiming at
    its own tokens and what the classes before it left over.
    """
    first = cells.iloc[0]
    whole = int(first["rate"])
    part, missing, decided = first["rate"] - whole, 0.0, []
    for size_class, group in sorted(cells.groupby("size_class"), reverse=True):
        by_slice = np.zeros(SLICES)
        by_slice[group["slice"]] = group["tokens"]
        taken = np.append(0.0, by_slice.cumsum())
        missing += part * taken[-1]
        cut = int(np.abs(taken - missing).argmin()) if whole < MAX_COPIES else 0
        missing -= taken[cut]
        decided.append((size_class, cut))
    out = pd.DataFrame(decided, columns=["size_class", "extra_slices"])
    return out.assign(
        source=first["source"],
        source_size=first["source_size"],
        target=first["target"],
        copies=whole,
    )


def mix_plan(sizes: DataFrame) -> DataFrame:
    """What to take: one row per source and size class of ``sizes`` (key, source, size)."""
    cells = stored(
        sizes.groupBy(
            "source", _size_class(F.col("size")).alias("size_class"),
            _slice(F.col("key"), F.col("size")).alias("slice"),
        ).agg(F.sum("size").alias("tokens")),
        "cells",
    )
    by_class = cells.groupBy("source", "size_class").agg(F.sum("tokens").alias("tokens"))
    rates = source_rates(stored(by_class, "cells")).withColumnRenamed("source", "of")
    return stored(
        cells.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(
            _round_source,
            "size_class int, extra_slices int, source string, source_size long, "
            "target double, copies int",
        ),
        "mix",
    )


def with_copies(sized: DataFrame, plan: DataFrame, key: str, source: str, size: str) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to 3) to rows with a size."""
    plan = plan.select(
        F.col("source").alias("_of"), F.col("size_class").alias("_class"),
        F.col("extra_slices").alias("_extra"), F.col("copies").alias("_whole"),
        "source_size", "target",
    )
    same = F.col(source).eqNullSafe(F.col("_of")) & (_size_class(F.col(size)) == F.col("_class"))
    extra = _slice(F.col(key), F.col(size)) < F.col("_extra")
    return (
        sized.join(plan, same)
        .withColumn("copies", F.col("_whole") + extra.cast("int"))
        .drop("_of", "_class", "_extra", "_whole")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's target.

    Sizes are words; a NULL text has none. Sources that are NULL form one source. Rows that
    are there repeatedly are taken alike. An empty table gives an empty mix.
    """
    documents = corpus_table(spark, data_dir, "documents")
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        "sizes",
    )
    plan = mix_plan(sized.withColumnRenamed("doc_id", "key"))
    return with_copies(sized, plan, "doc_id", "source", "size").select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as its copies, columns unchanged."""
    size = free_name(documents.columns, "size")
    sized = documents.withColumn(size, word_count(F.col("text")))
    plan = mix_plan(
        stored(sized.select(F.col("doc_id").alias("key"), "source", F.col(size).alias("size")), "sizes")
    )
    names = [f"`{c}`" for c in documents.columns]
    held = sized.select(
        F.struct(*names).alias("_row"), F.col("doc_id").alias("_key"),
        F.col("source").alias("_source"), F.col(size).alias("_size"),
    )
    taken = with_copies(held, plan, "_key", "_source", "_size").where("copies > 0")
    repeated = taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_row.*")
