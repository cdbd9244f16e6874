"""Packing documents into fixed-length training sequences, best fit first.

A document that is longer than a sequence is cut into full sequences and a rest. All
remaining pieces are dealt into shards of bounded size, and each shard packs its own,
longest first. Open sequences are kept ordered by the room they have left; a piece
goes to the tightest one that has room and no conflict. Two pieces conflict if they
come from the same source or from copies of one text, so that a sequence mixes sources
and never repeats itself. Each sequence carries both facts as bitmaps.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import SPACES, UPPER, corpus_table, utf8
from tickerflow.llm.near_duplicates import duplicate_groups

#: Words in a sequence, and documents in a shard at most on average.
CAPACITY = 2048
SHARD_ROWS = 2000
SEPARATOR = "\n\n"

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_WORD = re.compile(f"{WORD_CHARACTER}+".encode())
PACKED = (
    "sequence_id string, n_words long, doc_ids array<long>, "
    "piece_words array<long>, text string"
)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
) -> list[int]:
    """The bin of every piece; ``sources`` and ``clusters`` are small numbers from 0.

    Pieces are placed longest first, equal ones in the given order. The search starts
    at the tightest bin with enough room and moves on to roomier ones until one has no
    conflict; if none has, the piece opens a new bin. No length exceeds ``capacity``.
    """
    room: list[tuple[int, int]] = []  # (words left, bin), ascending
    in_sources: list[int] = []
    in_clusters: list[int] = []
    placed = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, cluster = 1 << sources[i], 1 << clusters[i]
        for at in range(bisect_left(room, (lengths[i], -1)), len(room)):
            left, k = room[at]
            if not (in_sources[k] & source or in_clusters[k] & cluster):
                del room[at]
                break
        else:
            left, k = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        in_sources[k] |= source
        in_clusters[k] |= cluster
        placed[i] = k
        if left > lengths[i]:
            insort(room, (left - lengths[i], k))
    return placed


def _pieces(text: str | None, capacity: int) -> list[tuple[int, str]]:
    """(words, text) of consecutive pieces of at most ``capacity`` words, none without words."""
    raw = utf8(text)
    n = len(raw.split())
    if n <= capacity:
        return [(n, raw.decode("utf-8", "replace"))] if n else []
    starts = [m.start() for m in _WORD.finditer(raw)]
    cuts = [0, *starts[capacity::capacity], len(raw)]
    return [
        (min(capacity, len(starts) - k * capacity), raw[a:b].decode("utf-8", "replace"))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]


def _pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "cluster", "row"], kind="stable")
    full, rest = [], []
    for doc_id, source, cluster, text in zip(
        rows["doc_id"], rows["source"], rows["cluster"], rows["text"]
    ):
        for words, piece in _pieces(text, CAPACITY):
            kind = full if words == CAPACITY else rest
            kind.append((doc_id, words, piece, source, cluster))
    bins = [[piece] for piece in full]
    placed = best_fit(
        [r[1] for r in rest],
        pd.factorize(pd.Series([r[3] for r in rest], dtype=object), use_na_sentinel=False)[0].tolist(),
        pd.factorize(np.array([r[4] for r in rest], np.int64))[0].tolist(),
        CAPACITY,
    )
    packed = [[] for _ in range(max(placed, default=-1) + 1)]
    for piece, k in zip(rest, placed):
        packed[k].append(piece)
    shard = rows["shard"].iloc[0]
    return pd.DataFrame(
        [
            (
                f"{shard}-{k}",
                sum(p[1] for p in pieces),
                [None if pd.isna(p[0]) else int(p[0]) for p in pieces],
                [p[1] for p in pieces],
                SEPARATOR.join(p[2] for p in pieces),
            )
            for k, pieces in enumerate(bins + packed)
        ],
        columns=["sequence_id", "n_words", "doc_ids", "piece_words", "text"],
    )


def _pack_shard_with_copies(rows: pd.DataFrame, copies: pd.DataFrame) -> pd.DataFrame:
    if rows.empty:
        return pd.DataFrame(columns=["sequence_id", "n_words", "doc_ids", "piece_words", "text"])
    clusters = dict(zip(copies["row"], copies["cluster"]))
    return _pack_shard(rows.assign(cluster=[clusters.get(row, row) for row in rows["row"]]))


def pack_documents(
    documents: DataFrame, row: Column | None = None, copies: DataFrame | None = None
) -> DataFrame:
    """Pack whole documents (doc_id, source, text) into sequences of up to 2048 words.

    Returns one row per sequence: its pieces' doc_id and words in order, and its text.
    NULL and blank texts yield nothing. Repeated rows and copies of a text are all
    packed, into different sequences. Copies are the texts that differ in case and
    spacing at most, unless ``copies`` (row, cluster) says which rows belong together:
    ``row`` is then a long that differs in every row, and the number of one member names
    the cluster. Rows without a source count as one source.
    """
    shards = max(1, -(-documents.count() // SHARD_ROWS))
    # Copies are spread over the shards by where they are stored, not by content.
    shard = F.pmod(F.xxhash64("row"), F.lit(shards))
    same_text = F.xxhash64(F.translate(F.col("text"), UPPER + SPACES, UPPER.lower()))
    rows = (
        documents.where(F.col("text").rlike(WORD_CHARACTER))
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            "text",
            (F.monotonically_increasing_id() if row is None else row).alias("row"),
        )
        .withColumn("shard", shard)
    )
    if copies is None:
        rows = rows.withColumn("cluster", same_text)
        return rows.groupBy("shard").applyInPandas(_pack_shard, PACKED)
    # Clusters meet their texts in the shard, so that texts are shuffled once.
    dealt = copies.select("row", "cluster").withColumn("shard", shard)
    return (
        rows.groupBy("shard")
        .cogroup(dealt.groupBy("shard"))
        .applyInPandas(_pack_shard_with_copies, PACKED)
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, near copies into different ones."""
    # A row is known by its place in the files, as a doc_id can be missing or repeated.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text", place)
    groups = duplicate_groups(documents.select(F.col("place").alias("doc_id"), "text"))
    copies = groups.where("NOT kept").select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("cluster")
    )
    return pack_documents(documents, F.col("place"), copies)
