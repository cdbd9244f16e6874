"""Near-duplicate documents by bottom-k sketches of word shingles.

A document's set holds the hashes of its distinct five-word shingles; its sketch is the
k smallest of them, so one hash function serves all documents. Documents with equal
sets form one class and are handled once. Inverted lists of the sketch values give the
candidates, an estimate from the two sketches' union drops the unlikely ones, and the
full sets decide.

Long lists are the danger: thousands of near copies, or a passage that thousands of
unrelated documents share. Documents are therefore listed under their rarest sketch
values only, as many as two similar documents need to meet in one list. Lists of the
same documents are then merged: every list is named after its most typical member, and
all documents under one name are compared together, in blocks of bounded size. Only the
links that connect groups leave a block, never all pairs.

A set that needs several blocks is first compared within each block and with its most
typical member. Near copies are then one group already, and only the members outside of
that group are compared with the other blocks, so that the work for a group of near
copies grows in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, free_name, stored, words_of
from tickerflow.llm.components import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked from this percentage of shared shingles on.
SIMILAR = 75
SKETCH = 64
#: Two sketches of similar documents share at least this many values; the chance of
#: fewer is about 1e-8 for a pair at exactly the threshold and less above it.
SHARED = 26
#: Documents in a block of a large set, on average.
BLOCK = 1000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xFF51AFD7ED558CCD)


def shingle_set(text: str | None) -> np.ndarray:
    """Ascending hashes of a text's distinct shingles; one for a text of few words."""
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return np.zeros(0, np.int64)
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = shingles * _MIX + hashes[k : k + len(shingles)]
        shingles ^= shingles >> np.uint64(32)
    return np.unique((shingles * _STIR).view(np.int64))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s, digest_size=16).digest() for s in sets],
                "sketch": [s[:SKETCH] for s in sets],
            }
        )


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {"id": batch["doc_id"], "shingles": [shingle_set(t) for t in batch["text"]]}
        )


def _least_shared(n: Column) -> Column:
    """Sketch values that a document of ``n`` shingles shares with any similar one."""
    whole = F.ceil(n * SIMILAR / 100)
    return F.when(n * 100 <= SKETCH * SIMILAR, whole).otherwise(SHARED)


def _listed(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id, typical) of the values under which documents can meet."""
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("id")
    n_sketch, least = F.least("n", F.lit(SKETCH)), _least_shared(F.col("n"))
    # Values of one document alone are its rarest, so they use up places first.
    places = n_sketch - least + 1 - (n_sketch - F.col("met"))
    return (
        values.join(common, "value")
        .withColumn("met", F.count("*").over(own))
        .withColumn("typical", F.sum("df").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("df", "value")))
        .where((F.col("met") >= least) & (F.col("place") <= places))
        .select("value", "id", "typical")
    )


def _members(lists: DataFrame) -> DataFrame:
    """(name, id): lists of the same documents merged into one set."""
    names = lists.groupBy("value").agg(
        F.max(F.struct("typical", "id"))["id"].alias("name"), F.count("*").alias("n")
    )
    return lists.join(names.where("n > 1"), "value").select("name", "id").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """(block, id, asked): each set in blocks, all of which hold its typical member."""
    shares = members.groupBy("name").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    # Small sets share blocks: comparing unrelated documents costs next to nothing.
    small = max(1, members.count() // max(1, BLOCK // 2))
    small_block = F.concat(F.lit("s"), F.pmod(F.xxhash64("name"), F.lit(small)))
    own_block = F.concat_ws("-", "name", F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = members.join(shares, "name").select(
        F.when(F.col("parts") == 1, small_block).otherwise(own_block).alias("block"), "id"
    )
    typical = shares.where("parts > 1").select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.concat_ws("-", "name", k)
            )
        ).alias("block"),
        F.col("name").alias("id"),
    )
    return dealt.union(typical).distinct().withColumn("asked", F.lit(True))


def _remaining_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(block, id, asked): what is left to compare in sets of several blocks.

    Members outside of the typical member's group are asked: they are compared with each
    other and with all members of that group.
    """
    large = members.groupBy("name").count().where(F.col("count") > BLOCK).select("name")
    homes = large.join(groups.toDF("name", "home"), "name", "left").select(
        "name", F.coalesce("home", "name").alias("home")
    )
    told = stored(
        members.join(homes, "name")
        .join(groups, "id", "left")
        .select("name", "id", (F.coalesce("group", "id") != F.col("home")).alias("asked")),
        "large-sets",
    )
    parts = told.groupBy("name").agg(
        F.ceil(F.count_if("asked") / BLOCK).alias("outer"),
        F.ceil(F.count_if(~F.col("asked")) / BLOCK).alias("inner"),
    )
    part = F.pmod(F.xxhash64("id"), F.when(F.col("asked"), F.col("outer")).otherwise(F.col("inner")))
    outer = F.sequence(F.lit(0), F.col("outer") - 1)
    inner = F.sequence(F.lit(0), F.col("inner") - 1)
    among_asked = F.transform(
        outer, lambda k: F.concat_ws("-", "name", F.least("part", k), F.greatest("part", k))
    )
    asked_with_group = F.transform(inner, lambda k: F.concat_ws("-", "name", "part", F.lit("g"), k))
    group_with_asked = F.transform(outer, lambda k: F.concat_ws("-", "name", k, F.lit("g"), "part"))
    return (
        told.join(parts.where("outer > 0"), "name")
        .withColumn("part", part)
        .select(
            F.explode(
                F.when(F.col("asked"), F.concat(among_asked, asked_with_group)).otherwise(
                    group_with_asked
                )
            ).alias("block"),
            "id",
            "asked",
        )
    )


class _Overlaps:
    """How many values each set of a block shares with every other."""

    def __init__(self, sets: list[np.ndarray]):
        self._ends = np.cumsum([0, *map(len, sets)])
        flat = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), np.diff(self._ends))
        order = np.argsort(flat, kind="stable")
        new = np.append(True, np.diff(flat[order]) != 0)
        self._owners = owners[order]
        self._starts = np.flatnonzero(new)
        self._lengths = np.diff(np.append(self._starts, len(flat)))
        self._list = np.empty(len(flat), np.int64)
        self._list[order] = np.cumsum(new) - 1
        self._n = len(sets)

    def __getitem__(self, i: int) -> np.ndarray:
        lists = self._list[self._ends[i] : self._ends[i + 1]]
        lists = lists[self._lengths[lists] > 1]
        lengths = self._lengths[lists]
        offsets = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        met = self._owners[np.repeat(self._starts[lists], lengths) + offsets]
        return np.bincount(met, minlength=self._n)


def _links(block: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the block's groups of similar documents.

    Rows that are not asked are compared with the asked ones only.
    """
    block = block.sort_values(["asked", "id"])
    ids, sets = block["id"].to_numpy(), block["shingles"].tolist()
    sizes = np.array([len(s) for s in sets])
    sketched, full = _Overlaps([s[:SKETCH] for s in sets]), _Overlaps(sets)
    least = np.where(sizes * 100 <= SKETCH * SIMILAR, -(-sizes * SIMILAR // 100), SHARED)
    group, found = np.arange(len(ids)), []
    for i in range(np.count_nonzero(~block["asked"].to_numpy(bool)), len(ids)):
        likely = np.flatnonzero(sketched[i][:i] >= np.minimum(least[:i], least[i]))
        if not len(likely):
            continue
        shared = full[i][likely]
        total = sizes[likely] + sizes[i] - shared
        for j in likely[shared * 100 >= total * SIMILAR]:
            if group[j] != group[i]:
                group[group == group[i]] = group[j]
                found.append((ids[j], ids[i]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _compared(blocks: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b) links found in ``blocks`` (block, id, asked)."""
    ids = blocks.select(F.col("id").alias("doc_id")).distinct()
    sets = (
        documents.select("doc_id", "text")
        .join(ids, "doc_id", "left_semi")
        .mapInPandas(_full_sets, "id long, shingles array<long>")
    )
    return blocks.join(sets, "id").groupBy("block").applyInPandas(_links, "a long, b long")


def _groups(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, group) of the classes that are linked with others."""
    members = stored(_members(stored(_listed(classes), "lists")), "members")
    links = _compared(stored(_blocks(members), "blocks"), documents)
    groups = connected_components(links).toDF("id", "group")
    remaining = stored(_remaining_blocks(members, groups), "blocks")
    if remaining.isEmpty():
        return groups
    links = groups.toDF("a", "b").union(_compared(remaining, documents))
    return connected_components(links).toDF("id", "group")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of similar
    documents, and kept marks the document that has it. A text without words has no
    shingles and no links. Rows that repeat a doc_id count as one document. A row
    without a doc_id stays alone: its component_id is NULL and it is kept.
    """
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    sketched = stored(
        documents.select("doc_id", "text").mapInPandas(
            _sketched,
            "doc_id long, n_shingles long, digest binary, sketch array<long>",
        ),
        "sketches",
    )
    classes = stored(
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    groups = _groups(classes, documents)
    named = classes.join(groups, "id", "left").select(
        "digest", F.coalesce("group", "id").alias("component_id")
    )
    result = sketched.drop("sketch").join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(corpus_table(spark, data_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with its columns unchanged.

    Rows are told apart by a number of their own, as a doc_id can be missing or repeated.
    """
    row = free_name(documents.columns, "row")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*(f"`{c}`" for c in documents.columns))
