"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of their projections on a
random direction. The trees are grown on a bounded sample; then all vectors are sorted
into the leaves. A query walks all trees at once: one priority queue holds the branches
not taken, the one nearest to the query first, until enough vectors lie in the leaves
reached. The leaves' vectors are then compared exactly.

Each vector is stored once, with its leaf in every tree. Queries go to the vectors with a
bitmap of the leaves they reached, in blocks of bounded size on both sides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, stored

TREES = 16
#: Most vectors that the trees are grown on, and the vectors aimed at in a leaf.
SAMPLE = 50_000
LEAF = 64
#: Vectors in the leaves that a query reaches, as a share of all. Leaves of different trees
#: overlap, so about two thirds of all vectors are compared. That is what a recall above 0.9
#: takes for vectors without any structure; for vectors in clusters, far less will do.
SEARCH_SHARE = 1.0
#: Vectors and queries that are compared in one task.
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
NEAREST = 5
SEED = 20


class Forest:
    """Complete binary trees: ``depth`` directions and 2 ** depth - 1 thresholds each."""

    def __init__(self, sample: np.ndarray, total: int, trees: int = TREES):
        random = np.random.default_rng(SEED)
        leaves = max(1, min(total // LEAF, len(sample) // 4))
        self.depth = leaves.bit_length() - 1
        self.directions = random.normal(size=(trees, self.depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True) + 1e-12
        self.thresholds = np.zeros((trees, (1 << self.depth) - 1))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(self.depth):
                heights = sample @ self.directions[tree, level]
                order = np.lexsort((heights, node))
                starts = np.searchsorted(node[order], np.arange(1 << level))
                ends = np.append(starts[1:], len(sample))
                middle = np.minimum((starts + ends) // 2, len(sample) - 1)
                first = (1 << level) - 1
                self.thresholds[tree, first : 2 * first + 1] = heights[order][middle]
                node = 2 * node + (heights >= self.thresholds[tree, first + node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered through all trees."""
        found = np.zeros((len(vectors), len(self.thresholds)), np.int64)
        for tree, thresholds in enumerate(self.thresholds):
            node = found[:, tree]
            for level in range(self.depth):
                heights = vectors @ self.directions[tree, level]
                node = 2 * node + (heights >= thresholds[(1 << level) - 1 + node])
            found[:, tree] = node + (tree << self.depth)
        return found

    def search(self, vector: np.ndarray, leaves: int) -> np.ndarray:
        """Which leaves are the nearest to ``vector``, at most ``leaves`` of them."""
        # Plain lists and floats, as the loop takes single values.
        heights, thresholds = (self.directions @ vector).tolist(), self.thresholds.tolist()
        queue = [(0.0, tree, 0, 0) for tree in range(len(thresholds))]
        found = np.zeros(len(thresholds) << self.depth, bool)
        for _ in range(min(leaves, len(found))):
            far, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                gap = heights[tree][level] - thresholds[tree][(1 << level) - 1 + node]
                near, level = 2 * node + (gap >= 0), level + 1
                heapq.heappush(queue, (far + gap * gap, tree, level, near ^ 1))
                node = near
            found[(tree << self.depth) + node] = True
        return found


def _units(vectors) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_places(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, best first; ties go to the smaller id."""
    far = -scores.round(12)
    places = np.arange(len(far))
    if len(far) > most:
        # Only the best and their ties need sorting. NaN is never beyond the limit.
        places = np.flatnonzero(~(far > np.partition(far, most - 1)[most - 1]))
    return places[np.lexsort((ids[places], far[places]))[:most]]


def sound_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared.

    Left out are vectors that are NULL, empty or zero or hold a NULL or non-finite
    component, and rows without a key.
    """
    values = F.col(vector)
    sound = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return table.where(
        F.col(key).isNotNull() & sound & F.exists(values, lambda x: x != 0)
    ).select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def few_copies(rows: DataFrame, most: int) -> DataFrame:
    """(id, vector) of the rows, of equal vectors only those with the ``most`` smallest ids."""
    # With a hash in front, sorts compare whole vectors only where their hashes are equal.
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    # Spark applies the limit before the shuffle too, so that no task gets a whole large group.
    return (
        rows.withColumn("copy", F.row_number().over(equal))
        .where(F.col("copy") <= most)
        .select("id", "vector")
    )


def nearest_neighbours(
    table: DataFrame, key: str, vector: str, is_query, nearest: int = NEAREST
) -> DataFrame:
    """(query_id, rank, id, score) of the nearest rows found for every query row.

    Nearness is the cosine; ties go to the smaller id, and a query is no neighbour of
    itself. ``is_query`` is a condition on the column ``id``. All vectors must have the
    same length. Of rows with equal vectors, only the ``nearest`` + 1 smallest ids can be
    among the results, so that no leaf fills up with copies; queries with equal vectors
    are searched for once.
    """
    spark = table.sparkSession
    rows = stored(sound_vectors(table, key, vector), "vectors")
    distinct = stored(few_copies(rows, nearest + 1), "vectors")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"]
    flat = sample.combine_chunks().flatten().to_numpy()
    forest = spark.sparkContext.broadcast(
        Forest(_units(flat.reshape(len(sample), -1)), total)
    )
    per_leaf = max(1.0, total / (1 << forest.value.depth))
    wanted = int(np.ceil(SEARCH_SHARE * total / per_leaf))

    def sorted_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=list(forest.value.leaves(_units(batch["vector"]))))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = [forest.value.search(unit, wanted) for unit in _units(batch["vector"])]
            yield batch.assign(reached=[np.packbits(leaves).tobytes() for leaves in reached])

    def compared(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if not queries.empty and not members.empty:
            ids, units = members["id"].to_numpy(), _units(members["vector"])
            leaves = np.stack(members["leaves"].to_numpy(), axis=1).astype(np.intp)
            for asked, unit, bits in zip(queries["id"], _units(queries["vector"]), queries["reached"]):
                reached = np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)
                near = np.flatnonzero(reached[leaves].any(axis=0))
                scores = units[near] @ unit
                # One more than wanted, as the query itself may be among them.
                best = best_places(scores, ids[near], nearest + 1)
                found.append((np.full(len(best), asked), ids[near[best]], scores[best]))
        columns = zip(["asked", "id", "score"], zip(*found))
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in columns})

    kind = rows.schema["vector"].dataType.simpleString()
    queries = rows.where(is_query)
    asked = stored(queries.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    blocks, parts = total // VECTORS_PER_BLOCK + 1, asked.count() // QUERIES_PER_BLOCK + 1

    def dealt(own: str, n_own: int, others: str, n_others: int) -> list:
        """Each row's own block, and all blocks of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(n_others - 1)))
        return [F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), every.alias(others)]

    candidates = (
        asked.select("id", "vector")
        .mapInPandas(searched, f"id long, vector {kind}, reached binary")
        .select("*", *dealt("part", parts, "block", blocks))
        .groupBy("block", "part")
        .cogroup(
            distinct.mapInPandas(sorted_in, f"id long, vector {kind}, leaves array<int>")
            .select("*", *dealt("block", blocks, "part", parts))
            .groupBy("block", "part")
        )
        .applyInPandas(compared, "asked long, id long, score double")
    )
    order = F.round("score", 12).desc(), F.col("id")
    found = candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))
    ).where(F.col("place") <= nearest + 1)
    same = queries.select(F.col("id").alias("query_id"), "vector").join(
        asked.select(F.col("id").alias("asked"), "vector"), "vector"
    )
    others = same.select("query_id", "asked").join(found, "asked").where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        others.withColumn("rank", rank)
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other rows of every embedding whose vec_id is divisible by 50."""
    found = nearest_neighbours(
        corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 50 == 0
    )
    return found.withColumnRenamed("id", "vec_id")
