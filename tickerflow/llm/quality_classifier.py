"""Quality classifier: logistic regression over hashed word n-grams.

A text's features are its word unigrams and bigrams and the n-grams (up to three) of
its word shapes ("Aa.", "A!!", with a mark where a word repeats the one before), all
hashed into one weight table. Weights are learned with follow-the-regularised-leader
updates on a bounded sample of labelled texts, in parallel shards whose weights are
averaged. A score is the sparse dot product of features and weights.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, fold, free_name, stored, utf8

BITS = 18
#: Most labelled rows that training uses, and the number of shards they are spread over.
MAX_EXAMPLES = 12_000
SHARDS = 8
EPOCHS = 3
#: Feature values are shares of a text's n-grams, scaled so that the weights stay small.
SCALE = 20.0
ACCEPT_FROM = 0.3

_SHAPE = bytes(
    ord("a") if chr(b).islower() or b > 127
    else ord("A") if chr(b).isupper()
    else ord("0") if chr(b).isdigit()
    else b
    for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = np.uint64(0xA5A5A5A5)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _buckets(grams: np.ndarray, salt: int) -> np.ndarray:
    return ((grams + np.uint64(salt)) * _MIX) >> np.uint64(64 - BITS)


def word_shapes(raw: bytes) -> list[bytes]:
    """The words with letters as ``a`` or ``A`` and digits as ``0``, runs of these as one."""
    shapes = raw.translate(_SHAPE)
    for kind in (b"a", b"A", b"0"):
        # Each pass halves the runs, so even a very long one takes few.
        while kind * 2 in shapes:
            shapes = shapes.replace(kind * 2, kind)
    return shapes.split()


def ngram_buckets(text: str | None) -> np.ndarray:
    """Weight-table positions of a text's n-grams, repeats included; none for no words."""
    raw = utf8(text)
    words = _hashes(raw.lower().split())
    shapes = _hashes(word_shapes(raw))
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    shapes = np.where(again, shapes ^ _REPEATED, shapes)
    pairs = shapes[:-1] * _MIX + shapes[1:]
    return np.concatenate(
        [
            _buckets(words, 1),
            _buckets(words[:-1] * _MIX + words[1:], 2),
            _buckets(shapes, 3),
            _buckets(pairs, 4),
            _buckets(pairs[:-1] * _MIX + shapes[2:], 5),
        ]
    ).astype(np.int64)


class FollowTheRegularisedLeader:
    """Per-coordinate FTRL-proximal logistic regression (McMahan et al., 2013)."""

    def __init__(self, size: int, alpha=0.5, beta=1.0, l1=0.02, l2=0.5):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(
            np.abs(z) <= self.l1,
            0.0,
            pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2),
        )

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
        g = (p - label) * values
        step = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += g - step * w
        self.n[at] += g * g


def _train_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Learn from one shard's rows in an order that does not depend on their arrival."""
    rows = rows.sort_values(["key", "label"], kind="stable")
    examples = []
    for text, label in zip(rows["text"], rows["label"]):
        at, count = np.unique(ngram_buckets(text), return_counts=True)
        values = np.append(count * (SCALE / max(count.sum(), 1)), 1.0)
        examples.append((np.append(at, 1 << BITS), values, label))
    model = FollowTheRegularisedLeader((1 << BITS) + 1)
    for _ in range(EPOCHS):
        for example in examples:
            model.learn(*example)
    weights = model.weights().astype(np.float32)
    return pd.DataFrame({"n": [len(examples)], "weights": [weights.tobytes()]})


def train(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> np.ndarray:
    """Learn weights from at most ``max_examples`` rows of ``labels`` (doc_id, quality).

    The rows with the smallest hashes of doc_id are taken, an even sample whatever
    the order of the table; rows without a label or document are left out. Without
    any example all weights are 0 and every score is 0.5.
    """
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    shards = stored(
        examples.select(F.xxhash64("doc_id", "text").alias("key"), "text", "label")
        .groupBy(F.pmod("key", F.lit(SHARDS)))
        .applyInPandas(_train_shard, "n long, weights binary"),
        "classifier",
    ).collect()
    if not shards:
        return np.zeros((1 << BITS) + 1, np.float32)
    shards.sort(key=lambda s: s["weights"])
    return np.average(
        [np.frombuffer(s["weights"], np.float32) for s in shards],
        axis=0,
        weights=[s["n"] for s in shards],
    ).astype(np.float32)


def quality_score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is of good quality; the prior for NULL or blank.

    The weight table that workers receive has a fixed size of 1 MB.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            at = ngram_buckets(text)
            if len(at):
                sums[i] = w[at].mean(dtype=np.float64) * SCALE
        return pd.Series(1 / (1 + np.exp(-(sums + float(w[-1])))))

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that training may see: a fifth of the documents is held out."""
    return labels.where(fold(F.col("doc_id"), 5) != 0)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3 on."""
    documents = corpus_table(spark, data_dir, "documents")
    labels = corpus_table(spark, data_dir, "labels")
    weights = train(documents, training_labels(labels))
    return documents.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality_score(spark, F.col("text"), weights).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def keep_accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    weights = train(documents, training_labels(labels))
    score = free_name(documents.columns, "score")
    scored = documents.withColumn(
        score, quality_score(documents.sparkSession, F.col("text"), weights)
    )
    return scored.where(F.col(score) >= ACCEPT_FROM).drop(score)
