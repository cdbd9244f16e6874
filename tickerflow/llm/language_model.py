"""Language-model scores from n-gram counts kept in a Bloom filter.

Spark counts the words and word pairs of all training texts. Counts are rounded down to
powers of two, and the filter holds an n-gram once for each power up to its count
(Talbot and Osborne, 2007): a count is read by asking for one power after another until
the answer is no. Workers receive the filter, whose size is bounded. It holds the most
frequent n-grams; the rounded counts of those it has no room for reach their texts by a
join, so that a text's score does not depend on what fits. The probability of a word
mixes the share of the word before it that this pair makes up with the word's own smoothed
frequency. Words are weighed against the sum of all rounded counts, and in a pair's share
the pair is rounded down and the word before it up. So the probabilities of all words that
can follow another never add up to more than 1, but for the few n-grams that the filter
takes for others.

Beside this score stands a plain one from exact word frequencies. Workers know the most
frequent words; the counts of all others reach their texts by a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, fold, stored, words_of

#: Most words whose exact counts are sent to the workers.
FREQUENT = 200_000
#: Bits of the filter for each entry, and for all together (32 MB).
BITS_PER_ENTRY = 10
MOST_BITS = 1 << 28
PROBES = 4
#: The filter is built in 2 ** PART_BITS parts; all bits of an n-gram lie in one.
PART_BITS = 6
#: The pair's part in a word's probability.
PAIR_SHARE = 0.3
#: Texts that are counted or scored together.
BLOCK = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xFF51AFD7ED558CCD)
#: The hash that stands for the end of a text, which counts as a word.
END = np.uint64(0x1D8AF066E2B4D5E3)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order, then the end."""
    digests = b"".join(map(xxhash.xxh64_digest, words_of(text)))
    return np.append(np.frombuffer(digests, ">u8").astype(np.uint64), END)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for every word with the one before it; an end stands before the first."""
    mixed = np.append(END, words[:-1]) * _MIX + words
    return (mixed ^ (mixed >> np.uint64(31))) * _STIR


def _places(hashes: np.ndarray, level: int, part_size: int) -> np.ndarray:
    """The bits of one entry per hash within its part, as rows of `PROBES` positions."""
    entry = (hashes ^ (hashes >> np.uint64(29))) * _STIR + np.uint64(level) * _MIX
    step = (entry >> np.uint64(32)) | np.uint64(1)
    probes = entry[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]
    return ((probes ^ (probes >> np.uint64(27))) & np.uint64(part_size - 1)).astype(np.int64)


def _power(n: Column) -> Column:
    """The largest power of two up to a whole number; the half keeps its logarithm clear of it."""
    return F.floor(F.log2(n + 0.5)).cast("int")


def _rounded(n: Column) -> Column:
    """The middle of the counts with the same power, for a word's own frequency."""
    return 1.5 * F.pow(F.lit(2.0), _power(n)) - 0.5


def _least(n: Column) -> Column:
    """The smallest count with the same power, as `CountFilter.counts` gives it."""
    return F.pow(F.lit(2.0), _power(n))


class CountFilter:
    """Rounded counts of n-grams: ``bits`` has a row for each part, bit 0 first."""

    def __init__(self, bits: np.ndarray, lowest: int):
        self.bits, self.lowest = bits, lowest

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """How often each n-gram was seen at least, a power of two; 0 if below 2 ** lowest."""
        asked, level = np.arange(len(hashes)), 0
        found = np.zeros(len(hashes))
        parts = (hashes >> np.uint64(64 - PART_BITS)).astype(np.int64)
        while len(asked):
            at = _places(hashes[asked], level, self.bits.shape[1] * 8)
            held = self.bits[parts[asked][:, None], at >> 3] >> (at & 7) & 1
            asked = asked[held.all(axis=1)]
            found[asked] = 2.0 ** (self.lowest + level)
            level += 1
        return found


def count_filter(ngrams: DataFrame) -> CountFilter:
    """The filter of a table (hash, n) of n-grams.

    Its size follows the number of entries up to `MOST_BITS`. If they need more, n-grams
    below the next power of two are left to a join, and so on until the rest fits.
    """
    power = _power(F.col("n")).alias("power")
    powers = {r["power"]: r["count"] for r in ngrams.groupBy(power).count().collect()}

    def needed(lowest: int) -> int:
        return BITS_PER_ENTRY * sum((p - lowest + 1) * n for p, n in powers.items() if p >= lowest)

    lowest = 0
    while needed(lowest) > MOST_BITS:
        lowest += 1
    size = 1 << max(16, min(28, math.ceil(math.log2(needed(lowest) + 1))))
    part_size = size >> PART_BITS

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        levels = np.floor(np.log2(rows["n"].to_numpy())).astype(int) - lowest + 1
        held = np.zeros(part_size, bool)
        for level in range(levels.max(initial=0)):
            held[_places(hashes[levels > level], level, part_size)] = True
        part = int(hashes[0] >> np.uint64(64 - PART_BITS))
        return pd.DataFrame(
            {"part": [part], "bits": [np.packbits(held, bitorder="little").tobytes()]}
        )

    parts = stored(
        ngrams.where(F.col("n") >= 1 << lowest)
        .groupBy(F.shiftrightunsigned("hash", 64 - PART_BITS))
        .applyInPandas(filled, "part long, bits binary"),
        "filter",
    )
    bits = np.zeros((1 << PART_BITS, part_size // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(bits, lowest)


def _counted(documents: DataFrame, grams: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(hash, n) of all n-grams of ``documents``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                found = [grams(word_hashes(t)) for t in batch["text"].iloc[k : k + BLOCK]]
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"hash": values.view(np.int64), "n": counts})

    counts = documents.select("text").mapInPandas(count, "hash long, n long")
    return counts.groupBy("hash").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """Number of tokens and of distinct ones, exact counts of frequent words, the filter.

    ``weight`` is what the words' rounded counts, smoothed by 1 each, add up to, with 1 for
    all words never seen.
    """

    tokens: int
    distinct: int
    weight: float
    frequent: np.ndarray
    counts: np.ndarray
    ngrams: CountFilter


class Counts(NamedTuple):
    """Tables (hash, n) of all words and of the word pairs."""

    words: DataFrame
    pairs: DataFrame


def train(documents: DataFrame) -> tuple[Model, Counts]:
    """Count all texts of ``documents``; returns the model and the tables of counts."""
    words = stored(_counted(documents, lambda w: w), "words")
    pairs = stored(_counted(documents, pair_hashes), "pairs")
    tokens, distinct, weight = words.agg(
        F.sum("n"), F.count("*"), F.sum(_rounded(F.col("n")) + 1)
    ).first()
    top = words.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow().to_pandas()
    top = top.sort_values("hash")
    ngrams = count_filter(words.union(pairs))
    frequent, counts = top["hash"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    model = Model(tokens or 0, distinct, (weight or 0.0) + 1, frequent, counts, ngrams)
    return model, Counts(words, pairs)


class Scores(NamedTuple):
    """What the filter tells about the words of some texts, an item for each word.

    ``logs`` has log10 of a word's probability. Where ``late`` is set, the filter does not
    hold the pair; if it was seen c times, log10(1 + c * ``gain``) is to be added. Where
    ``unsure`` is set, it does not even hold both words, and ``logs`` is 0. ``own`` and
    ``before`` are the least counts of the word and the one before it.
    """

    logs: np.ndarray
    late: np.ndarray
    gain: np.ndarray
    unsure: np.ndarray
    own: np.ndarray
    before: np.ndarray


def filter_scores(
    model: Model, words: np.ndarray, pairs: np.ndarray, trained: np.ndarray | bool = False
) -> Scores:
    """Score every word, given the word before it, as far as the filter goes.

    ``trained`` is set for the words of texts that the model was trained on. Their n-grams
    were seen at least once, so if the filter holds all that were seen twice, those it does
    not hold were seen exactly once.
    """
    unique, back = np.unique(np.append(words, END), return_inverse=True)
    seen = model.ngrams.counts(unique)[back]
    own, before = seen[:-1], np.append(seen[-1], seen[:-2])
    different, back = np.unique(pairs, return_inverse=True)
    together = model.ngrams.counts(different)[back]
    # A pair is never seen more often than its words.
    together[(own == 0) | (before == 0)] = 0
    if model.ngrams.lowest == 1:
        own, before, together = (np.maximum(n, trained) for n in (own, before, together))
    complete = model.ngrams.lowest == 0
    unsure = ((own == 0) | (before == 0)) & (not complete)
    smooth = np.where(own > 0, 1.5 * own + 0.5, 1) / model.weight
    alone = np.where(before > 0, 1 - PAIR_SHARE, 1) * smooth
    most = np.maximum(2 * before - 1, 1)
    gain = PAIR_SHARE / most / alone
    logs = np.log10(alone + PAIR_SHARE * np.minimum(together / most, 1))
    logs[unsure] = 0
    late = (together == 0) & ~unsure & (not complete)
    return Scores(logs, late, gain, unsure, own, before)


def _late_scores(rows: DataFrame, model: Model, counts: Counts) -> DataFrame:
    """(row, late_score): what n-grams that the filter has no room for add to each text."""
    left_out = F.col("n") < 1 << model.ngrams.lowest
    words = counts.words.where(left_out).select("hash", _least(F.col("n")))
    pairs = counts.pairs.where(left_out).select("hash", _least(F.col("n")))
    own = F.coalesce("own_late", "own")
    before = F.coalesce("before_late", "before")
    smooth = F.when(own > 0, 1.5 * own + 0.5).otherwise(1.0) / model.weight
    alone = F.when(before > 0, (1 - PAIR_SHARE) * smooth).otherwise(smooth)
    unsure = (
        rows.select(
            "row", F.inline(F.arrays_zip("unsure", "own_hash", "before_hash", "own", "before"))
        )
        .join(words.toDF("own_hash", "own_late"), "own_hash", "left")
        .join(words.toDF("before_hash", "before_late"), "before_hash", "left")
        .select(
            "row",
            "unsure",
            F.when(before > 0, PAIR_SHARE / (2 * before - 1) / alone).otherwise(0.0).alias("gain"),
            F.log10(alone).alias("alone"),
        )
    )
    late = rows.select("row", F.inline(F.arrays_zip("pair", "gain"))).withColumn("alone", F.lit(0.0))
    together = F.coalesce("together", F.lit(0.0))
    return (
        late.union(unsure)
        .join(pairs.toDF("pair", "together"), "pair", "left")
        .groupBy("row")
        .agg(F.sum(F.col("alone") + F.log10(1 + together * F.col("gain"))).alias("late_score"))
    )


def score_texts(
    documents: DataFrame, model: Model, counts: Counts, trained: Column | None = None
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``base_score`` sums log10((c + 1) / (tokens + distinct + 1)) over a text's tokens,
    c being the exact count of each in training; ``n_known`` tokens have one. NULL and
    empty texts consist of their end alone. Repeated rows are scored each.

    ``trained`` tells which rows the model was trained on. Scores are the same without it,
    but more n-grams have to be looked up in the tables of counts.
    """
    trained = F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.iloc[k : k + BLOCK]
                texts = [word_hashes(text) for text in part["text"]]
                ends = np.cumsum([len(t) for t in texts])
                tokens = np.concatenate(texts)
                pairs = np.concatenate([pair_hashes(t) for t in texts])
                starts = np.append(0, ends[:-1])
                hashes = tokens.view(np.int64)
                at = np.minimum(np.searchsorted(m.frequent, hashes), max(len(m.frequent) - 1, 0))
                found = m.frequent[at] == hashes if len(m.frequent) else np.zeros(len(at), bool)
                logs = np.zeros(len(hashes))
                logs[found] = np.log10(m.counts[at[found]] + 1.0)
                trained_on = np.repeat(part["trained"].to_numpy(bool), ends - starts)
                s = filter_scores(m, tokens, pairs, trained_on)
                # A pair's hash, which is not in the table of words, stands for a known word.
                own_hash = np.where(s.own > 0, pairs, tokens).view(np.int64)
                before_hash = np.where(s.before > 0, pairs, np.append(END, tokens[:-1]))
                bounds = list(zip(starts, ends))

                def lists(values: np.ndarray, where: np.ndarray) -> list[np.ndarray]:
                    return [values[a:b][where[a:b]] for a, b in bounds]

                yield pd.DataFrame(
                    {
                        "row": part["row"].array,
                        "doc_id": part["doc_id"].astype("Int64").array,
                        "n_tokens": ends - starts,
                        "known": np.add.reduceat(found.astype(np.int64), starts),
                        "logs": np.add.reduceat(logs, starts),
                        "score": np.add.reduceat(s.logs, starts),
                        "rare": lists(hashes, ~found),
                        "pair": lists(pairs.view(np.int64), s.late),
                        "gain": lists(s.gain, s.late),
                        "unsure": lists(pairs.view(np.int64), s.unsure),
                        "own_hash": lists(own_hash, s.unsure),
                        "before_hash": lists(before_hash.view(np.int64), s.unsure),
                        "own": lists(s.own, s.unsure),
                        "before": lists(s.before, s.unsure),
                    }
                )

    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            "text",
            trained.alias("trained"),
        ).mapInPandas(
            scored,
            "row long, doc_id long, n_tokens long, known long, logs double, score double, "
            "rare array<long>, pair array<long>, gain array<double>, unsure array<long>, "
            "own_hash array<long>, before_hash array<long>, own array<double>, before array<double>",
        ),
        "scores",
    )
    rare = (
        rows.select("row", F.explode("rare").alias("hash"))
        .join(counts.words, "hash")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    space = math.log10(model.tokens + model.distinct + 1)
    none = F.lit(0)
    sums = rows.select("row", "doc_id", "n_tokens", "known", "logs", "score")
    if model.ngrams.lowest:
        late = _late_scores(rows, model, counts)
        sums = sums.join(late, "row", "left").withColumn(
            "score", F.col("score") + F.coalesce("late_score", F.lit(0.0))
        )
    return sums.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", none) - F.col("n_tokens") * space).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those that are not held out, six sevenths."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    model, counts = train(documents.where(~held_out))
    return score_texts(documents, model, counts, ~held_out).withColumn("held_out", held_out)
