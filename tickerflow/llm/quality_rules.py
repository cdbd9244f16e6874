"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes "good", "bad" or abstains.
No labels are used: expectation-maximisation over the observed vote patterns
estimates how often each rule votes each way on good and on bad documents, and a
document's posterior probability of being good decides. Documents are measured,
counted and judged by Spark expressions alone; what reaches the driver is one count
per vote pattern, at most 3 ** rules.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import SPACES, UPPER, corpus_table, let, stored, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
ITERATIONS = 50
GOOD, ABSTAIN, BAD = 1, 0, -1

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_shouts",
)


#: Low bits of a sorting key that hold a word position; any array index fits.
POSITION_BITS = (1 << 31) - 1


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice in ``words``.

    A first sort of plain numbers, window hashes cut to make room for the position,
    finds the few windows that may occur twice. Only these are sorted again by their
    full 64-bit hashes, which puts equal ones side by side.
    """

    def window(hashes: Column, at: Column) -> Column:
        return F.xxhash64(
            F.get(hashes, at), F.get(hashes, at + 1), F.get(hashes, at + 2)
        )

    def suspects(hashes: Column) -> Column:
        keys = F.sort_array(
            F.transform(
                F.slice(hashes, 1, F.size(hashes) - 2),
                lambda _, i: window(hashes, i)
                .bitwiseAND(~POSITION_BITS)
                .bitwiseOR(i.cast("long")),
            )
        )

        def alike(a: Column, b: Column) -> Column:
            return a.bitwiseXOR(b).between(0, POSITION_BITS)

        near = let(
            keys,
            lambda k: F.filter(
                k, lambda x, i: alike(x, F.get(k, i + 1)) | alike(x, F.get(k, i - 1))
            ),
        )
        return F.transform(near, lambda x: x.bitwiseAND(POSITION_BITS).cast("int"))

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"])
            | (w["h"] == F.get(ordered, i + 1)["h"]),
        )
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda at, i: F.least(F.lit(3), F.get(starts, i + 1) - at)
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(hashes: Column) -> Column:
        full = F.transform(
            suspects(hashes),
            lambda at: F.struct(window(hashes, at).alias("h"), at.alias("at")),
        )
        return let(F.sort_array(full), lambda w: let(repeated(w), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= 4, let(hashes, counted)).otherwise(0).cast("long")


def _repeated_lines(lines: Column) -> Column:
    """Lines with a word that equal an earlier line."""

    def surplus(x: Column) -> Column:
        return F.size(x) - F.size(F.array_distinct(x))

    worded = F.filter(lines, lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.when(surplus(lines) > 0, let(worded, surplus)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of the `MEASURES` of a whole text; all 0 for NULL and blank texts."""
    text = F.coalesce(text, F.lit(""))
    marks = F.regexp_replace(text, rf"[^A-Z!{SYMBOLS}]+", "")

    def marks_without(characters: str) -> Column:
        return F.length(F.translate(marks, characters, "")).cast("long")

    return let(
        F.struct(
            word_array(text).alias("words"),
            F.split(text, "\n").alias("lines"),
            marks_without("!" + UPPER).alias("n_symbols"),
            marks_without("!" + SYMBOLS).alias("n_capitals"),
            marks_without(SYMBOLS + UPPER).alias("n_shouts"),
        ),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            t["n_symbols"].alias("n_symbols"),
            _repeated_lines(t["lines"]).alias("n_dup_lines"),
            _repeated_words(t["words"]).alias("n_repeat_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            t["n_capitals"].alias("n_capitals"),
            t["n_shouts"].alias("n_shouts"),
        ),
    )


def _vote(share: Column, good_to: float, bad_from: float) -> Column:
    return F.when(share >= bad_from, BAD).when(share <= good_to, GOOD).otherwise(ABSTAIN)


def votes(m: Column) -> list[Column]:
    """One vote per rule from the measures of a text. A text without words gets no votes."""
    words = F.greatest(m["n_words"], F.lit(1))
    length = m["word_chars"] / words
    ballots = [
        _vote(m["n_symbols"] / words, 0.02, 0.15),
        _vote(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.2, 0.5),
        _vote(m["n_repeat_words"] / words, 0.1, 0.3),
        _vote(m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)), 0.1, 0.25),
        _vote(m["n_shouts"] / words, 0.02, 0.15),
        F.when((length < 2.5) | (length > 12), BAD)
        .when(length.between(3, 10), GOOD)
        .otherwise(ABSTAIN),
    ]
    return [F.when(m["n_words"] == 0, ABSTAIN).otherwise(b) for b in ballots]


RULES = 6


def too_poor(m: Column) -> Column:
    """Under 50 words, or more than half the words in repeated 3-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def fit_rules(measured: DataFrame, column: str) -> dict:
    """Estimate how often every rule votes each way on good and on bad documents.

    ``measured[column]`` holds the structs of `measures`. Spark counts the distinct
    vote patterns of all documents that `too_poor` leaves open; the estimation runs
    over those counts. Returns the share of good documents and, per rule and vote,
    the log of its likelihood ratio; to abstain says nothing. Where no other rule
    confirms or refutes a rule's votes, its starting values stand, as they do for an
    empty table.
    """
    names = [f"v{j}" for j in range(RULES)]
    ballots = measured.where(~too_poor(F.col(column))).select(
        *(v.alias(n) for v, n in zip(votes(F.col(column)), names))
    )
    patterns = [
        (tuple(row[n] for n in names), row["n"])
        for row in ballots.groupBy(*names).agg(F.count("*").alias("n")).collect()
    ]
    # To begin with, a bad vote outweighs the good votes of all other rules.
    good, ratios = 0.8, [{GOOD: 0.2, BAD: -5.0} for _ in names]
    total = sum(n for _, n in patterns)
    for _ in range(ITERATIONS if total else 0):
        on_good, on_all = [Counter() for _ in names], [Counter() for _ in names]
        n_good = 0.0
        for pattern, n in patterns:
            odds = log_odds(good) + sum(
                r.get(v, 0.0) for r, v in zip(ratios, pattern)
            )
            p = n / (1 + math.exp(-odds))
            n_good += p
            for j, vote in enumerate(pattern):
                on_good[j][vote] += p
                on_all[j][vote] += n
        good = (n_good + 1) / (total + 2)
        for ratio, yes, both in zip(ratios, on_good, on_all):
            voted = yes[GOOD] + yes[BAD]
            against = both[GOOD] + both[BAD] - voted
            for vote in (GOOD, BAD):
                no = max(both[vote] - yes[vote], 0.0)
                ratio[vote] = math.log((yes[vote] + 0.1) / (voted + 0.2)) - math.log(
                    (no + 0.1) / (against + 0.2)
                )
            # A rule's bad vote never speaks for a document, nor its good vote against.
            ratio[BAD], ratio[GOOD] = min(ratio[BAD], 0.0), max(ratio[GOOD], 0.0)
    return {"good": good, "ratios": ratios}


def log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def posterior(ballots: list[Column], model: dict) -> Column:
    """Probability that a document with these votes is good."""
    evidence = [
        F.when(b == GOOD, r[GOOD]).when(b == BAD, r[BAD]).otherwise(0.0)
        for b, r in zip(ballots, model["ratios"])
    ]
    odds = reduce(lambda a, b: a + b, evidence, F.lit(log_odds(model["good"])))
    return 1 / (1 + F.exp(-odds))


def judged(measured: DataFrame, column: str, model: dict) -> DataFrame:
    """Replace the struct ``column`` by its measures, ``base_failed``, ``quality_probability`` and ``kept``.

    ``base_failed`` marks the texts that are `too_poor`, NULL and blank ones among
    them; they are never kept. Of the rest, those more probably good than bad are.
    """
    m = F.col(column)
    failed = too_poor(m)
    probability = posterior(votes(m), model)
    added = {
        **{name: m[name] for name in MEASURES},
        "base_failed": failed,
        "quality_probability": probability,
        "kept": ~failed & (probability >= 0.5),
    }
    rest = [F.col(f"`{c}`") for c in measured.columns if c != column and c not in added]
    return measured.select(*rest, *(value.alias(name) for name, value in added.items()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, fit the rules on all of them and say which are kept."""
    documents = corpus_table(spark, data_dir, "documents")
    measured = stored(
        documents.select("doc_id", measures(F.col("text")).alias("measures")), "measures"
    )
    return judged(measured, "measures", fit_rules(measured, "measures"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged.

    The rules are fitted on the given documents themselves.
    """
    measured = stored(documents.select(measures(F.col("text")).alias("m")), "measures")
    model = fit_rules(measured, "m")
    keep = let(
        measures(F.col("text")),
        lambda m: ~too_poor(m) & (posterior(votes(m), model) >= 0.5),
    )
    return documents.where(keep)
