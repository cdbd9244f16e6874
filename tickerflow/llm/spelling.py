"""Spelling variants: words one letter apart, grouped under their commonest form.

Words that differ by one inserted, deleted or replaced letter have nearly the same letter
counts: one letter group may hold one letter more (a surplus) and one a letter less (a
deficit). The vocabulary is therefore arranged in a trie whose levels are a word's length
and its counts of successive letter groups. A depth-first search spends at most one
surplus and one deficit on its way down, and the words of the leaves it reaches are
compared letter by letter.

The trie is spread over the cluster by its upper levels. They are taken as deep as needed
for every branch to stay small, each word is stored with its own branch, and it is sent as
a query to those branches that its budget can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import stored, utf8

#: Letters that are counted together, commonest first; all others form one more group.
LETTER_GROUPS = ("e", "a", "n", "i", "t", "r", "s", "o", "h", "l", "d", "u", "cm", "gb", "pf")
LEVELS = len(LETTER_GROUPS) + 1

#: Most words in a branch that one task searches.
BRANCH = 20_000
#: Words counted in a task before they are passed on.
COUNTED = 200_000
#: Letters compared at once.
COMPARED = 4_000_000

_RUN = re.compile("[a-zÀ-ÿ]+")
_GROUP_OF = np.full(256, LEVELS - 1, np.int64)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode("latin-1"))] = _level
#: A branch is numbered by the sum of its length and counts, each times its own weight.
_WEIGHTS = np.random.default_rng(11).integers(1, 2**62, LEVELS + 1)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_RUN.findall(utf8(text).lower().decode("utf-8", "replace")))
            if len(counts) >= COUNTED:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters in ``text``; A to Z count as a to z."""
    return (
        documents.select("text")
        .mapInPandas(_counted, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has, as rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    cells = np.repeat(np.arange(len(words)) * LEVELS, lengths) + _GROUP_OF[letters]
    return np.bincount(cells, minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def _with_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(counts=list(letter_counts(batch["word"].tolist())))


def _depth(words: DataFrame) -> int:
    """Levels below the length that leave no branch with more than BRANCH words."""
    for depth in range(LEVELS):
        branch = [F.length("word"), *(F.col("counts")[k] for k in range(depth))]
        if words.groupBy(*branch).count().where(F.col("count") > BRANCH).isEmpty():
            return depth
    return LEVELS


def _sender(depth: int, tries: int):
    """Sends every word to the trie that stores it and to those it has to search."""
    upper = _WEIGHTS[1 : depth + 1]
    # The word that searches has the surplus before the deficit; so each pair is met once.
    replaced = [0, *upper, *(upper[i] - upper[j] for i in range(depth) for j in range(i + 1, depth))]
    inserted = [_WEIGHTS[0], *(_WEIGHTS[0] + upper)]
    steps = np.array(replaced + inserted, np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            counts = np.stack(batch["counts"].to_numpy())
            own = counts.sum(1) * _WEIGHTS[0] + counts[:, :depth] @ upper
            searched = np.sort((own[:, None] + steps) % tries, axis=1)
            once = np.diff(searched, axis=1, prepend=-1) != 0
            row, column = np.nonzero(once)
            rows = np.concatenate([np.arange(len(batch)), row])
            yield pd.DataFrame(
                {
                    "trie": np.concatenate([own % tries, searched[row, column]]),
                    "stored": np.arange(len(rows)) < len(batch),
                    "word": batch["word"].to_numpy()[rows],
                    "n": batch["n"].to_numpy()[rows],
                }
            )

    return send


class _Leaves:
    """Words of one length in the order of their letter counts; equal counts form a leaf."""

    def __init__(self, words: pd.DataFrame):
        names = words["word"].tolist()
        counts = letter_counts(names)
        order = np.lexsort(counts.T[::-1])
        counts = counts[order]
        new = np.append(True, (np.diff(counts, axis=0) != 0).any(1))
        self.starts = np.flatnonzero(new)
        self.sizes = np.diff(np.append(self.starts, len(names)))
        self.counts = list(map(tuple, counts[new].tolist()))
        letters = np.frombuffer("".join(names).encode("latin-1"), np.uint8)
        self.letters = letters.reshape(len(names), -1)[order]
        self.words = words["word"].to_numpy()[order]
        self.n = words["n"].to_numpy()[order]


def _trie(leaves: list[tuple[tuple[int, ...], int]], level: int = 0):
    """Nested {count: branch}; a branch with one leaf is that leaf."""
    if len(leaves) == 1:
        return leaves[0]
    branches: dict[int, list] = {}
    for leaf in leaves:
        branches.setdefault(leaf[0][level], []).append(leaf)
    return {count: _trie(branch, level + 1) for count, branch in branches.items()}


def _search(node, counts: tuple[int, ...], budget: int, found: list, level=0, spent=0) -> None:
    """Collect the leaves within a budget of one surplus (1) and then one deficit (2)."""
    while type(node) is dict:
        count = counts[level]
        level += 1
        if spent < budget:
            other = node.get(count - 1 if spent else count + 1)
            if other is not None:
                _search(other, counts, budget, found, level, spent + 1)
        node = node.get(count)
    if node is None:
        return
    others, leaf = node
    for k in range(level, LEVELS):
        if others[k] != counts[k]:
            if spent == budget or others[k] - counts[k] != (-1 if spent else 1):
                return
            spent += 1
    found.append(leaf)


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by one letter, which ``b`` may have more."""
    length, longer = a.shape[1], b.shape[1] - a.shape[1]
    start, end = a != b[:, :length], (a != b[:, longer:])[:, ::-1]
    shared = np.where(start.any(1), start.argmax(1), length)
    whole = shared + np.where(end.any(1), end.argmax(1), length)
    return (whole >= length - 1 + longer) & ((shared < length) | bool(longer))


def _compared(asked: _Leaves, kept: _Leaves) -> Iterator[pd.DataFrame]:
    """Both directions of the near pairs of two sets of words of equal or next length."""
    longer = kept.letters.shape[1] > asked.letters.shape[1]
    trie = _trie([(counts, leaf) for leaf, counts in enumerate(kept.counts)])
    asking, reached = [], []
    for leaf, counts in enumerate(asked.counts):
        found: list[int] = []
        _search(trie, counts, 1 if longer else 2, found)
        asking += [leaf] * len(found)
        reached += found
    asking, reached = np.array(asking, np.int64), np.array(reached, np.int64)
    pairs = asked.sizes[asking] * kept.sizes[reached]
    rows = max(1, COMPARED // kept.letters.shape[1])
    cuts = np.flatnonzero(np.diff(np.cumsum(pairs) // rows)) + 1
    for part in np.split(np.arange(len(pairs)), cuts):
        n = pairs[part]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        across = np.repeat(kept.sizes[reached[part]], n)
        i = np.repeat(asked.starts[asking[part]], n) + place // across
        j = np.repeat(kept.starts[reached[part]], n) + place % across
        near = _one_apart(asked.letters[i], kept.letters[j])
        i, j = i[near], j[near]
        if not longer:
            # Words with equal counts search for each other; one of the two will do.
            equal = (letter_counts(asked.words[i]) == letter_counts(kept.words[j])).all(1)
            once = ~equal | (asked.words[i] < kept.words[j])
            i, j = i[once], j[once]
        yield pd.DataFrame({"word": asked.words[i], "other": kept.words[j], "n": kept.n[j]})
        yield pd.DataFrame({"word": kept.words[j], "other": asked.words[i], "n": asked.n[i]})


def _near(trie: pd.DataFrame) -> pd.DataFrame:
    """The near pairs between the words that a trie stores and those that search it."""
    of_length = {
        stored: {length: _Leaves(words) for length, words in own.groupby(own["word"].str.len())}
        for stored, own in trie.groupby("stored")
    }
    parts = [pd.DataFrame(columns=["word", "other", "n"])]
    for length, asked in of_length.get(False, {}).items():
        for other in (length, length + 1):
            if other in of_length.get(True, {}):
                parts += _compared(asked, of_length[True][other])
    return pd.concat([part for part in parts if len(part)] or parts)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n) of all words in ``words`` (word, n) that are one letter apart.

    Each pair comes in both directions; n belongs to ``other``.
    """
    words = stored(
        words.select("word", "n").mapInPandas(
            _with_counts, "word string, n long, counts array<int>"
        ),
        "vocabulary",
    )
    tries = words.count() // BRANCH + 1
    return (
        words.mapInPandas(
            _sender(_depth(words), tries), "trie long, stored boolean, word string, n long"
        )
        .groupBy("trie")
        .applyInPandas(_near, "word string, other string, n long")
    )


def spelling_variants(
    documents: DataFrame, least_letters: int = 5, least_uses: int = 3, commoner: float = 2
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in the texts of ``documents``.

    Words are runs of letters with at least ``least_letters`` letters and ``least_uses``
    uses. ``form`` is the commonest word one letter apart (of equals, the first in code
    point order) if it is used at least ``commoner`` times as often, else NULL. ``root``
    follows the forms to the last one; it is the word itself if it has none. ``n_near``
    counts the words one letter apart. NULL and empty texts have no words, repeated
    documents count each time, other columns are ignored, and without documents the
    result is empty.
    """
    if commoner <= 1:
        raise ValueError("a form must be used more often than its variant")
    words = stored(
        word_counts(documents).where(
            (F.length("word") >= least_letters) & (F.col("n") >= least_uses)
        ),
        "words",
    )
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= F.col("n") * commoner
    found = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): every step doubles how far the forms are followed.

    Uses grow along the forms, so that they end and never form a circle.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(forms.join(further, "root", "left"), "roots")
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return forms
