"""Spelling variants against a comparison of all words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickerflow.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [o for o in n if one_apart(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    found = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return found


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chosen = random.Random(3)
    base = ["".join(chosen.choices("abeé", k=chosen.randint(4, 7))) for _ in range(60)]
    made = []
    for w in base:
        i = chosen.randrange(len(w))
        made += [w] * chosen.randint(3, 40) + [w[:i] + w[i + 1 :]] * 4 + [w[:i] + "z" + w[i:]] * 3
        made += [w[:i] + "É" + w[i + 1 :]] * 3
    chosen.shuffle(made)
    long = "ab" * 3000
    return [
        " ".join(made),
        None,
        "",
        "Hello,HELLO;hello-hellö hellö hellö hell0 ÀÉÎÖÜ àéîöü ÀÉÎÖÜ÷ ÀÉÎÖÜ÷",
        f"{long} {long}\n{long} {long}c {long}c {long}c",
        "no-one \U0001f600 ſtrange ſtrange ſtrange",
    ]


@pytest.mark.parametrize("branch", [20_000, 20])
def test_matches_a_comparison_of_all_words(spark, texts, branch, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH", branch)
    rows = [(t, "x", 1) for t in texts]
    documents = spark.createDataFrame(rows, "text string, word string, n int")
    found = spelling.spelling_variants(documents).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {
        w: tuple(row) for w, row in expected(texts).items()
    }
    assert len(found) == len({r["word"] for r in found})


def test_no_documents_no_words(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(nothing).count() == 0
    blank = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(blank).count() == 0
