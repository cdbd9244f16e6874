"""Conversation repair against a search of all edits; every message is made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from tickerflow.llm import conversations
from tickerflow.llm.conversations import cheapest_edits, parse_messages, repair_report

BLANK = set(" \t\n\x0b\f\r")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(kinds: str) -> tuple[int, str]:
    """Cheapest first, then by edits: the first finished repair taken from a queue."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, row, last = heapq.heappop(queue)
        if row == len(kinds) // 2 and last in ("", "a"):
            return cost, edits
        if (row, last) in done:
            continue
        done.add((row, last))
        for new in NEXT[last].replace("s", ""):
            heapq.heappush(queue, (cost + 3, edits + "I", row, new))
        if row == len(kinds) // 2:
            continue
        role, fault = kinds[2 * row : 2 * row + 2]
        heapq.heappush(queue, (cost + 4, edits + "D", row + 1, last))
        if fault in "bd":
            continue
        extra = 3 * (fault == "t")
        if role in NEXT[last]:
            heapq.heappush(queue, (cost + extra, edits + "K", row + 1, role))
        for new in NEXT[last].replace("s", ""):
            heapq.heappush(queue, (cost + 3 + extra, edits + "R", row + 1, new))
    raise AssertionError("no repair")


def test_parse_finds_the_cheapest_edits():
    messages = [role + fault for role in "suax" for fault in " t"] + ["ub"]
    for n in (1, 2, 3):
        for chosen in itertools.product(messages, repeat=n):
            kinds = "".join(chosen)
            assert cheapest_edits([parse_messages(kinds)]) == searched(kinds), kinds
    made = random.Random(5)
    for n in [7, 8, 9, 40, 130] * 8:
        kinds = "".join(made.choices(messages, k=n))
        cut = 2 * made.randint(1, n - 1)
        parts = [parse_messages(kinds[:cut]), parse_messages(kinds[cut:])]
        assert cheapest_edits([parse_messages(kinds)]) == searched(kinds) == cheapest_edits(parts)


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(
        ((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, *m[1:])
    )
    turns = [t for t, _, _ in rows if t is not None]
    seen, kinds = set(), ""
    for _, role, text in rows:
        last = next((c for c in reversed(text) if c not in BLANK), None)
        fault = "b" if last is None else "d" if (role, text) in seen else " " if last in ".!?" else "t"
        seen.add((role, text))
        kinds += (role[:1] if role[:1] in list("sua") else "x") + fault
    cost, edits = searched(kinds)
    out, left, last = [], iter(rows), ""
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        last = role[0] if edit == "K" else "a" if last == "u" else "u"
        out.append((role if edit == "K" else {"u": "user", "a": "assistant"}[last]) + ":" + text)
    roles = kinds[::2]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(kinds[1::2].count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def made() -> dict[int | None, list[tuple]]:
    chosen = random.Random(9)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Cut", "  ", None, "", "A\nB. \n", "Ünicode \U0001f600", "x" * 50_000]

    def rows(n: int) -> list[tuple]:
        return [
            (chosen.choice([None, *range(n)]), chosen.choice(roles), chosen.choice(texts) or chosen.choice(texts))
            for _ in range(n)
        ]

    found = {i: rows(chosen.randint(1, 12)) for i in range(60)}
    found[60] = [
        (i, ["user", "assistant"][i % 2], f"Line {i}{chosen.choice(['.', '.', '', '!'])}") for i in range(1500)
    ]
    found[None] = rows(5)
    return found


def test_report(spark, made):
    rows = [(c, *m, "x") for c, messages in made.items() for m in messages]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(table.repartition(5)).collect()}
    assert found == {c: expected(messages) for c, messages in made.items()}


def test_nothing_to_repair(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(nothing).count() == 0


def test_a_long_conversation_is_parsed_in_blocks(spark, made):
    rows = [(1, *m) for m in made[60]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = conversations.repair_plan(conversations.ordered_messages(table)).first()
    assert len(plan["fates"]) >= 1500 / conversations.BLOCK
