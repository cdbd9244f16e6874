"""Repairing the structure of conversations at the least cost.

A conversation should open with at most one system message and then alternate between
user and assistant, ending with the assistant. Where it doesn't, messages are kept (K),
given another role (R), deleted (D) or inserted without text (I).

The cheapest repair comes from a weighted CYK parse. The symbols of the repair grammar are
pieces of a legal conversation, named by who spoke before the piece and who speaks last in
it; in Chomsky normal form, a piece is made of two shorter ones that meet. A cell of the
chart holds, for one span of messages, the least (cost, edits) of every symbol. Cells of
single messages are closed under insertion before them and after them, and longer spans
are filled bottom-up.

As every part of a piece is itself a piece, a long conversation can be parsed in parts:
the cells of whole parts take the place of single messages in a chart above them. No task
therefore parses more than a bounded number of messages at once, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import SPACES, stored

#: What an edit costs; a cut-off message that isn't deleted costs as much as an insertion.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Messages whose edits are found by one call.
BLOCK = 512
#: Spans side by side in one chart.
CHART = 8

#: Who speaks last: nobody yet, then the initials of system, user and assistant.
SPEAKERS = "-sua"
#: Who may speak after whom.
TURNS = {("-", "s"), ("-", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
LEGAL_PAIRS = {"su", "ua", "au"}

Cell = dict[tuple[str, str], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The least (cost, edits) of each piece made of one from each side."""
    best: Cell = {}
    for (before, meet), (cost, edits) in left.items():
        for last in SPEAKERS:
            other = right.get((meet, last))
            if other is None:
                continue
            total, known = cost + other[0], best.get((before, last))
            if known is None or total < known[0] or total == known[0] and edits + other[1] < known[1]:
                best[before, last] = total, edits + other[1]
    return best


def _least(*cells: Cell) -> Cell:
    best: Cell = {}
    for cell in cells:
        for piece, found in cell.items():
            best[piece] = min(found, best.get(piece, found))
    return best


@cache
def _insertions() -> Cell:
    """Pieces made of insertions alone: nothing, one message, and whatever these can form."""
    closed: Cell = {(s, s): (0, "") for s in SPEAKERS}
    closed |= {turn: (INSERT, "I") for turn in TURNS if turn[1] != "s"}
    while True:
        longer = _least(closed, _joined(closed, closed))
        if longer == closed:
            return closed
        closed = longer


@cache
def _message(kind: str) -> Cell:
    """The cell of one message: its role's initial, then its fault (b, d, t or none)."""
    role, fault = kind
    cell: Cell = {(s, s): (DELETE, "D") for s in SPEAKERS}
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        cell |= {turn: (RENAME + extra, "R") for turn in TURNS if turn[1] != "s"}
        cell |= {turn: (extra, "K") for turn in TURNS if turn[1] == role}
    return _joined(_joined(_insertions(), cell), _insertions())


def _chart(cells: list[Cell]) -> Cell:
    """The cell of the whole span of ``cells``, from all splits of all spans within it."""
    spans = {(i, i + 1): cell for i, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            end = start + length
            spans[start, end] = _least(
                *(_joined(spans[start, k], spans[k, end]) for k in range(start + 1, end))
            )
    return spans[0, len(cells)]


def _parsed(cells: list[Cell]) -> Cell:
    """The cell of any number of neighbouring spans, in charts above charts."""
    while len(cells) > 1:
        cells = [_chart(cells[i : i + CHART]) for i in range(0, len(cells), CHART)]
    return cells[0]


@cache
def _short(kinds: str) -> Cell:
    return _chart([_message(kinds[i : i + 2]) for i in range(0, len(kinds), 2)])


def parse_messages(kinds: str) -> Cell:
    """The cell of a run of messages, given by two characters each (see `_message`)."""
    step = 2 * CHART
    if _short.cache_info().currsize > 200_000:
        _short.cache_clear()
    return _parsed([_short(kinds[i : i + step]) for i in range(0, len(kinds), step)])


def _written(cell: Cell) -> str:
    return " ".join(f"{a}{b}{cost}{edits}" for (a, b), (cost, edits) in cell.items())


def _read(text: str) -> Cell:
    cell: Cell = {}
    for part in text.split(" "):
        cost = part[2:].rstrip("DIKR")
        cell[part[0], part[1]] = int(cost), part[2 + len(cost) :]
    return cell


def cheapest_edits(cells: list[Cell]) -> tuple[int, str]:
    """(cost, edits) of the repair; a conversation may also end up empty."""
    whole = _parsed(cells)
    return min(whole[ends] for ends in (("-", "a"), ("-", "-")) if ends in whole)


def _applied(edits: str, kinds: str) -> Iterator[str]:
    """What becomes of each message, in order.

    One character for each message of the result: a dot keeps the message as it is, u and a
    give it the role of user or assistant, U and A are inserted. A deleted message leaves
    none. Insertions go with the message that follows them, or else with the last one.
    """
    last, row, fate = "-", 0, ""
    for edit in edits:
        if edit == "K":
            last = kinds[2 * row]
            fate += "."
        elif edit != "D":
            last = "a" if last == "u" else "u"
            fate += last.upper() if edit == "I" else last
        if edit != "I":
            row += 1
            if 2 * row < len(kinds):
                yield fate
                fate = ""
    yield fate


def _block_cell(kinds: pd.Series) -> pd.Series:
    return kinds.map(lambda k: _written(parse_messages(k)))


def _repair(kinds: pd.Series, cells: pd.Series) -> pd.DataFrame:
    """The repair of whole conversations from the kinds and cells of their blocks."""
    found = []
    for blocks, own in zip(kinds, cells):
        cost, edits = cheapest_edits([_read(c) for c in own])
        whole = "".join(blocks)
        roles = whole[::2]
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
        fates, parts = _applied(edits, whole), []
        for block in blocks:
            parts.append(",".join(next(fates) for _ in range(len(block) // 2)))
        found.append((cost, edits, illegal, parts))
    return pd.DataFrame(found, columns=["cost", "edits", "illegal", "fates"])


def ordered_messages(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): ``place`` grows by 1 within a conversation's stretches.

    Messages are ordered by turn, those without one first, and then by role and text. The
    range partitioning lets a very long conversation lie in several partitions.
    """
    keys = ["conv_id", "turn", "role", "text"]
    return stored(
        conversations.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id()),
        "messages",
    )


def _with_faults(messages: DataFrame) -> DataFrame:
    """Add each message's first fault: b blank, d duplicate, t cut off, or a space."""
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = messages.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return (
        messages.select("conv_id", "turn", "role", "place", last.alias("last"))
        .join(first.select("place", F.lit(True).alias("first")), "place", "left")
        .withColumn(
            "fault",
            F.when(F.col("last") == "", "b")
            .when(F.col("first").isNull(), "d")
            .when(~F.col("last").isin(".", "!", "?"), "t")
            .otherwise(" "),
        )
    )


def repair_plan(messages: DataFrame) -> DataFrame:
    """One row for each conversation of `ordered_messages`: its faults, cost and edits.

    ``firsts`` and ``fates`` say for each block where it starts and what becomes of its
    messages.
    """
    faults = _with_faults(messages)
    initial = F.left("role", F.lit(1))
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), "fault")
    in_order = F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"))))
    blocks = (
        faults.groupBy("conv_id", F.expr(f"place div {BLOCK}"))
        .agg(
            F.min("place").alias("first"),
            F.array_join(F.transform(in_order, lambda m: m["kind"]), "").alias("kinds"),
            *(F.count_if(F.col("fault") == f).alias(f"n_{f}") for f in "bdt"),
        )
        .withColumn("cell", F.pandas_udf(_block_cell, "string")("kinds"))
    )
    parts = F.sort_array(F.collect_list(F.struct("first", "kinds", "cell")))
    whole = blocks.groupBy("conv_id").agg(
        parts.alias("parts"), *(F.sum(f"n_{f}").alias(f"n_{f}") for f in "bdt")
    )
    repair = F.pandas_udf(_repair, "cost long, edits string, illegal long, fates array<string>")
    return whole.withColumn("repair", repair("parts.kinds", "parts.cell")).select(
        "conv_id",
        F.col("n_b").alias("blank"),
        F.col("n_d").alias("duplicate"),
        F.col("n_t").alias("truncated"),
        "repair.illegal",
        "repair.cost",
        F.col("repair.edits").alias("audit"),
        F.col("parts.first").alias("firsts"),
        "repair.fates",
    )


def repaired_messages(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, place, step, role, text): the messages of all conversations after repair."""
    block = F.explode(F.arrays_zip("firsts", "fates")).alias("block")
    fates = plan.select(block).select(
        F.col("block.firsts").alias("first"), F.posexplode(F.split("block.fates", ","))
    )
    fates = fates.select((F.col("first") + F.col("pos")).alias("place"), F.col("col").alias("fate"))
    code = F.col("code")
    return (
        messages.join(fates.where("fate != ''"), "place")
        .select("*", F.posexplode(F.split("fate", "")).alias("step", "code"))
        .select(
            "conv_id",
            "place",
            "step",
            F.when(code == ".", F.col("role"))
            .when(F.lower(code) == "u", "user")
            .otherwise("assistant")
            .alias("role"),
            F.when(code.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
        )
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, sha256) of rows that come sorted; only a running digest is held."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"]
        )

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        rows = zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        for conversation, own in groupby(rows, lambda r: r[0]):
            lines = "\n".join(line for _, line in own).encode()
            if digest is not None and conversation == current:
                digest.update(b"\n" + lines)
                continue
            if digest is not None:
                yield row()
            current, digest = conversation, hashlib.sha256(lines)
    if digest is not None:
        yield row()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by newlines."""
    key = repaired.schema["conv_id"].dataType.simpleString()
    return (
        repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "step")
        .select("conv_id", "line")
        .mapInArrow(_digests, f"conv_id {key}, sha256 string")
    )


def repair_report(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

    One row for each conv_id of ``conversations`` (conv_id, turn, role, text); other
    columns are ignored. ``gaps`` counts the missing numbers between the first and last
    turn. Each message counts under its first fault: ``blank``, ``duplicate`` (role and
    text came before) or ``truncated`` (no final ``.``, ``!`` or ``?``). ``illegal`` counts
    neighbours out of turn, ``audit`` holds the edits. NULL roles and texts are empty; rows
    without a conv_id form a conversation. An empty table gives an empty report.
    """
    messages = ordered_messages(conversations)
    turns = messages.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    plan = stored(repair_plan(messages), "repairs")
    digests = conversation_digests(repaired_messages(messages, plan))
    return plan.join(turns, plan["conv_id"].eqNullSafe(turns["conv_id"])).join(
        digests, plan["conv_id"].eqNullSafe(digests["conv_id"]), "left"
    ).select(
        plan["conv_id"],
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
