"""Secrets in texts, with weak parts of credentials linked to each other.

Three patterns find what is a secret by itself: a value assigned to a telling name, an
access key and a long hexadecimal number. Other parts of a credential look like ordinary
text: a user name, a long random value or a service's address. They are reported only
where complementary parts stand close together. An interval join brings each weak part
together with the parts in its scope, the characters around it.

Spark finds matches but not their places. The text between the matches gives them: a
match starts after all matches and all text before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table, let, stored

#: A part's scope: parts are linked if they start at most this many characters apart.
SCOPE = 300

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)"
ASSIGNED_LETTERS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_NUMBER = r"[0-9a-f]{24,}"

ENDPOINT = r"https?://[^\x20\x09-\x0D\"'<>]+"
IDENTIFIER = rf"(?i:\b(?:user|username|login|account|client_?id|key_?id)){_ASSIGNED}[A-Za-z0-9_.@-]+"
RANDOM_VALUE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}"
WEAK_PART = f"{ENDPOINT}|{IDENTIFIER}|{RANDOM_VALUE}"

#: All kinds in the order of spans with equal starts; the first three are secrets by themselves.
KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")
BASE = KINDS[:3]
IDENTIFIERS, SECRETS, CERTAIN = ("access", "identifier"), ("assign", "hex", "value"), ("assign", "access")


def _matches(text: Column, pattern: str, kind) -> Column:
    """(gap, width, kind) of each match: the text since the last one, its length, its kind.

    Matches of no kind only count for the places of later ones.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<gap:int,width:int,kind:string>>")

    def measured(matches: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(matches))
        return F.zip_with(
            gaps,
            matches,
            lambda gap, m: F.struct(gap.alias("gap"), F.length(m).alias("width"), kind(m).alias("kind")),
        )

    return let(found, lambda matches: F.when(F.size(matches) > 0, measured(matches)).otherwise(nothing))


def _assignment_kind(match: Column) -> Column:
    value = F.regexp_extract(match, ASSIGNMENT, 2)
    return F.when(F.length(value) >= ASSIGNED_LETTERS, "assign")


def _weak_kind(match: Column) -> Column:
    mixed = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return (
        F.when(match.rlike(rf"\A{ENDPOINT}"), "endpoint")
        .when(match.rlike(rf"\A(?:{IDENTIFIER})"), "identifier")
        .when(mixed, "value")
    )


def scanned(documents: DataFrame) -> DataFrame:
    """(row, doc_id, found) of each document; ``found`` lists the matches of each pattern."""
    text = F.coalesce("text", F.lit(""))
    return stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.array(
                _matches(text, ASSIGNMENT, _assignment_kind),
                _matches(text, ACCESS_KEY, lambda _: F.lit("access")),
                _matches(text, HEX_NUMBER, lambda _: F.lit("hex")),
                _matches(text, WEAK_PART, _weak_kind),
            ).alias("found"),
        ),
        "matches",
    )


def placed_parts(scan: DataFrame) -> DataFrame:
    """(row, kind, start, end) of all parts of `scanned` documents; ``end`` is exclusive."""
    before = Window.partitionBy("row", "pattern").orderBy("pos")
    return (
        scan.select("row", F.posexplode("found").alias("pattern", "matches"))
        .select("row", "pattern", F.posexplode("matches").alias("pos", "match"))
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.width")).over(before))
        .select("row", "match.kind", (F.col("end") - F.col("match.width")).alias("start"), "end")
        .where("kind IS NOT NULL")
    )


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts of ``parts`` that belong to a credential.

    In a weak part's scope there must be an identifier and a secret, and also an endpoint
    unless one of the two is certain by itself; the part itself counts. A weak part inside
    a secret found by itself adds nothing and is left out. Scopes are joined by cells as
    long as a scope, which hold a bounded number of parts.
    """
    cell = F.floor(F.col("start") / SCOPE)
    weak = parts.where(~F.col("kind").isin(*BASE)).select(
        "row", "kind", "start", "end", F.explode(F.sequence(cell - 1, cell + 1)).alias("cell")
    )
    others = parts.select(
        "row", cell.alias("cell"), *(F.col(c).alias(f"other_{c}") for c in ("kind", "start", "end"))
    )
    kind = F.col("other_kind")
    inside = kind.isin(*BASE) & F.expr("other_start <= start AND end <= other_end")
    return (
        weak.join(others, ["row", "cell"])
        .where(F.abs(F.col("start") - F.col("other_start")) <= SCOPE)
        .groupBy("row", "kind", "start", "end")
        .agg(
            F.bool_or(kind.isin(*IDENTIFIERS)).alias("identifier"),
            F.bool_or(kind.isin(*SECRETS)).alias("secret"),
            F.bool_or(kind.isin(*CERTAIN, "endpoint")).alias("certain"),
            F.bool_or(inside).alias("inside"),
        )
        .where("identifier AND secret AND certain AND NOT inside")
        .select("row", "kind", "start", "end")
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, parts) of every row of ``documents``; parts (start, rank, kind, end) by place.

    Places count characters from 0 in ``text``, ``end`` is exclusive, and ``rank`` is the
    kind's place in KINDS. NULL and empty texts have no parts, repeated rows are reported
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    scan = scanned(documents)
    parts = stored(placed_parts(scan), "parts")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    of_row = (
        parts.where(F.col("kind").isin(*BASE))
        .unionByName(linked_parts(parts))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("parts"))
    )
    none = F.array().cast(of_row.schema["parts"].dataType)
    return scan.join(of_row, "row", "left").select("doc_id", F.coalesce("parts", none).alias("parts"))


def secrets_digest(found: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of `find_secrets` rows."""

    def places(parts: Column) -> Column:
        written = F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"]))
        return F.array_join(written, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("parts", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("parts", lambda p: p["kind"].isin(*BASE))
    return found.select(
        "doc_id",
        *map(count, BASE),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("parts")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many of each kind, a digest and all places."""
    return secrets_digest(find_secrets(corpus_table(spark, data_dir, "documents")))
