"""URL filter lists, looked up by hashes of host suffixes and path prefixes.

Each URL is expanded into all expressions a rule could have: every suffix of its host
joined with every prefix of its path whose length occurs among the rules. Expressions
and rules meet in an equi-join on a short prefix of their hashes; the full digests then
confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import UPPER, corpus_table

#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: The verdict on a URL that no rule fits.
DEFAULT = "allow"
#: Hexadecimal digits of the digest that the join compares.
SHORT = 8


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Filter rules as a table (host, path, verdict)."""
    rows = [
        F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)))
        for rule in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str, url: str, default: str = DEFAULT
) -> DataFrame:
    """(key, host, path, rule, verdict) of every row of ``pages``, repeated rows included.

    A rule fits its host and all subdomains if the path starts with the rule's path. The
    longest rule wins, then the one with the longer host, then a block. ``rule`` is NULL
    and the verdict ``default`` where none fits, as for NULL and for text without
    ``://``, whose host and path are empty.
    """
    lengths = [
        r[0] for r in rules.select(F.length("path")).where("path IS NOT NULL").distinct().collect()
    ]
    parsed = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
    )
    # No rule fits a suffix with more labels than its own host has.
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    all_labels = F.split("host", r"\.")
    labels = F.slice(all_labels, F.greatest(F.lit(1), F.size(all_labels) - most + 1), F.lit(most))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.transform(
        F.filter(
            F.array(*(F.lit(n) for n in sorted(lengths))).cast("array<int>"),
            lambda n: n <= F.length("path"),
        ),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = F.flatten(
        F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p)))
    )
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, SHORT))
    asked = (
        parsed.select("*", F.explode_outer(F.array_distinct(expressions)).alias("expression"))
        .withColumn("asked", F.sha2("expression", 256))
        .withColumn("asked_short", F.substring("asked", 1, SHORT))
        .drop("expression")
    )
    fits = (F.col("asked_short") == F.col("short")) & (F.col("asked") == F.col("digest"))
    found = F.when(
        F.col("rule").isNotNull(),
        F.struct(
            F.length("rule").alias("length"),
            "host_length",
            (F.col("verdict") == "block").alias("block"),
            "rule",
            "verdict",
        ),
    )
    return (
        asked.join(listed, fits, "left")
        .groupBy("row", "key", "host", "path")
        .agg(F.max(found).alias("best"))
        .select(
            F.col("key").alias(key),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL."""
    pages = corpus_table(spark, data_dir, "pages")
    return judge_urls(pages, rule_table(spark), "page_id", "url")
