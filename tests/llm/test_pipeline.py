"""The whole corpus pipeline on texts that are made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from tickerflow.llm import packing

COMMON = "the of and to in is that it was for on are with as this have from they at be".split()


def prose(seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(
        " ".join(
            chosen.choice(COMMON)
            if chosen.random() < 0.4
            else "".join(chosen.choices("abcdefghijklmnop", k=chosen.randint(3, 8)))
            for _ in range(12)
        ).capitalize()
        + "."
        for _ in range(15)
    )


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    texts = [prose(i) for i in range(40)]
    copies = [t.replace(t.split()[50], "other", 1) for t in texts[:10]]
    junk = ["", None, "few words", "same words " * 100]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts + copies + junk)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(i, int(i < 50)) for i in range(len(rows))], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    used = {i for r in packed for i in r["doc_ids"]}
    assert used and max(used) < 50
    assert not any({i, i + 40} <= used for i in range(10))
    assert all(r["n_words"] == len(r["text"].split()) <= packing.CAPACITY for r in packed)
