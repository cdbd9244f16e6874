"""The corpus jobs on small tables with odd rows, against plain recomputation.

All texts, URLs and vectors here are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
import struct
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import (
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    url_filter,
)
from tickerflow.llm.common import stored
from tickerflow.llm.encoding import TextEncoder, tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(
        "".join(chosen.choices("abcdefghijklmnop", k=chosen.randint(2, 8))) for _ in range(n)
    )


def edited(text: str, every: int) -> str:
    return " ".join("other" if i % every == 7 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    base = words(1, 300)
    return {
        1: base,
        2: base.upper() + "\n",
        3: edited(base, 100),
        4: edited(base, 12),
        5: words(2, 3000),
        6: words(3, 80) + "\n" + words(4, 80) + "\n" + words(3, 80),
        7: "***### " * 60 + words(5, 30),
        8: "same words " * 100,
        9: "",
        10: None,
        11: " \t\n ",
        12: "few words",
        13: "Few  words",
        14: "Überall   <|endoftext|> \n \n  naïve \U0001f600 text \n ",
        None: words(6, 60),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [
        (i, t, None, None if i == 5 else f"s{(i or 0) % 3}", None, "x") for i, t in texts.items()
    ]
    return spark.createDataFrame([*rows, rows[0]], DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_measures(documents):
    found = {
        r["text"]: r["m"]
        for r in documents.select("text", quality_rules.measures(F.col("text")).alias("m")).collect()
    }
    for text, m in found.items():
        own = (text or "").encode().split()
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = {
            i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)
        } if len(own) < 1000 else set()
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert m["n_words"] == len(own)
        assert m["word_chars"] == sum(len(w.decode()) for w in own)
        assert m["n_repeat_words"] == len(repeated)
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        assert m["n_symbols"] == sum((text or "").count(c) for c in quality_rules.SYMBOLS)


def test_rules_keep_prose_and_drop_junk(documents, nothing):
    kept = quality_rules.keep_good_documents(documents)
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {1, 3, 5, None} <= ids and not ids & {7, 8, 9, 10, 11, 12}
    assert quality_rules.keep_good_documents(nothing).count() == 0


def test_word_shapes_shorten_runs_of_letters_and_digits():
    chosen = np.random.default_rng(7)
    texts = ["", " \n", "x" * 100_001, "Hello WORLD!! 2024-01-02 aAa1100b", "Größe  ÀÀ ..  \x00\x00"]
    texts += ["".join(chosen.choice([*"abAB01. \té"], 300)) for _ in range(50)]
    for text in texts:
        raw = text.encode()
        kinds = "".join(
            "a" if b > 127 or chr(b).islower() else "A" if chr(b).isupper() else "0" if chr(b).isdigit() else chr(b)
            for b in raw
        )
        expected = re.sub(r"(a|A|0)\1+", r"\1", kinds).encode().split()
        assert quality_classifier.word_shapes(raw) == expected
    assert len(quality_classifier.ngram_buckets(None)) == len(quality_classifier.ngram_buckets(" ")) == 0


def test_classifier_separates_held_out_texts(spark, documents, nothing):
    junk = [(2 * i, " ".join(f"{w}!!" for w in words(i, 60).upper().split())) for i in range(60)]
    good = [(2 * i + 1, words(1000 + i, 60) + ".") for i in range(60)]
    made = spark.createDataFrame(junk + good, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    weights = quality_classifier.train(made.where("doc_id < 80"), labels)
    score = quality_classifier.quality_score(spark, F.col("text"), weights)
    rest = made.where("doc_id >= 80").select("doc_id", score.alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in rest)
    scores = [r[0] for r in documents.select(score).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert not quality_classifier.train(nothing, labels).any()


def test_near_duplicates(documents, nothing, texts):
    found = near_duplicates.duplicate_groups(documents).collect()
    assert len(found) == documents.count()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups[2] == groups[3] == 1 and groups[4] == 4
    assert groups[13] == 12 and groups[None] is None
    assert groups[9] == 9 and groups[10] == 10 and groups[11] == 11
    sizes = {r["doc_id"]: r["n_shingles"] for r in found}
    assert sizes[1] == 296 and sizes[12] == 1 and sizes[10] == 0
    assert near_duplicates.duplicate_groups(nothing).count() == 0


def shingles(text: str) -> set[tuple]:
    split = text.lower().split()
    return {tuple(split[k : k + 5]) for k in range(max(1, len(split) - 4))} if split else set()


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    """One large group, chains that drift away from it, and a passage that many share."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    chosen, passage = random.Random(5), words(8, 60)
    made = [words(7, 120)]
    for k in range(60):
        split = made[chosen.choice([0, 0, len(made) - 1])].split()
        split[chosen.randrange(len(split))] = f"new{k}"
        made.append(" ".join(split))
    made += [f"{words(100 + k, 14 + k % 9)} {passage}" for k in range(40)]
    made += [made[3], "", "few words"]
    sets = [shingles(text) for text in made]
    component = list(range(len(made)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert 5 < len(set(component)) < len(made) - 20
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.duplicate_groups(table).collect()}
    assert [found[i]["component_id"] for i in range(len(made))] == component
    assert [found[i]["n_shingles"] for i in range(len(made))] == [len(s) for s in sets]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base, other, third = words(1, 300), words(2, 300), words(3, 300)
    near = base.replace(base.split()[50], "other", 1)
    rows = [(1, base), (1, base), (None, base), (None, near), (2, other), (2, third), (None, third)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(made)
    assert kept.columns == made.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 3 and {other, third} < set(texts)


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, words(i, 1 + i % 40), None if i % 4 == 3 else f"s{i % 4}") for i in range(800)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(made)
    assert got.columns == made.columns
    taken = {}
    for r in got.collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    totals = {}
    for _, text, source in rows:
        totals[source] = totals.get(source, 0) + len(text.split())
    for source, target in mixing.weighted_targets(totals).items():
        assert abs(taken[source] - target) < 0.02 * target
    assert mixing.mixed_documents(nothing).count() == 0


def test_targets_and_rates_of_many_sources(spark, nothing):
    """Water-filling by bisection gives the targets; each source's rate is target / size."""
    chosen = random.Random(4)
    sizes = {f"s{i:05d}": chosen.choice([0, 1, 10, 1000]) * chosen.randint(1, 9) for i in range(50_000)}
    cells = [(s, n // 3) for s, n in sizes.items()] + [(s, n - n // 3) for s, n in sizes.items()]
    table = spark.createDataFrame(cells, "source string, tokens long")
    found = {r["source"]: r for r in mixing.source_rates(table).collect()}
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(200):
        unit = (low + high) / 2
        full = sum(min(weights[s] * unit, 3 * n) for s, n in sizes.items())
        low, high = (unit, high) if full < sum(sizes.values()) else (low, unit)
    assert len(found) == 50_000
    for s, n in sizes.items():
        target = min(weights[s] * unit, 3 * n)
        assert found[s]["source_size"] == n and found[s]["target"] == pytest.approx(target)
        assert not n or found[s]["rate"] == pytest.approx(target / n)
    assert mixing.source_rates(nothing.selectExpr("source", "1L AS tokens")).count() == 0


def test_packing_keeps_all_words_and_avoids_conflicts(documents, nothing, texts):
    packed = packing.pack_documents(documents).collect()
    total = sum(len((t or "").encode().split()) for t in texts.values()) + 300
    assert sum(r["n_words"] for r in packed) == total
    for r in packed:
        assert r["n_words"] == len(r["text"].encode().split()) <= packing.CAPACITY
        assert not {1, 2} <= set(r["doc_ids"]) and r["doc_ids"].count(1) <= 1
    assert packing.pack_documents(nothing).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    base = words(1, 300)
    near = [base.replace(base.split()[k], "other", 1) for k in (50, 150, 250)]
    rows = [(1, base, "a"), (2, near[0], "b"), (None, near[1], "c"), (2, near[2], "d")]
    made = spark.createDataFrame([*rows, (3, words(2, 300), "e")], "doc_id long, text string, source string")
    made.write.parquet(f"{tmp_path}/documents.parquet")
    packed = packing.pack_corpus(spark, str(tmp_path)).collect()
    assert sorted(len(r["doc_ids"]) for r in packed) == [1, 1, 1, 2]
    assert sum(r["n_words"] for r in packed) == 1500


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 4], [0, 1, 0, 2], [0, 1, 2, 3], 10) == [0, 1, 1, 0]
    assert packing.best_fit([3, 3, 3], [0, 1, 2], [0, 0, 0], 10) == [0, 1, 2]


def test_tokens_match_the_tokenizer(spark, documents, texts, nothing, tmp_path):
    from tokenizers import Tokenizer

    content = tokenizer_file()
    whole = Tokenizer.from_str(content)
    own = {i: whole.encode(t or "", add_special_tokens=False) for i, t in texts.items()}
    encoder = TextEncoder(content)
    for i, text in texts.items():
        assert encoder.ids([text])[0].tolist() == own[i].ids
        assert [tuple(s) for s in encoder.spans([text])[0].tolist()] == own[i].offsets

    token_files.write_token_files(documents, f"{tmp_path}/data", content)
    index = token_files.write_index(spark, f"{tmp_path}/data", str(tmp_path), content)
    rows = index.orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, *range(1, 15)]
    at = 0
    for r in rows:
        ids = [*own[r["doc_id"]].ids, 0]
        assert (r["start"], r["n_tokens"]) == (at, len(ids))
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        at += r["n_tokens"]

    counts = token_counts.count_line_tokens(documents, content)
    sums = {r[0]: r[1] for r in counts.groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
    assert sums[1] == 2 * len(own[1].ids)  # its row is there twice
    assert all(sums[i] == len(own[i].ids) for i in texts if i != 1)
    assert token_counts.count_line_tokens(nothing, content).count() == 0
    token_files.write_token_files(nothing, f"{tmp_path}/none", content)
    assert token_files.write_index(spark, f"{tmp_path}/none", f"{tmp_path}/of-none", content).count() == 0


def test_words_encoded_together_take_little_memory_and_keep_their_tokens():
    from tokenizers import Tokenizer

    content = tokenizer_file()
    whole, encoder = Tokenizer.from_str(content), TextEncoder(content)
    odd = " Ġa a\u2003b x\u2003 \u2003y <|endoftext|> \u0120 don't \x00 \x1c z\x1c 1,000.5 \u00a0 \u3000end"
    for text in (odd, odd.replace("<|endoftext|>", ""), odd.replace(" \u2003", ""), " a <|endoftext|>", " <|endoftext|>"):
        for part in (text, *text.split("\u2003")):
            assert encoder.ids([part])[0].tolist() == whole.encode(part, add_special_tokens=False).ids
    tracemalloc.start()
    for k in range(8):
        encoder.ids([" ".join(f"w{i:x}" for i in range(k * 100_000, (k + 1) * 100_000))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_only_words_with_rules_of_their_own_need_the_whole_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    content = tokenizer_file()
    whole, encoder = Tokenizer.from_str(content), TextEncoder(content, remembered=300)
    # Random mixtures of characters, made up for the test.
    parts = [*"      abst.,!-_^~$19\n\t\r", "  ", "\x1c", "\x85", "\xa0", "\xad", "\x00", "\u2003"]
    parts += ["\n\n", "'s", "'ll", "The", "\u00e9", "\u0416", "\u0301", "\u4e2d", "\u00d7", "\u200b"]
    chosen = random.Random(5)
    mixed = ["".join(chosen.choices(parts, k=chosen.randint(0, 14))) for _ in range(5000)]
    for k in range(0, len(mixed), 100):
        part = mixed[k : k + 100]
        expected = [e.ids for e in whole.encode_batch(part, add_special_tokens=False)]
        assert [ids.tolist() for ids in encoder.ids(part)] == expected

    asked, encoded = [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda texts: asked.extend(texts) or encoded(texts))
    encoder.ids(["One zebra-crossing,\nfar (42)  \n away; isn't it?"])
    assert sorted(asked) == [" (42)  \n away;", " isn't", "One"]


def test_pieces_of_a_text_hold_all_its_words():
    for n in (0, 1, 4, 5, 8, 9):
        text = "\n " + " \t".join(f"w{i}\u00e9\u00a0x" for i in range(n)) + " "
        pieces = packing._pieces(text, 4)
        assert [k for k, _ in pieces] == [4] * (n // 4) + [n % 4] * (n % 4 > 0)
        assert "".join(piece for _, piece in pieces) == (text if n else "")


def test_damaged_records_are_noticed():
    data = token_files.frame(b"payload") + b"\n"
    assert [p for _, p in token_files.records(data)] == [b"payload"]
    for damaged in (data[:-3], data[:14] + b"X" + data[15:], b"\x01" + data[1:]):
        with pytest.raises(token_files.CorruptRecord):
            list(token_files.records(damaged))


def test_tokens_across_lines_go_to_the_larger_part():
    spans = np.array([[0, 3], [3, 6], [6, 10]])
    assert token_counts.attribute_tokens(spans, np.array([0, 4, 8, 10])).tolist() == [1, 2, 0]


def test_language_model(documents, texts):
    train = documents.where("doc_id <= 8")
    model, counted = language_model.train(train)
    seen = [w for i in [1, *range(1, 9)] for w in [*texts[i].encode().lower().split(), None]]
    assert (model.tokens, model.distinct) == (len(seen), len(set(seen)))
    for r in language_model.score_texts(documents, model, counted).collect():
        own = [*(texts[r["doc_id"]] or "").encode().lower().split(), None]
        base = sum(
            math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own[:400]
        )
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(w in seen for w in own)
        assert len(own) > 400 or r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def least(n: int) -> int:
    return 1 << n.bit_length() - 1 if n else 0


def next_word(seen: Counter, before, word) -> float:
    """A word's probability after another, from the counts of words and pairs."""
    weights = {w: 1.5 * least(n) + 0.5 for w, n in seen.items() if not isinstance(w, tuple)}
    p = weights.get(word, 1) / (sum(weights.values()) + 1)
    if not seen[before]:
        return p
    return 0.7 * p + 0.3 * least(seen[before, word]) / (2 * least(seen[before]) - 1)


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize("most_bits", [0, 1 << 15, 1 << 28])
def test_scores_do_not_depend_on_the_room_in_the_filter(
    documents, texts, monkeypatch, most_bits, copies
):
    monkeypatch.setattr(language_model, "MOST_BITS", most_bits)
    train = documents.where("doc_id BETWEEN 2 AND 8")
    model, counted = language_model.train(train.union(train) if copies == 2 else train)
    own = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    pairs = {i: list(zip([None, *w[:-1]], w)) for i, w in own.items()}
    seen = Counter(g for i in range(2, 9) for g in (own[i] + pairs[i]) * copies)
    for r in language_model.score_texts(documents, model, counted).collect():
        own_pairs = Counter(pairs[r["doc_id"]])
        expected = sum(n * math.log10(next_word(seen, *pair)) for pair, n in own_pairs.items())
        # A filter takes a few n-grams for others; without one, scores are exact.
        assert r["score"] == pytest.approx(expected, rel=0.02 if most_bits else 1e-9)


def test_trained_texts_need_no_counts_of_ngrams_seen_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_BITS", 1 << 13)
    texts = [f"the end of w{i} and of w{i + 1}" for i in range(200)] + ["", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained = F.col("doc_id") % 3 > 0
    model, counted = language_model.train(table.where(trained))
    assert model.ngrams.lowest == 1
    nothing = language_model.Counts(counted.words, counted.pairs.limit(0))
    expected = language_model.score_texts(table, model, counted).where(trained)
    got = language_model.score_texts(table, model, nothing, trained).where(trained)
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    assert scores == pytest.approx({r["doc_id"]: r["score"] for r in expected.collect()})


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()

    def shuffled() -> set[str]:
        files = blocks.diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in files if f.endswith(".data")}

    counts = spark.range(1000).groupBy(F.col("id") % 7).count()
    before = shuffled()
    counts.write.parquet(f"{scratch}/plain")
    kept = shuffled()
    assert kept - before
    table = stored(counts, "counts")
    for _ in range(50):
        if shuffled() <= kept:
            break
        time.sleep(0.1)
    assert shuffled() <= kept and table.count() == 7


def test_next_words_share_a_probability_of_one(spark):
    chosen = random.Random(7)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [" ".join(chosen.choices(vocabulary, range(1, 31), k=chosen.randint(0, 40))) for _ in range(80)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model, _ = language_model.train(table)
    hashes = language_model.word_hashes(" ".join([*vocabulary, "never-seen"]))
    for before in hashes:
        total = 0.0
        for word in hashes:
            pair = np.array([before, word], np.uint64)
            found = language_model.filter_scores(model, pair, language_model.pair_hashes(pair))
            total += 10 ** found.logs[1]
        assert 0.5 < total <= 1


def test_neighbours_of_odd_vectors(spark):
    chosen = np.random.default_rng(1)
    rows = [(i, chosen.normal(size=8).tolist()) for i in range(40)]
    rows += [(i, rows[0][1]) for i in range(40, 60)]
    odd = [(100, None), (110, [0.0] * 8), (120, [float("nan")] * 8), (130, [None] * 8), (None, rows[1][1])]
    table = spark.createDataFrame(rows + odd, "key long, v array<float>")
    got = neighbours.nearest_neighbours(table, "key", "v", F.col("id") % 10 == 0).collect()
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in range(0, 60, 10):
        scores = (unit @ unit[query]).round(12)
        best = sorted((i for i in range(60) if i != query), key=lambda i: (-scores[i], i))[:5]
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["id"] for r in own] == best
    assert len(got) == 30
    assert neighbours.nearest_neighbours(table.limit(0), "key", "v", F.lit(True)).count() == 0


def test_best_places_are_those_of_a_full_sort():
    chosen = np.random.default_rng(5)
    for n in [*range(20), 500]:
        scores, ids = chosen.integers(0, 4, n) / 3, chosen.integers(0, 9, n)
        scores[chosen.random(n) < 0.2] = np.nan
        expected = np.lexsort((ids, -scores.round(12)))[:6]
        assert neighbours.best_places(scores, ids, 6).tolist() == expected.tolist()


def test_copies_of_a_vector_are_cut_before_one_shuffle(spark):
    vectors = [[0.0, 1.0], [-0.0, 1.0], [0.5, 2.0]]
    rows = [(i, vectors[i % 2]) for i in range(100, 0, -1)] + [(7, vectors[2]), (7, vectors[2]), (2, vectors[0])]
    found = neighbours.few_copies(spark.createDataFrame(rows, "id long, vector array<float>"), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort [_w" in plan and "Sort [vector" not in plan
    before = plan.partition("Exchange ")[2]
    assert "WindowGroupLimit" in before and "Exchange " not in before
    got = sorted((r["id"], r["vector"][1]) for r in found.collect())
    assert got == [(1, 1.0), (2, 1.0), (2, 1.0), (7, 2.0), (7, 2.0)]


@pytest.mark.parametrize("n, per_block", [(2_000, 8192), (20_000, 3_000)])
def test_recall_of_neighbours_without_structure(spark, monkeypatch, n, per_block):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", per_block)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    vectors = np.random.default_rng(3).normal(size=(n, 48))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "key long, v array<double>")
    found = neighbours.nearest_neighbours(table, "key", "v", F.col("id") % 100 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = range(0, n, 100)
    scores = unit[queries] @ unit.T
    scores[np.arange(len(queries)), queries] = -2
    true = {(q, int(i)) for q, row in zip(queries, np.argsort(-scores, axis=1)[:, :5]) for i in row}
    assert len(found) == len(true)
    assert len({(r["query_id"], r["id"]) for r in found} & true) > 0.9 * len(true)
    for r in found[:50]:
        assert r["score"] == pytest.approx(unit[r["query_id"]] @ unit[r["id"]], abs=1e-12)


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://WWW.Example.ORG/es/a?x=/de/", ("www.example.org", "/es/a", "example.org/es/", "block")),
        ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
        ("http://a.org/en/1", ("a.org", "/en/1", "org/", "allow")),
        ("http://badexample.org/es/", ("badexample.org", "/es/", "org/", "allow")),
        ("http://x.com/de/#/fr/", ("x.com", "/de/", "com/de/", "block")),
        ("http://" + "a." * 20_000 + "x.com/de/", ("a." * 20_000 + "x.com", "/de/", "com/de/", "block")),
        ("http://x.com", ("x.com", "", None, "allow")),
        ("no address", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")
    rules = url_filter.rule_table(spark)
    got = url_filter.judge_urls(pages, rules, "page_id", "url").collect()
    assert [tuple(r)[1:] for r in got] == [expected] * 2
