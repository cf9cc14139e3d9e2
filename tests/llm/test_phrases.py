"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from openroles.llm import phrases

FIELDS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_phrases(rows, least: int, top: int, longest: int = 5) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) >= 2 and a >= least}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= candidates[p[i : i + k]]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, own[()], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = "The of red house Übung garden 日本 to sea_side a-b in\x00side old of-the".split()
    fixed = ["in the old harbour town", "The quick,brown fox\njumps over. Fox jumps\tover", "to the sea to the sea to the sea"]
    texts = [" ".join(pick.choice([*words, "stone. ", "wall,", *fixed]) for _ in range(pick.randrange(1, 60))) for _ in range(300)]
    odd = [None, "", " \t ", "...", "word", "a" * 5000, "same " * 2000, "ÀÉ É\x1cX \x85 tail\xa0end", texts[0], texts[0]]
    return [(pick.choice(["en", "de", None, ""]), t) for t in texts + odd]


@pytest.mark.parametrize(("least", "top", "entries"), [(5, 1000, phrases.TRIE_ENTRIES), (12, 7, 100), (2, 1000, 3_000)])
def test_equals_a_plain_count(spark, rows, least, top, entries):
    """Small tries are spilled many times, which must not change a count."""
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(4)
    found = phrases.mine_phrases(docs, least=least, top=top, trie_entries=entries, map_bits=1 << 16)
    assert found.columns == FIELDS
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    values = 10**12, 10**14 + 7, 10**13 + 1, 10**12 + 3
    a, n, left, right = values
    found = spark.createDataFrame([values], "a long, n long, l long, r long").select(phrases.exact_score(*map(F.col, "anlr")))
    assert 1000 * a * n > 2**64 and found.first()[0] == 1000 * a * n // (left * right)


def test_a_bursting_trie_keeps_its_counts():
    random_rows = np.random.default_rng(1).integers(0, 700, (20_000, 3)) % np.array([3, 700, 20])
    trie = phrases.CountingTrie(burst_entries=50)
    for at in range(0, len(random_rows), 1_000):
        trie.add(random_rows[at : at + 1_000])
    want = Counter(r.astype(">u4").tobytes() for r in random_rows)
    assert trie.entries == len(want)
    first = list(trie.take(1_000))
    assert 1_000 <= sum(map(len, first)) and trie.entries == len(want) - sum(map(len, first))
    found = Counter()
    for counts in (*first, *trie.take(trie.entries)):
        found.update(counts)
    assert found == want


def test_an_empty_table(spark, rows):
    assert phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string").filter("false")).count() == 0


def test_runs_are_shuffled_once(spark):
    texts = spark.createDataFrame([("en", "to the sea")], "lang string, text string")
    plan = phrases.count_phrases(texts, (1, 2), 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_rare_phrases_are_not_spelled_out(spark, monkeypatch):
    """What is rare in a language is sifted out by its hash, so that only frequent phrases are written and merged."""
    written = []

    def keep(df, spark, name):
        found = df.localCheckpoint()
        written.append((name, found))
        return found

    monkeypatch.setattr(phrases, "materialize", keep)
    rows = [("en", f"to the sea{i} of. Old{i} house") for i in range(40)] + [("de", "of house")] * 3
    found, _ = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=10)
    assert {tuple(r) for r in found.collect()} == {("en", p, 40) for p in ("to", "the", "of", "house", "to the")}
    runs = {(r.lang, r.phrase) for name, df in written if name == "phrase-runs" for r in df.collect()}
    assert runs == {("en", p) for p in ("", "to", "the", "of", "house", "to the")} | {("de", "")}


def test_hashes_are_added_up_over_tasks_and_runs(spark):
    """Hashes that leave a task early still count, and each language has its own."""
    texts = spark.createDataFrame([("en", f"to the sea {i}") for i in range(30)], "lang string, text string").repartition(3)
    texts = texts.union(texts.limit(29).withColumn("lang", F.lit("de")))
    assert phrases.frequent_hashes(texts, (2,), 30, held_hashes=1).count() == 2  # "to the" and "the sea"
    assert phrases.frequent_hashes(texts, (2,), 29, held_hashes=1).count() == 4


def test_partial_counts_do_not_grow_with_the_parts_of_the_input(spark, monkeypatch):
    """A table in many parts is counted by as many tasks as there are cores, each of which writes a phrase once."""
    written = []

    def keep(df, spark, name):
        written.append((name, df.localCheckpoint()))
        return written[-1][1]

    monkeypatch.setattr(phrases, "materialize", keep)
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(20 * cores, numPartitions=10 * cores).select(F.lit("en").alias("lang"), F.lit("to the sea").alias("text"))
    found, _ = phrases.frequent_phrases(texts, least=10)
    assert {r.n for r in found.collect()} == {20 * cores} and found.count() == 6
    (runs,) = (df for name, df in written if name == "phrase-runs")
    assert runs.count() <= 7 * cores  # six phrases and the number of all words


def test_rare_words_do_not_fill_a_task():
    """Words that are in no frequent phrase are forgotten, so they never force partial counts out."""
    counter = phrases._PhraseCounter((1, 2), np.zeros(1 << 13, np.uint8), 2, trie_entries=50, map_bits=1 << 16)
    for i in range(100):
        counter.add([b"en"], [b"old%d house%d" % (i, i)])
        assert not list(counter.runs())
    (total,) = counter.runs(end=True)
    assert total.to_pylist() == [{"lang": "en", "phrase": "", "n": 200}]


def test_a_phrase_needs_all_its_words_in_the_map():
    """A map that is full by chance hits still keeps out phrases with a rare word."""
    known = np.full(1 << 13, 255, np.uint8)
    slot = int(phrases._Words([b"en"], [b"rare"]).mixed(1)[0]) % (1 << 16)
    known[slot >> 3] &= 255 - (1 << (slot & 7))
    counter = phrases._PhraseCounter((1, 2, 3), known, 3, trie_entries=50, map_bits=1 << 16)
    counter.add([b"en"], [b"to rare old sea"])
    assert {r["phrase"] for run in counter.runs(end=True) for r in run.to_pylist()} == {"", "to", "old", "sea", "old sea"}
