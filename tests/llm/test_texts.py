"""Corpus operators on whole texts against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import sys
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm.conftest import WORDS, prose
from openroles.llm import bpe, langid, licences, quality, rules, suffix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_rule_measures_match_a_plain_count(odd_docs, odd_texts):
    found = by_id(rules.judge_documents(odd_docs))
    for i, text in enumerate(t or "" for t in odd_texts):
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 10 or len(repeated) > 0.2 * len(words))
        assert not (row.base_failed and row.kept)


def test_stop_words_are_asked_only_where_they_can_be_expected(spark):
    short = "Harbour windows open early every Sunday morning during warm summers"
    polish = " ".join(f"książka{k} leży dzisiaj{k} obok{k} okna{k}" for k in range(30))
    none = " ".join(f"harbour{k} window{k}" for k in range(60))
    docs = spark.createDataFrame([(0, short, "en"), (1, polish, "pl"), (2, none, "en")], "doc_id long, text string, lang string")
    found = by_id(rules.judge_documents(docs))
    assert found[0].kept and found[1].kept and found[2].broken_rules == ["some_stop_words"]


def test_notices_stand_where_a_plain_search_finds_them(spark):
    texts = ["Released under the MIT License.", "the mit license under the MIT-License under the mit license", None, "",
             "Apache License, Version 2.0. CC BY-NC 4.0", "x " * 5000 + "under the mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licences.licence_digest(licences.scan_licences(docs)))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [k for p in licences.NOTICES for p in [p.split()] for k in range(len(words)) if words[k : k + len(p)] == p]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))


def test_a_licence_text_is_found_with_small_changes_but_not_in_prose():
    scanner = licences.LicenceScanner()
    label, template = licences.TEMPLATES[0]
    changed = template.replace("free of charge", "free of any charge")
    spans = scanner.scan(prose(3) + " " + changed + " " + prose(4))["spans"]
    assert [s[0] for s in spans] == [label] and spans[0][3] > 0.9
    assert scanner.scan("the rights to use the software and the license of this work " * 50)["spans"] == []


def test_later_parts_of_licences_are_found():
    scanner = licences.LicenceScanner()
    texts = {label: text for label, text in reversed(licences.TEMPLATES) if len(text) > 600}
    assert {"mit", "cc0", "lgpl", "artistic", "gfdl", "epl"} <= set(texts)
    for label, text in texts.items():
        assert label in {s[0] for s in scanner.scan(prose(5) + " " + text)["spans"]}
    clause = texts["mit"][texts["mit"].index("THE SOFTWARE IS") :]
    assert [s[0] for s in scanner.scan(prose(6) + " " + clause + " " + prose(7))["spans"]] == ["mit"]
    part = " ".join(texts["epl"].split()[900:1000])
    assert [s[0] for s in scanner.scan(prose(6) + " " + part)["spans"]] == ["epl"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_whole_encoding(odd_texts, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t or "" for t in odd_texts] + ["it's a.'s b-., c", "a\n\n  b \t c\r\n ", "x<|endoftext|> y", "é ́x " * 30]
    encoder = bpe.ChunkEncoder(tokenizer, chunk_words=3, remembered=500)
    for _ in range(2):
        assert encoder.encode(texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_joins_that_differ_are_encoded_again():
    """A tokenizer that merges across white space needs every join repaired."""
    from tokenizers import Tokenizer, models

    vocab = {c: i for i, c in enumerate("ab ")} | {" a": 3, "b a": 4}
    tokenizer = Tokenizer(models.BPE(vocab, [(" ", "a"), ("b", " a")]))
    text = "abab ab aab b ab abba a " * 20
    assert bpe.ChunkEncoder(tokenizer, chunk_words=2).encode([text]) == [tokenizer.encode(text).ids]


def test_token_digests(spark, odd_docs, odd_texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    found = by_id(bpe.token_digests(odd_docs, content))
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_languages_on_held_out_texts(spark, odd_docs):
    net = langid.fit_network([prose(i, lang) for i in range(60) for lang in ("en", "de")], ["en", "de"] * 60, steps=120)
    rows = [(i, prose(1000 + i, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    found = by_id(langid.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), net))
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows]) >= 0.95
    odd = by_id(langid.identify_languages(odd_docs, net))
    assert [odd[i].lang_pred for i in (0, 1, 2, 9)] == ["und"] * 4 and odd[3].lang_pred != "und"
    empty = langid.train_languages(odd_docs.filter("false"))
    assert {r.lang_pred for r in langid.identify_languages(odd_docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("lead, kept", [(0.0, 0), (3.0, 2)])
def test_corpus_keeps_documents_whose_language_is_likely(spark, monkeypatch, lead, kept):
    names = ["de", "en", "es", "fr"]
    zeros = [np.zeros(shape, np.float32) for shape in ((2, 256, 6), (2, 2, 6), (2, 2, 4))]
    net = langid.ByteNetwork(names, *zeros, np.array([0, lead, 0, 0], np.float32))  # the same guess for every letter
    monkeypatch.setattr(langid, "train_languages", lambda docs: net)
    docs = spark.createDataFrame([(1, "some words"), (2, "andere"), (3, "123"), (4, None)], "doc_id long, text string")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == kept


def test_texts_without_content_take_no_place_in_the_training_sample(spark):
    rows = [(None, "en")] * 60 + [("", "de")] * 60 + [(prose(i, lang), lang) for i in range(20) for lang in ("en", "de")]
    net = langid.train_languages(spark.createDataFrame(rows, "text string, lang string"), train_rows=30)
    assert net.languages == ["de", "en"]


def test_training_reads_all_parts_of_a_long_text(spark):
    text = prose(1, "en", 400) + " " + prose(2, "de", 3_000)
    docs = spark.createDataFrame([(text,), ("short",)], "text string")
    long, short = (r[0] for r in docs.select(langid.spread_excerpt(F.col("text"))).collect())
    german = sum(w.startswith(tuple(WORDS["de"])) for w in long.split())
    assert short == "short" and len(long) <= 2_010 and german > 0.7 * len(long.split())


def test_gradients_match_finite_differences():
    net = langid.fit_network(["abc def " * 20, "xyz uvw " * 20], ["a", "b"], steps=1)
    for name in ("inputs", "hidden", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    windows = np.frombuffer(b"abc xyzdef uvwaz", np.uint8).reshape(2, 8)
    label = np.array([0, 1])

    def loss() -> float:
        p = net.probabilities(net.run(windows)[0])[:, np.arange(2), label]
        mask = langid._LETTER[windows.T]
        return float(-(np.log(p) * mask).sum() / mask.sum())

    for weights, gradient in zip((net.inputs, net.hidden, net.out, net.bias), langid.gradients(net, windows, label), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 1e-2
        up = loss()
        weights[at] -= 2e-2
        down = loss()
        weights[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(float(gradient[at]), rel=0.05, abs=1e-4)


def test_gates_are_computed_without_gaps():
    """The network's steps follow the textbook formula, each gate in an array of its own."""
    net = langid.fit_network(["abc def " * 20, "xyz uvw " * 20], ["a", "b"], steps=3)
    windows = np.frombuffer(b"abc xyzdef uvwaz", np.uint8).reshape(2, 8)
    states, trace = net.run(windows, keep=True)
    units = net.hidden.shape[1]
    for k, text in enumerate((windows, windows[:, ::-1])):
        state = np.zeros((2, units))
        for t in range(8):
            x, h = net.inputs[k][text[:, t]], state @ net.hidden[k]
            update, reset = (1 / (1 + np.exp(-(x + h)[:, a : a + units])) for a in (0, units))
            new = np.tanh(x[:, 2 * units :] + reset * h[:, 2 * units :])
            state = update * state + (1 - update) * new
            assert states[k, 7 - t if k else t] == pytest.approx(state, abs=1e-5)
    assert all(part.flags.c_contiguous for step in trace for part in step)


def test_quality_separates_junk_from_prose(spark, odd_docs):
    rows = [(i, prose(i) if i % 2 else "BUY!! $$$ NOW!! " * (5 + i % 7), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = quality.train_quality(docs.drop("quality"), docs.filter("doc_id < 120").select("doc_id", "quality"))
    found = by_id(quality.score_quality(docs, trees))
    assert all((found[i].score >= 0.5) == bool(q) for i, _, q in rows[120:])
    assert quality.score_quality(odd_docs, trees).filter("score between 0 and 1").count() == odd_docs.count()
    assert quality.keep_good(odd_docs, trees).columns == odd_docs.columns
    none = quality.train_quality(docs, docs.filter("false"))
    assert {r.score for r in quality.score_quality(odd_docs, none).collect()} == {0.5}


def test_language_model_scores(spark, odd_docs, odd_texts):
    found = by_id(suffix_tree.score_corpus(odd_docs, F.col("doc_id") % 2 == 0))
    words = {i: [*WORD.findall(lower(t or "")), ""] for i, t in enumerate(odd_texts)}
    counts = Counter(w for i, ws in words.items() if i % 2 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    nothing = suffix_tree.score_corpus(odd_docs, F.lit(True)).first()
    assert nothing.train_tokens == 0 and math.isfinite(nothing.score)
    assert suffix_tree.score_corpus(odd_docs.filter("false"), F.lit(False)).count() == 0


def test_scores_by_parts_equal_the_whole_tree(spark, odd_texts):
    texts = odd_texts + [prose(i, lang) for i in range(60) for lang in ("en", "de")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = by_id(suffix_tree.score_corpus(docs, F.col("doc_id") % 5 == 0))
    table = suffix_tree.train_tree(docs.filter("doc_id % 5 <> 0"))
    assert table["size"].max() == suffix_tree.DEPTH
    tree = suffix_tree.SuffixTree(table)
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(tree.score_text(suffix_tree.text_bytes(suffix_tree.text_words(text))), rel=1e-4)


def text_batch(texts: list[str | None]) -> pa.RecordBatch:
    columns = [[str(i) for i in range(len(texts))], texts, [False] * len(texts)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text", "held_out"])


def test_blocks_hold_whole_texts(odd_texts):
    for part in (text_batch(odd_texts), text_batch(odd_texts).slice(3)):
        rows = [row for b in suffix_tree._read_blocks(iter([part])) for row in b.to_pandas().itertuples()]
        data = b"".join(suffix_tree._Block.read(row).data().tobytes() for row in rows)
        texts = part.column("text").to_pylist()
        assert data == b"".join(suffix_tree.text_bytes(suffix_tree.text_words(t)) for t in texts)
        assert [i for row in rows for i in row.ids] == part.column("id").to_pylist()


def test_reading_texts_takes_no_python_call_for_each_word():
    batch = text_batch([" ".join(f"w{i}x{j}" for j in range(10_000)) for i in range(10)])
    calls = Counter()
    sys.setprofile(lambda frame, event, called: calls.update([event]))
    try:
        list(suffix_tree._read_blocks(iter([batch])))
    finally:
        sys.setprofile(None)
    assert calls["c_call"] < 10_000


def test_a_context_is_kept_by_its_count_however_large_the_corpus_is(spark):
    rare = "qzjx wzjv " * 10  # what follows "zj" depends on the byte before
    rows = [(i, rare) for i in range(5)] + [(10 + i, prose(i, words=40_000)) for i in range(40)]
    table = suffix_tree.train_tree(spark.createDataFrame(rows, "doc_id long, text string"))
    context = int.from_bytes(b"qzj", "big")
    assert ((table["size"] == 3) & (table["context"] == context)).any()


def test_longest_context_predicts(spark):
    docs = spark.createDataFrame([(i, "abcab abcab") for i in range(50)], "doc_id long, text string")
    tree = suffix_tree.SuffixTree(suffix_tree.train_tree(docs))
    likely, unlikely = (tree.score_text(suffix_tree.text_bytes([w])) for w in (b"abcab", b"bbcaa"))
    assert likely > unlikely + 3
    sums = (10.0 ** tree.log10.astype("float64")).sum(axis=1)
    assert sums == pytest.approx([1.0] * len(sums), abs=1e-4)


def test_judged_documents_can_be_filtered_without_measuring_again(spark, odd_docs):
    judged = rules.judge_documents(odd_docs)
    whole = judged.collect()

    def measured(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(")

    for column in ("kept", "base_failed", "n_words > 3"):
        found = judged.filter(column)
        assert measured(found) == measured(judged)
        assert found.count() == sum(r.n_words > 3 if column.startswith("n_") else r[column] for r in whole)
