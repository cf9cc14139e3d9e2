"""Licence scan of whole texts with a generalised suffix automaton.

All licence templates, as word sequences, go into one suffix automaton. A text
is streamed through it word by word; at each word the automaton gives the
longest run of words ending there that also stands in a template (the matching
statistics). Long runs are chained in template order into spans, and a
template counts as present where its span covers enough of it or, for quoted
parts of a licence text, enough words. Short notices
such as "under the MIT license" are recognised by their states, wherever they
stand.

Edge cases: NULL counts as an empty text and has no words and no labels; very
long texts are scanned whole; repeated notices are all counted. Only the id
and text columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.llm.batches import score_texts

#: Notices that stand for a licence wherever their words follow each other.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Labels of the whole licence texts in ``licence_texts``.
_TEXTS = {
    "MIT": "mit", "ISC": "isc", "BSD": "bsd", "Unlicense": "unlicense", "CC0-1.0": "cc0", "Apache-2.0": "apache-2",
    "Artistic": "artistic", "EPL-1.0": "epl", "GFDL-1.2": "gfdl", "GFDL-1.3": "gfdl", "GPL-1": "gpl", "GPL-2": "gpl",
    "GPL-3": "gpl", "LGPL-2": "lgpl", "LGPL-2.1": "lgpl", "LGPL-3": "lgpl", "MPL-1.1": "mpl-1.1", "MPL-2.0": "mpl-2",
}


def _licence_text(name: str) -> str:
    return (files("openroles.llm") / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")


#: Whole texts of common licences, and passages that identify one.
TEMPLATES = (
    *((label, _licence_text(name)) for name, label in _TEXTS.items()),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc-by", "licensed under a Creative Commons Attribution"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Runs of fewer words than this are chance matches of common words.
RUN_WORDS = 4
#: Words of the text that may lie between two runs of one span.
GAP_WORDS = 12
#: Share of a template's words that a span must cover.
COVERAGE = 0.7
#: A quoted part of a template counts from so many words on, if they make up COVERAGE of its span.
PASSAGE_WORDS = 20
#: Words of the template that may be left out between two runs of one span.
SKIP_WORDS = 20

_SPLIT = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def licence_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_SPLIT).split()


@dataclass
class SuffixAutomaton:
    """A suffix automaton over several word sequences."""

    next: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: (sequence, words up to and including this one) for the positions where a state was first reached.
    ends: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it from ``source``."""
        copy = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def add(self, sequence: int, words: list[bytes]) -> None:
        """Adds all runs of one template."""
        last = 0
        for position, word in enumerate(words, 1):
            target = self.next[last].get(word)
            if target is not None:
                fits = self.length[target] == self.length[last] + 1
                last = target if fits else self._split(last, word, target)
            else:
                state = self._state(self.length[last] + 1, 0, {})
                source = last
                while source >= 0 and word not in self.next[source]:
                    self.next[source][word] = state
                    source = self.link[source]
                if source >= 0:
                    target = self.next[source][word]
                    fits = self.length[target] == self.length[source] + 1
                    self.link[state] = target if fits else self._split(source, word, target)
                last = state
            self.ends[last].append((sequence, position))

    def finish(self) -> None:
        """Hands every state the end positions of the longer runs it is a suffix of."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]].extend(self.ends[state])

    def walk(self, words: list[bytes]) -> int:
        """The state of a run that stands in some template."""
        state = 0
        for word in words:
            state = self.next[state][word]
        return state


class LicenceScanner:
    """Finds notices and template spans in a text."""

    def __init__(
        self,
        notices: dict[str, str] = NOTICES,
        templates: tuple[tuple[str, str], ...] = TEMPLATES,
        run_words: int = RUN_WORDS,
        gap_words: int = GAP_WORDS,
        coverage: float = COVERAGE,
    ):
        self.run_words, self.gap_words, self.coverage = run_words, gap_words, coverage
        self.labels = [*(label for label, _ in templates), *notices.values()]
        texts = [licence_words(t) for t in (*(text for _, text in templates), *notices)]
        self.sizes = [len(t) for t in texts]
        self.templates = len(templates)
        self.automaton = SuffixAutomaton()
        for k, words in enumerate(texts):
            self.automaton.add(k, words)
        self.automaton.finish()
        # For every state the notices that end wherever the state is reached.
        self.notices: list[list[tuple[int, str]]] = [[] for _ in self.automaton.next]
        for words, label in zip(texts[len(templates) :], notices.values(), strict=True):
            self.notices[self.automaton.walk(words)].append((len(words), label))
        for state in sorted(range(1, len(self.notices)), key=self.automaton.length.__getitem__):
            self.notices[state].extend(self.notices[self.automaton.link[state]])

    def scan(self, text: str) -> dict:
        """Notices and spans of a whole text, in word positions from 0."""
        words = licence_words(text)
        following, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        notices, known, root = self.notices, following[0], following[0]
        found: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []  # (end, words, state) of runs that cannot be extended
        state = size = 0
        for i, word in enumerate(words):
            if not state and word not in known:
                continue
            target = following[state].get(word)
            if target is None:
                if size >= self.run_words:
                    runs.append((i, size, state))
                while target is None and state:
                    state = link[state]
                    size = length[state]
                    target = following[state].get(word)
                if target is None:
                    size = 0
                    continue
            state, size = target, size + 1
            if notices[state]:
                found += [(i - n + 1, label) for n, label in notices[state] if size >= n]
        if size >= self.run_words:
            runs.append((len(words), size, state))
        return {"n_words": len(words), "notices": found, "spans": self._chain(runs) if runs else []}

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Runs of one template joined in its order: (label, first word, end, share of the template)."""
        open_spans: dict[int, list] = {}  # template: [first, end in text, end in template, words covered]
        spans = []

        def close(k: int) -> None:
            first, end, _, covered = open_spans.pop(k)
            whole = covered >= self.coverage * self.sizes[k]
            if whole or covered >= max(PASSAGE_WORDS, self.coverage * (end - first)):
                spans.append((first, end, covered, whole, self.labels[k], min(1.0, covered / self.sizes[k])))

        for end, size, state in runs:
            places: dict[int, list[int]] = {}
            for k, position in self.automaton.ends[state]:
                if k < self.templates:
                    places.setdefault(k, []).append(position)
            for k, positions in places.items():
                span = open_spans.get(k)
                if span and end - size - span[1] <= self.gap_words:
                    later = [p for p in positions if span[2] < p <= span[2] + size + SKIP_WORDS]
                    if later:
                        position = min(later)
                        covered = min(size, position - span[2], end - span[1])
                        open_spans[k] = [span[0], end, position, span[3] + covered]
                        continue
                if span:
                    close(k)
                open_spans[k] = [end - size, end, min(positions), size]
        for k in list(open_spans):
            close(k)
        return self._best(spans)

    @staticmethod
    def _best(spans: list[tuple]) -> list[tuple[str, int, int, float]]:
        """Leaves out passages that stand inside a better match, since licences share many sentences."""
        spans.sort(key=lambda s: (s[0], -s[1], not s[3], -s[2], s[4]))
        around: list[tuple] = []
        best = []
        for span in spans:
            first, end, covered, whole, label, share = span
            around = [a for a in around if a[1] > first]
            if whole or not any(a[1] >= end and (a[3] or a[2] > covered or a[4] == label) for a in around):
                best.append((label, first, end, share))
                around.append(span)
        return sorted(best, key=lambda s: (s[1], s[2], s[0]))


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, str] = NOTICES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """Every notice and every template span of each document.

    Returns ``id_col``, ``n_words``, ``notices`` (array of start and label) and
    ``spans`` (array of label, start, end and the share of the template covered).
    """

    def make():
        scanner = LicenceScanner(notices, templates)

        def score(texts: list[str]) -> dict:
            found = [scanner.scan(t) for t in texts]
            return {
                "n_words": [f["n_words"] for f in found],
                "notices": [[{"start": s, "label": n} for s, n in f["notices"]] for f in found],
                "spans": [
                    [{"label": n, "start": a, "end": b, "coverage": c} for n, a, b, c in f["spans"]] for f in found
                ],
            }

        return score

    fields = (
        "n_words long, notices array<struct<start: long, label: string>>, "
        "spans array<struct<label: string, start: long, `end`: long, coverage: double>>"
    )
    return score_texts(docs, id_col, text_col, fields, make)


def licence_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per document from the result of :func:`scan_licences`.

    ``base_labels`` come from notices alone, ``labels`` from spans too; both are
    distinct, sorted and joined by commas. ``score`` is 1 where a notice stands,
    else the best coverage of a template.
    """
    starts = F.transform("notices", lambda n: n["start"])
    base = F.transform("notices", lambda n: n["label"])
    more = F.transform("spans", lambda s: s["label"])
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))
    return found.select(
        id_col,
        "n_words",
        F.size("notices").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size("notices") > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )
