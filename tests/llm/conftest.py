"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the of and to in is that with quality letters harbour window garden reading thought weather evening".split(),
    "de": "der die und nicht von mit den schule fenster garten abend wetter gedanke brücke straße zwischen".split(),
}


def prose(seed: int, lang: str = "en", words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.choice(["", "", "s", "ly"])) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Empty, NULL, blank, very long, repeated, accented and symbol-only texts."""
    return [None, "", " \n\t ", "word", "a b", prose(1), prose(1), prose(2, words=60_000), "É" * 40 + " ÀB c", "$$$ !!! 123",
            "x\n\ny\nx\n", "same same same same same same same same same same same same", "tail \x00 nul", "日本 語 テキスト"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with NULL categories and extra columns named like results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", 0.5, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, found string")
