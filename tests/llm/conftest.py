"""Small made-up corpora with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, text_key string, fp string, line int"


@pytest.fixture(scope="session")
def corpus():
    """Rows (doc_id, text): random prose, copies, near copies, nulls, empty and very long texts, repeated rows."""
    rnd = random.Random(7)
    vocab = ["".join(rnd.choices("abcdeiou", k=rnd.randint(2, 7))) for _ in range(3000)] + ["Été", "naïve", "Ω", "漢字"]

    def line(n):
        return " ".join(rnd.choice(vocab) for _ in range(n)).capitalize() + "."

    texts = ["\n".join(line(rnd.randint(1, 40)) for _ in range(rnd.randint(1, 6))) for _ in range(80)]
    for i in range(30):  # one word changed
        words = texts[i % 10].split(" ")
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += texts[:5] * 3 + [None, "", "  \n\t ", "?!", "One", "one two", "\n\n\n", line(60_000), "x" * 300_000, None, ""]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (3, texts[4]), (None, texts[5]), (None, None), (None, "nobody's text here")]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table, with extra columns whose names clash with those the operators use."""
    rows = [(i, t, "en", "s", len(t or ""), "x", "y", "z", 1) for i, t in corpus]
    return spark.createDataFrame(rows, DOCS).repartition(5, "doc_id", "text")
