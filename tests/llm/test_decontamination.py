"""Benchmark decontamination against a word-by-word search."""

from __future__ import annotations

import re

import pytest

from marketlens.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def slow(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if held := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= held
        out.append((str(doc), len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out)


@pytest.fixture(scope="module")
def items(corpus):
    long = [t for _, t in corpus if t and len(words(t)) > 60]
    cut = [" ".join(words(t)[20:20 + n]).upper() for t, n in zip(long, (10, 11, 35, 9, 3, 1, 25))]
    return [*enumerate(cut), (7, None), (8, ""), (9, "never seen " * 12), (None, cut[2]), (10, cut[0]), (10, cut[0]), (11, "One")]


@pytest.mark.parametrize("slots", [1 << 24, 1 << 7])
def test_equals_brute_force(spark, documents, corpus, items, slots):
    bench = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, shingle string")
    got = find_contamination(documents, bench, slots=slots).collect()
    assert sorted((str(r["id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == slow(corpus, items)


def test_empty_tables(spark, documents, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents, none).where("n_hit = 0").count() == len(corpus)
    assert find_contamination(documents.limit(0), none).count() == 0
