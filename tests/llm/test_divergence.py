"""Source divergence against a plain count of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import divergence


def by_hand(rows):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
            for t, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held, groups = Counter(), defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            held.update(set(terms))
            groups[source].update(terms)
        kept = [t for t, n in held.items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pair = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            term = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, divergence.TERMS)):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_count(spark, small, monkeypatch):
    if small:  # many blocks, slices and sendings
        monkeypatch.setattr(divergence, "BLOCK", 50)
        monkeypatch.setattr(divergence, "SLICE", 40)
        monkeypatch.setattr(divergence, "HELD", 100)
    rnd = random.Random(1)
    vocab = ["".join(rnd.choices("abcdeÉñ漢Z", k=rnd.randint(1, 5))) for _ in range(700)]
    rows = [(rnd.choice([" ", "-", "1", "\n"]).join(rnd.choices(vocab[:rnd.choice((20, 700))], k=rnd.randint(0, 80))), rnd.choice(["en", "de", None]),
             rnd.choice(["a", "b", "c", "", None])) for _ in range(300)]
    rows += [(None, "en", "no words"), ("1 2 3", "en", "numbers"), (None, None, None), ("one", "lonely", "a"), ("x" * 500, "lonely", "b"),
             ("e", "fr", "one source")] + [rows[0]] * 4
    df = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], "text string, lang string, source string, n int, term string, id int").repartition(7)
    assert sorted(tuple(r) for r in divergence.audit(df).collect()) == by_hand(rows)
    assert divergence.audit(df.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    count = np.array([0, 7 * 10**12, 10**15 - 1])
    assert divergence.shares(count, 10**15 + 3).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 3) for c in count.tolist()]


def test_gallop_finds_common_elements():
    rnd = np.random.default_rng(1)
    for a, b in ((0, 5), (5, 0), (1, 1), (3, 1000), (900, 1000), (50, 60)):
        short, long = (np.sort(rnd.choice(1200, n, replace=False)) for n in (a, b))
        i, j = divergence.gallop(short, long)
        assert (short[i] == long[j]).all() and set(short[i]) == set(short) & set(long)
