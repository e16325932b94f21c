"""Secret scan against Python's own regular expressions, and its randomness tests. All credentials here are made up."""

from __future__ import annotations

import random
import re
import string

from marketlens.llm import secrets

FORMS = {"assign": secrets.PATTERNS["assign"], "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
LEAST = {"access": 20, "hex": 24}


def by_hand(text):
    found = []
    for at, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if (len(m[2]) >= 6) if kind == "assign" else m.end() - m.start() >= LEAST[kind]:
                found.append((m.start(), at, m.end()))
    return [(list(FORMS)[k], a, b) for a, k, b in sorted(found)]


def test_forms_equal_a_plain_search(spark):
    rnd = random.Random(3)
    bits = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ":", " ", '"', "'", "abc", "AKIA", "AKIA" + "Q7" * 9, "0f" * 12, "\n",
            "é", "\U0001f511", "漢", "deadbeef", "x.y-z", "token=token: hiddenvalue", "AKIAAKIA" * 3, "password"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "token=abcdef" * 3000, " \U0001f511token=abcdef;" * 3000, "0a" * 100_000]
    df = spark.createDataFrame([(i % 300, t, 1, "clash") for i, t in enumerate(texts)] + [(None, "secret: abcdefg", 2, "")],
                               "doc_id long, text string, id int, hex string")
    got = secrets.find_secrets(df).collect()
    mine = sorted((r["id"] if r["id"] is not None else -1, [tuple(s) for s in r["secrets"] if s["kind"] != "random"]) for r in got)
    want = sorted([(i % 300, by_hand(t)) for i, t in enumerate(texts)] + [(-1, by_hand("secret: abcdefg"))])
    assert mine == want
    assert secrets.find_secrets(df.limit(0)).count() == 0


def test_random_strings_are_told_from_words(spark):
    rnd = random.Random(5)
    words = ["inter", "national", "Order", "customer", "Product", "delivery", "seller", "price", "handler", "index", "the", "report"]
    encodings = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
    keys = ["".join(rnd.choices(rnd.choice(encodings), k=rnd.choice((32, 40, 64)))) for _ in range(200)]
    names = [rnd.choice(("", "-", "_", "/")).join(rnd.choices(words, k=rnd.randint(5, 9))) for _ in range(2000)]
    names += [string.ascii_letters + string.digits, "0123456789" * 4, "ab" * 20, "A" * 50]
    rows = [(i, f"see {t} .") for i, t in enumerate(keys + names)]
    found = {r["id"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
             if any(s["kind"] == "random" for s in r["secrets"])}
    assert len(found & set(range(200))) > 180
    assert len(found - set(range(200))) < 5


def test_false_discovery_control():
    assert secrets.least_evidence({}) == 1
    assert secrets.least_evidence({0: 1000}) == 1
    assert secrets.least_evidence({0: 1000, 5: 300, 60: 10}) == 60
    few, many = secrets.least_evidence({0: 100, 36: 5}), secrets.least_evidence({0: 10_000_000, 36: 5})
    assert (few, many) == (36, 37)  # the more candidates, the more evidence each needs
