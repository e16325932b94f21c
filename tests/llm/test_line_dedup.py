"""Line dedup against a comparison of all pairs of lines."""

from __future__ import annotations

import random
import re

from marketlens.llm.line_dedup import remove_repeated_lines


def line_set(line):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), line))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None


def slow(rows):
    """Lines kept of each distinct (id, text), in the order that ids, then text hashes, give."""
    seen, out = [], {}
    for doc, key, text in rows:
        kept = []
        for line in text.split("\n"):
            s = line_set(line)
            if s is None or not any(len(s & t) >= 0.8 * len(s | t) for t in seen if 0.8 * len(t) <= len(s) <= 1.25 * len(t)):
                kept.append(line)
            if s is not None:
                seen.append(s)
        out[doc, key] = "\n".join(kept)
    return out


def test_equals_all_pairs(documents, corpus):
    from pyspark.sql import functions as F

    rows = documents.select("doc_id", F.xxhash64("text").alias("k"), "text").distinct().collect()
    rows.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["k"]))
    want = slow([(r["doc_id"], r["k"], r["text"]) for r in rows if r["text"] is not None])
    got = remove_repeated_lines(documents.withColumn("k", F.xxhash64("text"))).collect()
    assert len(got) == len(corpus)
    assert got[0].asDict().keys() == {*documents.columns, "k", "removed_lines", "line_sources"}
    for r in got:
        assert r["text"] == want.get((r["doc_id"], r["k"]))
    assert sum(r["removed_lines"] > 0 for r in got) > 30


def test_long_lines_with_changed_words(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(60):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.randint(50, 200))]
        for changes in (0, 1, len(words) // 45, len(words) // 30):
            own = list(words)
            for at in rnd.sample(range(len(own)), changes):
                own[at] = f"new{rnd.randrange(5000)}"
            rows.append((len(rows), " ".join(own)))
    want = slow([(i, None, t) for i, t in rows])
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: t for (i, _), t in want.items()}
    assert sum(r["removed_lines"] for r in got) > 100


def test_empty_table(documents):
    assert remove_repeated_lines(documents.limit(0)).count() == 0
