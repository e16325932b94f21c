"""Vector compression against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import vector_codes


def by_hand(rows, entries):
    """``rows`` (id, integer vector, label) in order of id; returns their codes and errors and the codebooks."""
    width = len(rows[0][1]) // 4
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(4)] for _, v, _ in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(4)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            held = {}
            for c in cut:
                held.setdefault(best(c[p], books[p])[1], []).append(c[p])
            for i, parts in held.items():
                books[p][i] = tuple(sum(x) // len(parts) for x in zip(*parts))
    found = [[best(c[p], books[p]) for p in range(4)] for c in cut]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("count", [40, 700])
def test_equals_plain_rounds(spark, count, monkeypatch):
    monkeypatch.setattr(vector_codes, "ROWS", 64)
    rnd = np.random.default_rng(2)
    x = np.round(rnd.normal(size=(count, 8)) * 0.2, 2).astype(np.float32)
    x[10:30] = x[5]  # copies, and so ties between entries
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3, "clash") for i, v in enumerate(x)]
    odd = [(1, None, 1, ""), (2, [None] * 8, 1, ""), (3, [float("nan")] * 8, 2, ""), (4, [1e400] * 8, 2, ""), (5, [], 1, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got = {r["id"]: r for r in vector_codes.compress(df).collect()}

    real = [(i, [math.floor(1024 * c) for c in v], label) for i, v, label, _ in rows]
    codes, errors, books = by_hand(real, 256)
    sums = Counter()
    for (_, _, label), e in zip(real, errors):
        sums[label] += e
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    assert len(got) == count
    for (i, _, label), code, error in zip(real, codes, errors):
        r = got[i]
        assert (r["code"], r["error"], r["group_error"], r["group"], r["codebooks_sha256"]) == (code, error, sums[label], label, digest)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    twice = spark.createDataFrame([(1, [1.0] * 4, 1), (1, [1.0] * 4, 1), (None, [2.0] * 4, 1)], schema)
    assert [r["code"] for r in vector_codes.compress(twice).orderBy("code").collect()] == ["00000000", "00000000", "02020202"]
    for bad in ([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], [(1, [1.0] * 5, 1)]):
        with pytest.raises(ValueError):
            vector_codes.compress(spark.createDataFrame(bad, schema))
