"""Exact top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from marketlens.llm import inner_products


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 32)
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(700, 12)) * rnd.exponential(0.3, (700, 1)) * np.linspace(2, 0.1, 12)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x.astype(np.float32))]
    rows += [(700 + i, rows[i][1], "copy") for i in range(40)]
    rows += [(900, None, ""), (902, [], ""), (905, [None] * 12, ""), (910, [float("nan")] * 12, ""), (920, [1e400] * 12, ""),
             (1000, [0.0] * 12, ""), (1001, [1.0, 2.0], ""), (1010, [3.0, 1.0], ""), (20, rows[5][1], "same id")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(6)
    got = inner_products.top_inner_products(df, df.where("vec_id % 10 = 0"), k=7, lead=4).collect()

    real = [(i, [math.floor(1024 * float(np.float32(c))) for c in v]) for i, v, _ in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    want = []
    for q, a in real:
        if q % 10 == 0:
            want += [(q, -sum(x * y for x, y in zip(a, b)), i) for i, b in real if i != q and len(a) == len(b)]
    best = {}
    for q, s, i in sorted(set(want)):
        best.setdefault(q, []).append((i, -s))
    for q in best:
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r[0] for r in mine] == list(range(1, len(mine) + 1))
        if q != 20 and 20 not in [m[1] for m in mine]:
            assert [m[1:] for m in mine] == best[q][:7]
    assert {r["query_id"] for r in got} == best.keys()
    assert inner_products.top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_queries_meet_only_vectors_within_reach(spark):
    blocks = spark.createDataFrame([(2, float(n), bytes([n])) for n in range(200)] + [(3, 500.0, b"other")], "dim int, longest double, ids binary")
    asked = spark.createDataFrame([(2, "far", 150.0), (2, "all", 0.0), (2, "none", 900.0)], "dim int, query string, reach double")
    met = inner_products.meetings(blocks, asked).select("query", "longest").collect()
    assert sorted(map(tuple, met)) == [("all", float(n)) for n in range(200)] + [("far", float(n)) for n in range(149, 200)]
