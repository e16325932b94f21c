"""Suggestions against a plain count of all pairs. All people and products are made up."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from marketlens.operators.cross_selling import also_bought
from marketlens.session import ScratchTables


def counted(bought, most):
    buyers = collections.Counter(i for _, i in bought)
    baskets = collections.defaultdict(set)
    for person, item in bought:
        baskets[person].add(item)
    shared = collections.Counter(p for items in baskets.values() for p in itertools.permutations(items, 2))
    out = {}
    for item in buyers:
        found = sorted((-n, buyers[b], b) for (a, b), n in shared.items() if a == item)[:most]
        out |= {(item, r): (b, -n) for r, (n, _, b) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("wide", [0, 6, 25, 1000])
def test_people_with_many_products_count_like_all_others(spark, wide):
    rnd = np.random.default_rng(8)
    bought = {(f"p{p}", f"i{int(i):02}") for p in range(60) for i in rnd.zipf(1.4, rnd.integers(1, 9)) % 50}
    bought |= {("reseller", f"i{i:02}") for i in range(48)} | {("club", f"i{i:02}") for i in range(10, 60)}
    bought |= {("alone", "unique")}
    df = spark.createDataFrame(sorted(bought), "person string, product_id string")
    got = also_bought(df, ScratchTables(spark), most=4, wide=wide).collect()
    assert {(r["product_id"], r["rank"]): (r["suggested_product_id"], r["shared_buyers"]) for r in got} == counted(bought, 4)
    lifts = {(r["product_id"], r["suggested_product_id"]): r["lift"] for r in got}
    assert all(lifts.get((b, a), lift) == lift for (a, b), lift in lifts.items())


def test_no_purchases(spark):
    assert also_bought(spark.createDataFrame([], "person string, product_id string"), ScratchTables(spark)).count() == 0
