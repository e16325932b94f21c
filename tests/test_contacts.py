"""Credit for sales, worked out by hand and against all pairs of contacts and sales. All users are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from marketlens.operators.contacts import RULES, credit_sales

START = dt.datetime(2024, 3, 30)
CHANNELS = ["a", "b", "c"]
SCHEMAS = "contact_id long, user_id long, ts timestamp_ntz, channel string", "user_id long, ts timestamp_ntz, value double"


def credited(spark, contacts, sales):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in zip((contacts, sales), SCHEMAS)]
    return {(r["rule"], r["channel"]): (round(r["credited_sales"], 9), round(r["credited_value"], 6))
            for r in credit_sales(*tables, CHANNELS).collect()}


def by_pairs(contacts, sales):
    out = defaultdict(lambda: [0.0, 0.0])
    for user, at, value in sales:
        near = sorted((t, i, c) for i, u, t, c in contacts if u == user and dt.timedelta(0) <= at - t < dt.timedelta(days=3))
        latest = min((x for x in near if x[0] == near[-1][0]), default=None)
        weights = {"first": [x is near[0] for x in near], "last": [x is latest for x in near], "even": [1 for _ in near],
                   "decayed": [1 / ((at - t).days + 1) for t, _, _ in near]}
        for rule in RULES:
            for (_, _, channel), w in zip(near or [(0, 0, "Direct/Organic")], weights[rule] or [1]):
                share = w / (sum(weights[rule]) or 1)
                out[rule, channel][0] += share
                out[rule, channel][1] += share * (value or 0)
    return {(r, c): (round(out[r, c][0], 9), round(out[r, c][1], 6)) for r in RULES for c in [*CHANNELS, "Direct/Organic"]}


def test_credit_equals_that_of_all_pairs(spark):
    draw = random.Random(5)

    def moment():  # whole hours, so that moments coincide and contacts lie exactly three days back
        return START + dt.timedelta(hours=draw.randrange(300))

    contacts = [(i, draw.choice([1, 1, 1, 2, 3]), moment(), draw.choice(CHANNELS)) for i in range(150)]
    sales = [(draw.choice([1, 2, 3, 4]), moment(), draw.choice([None, 1.5, 20.0])) for _ in range(80)]
    sales += sales[:5]
    got = credited(spark, contacts, sales)
    assert got == by_pairs(contacts, sales)
    for rule in RULES:
        assert abs(sum(v[0] for (r, _), v in got.items() if r == rule) - len(sales)) < 1e-6


def test_the_window_leaves_out_contacts_three_days_old(spark):
    hours = (0, 1, 25, 72)
    contacts = [(i, 7, START + dt.timedelta(hours=h), c) for i, (h, c) in enumerate(zip(hours, "abca"))]
    got = credited(spark, contacts, [(7, START + dt.timedelta(hours=72), 11.0)])
    assert [got[r, "b"][0] for r in RULES] == [1.0, 0.0, round(1 / 3, 9), round(1 / 3 / (1 / 3 + 1 / 2 + 1), 9)]
    assert got["last", "a"] == (1.0, 11.0) and got["first", "Direct/Organic"] == (0.0, 0.0)


def test_no_sales_give_rows_of_zeros(spark):
    assert set(credited(spark, [(1, 1, START, "a")], []).values()) == {(0.0, 0.0)}
