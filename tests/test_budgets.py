"""Budget splits against a search over all splits in small steps."""

from __future__ import annotations

import itertools

from marketlens.operators.budgets import best_split
from marketlens.plans import predictions

CHANNELS = {"a": (10.0, 0.02, 5000.0), "b": (20.0, 0.05, 1000.0), "c": (5.0, 0.004, 3000.0), "endless": (10.0, 0.008, 0.0)}


def clicks(channel, spend):
    cpm, ctr, cap = CHANNELS[channel]
    shown = spend / cpm * 1000
    return shown * ctr / (1 + ((shown / cap) ** 1.5 if cap > 0 else 0))


def test_no_split_buys_more_clicks(spark):
    channels = spark.createDataFrame([(c, *v) for c, v in CHANNELS.items()] + [("free", 0.0, 0.1, 1.0)],
                                     "channel string, cpm double, base_ctr double, saturation_cap double")
    months = {1: (["a", "b", "c"], 10.0), 2: (["a", "b", "c"], 60.0), 3: (["a", "b", "c"], 10_000.0), 4: (["a", "b", "c"], 0.0),
              5: (["a", "b", "endless"], 40.0), 6: (["a", "b", "endless"], 900.0)}
    spend = spark.createDataFrame([(m, c, budget / 3) for m, (names, budget) in months.items() for c in names] + [(1, "free", 9.0)],
                                  "month_id int, channel string, spend double")
    got = best_split(spend, channels, "month_id").collect()
    assert len(got) == 3 * len(months)
    for month, (names, budget) in months.items():
        rows = [r for r in got if r["month_id"] == month]
        assert sum(r["best_spend"] for r in rows) <= budget * (1 + 1e-9) and min(r["best_spend"] for r in rows) >= 0
        assert all(abs(r["best_clicks"] - clicks(r["channel"], r["best_spend"])) < 1e-9 for r in rows)
        step = (budget if "endless" in names else min(budget, 200)) / 50
        bought = [[clicks(c, k * step) for k in range(51)] for c in names]
        most = max(bought[0][i] + bought[1][j] + bought[2][k] for i, j, k in itertools.product(range(51), repeat=3) if i + j + k <= 50)
        assert sum(r["best_clicks"] for r in rows) >= most * (1 - 1e-9)


def test_months_are_planned_from_what_was_spent(spark, small):
    rows = predictions.marketing_budget_plan(spark, small).collect()
    assert len(rows) == len({(r["month_id"], r["channel"]) for r in rows}) > 0
    for month in {r["month_id"] for r in rows}:
        own = [r for r in rows if r["month_id"] == month]
        assert sum(r["best_clicks"] for r in own) >= sum(r["clicks"] for r in own) * (1 - 1e-9)
