"""The marketing mix regression against a direct solution, and the laws of late delivery risk."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import delivery_risk as R
from marketlens.operators.regression import penalised_effects, standardised
from marketlens.plans import predictions
from marketlens.sources.store import Store
from marketlens.sources.tables import read_source


def test_effects_equal_a_direct_solution(spark):
    rnd = np.random.default_rng(3)
    stock = rnd.gamma(2, 100, (60, 3)) * [1, 50, 0] + [0, 0, 7]  # the third series never changes
    orders = 3 + 0.02 * stock[:, 0] + rnd.normal(size=60)
    x = (stock - stock.mean(0)) / np.where(stock.std(0) > 1e-9, stock.std(0), np.inf)
    # the penalty as three more rows that ask for effects of 0
    a = np.vstack([np.hstack([np.ones((60, 1)), x]), np.hstack([np.zeros((3, 1)), np.eye(3)])])
    want = np.linalg.lstsq(a, np.concatenate([orders, np.zeros(3)]), rcond=None)[0][1:]
    rows = [(d, "abc"[c], float(stock[d, c]), float(orders[d])) for d in range(60) for c in range(3)]
    for order in (rows, rows[::-1]):
        df = standardised(spark.createDataFrame(order, "day int, channel string, stock double, y double"), "channel", "stock")
        got = penalised_effects(df, "channel", "day", "x", "y")
        assert [got[c] for c in "abc"] == pytest.approx(want.tolist(), abs=1e-9)
    assert got["c"] == 0


@pytest.fixture(scope="module")
def sources(spark, small):
    return [read_source(spark, small, t) for t in ("shop_orders", "order_items", "shop_products", "shop_sellers", "shop_customers")]


def test_an_orders_own_outcome_leaves_its_features_unchanged(spark, sources):
    orders, *rest = sources
    before = R.features(orders, *rest)
    chosen = [r[0] for r in before.where("was_late is not null").orderBy("order_id").select("order_id").limit(3).collect()]
    for changes in ({"order_delivered_customer_date": F.lit("2016-01-01 00:00:00")}, {"order_status": F.lit("shipped")},
                    {"order_delivered_customer_date": F.lit("2019-01-01 00:00:00"), "order_approved_at": F.lit(None).cast("string")}):
        own = F.col("order_id") == chosen[0]
        changed = orders.withColumns({c: F.when(own, v).otherwise(F.col(c)) for c, v in changes.items()})
        after = R.features(changed, *rest)
        columns = ["order_id", *R.FEATURES]
        assert after.where(own).select(columns).collect() == before.where(own).select(columns).collect()


def test_history_counts_earlier_deliveries_only(spark):
    orders = spark.createDataFrame([("a", "s", "2020-01-01", "2020-01-03", True), ("b", "s", "2020-01-03", "2020-01-04", False),
                                    ("c", "s", "2020-01-04", None, None), ("d", "t", "2020-01-04", "2020-01-02", True)],
                                   "order_id string, seller string, purchased string, delivered string, was_late boolean")
    orders = orders.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("purchased", "delivered")})
    got = {(r[0], str(r[1])): r[2] for r in R.late_history(orders, "seller", "share").collect()}
    prior = R.PRIOR_LATE * R.PRIOR_DELIVERIES
    assert got[("s", "2020-01-03")] == got[("s", "2020-01-01")] == got[("t", "2020-01-04")] == pytest.approx(R.PRIOR_LATE)
    assert got[("s", "2020-01-04")] == pytest.approx((1 + prior) / (1 + R.PRIOR_DELIVERIES))


def test_risks_beat_the_constant_share(spark, small):
    folder = os.path.join(os.path.dirname(small), "sf0.1")
    got = predictions.late_delivery_risk(spark, folder)
    split = F.lit(predictions.RISK_SPLIT)
    placed = read_source(spark, folder, "shop_orders").where(F.to_date("order_purchase_timestamp") >= split)
    assert got.count() == placed.count() and got.where("late_risk not between 0 and 1 or late_risk is null").isEmpty()
    share = 0.0504  # of orders delivered before the split
    constant = got.where("was_late is not null").agg(F.avg((F.col("was_late").cast("double") - share) ** 2)).first()[0]
    store = Store.for_sources(spark, folder)
    report = store.read("dwh", "late_delivery_risk_error").first()
    assert report["squared_error"] < 0.98 * constant
    from pyspark.ml import PipelineModel

    assert len(PipelineModel.load(report["model"]).stages) == 2
