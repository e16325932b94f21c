"""Hand-computed cases for the operators, on small rows built here (including odd rows)."""

from __future__ import annotations

import datetime as dt
import math
import zlib

import pytest
from pyspark.sql import functions as F

from marketlens.functions.exprs import adler32, cents_from_micro, crc32_text, inv_norm_cdf, keyed_uniform
from marketlens.operators import attribution as A
from marketlens.operators import audits as V
from marketlens.operators import finance as FI
from marketlens.operators import marketing as M
from marketlens.operators import text as T
from marketlens.operators import warehouse as W


def test_seasonality_presets(spark):
    days = spark.createDataFrame([(dt.date(2017, 11, 24),), (dt.date(2017, 11, 25),), (dt.date(2018, 1, 1),)], "d date")
    got = days.select(M.seasonality_factor("d", "retail").alias("r"), M.seasonality_factor("d", "peak").alias("p")) \
        .collect()
    assert [round(r.r, 6) for r in got] == [3.5, 3.15, 0.8]
    assert [round(r.p, 6) for r in got] == [4.0, 3.2, 1.1]


def test_adstock_recurrence(spark):
    df = spark.createDataFrame([("c", i, x, 0.2) for i, x in enumerate([1000.0, 2000.0, 0.0, 500.0])],
                               "ch string, t int, x double, a double")
    got = [r.ad_stock for r in A_sorted(M.adstock(df, ["ch"], "t", "x", "a"), "t")]
    assert got == pytest.approx([1000, 1200, 960, 868])


def A_sorted(df, col):
    return sorted(df.collect(), key=lambda r: r[col])


def test_adstock_long_series_matches_loop(spark):
    xs = [float((i * 37) % 101) for i in range(900)]
    df = spark.createDataFrame([("c", i, x, 0.8) for i, x in enumerate(xs)], "ch string, t int, x double, a double")
    got = [r.ad_stock for r in A_sorted(M.adstock(df, ["ch"], "t", "x", "a"), "t")]
    y, want = None, []
    for x in xs:
        y = x if y is None else 0.8 * x + (1.0 - 0.8) * y
        want.append(y)
    assert got == want


def test_saturation(spark):
    df = spark.createDataFrame([(100.0, 100.0), (400.0, 100.0), (5.0, 0.0)], "s double, cap double")
    got = [r.e for r in df.select(M.saturation(F.col("s"), F.col("cap"), F.lit(1.0)).alias("e")).collect()]
    assert got == pytest.approx([0.5, 1 / 9, 1.0])


def test_carryover_split(spark):
    cpc = spark.createDataFrame([(20170105, "Facebook", 15, 0.5)], "date_id int, channel string, clicks long, unit_cost double")
    got = sorted((r.date_id, r.clicks, r.total_cost) for r in M.carryover_pool(cpc).collect())
    assert got == [(20170105, 9, 4.5), (20170106, 4, 2.0), (20170107, 1, 0.5)]


def test_carryover_drops_parts_after_end(spark):
    cpc = spark.createDataFrame([(20180831, "Google", 10, 1.0)], "date_id int, channel string, clicks long, unit_cost double")
    assert [(r.date_id, r.clicks) for r in M.carryover_pool(cpc).collect()] == [(20180831, 6)]


def test_lookback_pool(spark):
    m = spark.createDataFrame([(20170101, "c", 30), (20170102, "c", 20), (20170103, "c", 10)],
                              "date_id int, channel string, clicks long")
    got = {r.date_id: r.pool for r in A.lookback_pool(m).collect()}
    assert got[20170103] == pytest.approx(30.0)
    assert got[20170105] == pytest.approx(10 / 3)
    assert 20170106 not in got


def test_daily_quota_cases(spark):
    per_day = spark.createDataFrame([(1, 4), (2, 4), (3, 4)], "date_id int, n long")
    pool = spark.createDataFrame([(1, "a", 3), (2, "a", 15), (3, "a", 24)], "date_id int, channel string, pool6 long")
    got = {r.date_id: r.quota for r in A.daily_quota(per_day, pool).collect()}
    assert got == {1: 0, 2: 2, 3: 4}


def test_adler_buckets(spark):
    df = spark.createDataFrame([("s2",), ("seller-1",), ("são",)], "seller_id string")
    rates = {r.seller_id: r.rate for r in FI.commission_by_hash(df).collect()}
    assert rates == {"s2": 0.10, "seller-1": 0.15, "são": 0.20}
    vals = {r.s: r.a for r in df.select(F.col("seller_id").alias("s"), adler32("seller_id").alias("a")).collect()}
    assert all(vals[s] == zlib.adler32(s.encode("utf-8")) for s in vals)


def test_crc32_and_carrier(spark):
    df = spark.createDataFrame([("7", 10.0, "p1", 1)], "order_id string, freight_value double, product_id string, n int")
    assert df.select(crc32_text("order_id")).first()[0] == zlib.crc32(b"7")
    bulky = spark.createDataFrame([("p1", False)], "product_id string, is_bulky boolean")
    assert FI.carrier_cost(df, bulky, 1.1).first().carrier_cost == pytest.approx(11.92)
    bulky = spark.createDataFrame([("p1", True)], "product_id string, is_bulky boolean")
    assert FI.carrier_cost(df, bulky, 1.1).first().carrier_cost == pytest.approx(25.0)


def test_ops_cost_weekend(spark):
    cal = W.dim_date(spark, dt.date(2018, 1, 5), dt.date(2018, 1, 6))
    orders = spark.createDataFrame([("a", 20180105, 2), ("b", 20180106, 2), ("c", 20300101, 2)],
                                   "order_id string, date_id int, items_count long")
    got = {r.order_id: r.ops_cost for r in FI.ops_cost(orders, cal, 3.5, 1.0, 1.5).collect()}
    assert got == {"a": 5.5, "b": 8.25, "c": 5.5}


def test_sla_penalty_floors_elapsed_days(spark):
    base = dt.datetime(2018, 1, 1, 12, 0, 0)
    rows = [("delivered", 20.0, base, base + dt.timedelta(days=12), base + dt.timedelta(days=10)),
            ("delivered", 20.0, base, base + dt.timedelta(days=13), base + dt.timedelta(days=10)),
            ("delivered", 20.0, base, None, base + dt.timedelta(days=10)),
            ("shipped", 20.0, base, base + dt.timedelta(days=30), base + dt.timedelta(days=10))]
    df = spark.createDataFrame(rows, "order_status string, freight_value double, order_purchase_timestamp timestamp_ntz, "
                                     "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    assert [r.sla_penalty for r in FI.delivery_sla(df).collect()] == [0.0, 10.0, 0.0, 0.0]


def _one_order(spark, channel="Google_Search"):
    ts = dt.datetime(2017, 3, 1, 10, 0, 0)
    fact = spark.createDataFrame(
        [("o1", 1, "s", "p1", "delivered", ts, ts + dt.timedelta(days=2), ts + dt.timedelta(days=10), 20170301, 100.0, 20.0, channel),
         ("o1", 2, "s", "p2", "delivered", ts, ts + dt.timedelta(days=2), ts + dt.timedelta(days=10), 20170301, 300.0, 40.0, channel)],
        "order_id string, order_item_id int, seller_id string, product_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, date_id int, price double, freight_value double, marketing_channel string")
    marketing = spark.createDataFrame([(20170301, channel, 50.0)], "date_id int, channel string, spend double") \
        .withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    rates = spark.createDataFrame([("s", 0.15)], "seller_id string, rate double")
    return fact, marketing, rates


def test_item_economics_and_pnl(spark):
    fact, marketing, rates = _one_order(spark)
    econ = FI.item_economics(fact, rates, FI.unit_cac(marketing, fact))
    got = {r.order_item_id: (r.acquisition_cost, r.net_contribution) for r in econ.collect()}
    assert got[1] == pytest.approx((12.5, -1.0))
    assert got[2] == pytest.approx((37.5, 2.0))
    pnl = FI.daily_pnl(econ, FI.daily_spend(marketing)).first()
    assert (pnl.marketing_waste, pnl.net_profit_loss) == (0.0, 1.0)


def test_organic_orders_carry_no_acquisition_cost(spark):
    fact, marketing, rates = _one_order(spark, channel="Direct/Organic")
    econ = FI.item_economics(fact, rates, FI.unit_cac(marketing, fact))
    assert {r.acquisition_cost for r in econ.collect()} == {0.0}


def test_subscription_tiers(spark):
    ts = dt.datetime
    fact = spark.createDataFrame([("s", ts(2018, 1, 5), 30000.0), ("s", ts(2018, 4, 2), 3000.0)],
                                 "seller_id string, order_purchase_timestamp timestamp_ntz, price double")
    subs = sorted(FI.seller_subscriptions(FI.seller_rolling_gmv(fact)).collect(), key=lambda r: r.date_id)
    assert [r.plan_type for r in subs] == ["Enterprise", "Enterprise", "Pro", "Basic"]
    assert [r.date_id for r in subs] == [20180101, 20180201, 20180301, 20180401]


def test_cents_half_even(spark):
    df = spark.createDataFrame([(57575000,), (57585000,), (-5000,), (-15000,), (12345678,)], "u long")
    assert [r.c for r in df.select(cents_from_micro("u").alias("c")).collect()] == [57.58, 57.58, -0.0, -0.02, 12.35]


def test_inverse_normal(spark):
    ps = [1e-7, 0.001, 0.025, 0.3, 0.5, 0.8, 0.975, 0.9999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(inv_norm_cdf(F.col("p")).alias("z")).collect()]
    from statistics import NormalDist

    assert got == pytest.approx([NormalDist().inv_cdf(p) for p in ps], rel=1e-12, abs=1e-12)


def test_keyed_uniform_is_stable_and_uniform(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = df.select(keyed_uniform(F.lit(42), F.lit("x"), "k").alias("u"))
    b = df.repartition(7).select(keyed_uniform(F.lit(42), F.lit("x"), "k").alias("u"))
    assert sorted(r.u for r in a.collect()) == sorted(r.u for r in b.collect())
    mean = a.agg(F.avg("u")).first()[0]
    assert abs(mean - 0.5) < 0.01


def test_lexicon_tokens_and_compound(spark):
    lex = spark.createDataFrame([("bom", 1.9), ("ótimo", 2.9), ("ruim", -1.5)], "term string, valence double")
    msgs = spark.createDataFrame([("Muito BOM!",), ("(ótimo), ruim.",), ("otimo",), ("",), (None,), ("bom\r\nbom",)], "m string")
    got = [r.compound for r in T.message_compound(msgs, "m", lex).orderBy(F.col("m").asc_nulls_first()).collect()]
    s = {"Muito BOM!": 1.9, "(ótimo), ruim.": 1.4, "otimo": 0.0, "": 0.0, None: 0.0, "bom\r\nbom": 3.8}
    want = [s[k] / math.sqrt(s[k] ** 2 + 15) for k in sorted(s, key=lambda k: (k is not None, k or ""))]
    assert got == pytest.approx(want)


def test_hybrid_score_examples(spark):
    df = spark.createDataFrame([(4, 0.0, None), (4, 0.0, " "), (4, 0.0, "")], "s int, c double, m string")
    got = [r.h for r in df.select(T.hybrid_score(F.col("s"), F.col("c"), F.col("m")).alias("h")).collect()]
    assert got == [0.75, 0.625, 0.75]


def test_topic_labels_follow_rules(spark):
    rows = [("low", ["nao", "entrega"]), ("low", ["entrega", "produto"]), ("low", ["gostei", "x"]),
            ("low", ["x", "y"]), ("high", ["produto", "entrega"]), ("high", ["super"]), ("high", ["x"])]
    df = spark.createDataFrame(rows, "side string, terms array<string>")
    low = df.where("side = 'low'").select(T.topic_label(F.col("terms"), "low").alias("l")).collect()
    high = df.where("side = 'high'").select(T.topic_label(F.col("terms"), "high").alias("l")).collect()
    assert [r.l for r in low] == ["Order Not Received", "Delivery Delay / Issues",
                                  "Mixed Feedback / Partial Satisfaction", "General Dissatisfaction"]
    assert [r.l for r in high] == ["Fast / On-time Delivery", "Highly Recommended / General Praise",
                                   "General Satisfaction"]


def test_drift_categories(spark):
    m = spark.createDataFrame([(1, 100.0), (2, 100.0), (3, 0.0), (4, 2000.0)], "date_id int, spend double") \
        .withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    f = spark.createDataFrame([(1, 99.5), (2, 0.0), (3, 50.0), (4, 500.0)], "date_id int, acquisition_cost double")
    got = {r.date_id: (r.drift_category, r.monetary_severity) for r in V.audit_financial_drift(m, f).collect()}
    assert got == {1: ("Rounding Noise", "Low Impact"), 2: ("Unallocated Waste (Critical)", "Low Impact"),
                   3: ("Phantom Cost (Critical)", "Low Impact"), 4: ("Allocation Logic Error", "High Impact")}


def test_demand_overflow(spark):
    m = spark.createDataFrame([(1, "a", 10), (2, "a", 10)], "date_id int, channel string, clicks long")
    f = spark.createDataFrame([(1, "a")] * 4 + [(2, "a")] * 5, "date_id int, marketing_channel string")
    assert [r.date_id for r in V.audit_demand_overflow(m, f).collect()] == [2]


def test_infinite_scaling_uses_previous_kept_row(spark):
    m = spark.createDataFrame([(1, "Ads", 600.0, 100), (2, "Ads", 400.0, 900), (3, "Ads", 1000.0, 251)],
                              "date_id int, channel string, spend double, clicks long") \
        .withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    got = V.audit_infinite_scaling(m).collect()
    assert [(r.date_id, float(r.prev_spend)) for r in got] == [(3, 600.0)]


def test_update_rejects_repeated_keys(spark):
    target = spark.createDataFrame([("o1", None), ("o1", None), ("o2", None)], "order_id string, marketing_channel string")
    ok = spark.createDataFrame([("o1", "Email_Marketing")], "order_id string, marketing_channel string")
    merged = W.update_from(target, ok, "order_id", ["marketing_channel"])
    assert sorted((r.order_id, r.marketing_channel) for r in merged.collect()) == \
        [("o1", "Email_Marketing"), ("o1", "Email_Marketing"), ("o2", None)]
    again = W.update_from(merged, ok, "order_id", ["marketing_channel"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    bad = ok.unionByName(ok)
    with pytest.raises(W.DuplicateUpdateKey):
        W.update_from(target, bad, "order_id", ["marketing_channel"])
