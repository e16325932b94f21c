"""Laws that modelled jobs must keep, and how facts are joined to tables of days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.operators import finance, marketing, profiling
from marketlens.plans import reports, reviews
from marketlens.plans.core import Marketplace
from marketlens.session import ScratchTables
from marketlens.sources.tables import read_source
from marketlens.streaming import jobs


def test_campaigns_buy_whole_clicks_on_the_days_they_ran(spark):
    day = [dt.date(2017, 1, 1), dt.date(2017, 1, 2), dt.date(2016, 12, 31)]
    reports = spark.createDataFrame([(1, day[0]), (1, day[0]), (1, day[1]), (1, day[2]), (2, day[0]), (3, day[0]), (4, day[0])],
                                    "campaign_id long, spend_date date")
    campaigns = spark.createDataFrame([(1, 0.7, 0.1), (2, None, 0.1), (3, 1.0, None), (4, 1.0, 0.0), (5, 1.0, 0.1)],
                                      "campaign_id long, daily_budget double, cpc double")
    profiles = spark.createDataFrame([("p", 3.0, 1.0), ("q", 1.0, 0.5)], "profile string, spend_mult double, ad_eff double")
    got = marketing.campaign_clicks(reports, campaigns, profiles).orderBy("profile", "date_id").collect()
    # 0.7 × 3 / 0.1 is below 21 in binary fractions
    assert [(r["profile"], r["campaign_id"], r["date_id"], float(r["spend"]), r["clicks"], r["unit_cost"]) for r in got] == [
        ("p", 1, 20170101, 2.1, 21, 0.1), ("p", 1, 20170102, 2.1, 21, 0.1), ("q", 1, 20170101, 0.7, 3, 0.2), ("q", 1, 20170102, 0.7, 3, 0.2)]


def test_topics_are_labelled_and_shared_out(spark, small):
    labels = reviews.label_topics(spark, small)
    assert labels.count() > 0 and labels.where("label is null").isEmpty()
    scored = reviews.satisfaction_reasons(spark, small)
    assert scored.count() == reviews.split_by_mean(spark, small).count()


def test_facts_are_not_shuffled_on_days(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mp = Marketplace(spark, small)
        cac = finance.unit_cac(mp.marketing, mp.fact_orders_attributed)
        rates = finance.commission_by_hash(mp.src.shop_sellers)

        def plan(costs) -> str:
            joined = finance.item_economics(mp.fact_orders_attributed, rates, costs)
            return joined._jdf.queryExecution().executedPlan().toString()

        on_days = "hashpartitioning(date_id"
        assert on_days in plan(mp.keep(cac))
        assert on_days not in plan(mp.keep_small(cac))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_only_small_tables_are_broadcast(spark):
    scratch, rows = ScratchTables(spark), spark.range(50)
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(scratch.keep_small(rows, most=50)) and not hinted(scratch.keep_small(rows, most=49))
    scratch.drop()


def test_price_histogram_writes_nothing(spark, small):
    folder = ScratchTables(spark).base.removeprefix("file:")
    held = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = held()
    assert reports.price_histogram(spark, small).agg(F.sum("count")).first()[0] > 0
    assert held() == before


def test_describe_without_values(spark):
    row = profiling.describe(spark.createDataFrame([(None,), (None,)], "x double"), "x").first()
    assert row["n"] == 0 and row["q50"] is None and row["max"] is None
    row = profiling.describe(spark.createDataFrame([(1.0,), (None,), (2.0,), (4.0,)], "x double"), "x").first()
    assert (row["n"], row["q25"], row["q50"], row["q75"]) == (3, 1.5, 2.0, 3.0)


def test_order_stream_without_orders(spark, small, tmp_path):
    read_source(spark, small, "shop_orders").limit(0).write.parquet(str(tmp_path / "shop_orders.parquet"))
    counts = jobs.stream_orders_daily(spark, str(tmp_path))
    full = jobs.stream_orders_daily(spark, small)
    assert counts.count() == 0 and counts.dtypes == full.dtypes and full.count() > 0


def test_enriched_reviews_and_their_reasons(spark, odd):
    rows = reviews.review_satisfaction_enrichment(spark, odd)
    mean = rows.agg(F.avg("satisfaction_score")).first()[0]
    sides = (rows.where("satisfaction_reason <> 'No Comment / Neutral'")
             .groupBy("satisfaction_reason").agg(F.min("satisfaction_score"), F.max("satisfaction_score")).collect())
    assert all(high < mean or low > mean for _, low, high in sides)
    mix = reviews.review_topic_mix(spark, odd)
    assert mix.agg(F.sum("rows")).first()[0] == rows.count() > 0
    assert all(abs(r["s"] - 1) < 1e-9 for r in mix.groupBy("category").agg(F.sum("share").alias("s")).collect())


def test_repair_reads_each_step_once_and_learns_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "FOREST_ROWS", 50)
    size = F.when(F.col("id") % 11 != 0, (F.col("id") % 20 + 1).cast("double"))
    made = spark.range(300).select(
        F.format_string("%04d", "id").alias("product_id"), F.when(F.col("id") % 13 != 0, F.concat(F.lit("c"), F.col("id") % 3)).alias("category"),
        F.when(F.col("id") % 7 != 0, F.col("id") % 20 * 10 + 5.0).alias("product_weight_g"), *[size.alias(c) for c in profiling.DIMENSIONS])
    made.write.parquet(str(tmp_path / "products"))
    dim, scratch = spark.read.parquet(str(tmp_path / "products")), ScratchTables(spark)
    assert profiling.spread_training(dim).rdd.getNumPartitions() == 6
    repaired = profiling.repair_products(dim, scratch=scratch)
    assert repaired.inputFiles() and not set(repaired.inputFiles()) & set(dim.inputFiles())
    rows, before = {r["product_id"]: r for r in repaired.collect()}, {r["product_id"]: r for r in dim.collect()}
    assert rows.keys() == before.keys() and all(r["product_weight_g"] > 0 for r in rows.values())
    for key, old in before.items():
        assert all(rows[key][c] == v for c, v in old.asDict().items() if v is not None)
        assert rows[key]["category"] in ("c0", "c1", "c2") and rows[key]["reclassified"] == (old["category"] is None)
    scratch.drop()
