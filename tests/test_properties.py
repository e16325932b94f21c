"""Laws of the randomised, approximate and model-based jobs, checked on the data and on built rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators import attribution as A
from marketlens.operators import marketing as M
from marketlens.operators import profiling as P
from marketlens.operators import text as T
from marketlens.plans import reports, reviews, stages
from marketlens.plans.core import Marketplace
from marketlens.sources.store import Store
from marketlens.streaming import jobs as J


@pytest.fixture(params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_weighted_attribution_laws(spark, data):
    mp = Marketplace(spark, data, reuse=False)
    att = mp.attributed
    orders = mp.fact_orders.select("order_id", "date_id").distinct()
    assert att.count() == orders.count() == att.select("order_id").distinct().count()
    pool = A.lookback_pool(mp.marketing)
    per_day = orders.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    q = A.daily_quota(per_day, pool).select("date_id", "quota")
    paid = att.where(F.col("marketing_channel") != A.ORGANIC).groupBy("date_id").agg(F.count(F.lit(1)).alias("paid"))
    bad = q.join(paid, "date_id", "left").where(F.coalesce("paid", F.lit(0)) != F.col("quota"))
    assert bad.count() == 0
    drawn = att.where(F.col("marketing_channel") != A.ORGANIC).select("date_id", F.col("marketing_channel").alias("channel"))
    assert drawn.join(pool, ["date_id", "channel"], "left_anti").count() == 0
    again = A.attribute_weighted(mp.fact_orders.repartition(13), mp.marketing.repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, att.collect()))


def test_weighted_attribution_follows_pool_shares(spark):
    # Built rows: one day with 3000 orders and a pool of 3000 clicks split 1:2 between two channels.
    orders = spark.range(3000).select(F.format_string("%032x", F.col("id")).alias("order_id"),
                                      F.lit(20170105).alias("date_id"))
    marketing = spark.createDataFrame([(20170105, "a", 1000), (20170105, "b", 2000)],
                                      "date_id int, channel string, clicks long")
    shares = {r.marketing_channel: r.n for r in A.attribute_weighted(orders, marketing)
              .groupBy("marketing_channel").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(shares) == {"a", "b"}
    assert abs(shares["a"] / 3000 - 1 / 3) < 0.03


def test_capacity_attribution_laws(spark):
    # Built rows: two days; the pool holds fewer clicks than orders on the first day.
    orders = spark.createDataFrame([(f"{i:032x}", 20170105 if i < 5 else 20170106) for i in range(8)],
                                   "order_id string, date_id int")
    pool = spark.createDataFrame([(20170105, "a", 2, 0.5), (20170105, "b", 1, 1.0), (20170106, "a", 10, 0.5)],
                                 "date_id int, channel string, clicks long, unit_cost double")
    out = A.attribute_capacity(orders, pool, 0.0, 0.0, 1.0, 7).collect()
    paid = sorted(r.order_id for r in out if r.marketing_channel != A.ORGANIC)
    assert paid == [f"{i:032x}" for i in (0, 1, 2, 5, 6, 7)]
    assert all(r.acquisition_cost == (0.5 if r.marketing_channel == "a" else 1.0)
               for r in out if r.marketing_channel != A.ORGANIC)
    day1 = [r.marketing_channel for r in out if r.date_id == 20170105 and r.marketing_channel != A.ORGANIC]
    assert sorted(day1) == ["a", "a", "b"]


def test_nmf_recovers_planted_topics(spark):
    rng = np.random.default_rng(3)
    vocab = [[f"t{g}w{j}" for j in range(6)] for g in range(4)]
    rows = []
    for d in range(200):
        g = d % 4
        words = list(rng.choice(vocab[g], size=6)) + list(rng.choice(vocab[(g + 1) % 4], size=1))
        rows.append((f"r{d}", "o", "p", " ".join(words)))
    docs = spark.createDataFrame(rows, "review_id string, order_id string, product_id string, clean_text string")
    keys = ["review_id", "order_id", "product_id"]
    w = T.tfidf_weights(docs, keys, stopwords=())
    model = T.NMF(k=4, max_iter=60).fit(w, [*keys, "clean_text"])
    assert (model.H >= 0).all()
    topics = {r.review_id: r.topic for r in model.transform([*keys, "clean_text"]).collect()}
    assert all(min(r.topic_weights) >= 0 for r in model.transform([*keys, "clean_text"]).collect())
    groups = {}
    for d in range(200):
        groups.setdefault(d % 4, set()).add(topics[f"r{d}"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4
    top = model.top_terms(5)
    assert all(len({t.split("w")[0] for t in terms[:3]}) == 1 for terms in top)


def test_product_repair_laws(spark, data):
    dim = Marketplace(spark, data, reuse=False).dim_products
    repaired = P.repair_products(dim)
    j = dim.alias("a").join(repaired.alias("b"), "product_id")
    for c in ("product_length_cm", "product_height_cm", "product_width_cm"):
        assert j.where(F.col(f"a.{c}").isNotNull() & (F.col(f"a.{c}") != F.col(f"b.{c}"))).count() == 0
    kw = F.col("a.product_weight_g")
    assert j.where(kw.isNotNull() & (kw > 0) & (kw != F.col("b.product_weight_g"))).count() == 0
    assert repaired.where((F.col("product_weight_g") <= 0) | F.col("product_weight_g").isNull()).count() == 0
    known = F.col("a.category").isNotNull() & (F.col("a.category") != "Unknown")
    assert j.where(known & (F.col("a.category") != F.col("b.category"))).count() == 0
    present = dim.where(F.col("category").isNotNull() & (F.col("category") != "Unknown")).select("category").distinct()
    assert repaired.select("category").distinct().join(present, "category", "left_anti").count() == 0
    assert repaired.count() == dim.count()


def test_approx_price_quantiles_rank_error(spark, data):
    approx = reports.approx_price_quantiles(spark, data)
    mp = Marketplace(spark, data, reuse=False)
    lines = mp.fact_orders.join(mp.dim_products.select("product_id", "category"), "product_id", "left") \
        .withColumn("category", F.coalesce("category", F.lit("Unknown")))
    prices = {}
    for r in lines.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in approx.collect():
        xs = sorted(prices[r.category])
        n = len(xs)
        assert r.lines == n
        for level, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= level * n <= hi + 0.01 * n + 1
        assert r.p25 <= r.p50 <= r.p75 <= r.p90 <= r.p99


def test_approx_normalization_within_band(spark, small):
    exact = reviews.normalize_satisfaction(spark, small).collect()
    approx = reviews.approx_satisfaction_normalization(spark, small).collect()
    assert len(approx) == len(exact)
    hs = sorted(r.hybrid_score for r in exact)
    by_h = {r.hybrid_score: r.satisfaction_score for r in exact}
    n = len(hs)
    for r in approx:
        assert 0 <= r.satisfaction_score <= 100
        first = hs.index(r.hybrid_score)
        last = n - 1 - hs[::-1].index(r.hybrid_score)
        lo = by_h[hs[max(0, int(first - 0.001 * n) - 1)]]
        hi = by_h[hs[min(n - 1, int(last + 0.001 * n) + 1)]]
        assert lo - 1e-9 <= r.satisfaction_score <= hi + 1e-9
    pairs = sorted((r.hybrid_score, r.satisfaction_score) for r in approx)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))


def test_normalized_scores_are_monotone_with_ends(spark, data):
    rows = sorted((r.hybrid_score, r.satisfaction_score) for r in reviews.normalize_satisfaction(spark, data).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))
    assert rows[0][1] == 0.0 and rows[-1][1] == 100.0


def _split_into_files(src_file: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src_file)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _stream_copy(small: str, name: str, parts: int) -> tuple[str, str, str]:
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(base, "staged")
    os.makedirs(staged)
    _split_into_files(os.path.join(small, f"{name}.parquet"), staged, parts)
    live = os.path.join(base, "live", name)
    os.makedirs(live)
    for other in os.listdir(small):
        if other != f"{name}.parquet":
            os.symlink(os.path.join(small, other), os.path.join(base, "live", other))
    return base, staged, live


def test_stream_upsert_survives_restart_and_batching(spark, small):
    base, staged, live = _stream_copy(small, "ad_spend", 6)
    files = sorted(os.listdir(staged))
    store = Store(spark, os.path.join(base, "store"))
    root = os.path.dirname(live)
    for f in files[:3]:
        shutil.copy(os.path.join(staged, f), live)
    J.run_ad_spend_stream(spark, root, store, max_files=1)
    for f in files[3:]:
        shutil.copy(os.path.join(staged, f), live)
    J.run_ad_spend_stream(spark, root, store, max_files=2)
    got = J.MonthlyTable(store, "streams", "campaign_day_spend").read().drop("load_times")
    want = M.latest_loads(spark.read.parquet(os.path.join(small, "ad_spend.parquet")))
    cols = ["spend_date", "campaign_id", "channel", "spend", "impressions", "loaded_at"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_stream_review_scoring_dedups_across_batches(spark, small):
    base, staged, live = _stream_copy(small, "order_reviews", 3)
    files = sorted(os.listdir(staged))
    for f in files:
        shutil.copy(os.path.join(staged, f), live)
    # the first file again under another name: every one of its rows is an exact repeat
    shutil.copy(os.path.join(staged, files[0]), os.path.join(live, "again.parquet"))
    store = Store(spark, os.path.join(base, "store"))
    J.run_review_stream(spark, os.path.dirname(live), store, max_files=1)
    got = store.read_parts("streams", "scored_reviews", J.SCORED_SCHEMA)
    src = spark.read.parquet(os.path.join(small, "order_reviews.parquet"))
    want = J.score_reviews(src.distinct(), spark.read.parquet(os.path.join(small, "sentiment_lexicon.parquet")))
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_stream_orders_daily_counts_late_records_once(spark, small):
    base, staged, live = _stream_copy(small, "shop_orders", 4)
    store = Store(spark, os.path.join(base, "store"))
    for f in reversed(sorted(os.listdir(staged))):
        shutil.copy(os.path.join(staged, f), live)
        J.run_orders_stream(spark, os.path.dirname(live), store)
    got = store.read("streams", "orders_daily")
    want = J.orders_daily_counts(spark.read.parquet(os.path.join(small, "shop_orders.parquet")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_ingest_reports_a_missing_source_and_loads_the_rest(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small):
        if name != "order_payments.parquet":
            os.symlink(os.path.join(small, name), os.path.join(base, name))
    rows = {r.table_name: (r.row_count, r.status) for r in stages.ingest_raw_tables(spark, base).collect()}
    assert rows["order_payments"] == (None, "failed")
    assert all(status == "loaded" for name, (_, status) in rows.items() if name != "order_payments")
    again = {r.table_name: (r.row_count, r.status) for r in stages.ingest_raw_tables(spark, base).collect()}
    assert again == rows


def test_json_export_keeps_null_fields(spark, small):
    out = stages.export_json_records(spark, small)
    path = out.inputFiles()[0]
    with open(path.replace("file://", "").replace("file:", ""), encoding="utf-8") as fh:
        first = fh.readline()
    assert first.startswith("{") and '"marketing_channel"' in first


def _brute_points(values, levels):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    out = []
    for level in levels:
        pos = float(n - 1) * level
        lo = int(np.floor(pos))
        frac = pos - np.floor(pos)
        out.append(xs[lo] + frac * (xs[lo + 1] - xs[lo]) if frac > 0 else xs[lo])
    return out


@pytest.mark.parametrize("per_bucket", [1, 3, 10 ** 9])
def test_reference_points_match_a_full_sort(spark, per_bucket):
    # Small invented values with heavy ties, a null, negatives and a lone extreme.
    rng = np.random.default_rng(7)
    vals = [float(x) for x in rng.integers(-20, 20, 300)] + [0.5] * 120 + [1e6, None, -3.25]
    df = spark.createDataFrame([(v,) for v in vals], "h double")
    n = sum(v is not None for v in vals)
    m = 97
    levels = [k / (m - 1) for k in range(m)]
    got = T.reference_points(df, "h", levels, n, values_per_bucket=per_bucket).first()["_pts"]
    assert got == _brute_points(vals, levels)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_block_running_sum_matches_a_sequential_sum(spark, block):
    rng = np.random.default_rng(11)
    rows, expected = [], {}
    for g, size in (("a", 1), ("b", 7), ("c", 40)):
        gaps = rng.exponential(1.0, size) / np.arange(size, 0, -1)
        for j, x in enumerate(gaps, start=1):
            rows.append((g, j, float(x)))
        for j, c in enumerate(np.cumsum(gaps), start=1):
            expected[(g, j)] = float(c)
    df = spark.createDataFrame(rows, "g string, j long, gap double")
    got = {(r["g"], r["j"]): r["t"] for r in
           A.running_sum_in_blocks(df, "gap", ["g"], "j", "t", block=block).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
    if block >= 40:
        assert got == expected
