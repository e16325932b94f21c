"""Jobs keep every row: texts without terms, streams that lost their checkpoint, renamed source columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import text as T
from marketlens.operators.attribution import attribute_capacity
from marketlens.plans import reports, reviews
from marketlens.sources.csv_files import ingest_csv
from marketlens.sources.store import Store
from marketlens.sources.tables import SCHEMAS, read_source
from marketlens.streaming import jobs


def test_every_text_has_a_topic(spark, small):
    texts = reviews.split_by_mean(spark, small).where("side = 'low'")
    topics = reviews.nmf_topics(spark, small)
    assert topics.count() == texts.count() > 0
    assert topics.where("topic is null or size(topic_weights) <> 4").count() == 0


def test_renamed_column_is_an_error(spark, small, tmp_path):
    df = spark.read.parquet(os.path.join(small, "shop_sellers.parquet")).withColumnRenamed("seller_city", "town")
    df.write.parquet(os.path.join(tmp_path, "shop_sellers.parquet"))
    with pytest.raises(ValueError, match="seller_city"):
        read_source(spark, str(tmp_path), "shop_sellers")


def test_stream_scores_all_rows_after_losing_its_checkpoint(spark, small, tmp_path):
    store = Store(spark, str(tmp_path))
    first = jobs.run_review_stream(spark, small, store, checkpoint=str(tmp_path / "one"))
    again = jobs.run_review_stream(spark, small, store, checkpoint=str(tmp_path / "two"))
    assert first.count() == again.count() > 0


def test_lexicon_map_and_join_agree(spark, small, monkeypatch):
    rows, lexicon = read_source(spark, small, "order_reviews"), read_source(spark, small, "sentiment_lexicon")
    score = lambda: sorted(r["compound"] for r in T.message_compound(rows, "review_comment_message", lexicon).collect())
    mapped = score()
    monkeypatch.setattr(T, "MAPPED_TERMS", 0)
    assert mapped == score() and any(mapped)


def test_repaired_products_replace_the_dimension(spark, small):
    reports.product_dimension_repair(spark, small)
    out = reports.product_dimension_repair(spark, small)
    published = Store.for_sources(spark, small).read("dwh", "dim_products")
    assert published.columns == out.columns and published.count() == out.count() > 0
    assert published.where("product_weight_g is null or category = 'Unknown'").count() == 0


def test_a_large_day_is_dealt_out_in_blocks(spark, monkeypatch):
    from marketlens.operators import attribution

    orders = spark.range(3000).select(F.format_string("%08d", "id").alias("order_id"), F.lit(20200101).alias("date_id"))
    pool = spark.createDataFrame([(20200101, "A", 900, 1.0), (20200101, "B", 5000, 2.0)],
                                 "date_id int, channel string, clicks long, unit_cost double")
    run = lambda: sorted(map(str, attribute_capacity(orders, pool, 0.1, 0.1, 0.9, 7).collect()))
    whole = run()
    monkeypatch.setattr(attribution, "CLICK_BLOCK", 100)
    assert run() == whole and len(whole) == 3000


def test_clicks_are_not_broadcast_to_orders(spark, tmp_path):
    orders = spark.range(3000).select(F.format_string("%08d", "id").alias("order_id"), F.lit(20200101).alias("date_id"))
    pool = spark.createDataFrame([(20200101, "A", 900, 1.0), (20200101, "B", 5000, 2.0)],
                                 "date_id int, channel string, clicks long, unit_cost double")
    pool.write.parquet(str(tmp_path / "pool"))
    served = attribute_capacity(orders, spark.read.parquet(str(tmp_path / "pool")), 0.1, 0.1, 0.9, 7)
    assert len(served.collect()) == 3000
    joins = [line for line in served._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "_k#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_csv_files_load_to_the_byte(spark, tmp_path):
    # made-up rows with everything that a CSV file has to quote
    (tmp_path / "a.csv").write_bytes('﻿product_category_name,product_category_name_english\r\n'
                                     '"a, ""b""\r\nc\nd",  Été 🤖 \r\n"",NA\r\n'.encode())
    (tmp_path / "b.csv").write_bytes(b"product_category_name,product_category_name_english\nback\\slash,x\n")
    (tmp_path / "c.csv").write_bytes(b"product_category_name,english\nx,y\n")
    files = [str(tmp_path / f"{n}.csv") for n in "abcd"]
    store = Store(spark, str(tmp_path / "store"))
    for _ in range(2):
        report = ingest_csv(spark, {"category_translation": files}, store)
        assert [r["status"] for r in report.collect()] == ["loaded", "loaded", "failed", "failed"]
        table = store.read("raw", "category_translation")
        assert table.schema.names == SCHEMAS["category_translation"].names
        assert {tuple(r) for r in table.collect()} == {('a, "b"\r\nc\nd', "  Été 🤖 "), (None, "NA"), ("back\\slash", "x")}
