"""Reading drifted sources, loading faulty CSV files, and replacing, appending to and clustering what is written."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketlens.operators import attribution
from marketlens.operators.profiling import decode_labels, encode_labels
from marketlens.operators.ranking import exact_medians
from marketlens.operators.warehouse import dim_date, timeline
from marketlens.sources.csv_files import ingest_csv
from marketlens.sources.store import Store
from marketlens.sources.tables import read_source
from marketlens.streaming import jobs


def test_a_renamed_column_in_any_file_is_an_error(spark, small, tmp_path):
    good = spark.read.parquet(os.path.join(small, "shop_orders.parquet"))
    folder = str(tmp_path / "shop_orders.parquet")
    good.coalesce(1).write.parquet(folder)
    assert read_source(spark, str(tmp_path), "shop_orders").count() == good.count()
    good.coalesce(1).withColumnRenamed("order_status", "status").write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="order_status"):
        read_source(spark, str(tmp_path), "shop_orders")
    with pytest.raises(ValueError, match="order_status"):
        jobs.run_orders_stream(spark, str(tmp_path), Store(spark, str(tmp_path / "out")))


def test_a_bad_value_fails_its_file_only(spark, tmp_path):
    # made-up rows, one of which has a letter where a number belongs
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    for name, value in (("a", "1.5"), ("b", "abc"), ("c", "2.5")):
        (tmp_path / f"{name}.csv").write_text(f"{header}{name},1,voucher,1,{value}\n")
    (tmp_path / "t.csv").write_text("product_category_name,product_category_name_english\nx,y\n")
    store = Store(spark, str(tmp_path / "store"))
    files = {"order_payments": [str(tmp_path / f"{n}.csv") for n in "abc"], "category_translation": [str(tmp_path / "t.csv")]}
    report = {os.path.basename(r["file"]): r["status"] for r in ingest_csv(spark, files, store).collect()}
    assert report == {"a.csv": "loaded", "b.csv": "failed", "c.csv": "loaded", "t.csv": "loaded"}
    assert {r[0] for r in store.read("raw", "order_payments").select("payment_value").collect()} == {1.5, 2.5}
    assert store.read("raw", "category_translation").count() == 1


def test_rows_are_cast_appended_and_clustered(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    days = spark.range(0, 20_000, 1, 16).select((F.col("id") % 50).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    schema = StructType([StructField("day", IntegerType()), StructField("x", StringType())])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        store.write(days, "t", "days", cluster_by="day", schema=schema)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    table = store.read("t", "days")
    files = table.select("day", F.input_file_name()).distinct().groupBy("day").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    assert table.schema["day"].dataType == IntegerType() and files <= 2 < 5 < len(table.inputFiles())
    assert store.append(days.limit(10), "t", "days").count() == 20_010
    assert store.append(days, "t", "new").count() == 20_000


def test_medians_equal_a_full_sort(spark):
    rows = [("a", float(i % 7), float(i)) for i in range(101)] + [("b", 2.0, None), ("b", 5.0, None), (None, 1.0, 1.0), ("a", None, 3.5)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    for parts in (2, 32):
        got = {r["g"]: (r["x"], r["y"]) for r in exact_medians(df, ["x", "y"], "g", parts).collect()}
        values = {g: [[r[c] for r in rows if r[0] == g and r[c] is not None] for c in (1, 2)] for g in ("a", "b", None)}
        assert got == {g: tuple(statistics.median(v) if v else None for v in vs) for g, vs in values.items()}
        assert tuple(exact_medians(df, ["x"], None, parts).first()) == (statistics.median([r[1] for r in rows if r[1] is not None]),)
    assert tuple(exact_medians(df.limit(0), ["x"]).first()) == (None,)


def test_a_large_days_clicks_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(attribution, "CLICK_BLOCK", 100)
    made = []
    plain = attribution.running_sum_in_blocks

    def seen(df, *rest):
        made.append(df.select(F.spark_partition_id().alias("p")).distinct().count())
        return plain(df, *rest)

    monkeypatch.setattr(attribution, "running_sum_in_blocks", seen)
    orders = spark.range(5000).select(F.format_string("%08d", "id").alias("order_id"), F.lit(20200101).alias("date_id"))
    pool = spark.createDataFrame([(20200101, "A", 9000, 1.0)], "date_id int, channel string, clicks long, unit_cost double")
    attribution.attribute_capacity(orders, pool, 0.1, 0.1, 0.9, 7)
    assert made[0] > 4


def test_labels_map_back_and_timelines_are_inclusive(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "category string")
    codes = encode_labels(df, "category")
    coded = df.join(codes, "category", "left").select("label")
    assert sorted(str(r["category"]) for r in decode_labels(coded, codes).collect()) == ["None", "a", "b", "b"]
    days = dim_date(spark)
    first = days.agg(F.min("date")).first()[0]
    last = days.agg(F.date_add(F.min("date"), 9)).first()[0]
    assert timeline(days, first, last).count() == 10
