"""Split ranking inside large groups equals a plain per-group row number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import rank_in_group


def test_prefix_split_rank_matches_row_number(spark):
    # Built rows: one hot group with most rows, short and empty keys among them.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise((F.col("id") % 5).cast("int")).alias("g"),
        F.when(F.col("id") == 7, F.lit("")).when(F.col("id") == 8, F.lit("a"))
        .otherwise(F.md5(F.col("id").cast("string"))).alias("k"))
    got = rank_in_group(df, ["g"], "k").select("g", "k", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_numeric_bucket_rank_matches_row_number(spark):
    df = spark.range(2000).select(F.lit(1).alias("g"), (F.rand(5) * F.rand(6) * 1000).alias("t"), F.col("id"))
    bucket = F.floor(F.log2(F.col("t") + 1e-9) * 16).cast("long")
    got = rank_in_group(df, ["g"], ["t", "id"], bucket=bucket).select("id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("id", "rank").collect()))
