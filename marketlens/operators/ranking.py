"""Ranking inside groups that may be very large.

A plain ``row_number().over(Window.partitionBy(group))`` sends a whole group to one
task. When one group (a peak shopping day, say) holds a large share of all rows that
task becomes the straggler of the job. ``rank_in_group`` splits every group by a
prefix of the (string) order key: the prefix order agrees with the full key order, so
a row's rank is the number of rows in lower-prefix buckets of its group plus its rank
inside its own bucket. The bucket counts form a small table (groups × buckets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ScratchTables


def rank_in_group(df: DataFrame, group: list[str], order: str | list[str], out: str = "rank",
                  prefix_chars: int = 2, bucket: Column | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within ``group`` by ascending ``order``.

    ``bucket`` must be non-decreasing in the order key; by default it is the first
    ``prefix_chars`` characters of a single string ``order`` column. Ties are broken
    arbitrarily but consistently. Correct for any data; the work is spread across
    buckets when the bucket values vary.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    b = "_rank_bucket"
    if bucket is None:
        bucket = F.substring(F.col(order_cols[0]), 1, prefix_chars)
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, b, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(*group, b).orderBy(*order_cols)
    local = with_b.withColumn("_rn", F.row_number().over(w_in))
    ranked = local.join(offsets, [*group, b])
    return ranked.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop(b, "_rn", "_offset")


def score_cuts(df: DataFrame, value: str, scratch: ScratchTables, scores: int = 5) -> list:
    """The least values that earn a score of 2, 3, … up to ``scores``, where n rows are scored by
    1 + floor(scores × rows with a lesser value / n).

    The distinct values are sorted by range over many tasks and written. Each range is then
    counted on its own, and ranges are joined by one total each, so no task sees the whole
    column and equal values always share a score. Fewer cuts come back where a value is so
    common that scores are skipped: a cut then appears twice. Null values are left out.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n"))
    counted = scratch.keep(counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("part").agg(F.sum("n").alias("total"))
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    lesser = counted.withColumn("below", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(totals), "part")
    everyone = df.where(F.col(value).isNotNull()).count()
    share = (F.col("below") + F.col("earlier")) * scores
    row = lesser.agg(*[F.min(F.when(share >= k * everyone, F.col("v"))).alias(f"c{k}") for k in range(1, scores)]).first()
    return [c for c in row if c is not None]


def score(value: Column, cuts: list) -> Column:
    """The score of a value from the cuts of ``score_cuts``."""
    return sum(((value >= F.lit(c)).cast("int") for c in cuts), F.lit(1))


def exact_medians(df: DataFrame, columns: list[str], by: str | None = None, parts: int = 32) -> DataFrame:
    """The exact, interpolated median of each column, in one row for each value of ``by`` or one in all.

    Equal values are counted first. Approximate quantiles then cut each column into parts of
    about equal size, which are sorted on their own and joined by their totals, so that no task
    or buffer holds the values of a whole group. Null values don't count; a group without others
    has a null median, a group of nulls in ``by`` its own row.
    """
    group = F.col(by) if by else F.lit(0)
    cells = df.select(group.alias("g"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])).alias("x")).select("g", "x.*")
    known = cells.where("v is not null")
    levels = [i / parts for i in range(1, parts)]
    cuts = known.groupBy("c").agg(F.percentile_approx("v", levels, 20 * parts).alias("cuts"))  # one row for each column
    counted = known.groupBy("g", "c", "v").agg(F.count("*").alias("n")).join(F.broadcast(cuts), "c")
    counted = counted.withColumn("part", F.size(F.filter("cuts", lambda x: x < F.col("v")))).drop("cuts")
    totals = counted.groupBy("g", "c", "part").agg(F.sum("n").alias("total"))
    group_rows = Window.partitionBy("g", "c")
    before = group_rows.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("g").alias("_g"), F.col("c").alias("_c"), F.col("part").alias("_part"),
                           F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"), F.sum("total").over(group_rows).alias("all"))
    same = F.col("g").eqNullSafe(F.col("_g")) & (F.col("c") == F.col("_c")) & (F.col("part") == F.col("_part"))
    inside = Window.partitionBy("g", "c", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(inside), F.lit(0))
    placed = counted.withColumn("first", first).join(totals, same).withColumn("first", F.col("first") + F.col("earlier"))

    def holds(place: str) -> Column:
        return F.expr(f"{place} >= first and {place} < first + n").cast("int")

    half = placed.select("g", "c", (F.col("v") * (holds("(all - 1) div 2") + holds("all div 2")) / 2).alias("half"))
    names = [F.sum(F.when(F.col("c") == i, F.col("half"))).alias(c) for i, c in enumerate(columns)]
    return half.groupBy("g").agg(*names).withColumnRenamed("g", by) if by else half.agg(*names)
