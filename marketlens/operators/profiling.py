"""Data profiling and repair of the product dimension.

Profiles are aggregates that reduce before any shuffle (value counts, coverage,
quantiles, histograms). Ranking happens on the reduced tables, and top-k reports use
``orderBy().limit()``, which Spark runs as a per-partition top-k merged at the end.
Missing product data is repaired with medians and with MLlib random forests, which
train distributed over the partitions of the product table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import exact_medians
from marketlens.operators.text import reference_points
from marketlens.session import ScratchTables

DIMENSIONS = ("product_length_cm", "product_height_cm", "product_width_cm")
MEASURES = ("product_weight_g", *DIMENSIONS)

#: Training rows of a forest that one task holds.
FOREST_ROWS = 25_000


def flag_bad_category(products: DataFrame) -> DataFrame:
    """is_bad_category: category null, empty, only white space, or exactly 'Unknown'."""
    c = F.col("category")
    bad = c.isNull() | c.rlike(r"^\s*$") | (c == "Unknown")
    return products.select("product_id", "category", F.coalesce(bad, F.lit(True)).alias("is_bad_category"))


def missing_measures(products: DataFrame, columns=MEASURES) -> DataFrame:
    """Rows where any listed measure is null or 0."""
    cond = None
    for c in columns:
        term = F.col(c).isNull() | (F.col(c) == 0)
        cond = term if cond is None else cond | term
    return products.where(cond).select("product_id", *columns)


def encode_labels(df: DataFrame, column: str, out: str = "label") -> DataFrame:
    """Distinct non-null values of ``column`` with dense codes 0..k-1 in binary string order.

    Works on the distinct values only, so the ranking window sees one row per value.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    w = Window.orderBy(column)
    return values.select(column, (F.row_number().over(w) - 1).cast("int").alias(out))


def decode_labels(df: DataFrame, codes: DataFrame, label: str = "label", column: str = "category") -> DataFrame:
    """Map integer codes back to their values with the code table from ``encode_labels``."""
    return df.join(F.broadcast(codes.select(label, column)), label, "left")


def value_counts(df: DataFrame, column: str, count_name: str = "count", top: int | None = None,
                 share_of_non_null: bool = False) -> DataFrame:
    """Count and share of each distinct value, rank 1 for the most frequent (ties by value).

    Nulls are not values and are left out of the counts; ``share_of_non_null`` chooses
    whether the share divides by non-null rows or by all rows.
    """
    total = df.agg((F.count(column) if share_of_non_null else F.count(F.lit(1))).alias("_total"))
    g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc()]
    if top is not None:
        g = g.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.crossJoin(total).select(
        column, count_name, (F.col(count_name) / F.col("_total")).alias("share"), "rank")


def coverage(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fraction of non-null values per column, one row per column (empty strings count)."""
    cols = columns or df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(f"_c{i}") / F.col("_n")).alias("coverage"))
        for i, c in enumerate(cols)]))
    return row.select(stacked.alias("s")).select("s.column_name", "s.coverage")


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of one column."""
    c = F.col(column)
    row = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                 F.min(c).alias("min"), F.max(c).alias("max"))
    n = df.where(c.isNotNull()).count()
    if n:
        row = row.crossJoin(F.broadcast(reference_points(df, column, [0.25, 0.5, 0.75], n)))
    else:
        row = row.withColumn("_pts", F.lit(None).cast("array<double>"))
    return row.select("n", "mean", "stddev", "min", *[F.col("_pts")[i].alias(q) for i, q in
                                                      enumerate(("q25", "q50", "q75"))], "max")


def histogram(spark, df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; every bin present, the max in the last."""
    c = F.col(column)
    bounds = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    vals = df.where(c.isNotNull()).select(c.alias("v")).crossJoin(F.broadcast(bounds))
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def approx_quantiles(df: DataFrame, by: str, column: str, levels=(0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (Greenwald-Khanna sketches).

    Relative rank error is at most 1 / accuracy; each quantile is a value that occurs.
    """
    q = F.percentile_approx(column, list(levels), accuracy)
    names = [f"p{int(round(p * 100))}" for p in levels]
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return g.select(by, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# Repair -------------------------------------------------------------------------


def impute_median(df: DataFrame, columns=DIMENSIONS, by: str | None = "category",
                  scratch: ScratchTables | None = None) -> DataFrame:
    """Fill nulls with the group median, then with the overall median of the partly filled column.

    Medians are exact (interpolated), see ``exact_medians``. The group table has one row per group
    and is joined back by key; the overall medians are one row. With ``scratch``, the partly filled
    columns are written there, since the overall medians read them several times.
    """
    columns = list(columns)
    out = df
    if by is not None:
        med = exact_medians(df, columns, by).withColumnsRenamed({c: f"_m_{c}" for c in columns})
        out = out.join(med, by, "left").withColumns(
            {c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in columns}).drop(*[f"_m_{c}" for c in columns])
        out = scratch.keep(out) if scratch else out
    overall = exact_medians(out, columns).withColumnsRenamed({c: f"_g_{c}" for c in columns})
    out = out.crossJoin(F.broadcast(overall)).withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_g_{c}")) for c in columns}).drop(*[f"_g_{c}" for c in columns])
    return out


def add_volume(df: DataFrame) -> DataFrame:
    return df.withColumn("volume_cm3", F.col("product_length_cm") * F.col("product_height_cm")
                         * F.col("product_width_cm"))


def spread_training(train: DataFrame) -> DataFrame:
    """Deal the rows that a forest learns from out to tasks of some ``FOREST_ROWS`` rows each.

    They are few bytes but much work: by size alone, Spark would leave them all to one task.
    """
    tasks = -(-train.count() // FOREST_ROWS)
    return train.repartition(tasks, "product_id") if tasks > 1 else train


def impute_weight(products: DataFrame, seed: int = 42, trees: int = 100, depth: int = 10) -> DataFrame:
    """Predict null or non-positive weights from volume and the encoded category.

    A regression forest (``trees`` trees, depth ``depth``) is trained on products with a
    known positive weight; nothing is trained when no weight is missing.
    """
    missing = (F.col("product_weight_g").isNull()) | (F.col("product_weight_g") <= 0)
    if not products.where(missing).limit(1).collect():
        return products
    codes = encode_labels(products, "category", "_cat")
    p = products.join(F.broadcast(codes), "category", "left").withColumn(
        "_cat", F.coalesce(F.col("_cat"), F.lit(-1)).cast("double"))
    p = p.withColumn("_vol", F.coalesce(F.col("volume_cm3"), F.lit(0.0)))
    asm = VectorAssembler(inputCols=["_vol", "_cat"], outputCol="_features", handleInvalid="keep")
    train = asm.transform(p.where(~missing))
    model = RandomForestRegressor(featuresCol="_features", labelCol="product_weight_g", numTrees=trees,
                                  maxDepth=depth, seed=seed, predictionCol="_pred").fit(spread_training(train))
    scored = model.transform(asm.transform(p))
    return scored.withColumn(
        "product_weight_g", F.when(missing, F.col("_pred")).otherwise(F.col("product_weight_g"))
    ).drop("_cat", "_vol", "_features", "_pred")


def impute_category(products: DataFrame, seed: int = 42, trees: int = 100, depth: int = 30) -> DataFrame:
    """Predict null or 'Unknown' categories from weight and volume with a classification forest.

    Features use overall medians where a weight or volume is still missing. The forest
    only predicts categories present in its training rows. Adds ``reclassified``.
    """
    unknown = F.col("category").isNull() | (F.col("category") == "Unknown")
    if not products.where(unknown).limit(1).collect():
        return products.withColumn("reclassified", F.lit(False))
    med = exact_medians(products, ["product_weight_g", "volume_cm3"]).toDF("_mw", "_mv")
    p = products.crossJoin(F.broadcast(med)).withColumns({
        "_w": F.coalesce(F.col("product_weight_g"), F.col("_mw"), F.lit(0.0)),
        "_v": F.coalesce(F.col("volume_cm3"), F.col("_mv"), F.lit(0.0)),
    })
    train = spread_training(p.where(~unknown))
    indexer = StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc")
    asm = VectorAssembler(inputCols=["_w", "_v"], outputCol="_features")
    rf = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=depth,
                                seed=seed, predictionCol="_pred", maxBins=32)
    model = Pipeline(stages=[indexer, asm, rf]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="_pred", outputCol="_pred_cat", labels=labels)
    scored = back.transform(model.stages[2].transform(asm.transform(p.where(unknown))))
    named = scored.withColumn("category", F.col("_pred_cat")).select(*products.columns, F.lit(True).alias("reclassified"))
    return products.where(~unknown).withColumn("reclassified", F.lit(False)).unionByName(named)


def repair_products(dim: DataFrame, seed: int = 42, scratch: ScratchTables | None = None) -> DataFrame:
    """Median-fill sizes, add volume, predict missing weights, then unknown categories.

    Every step reads the one before many times. With ``scratch``, each is written there once
    instead of being computed anew for every reader.
    """
    keep = scratch.keep if scratch else lambda df: df
    step1 = keep(add_volume(impute_median(dim, scratch=scratch)))
    step2 = keep(impute_weight(step1, seed=seed))
    return impute_category(step2, seed=seed)
