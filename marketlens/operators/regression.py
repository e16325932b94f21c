"""Least squares with a penalty on the effects, from sums that tasks add up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardised(df: DataFrame, series: str, value: str) -> DataFrame:
    """Add ``x``: the value less its series' mean, by its population deviation, and the columns ``total`` and ``spread``.

    In a series that never changes, ``x`` and ``spread`` are 0.
    """
    stats = df.groupBy(series).agg(F.avg(value).alias("_mean"), F.sum(value).alias("total"), F.when(
        F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0).alias("spread"))
    x = F.when(F.col("spread") > 0, (F.col(value) - F.col("_mean")) / F.col("spread")).otherwise(0.0)
    return df.join(stats, series).withColumn("x", x).drop("_mean")


def penalised_effects(df: DataFrame, series: str, step: str, x: str, y: str, penalty: float = 1.0) -> dict[str, float]:
    """The effect of each series on ``y``: least squares with ``penalty`` × the sum of squared effects added.

    ``df`` has one row for each series and step. Every series has a mean of 0, so the intercept,
    which isn't penalised, is the mean of ``y``. Only sums of products reach the driver: one for
    each pair of series and one for each series.
    """
    other = df.select(F.col(step).alias("_step"), F.col(series).alias("_other"), F.col(x).alias("_x"))
    pairs = df.join(other, F.col(step) == F.col("_step")).groupBy(F.col(series).alias("a"), F.col("_other").alias("b"))
    products = pairs.agg(F.sum(F.col(x) * F.col("_x")).alias("s")).collect()
    mean = df.agg(F.avg(y)).first()[0]
    targets = df.groupBy(F.col(series).alias("a")).agg(F.sum(F.col(x) * (F.col(y) - F.lit(mean))).alias("s")).collect()
    names = sorted(r["a"] for r in targets)
    at = {n: i for i, n in enumerate(names)}
    gram, aim = np.eye(len(names)) * penalty, np.zeros(len(names))
    for r in products:
        gram[at[r["a"]], at[r["b"]]] += r["s"]
    for r in targets:
        aim[at[r["a"]]] = r["s"]
    return dict(zip(names, np.linalg.solve(gram, aim).tolist())) if names else {}
