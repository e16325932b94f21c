"""Weekly sales forecasts: each seller's mean over as many past weeks as lately served best.

A mean over few weeks follows changes, one over many is steadier. Which is better depends on the
market, so the number of weeks is chosen by how well each would have forecast recent weeks. A seller
who hasn't sold for that long is averaged since the first sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of past weeks to choose from.
SPANS = (1, 2, 4, 8, 13, 26, 52)
#: Taken where no earlier forecast can be checked.
USUAL = 13
#: How many earlier forecasts, a week apart, are checked.
CHECKED = 13


def weekly_sales(lines: DataFrame, start: dt.date) -> DataFrame:
    """``seller_id``, ``week`` and ``sold`` lines. Week 0 begins on ``start``, -1 a week earlier; weeks without sales have no row."""
    week = F.floor(F.date_diff(F.to_date("order_purchase_timestamp"), F.lit(start)) / 7).cast("int")
    return lines.select("seller_id", week.alias("week")).where("week is not null").groupBy("seller_id", "week").agg(F.count("*").alias("sold"))


def sales_history(weekly: DataFrame, ahead: int) -> DataFrame:
    """One row per seller and week from the first sale to week -1, whose sales are known by then.

    ``mean1``, ``mean2`` and so on are the mean weekly lines of as many weeks up to this one, ``next``
    the lines of the following ``ahead`` weeks, fewer at the end.
    """
    past = weekly.where("week < 0")
    weeks = past.groupBy("seller_id").agg(F.min("week").alias("first"))
    weeks = weeks.select("seller_id", F.explode(F.sequence("first", F.lit(-1))).alias("week"))
    rows = weeks.join(past, ["seller_id", "week"], "left").na.fill(0, ["sold"])
    order = Window.partitionBy("seller_id").orderBy("week")
    return rows.select("seller_id", "week", *[F.avg("sold").over(order.rowsBetween(1 - n, 0)).alias(f"mean{n}") for n in SPANS],
                       F.collect_list("sold").over(order.rowsBetween(1, ahead)).alias("next"))


def best_span(history: DataFrame, ahead: int) -> int:
    """The number of past weeks whose mean had the least squared error in the latest forecasts that can be checked.

    Errors are summed as decimals, so the choice doesn't depend on how rows are spread over tasks.
    """
    checked = history.where(F.col("week").between(-ahead - CHECKED, -ahead - 1))
    errors = checked.select(F.explode("next").alias("sold"), *[f"mean{n}" for n in SPANS]).agg(
        *[F.sum(((F.col(f"mean{n}") - F.col("sold")) ** 2).cast("decimal(28,6)")) for n in SPANS]).first()
    return USUAL if errors[0] is None else min(zip(errors, SPANS))[1]


def sales_forecast(weekly: DataFrame, history: DataFrame, span: int, ahead: int, start: dt.date) -> DataFrame:
    """Per seller with a sale before ``start`` and each of ``ahead`` weeks from then on: the lines expected and sold.

    ``last_week`` holds the lines of the week before ``start``, as a forecast to compare with.
    """
    rows = history.where("week = -1").select("seller_id", F.col(f"mean{span}").alias("forecast_lines"), F.col("mean1").alias("last_week"),
                                             F.explode(F.sequence(F.lit(0), F.lit(ahead - 1))).alias("week"))
    rows = rows.join(weekly.where("week >= 0"), ["seller_id", "week"], "left")
    return rows.select("seller_id", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "forecast_lines",
                       F.coalesce("sold", F.lit(0)).alias("actual_lines"), "last_week")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: the mean squared error of the forecast, and that of repeating the last known week."""
    return forecast.agg(F.count("*").alias("seller_weeks"), *[
        F.avg((F.col(c) - F.col("actual_lines")) ** 2).alias(name)
        for c, name in (("forecast_lines", "squared_error"), ("last_week", "squared_error_of_last_week"))])
