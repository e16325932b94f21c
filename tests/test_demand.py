"""Seller forecasts: hand-worked history, a plain search for the best span, and what later orders may not change."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import demand as D
from marketlens.plans import predictions
from marketlens.sources.store import Store

START = dt.date(2018, 8, 20)


def sold(spark, weeks):
    """Order lines from (seller, week, lines)."""
    rows = [(s, dt.datetime(2018, 8, 20, 23) + dt.timedelta(days=7 * w + 6 * (i % 2))) for s, w, n in weeks for i in range(n)]
    return spark.createDataFrame(rows, "seller_id string, order_purchase_timestamp timestamp_ntz")


def test_weeks_begin_on_mondays(spark):
    weekly = D.weekly_sales(sold(spark, [("a", -1, 2), ("a", 0, 3), ("a", -4, 1), ("late", 1, 1)]), START)
    assert {tuple(r) for r in weekly.collect()} == {("a", -1, 2), ("a", 0, 3), ("a", -4, 1), ("late", 1, 1)}
    got = D.sales_history(weekly, 2).orderBy("week").select("seller_id", "week", "mean1", "mean2", "mean8", "next").collect()
    assert [tuple(r) for r in got] == [("a", -4, 1, 1, 1, [0, 0]), ("a", -3, 0, 0.5, 0.5, [0, 2]), ("a", -2, 0, 0, 1 / 3, [2]), ("a", -1, 2, 1, 0.75, [])]


@pytest.mark.parametrize("swing, want", [(0, 26), (30, 1)])
def test_the_span_with_the_least_error_is_chosen(spark, swing, want):
    rnd = np.random.default_rng(2)
    sales = np.array([rnd.poisson(5 + s + swing * (1 + np.arange(40) // 10 % 2 * 3)) for s in range(6)])  # steady, or in steps of ten weeks
    weekly = spark.createDataFrame([(f"s{s}", w - 40, int(n)) for s, row in enumerate(sales) for w, n in enumerate(row)],
                                   "seller_id string, week int, sold long")
    errors = {n: sum(((sales[:, max(0, t - n):t].mean(1) - sales[:, t + h]) ** 2).sum() for t in range(40 - 2 - D.CHECKED + 1, 39) for h in (0, 1))
              for n in D.SPANS}
    history = D.sales_history(weekly, 2)
    assert D.best_span(history, 2) == D.best_span(history.repartition(7), 2) == min(errors, key=errors.get)
    assert (D.best_span(history, 2) >= 13) == (want >= 13)


def test_a_short_history_still_gives_a_forecast(spark):
    weekly = D.weekly_sales(sold(spark, [("a", -1, 13), ("a", 1, 2), ("new", 0, 5)]), START)
    history = D.sales_history(weekly, 2)
    got = D.sales_forecast(weekly, history, D.best_span(history, 2), 2, START).orderBy("week_start").collect()
    assert [tuple(r) for r in got] == [("a", START, 13.0, 0, 13), ("a", START + dt.timedelta(7), 13.0, 2, 13)]


def test_later_orders_leave_the_forecast_unchanged(spark, small):
    lines = predictions.Marketplace(spark, small).order_lines.select("seller_id", "order_purchase_timestamp")

    def forecast(lines):
        weekly = D.weekly_sales(lines, START)
        history = D.sales_history(weekly, 8)
        rows = D.sales_forecast(weekly, history, D.best_span(history, 8), 8, START)
        return {(r["seller_id"], r["week_start"]): r["forecast_lines"] for r in rows.collect()}

    before = forecast(lines)
    later = F.col("order_purchase_timestamp") >= F.lit(START)
    assert before == forecast(lines.where(~later)) == forecast(lines.union(lines.where(later)).union(sold(spark, [("new", 2, 9)])))
    assert before and min(before.values()) >= 0


def test_forecasts_beat_the_last_known_week(spark, small):
    folder = os.path.join(os.path.dirname(small), "sf0.1")
    got = predictions.seller_demand_forecast(spark, folder)
    error = Store.for_sources(spark, folder).read("dwh", "seller_demand_forecast_error").first()
    assert error["seller_weeks"] == got.count() == 8 * got.select("seller_id").distinct().count()
    assert error["squared_error"] < error["squared_error_of_last_week"]
