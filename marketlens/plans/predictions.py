"""Jobs that learn from history: what advertising brings or could bring, which orders will be late, and what sellers will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import budgets as B
from marketlens.operators import delivery_risk as R
from marketlens.operators import demand as D
from marketlens.operators import marketing as M
from marketlens.operators.regression import penalised_effects, standardised
from marketlens.plans.core import Marketplace
from marketlens.sources.store import Store

RISK_SPLIT = dt.date(2018, 5, 1)
#: The Monday on which the first forecast week begins.
FORECAST_START = dt.date(2018, 8, 20)
FORECAST_WEEKS = 8


def marketing_budget_plan(spark: SparkSession, root: str) -> DataFrame:
    """Publish how each month's advertising money, split differently, would have bought the most clicks.

    Spend and clicks are those of a mean day of the month, kept up.
    """
    mp = Marketplace(spark, root)
    days = mp.marketing.withColumn("month_id", F.expr("date_id div 100").cast("int"))
    spend = days.groupBy("month_id", "channel").agg((F.sum("spend").cast("double") / F.count("*")).alias("spend"))
    out = Store.for_sources(spark, root).write(B.best_split(spend, mp.src.channel_params, "month_id"), "dwh", "marketing_budget_plan")
    mp.release()
    return out


def marketing_mix_model(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, how many orders its carried-over exposure explains, next to those attributed to it.

    A regression of each day's orders on the channels' exposure. It doesn't look at attribution,
    so the two figures check each other.
    """
    mp = Marketplace(spark, root)
    stock = M.adstock_carryover(spark, mp.src.ad_spend, mp.src.channel_params)
    orders = mp.fact_orders.groupBy("date_id").agg(F.count_distinct("order_id").alias("y"))
    days = mp.keep(standardised(stock, "channel", "ad_stock").join(orders, "date_id", "left").na.fill(0, ["y"]))
    effects = spark.createDataFrame(list(penalised_effects(days, "channel", "date_id", "x", "y").items()), "channel string, effect double")
    won = mp.attributed.groupBy(F.col("marketing_channel").alias("channel")).agg(F.count("*").alias("attributed_orders"))
    rows = days.groupBy("channel").agg(F.first("total").alias("total"), F.first("spread").alias("spread"))
    out = rows.join(effects, "channel").join(won, "channel", "left").select(
        "channel", "effect", F.when(F.col("spread") > 0, F.col("effect") * F.col("total") / F.col("spread")).otherwise(0.0)
        .alias("modelled_orders"), F.coalesce("attributed_orders", F.lit(0)).alias("attributed_orders"))
    out = Store.for_sources(spark, root).write(out, "dwh", "marketing_mix")
    mp.release()
    return out


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """The risk of late arrival for every order placed since ``RISK_SPLIT``, learned from deliveries before.

    Saves the fitted model for orders to come. ``dwh.late_delivery_risk_error`` says where it is
    and how large its error is on orders whose outcome is known.
    """
    mp, store = Marketplace(spark, root), Store.for_sources(spark, root)
    src = mp.src
    rows = mp.keep(R.features(src.shop_orders, src.order_items, src.shop_products, src.shop_sellers, src.shop_customers))
    model = R.fit(rows, RISK_SPLIT)
    path = store.new_path("models", "late_delivery_risk")
    if model is not None:
        model.save(path)
    scored = R.late_risk(rows.where(F.col("purchase_date") >= F.lit(RISK_SPLIT)), model)
    out = store.write(scored.select("order_id", "purchase_date", "late_risk", "was_late"), "dwh", "late_delivery_risk")
    store.write(R.risk_error(out).withColumn("model", F.lit(path if model else None)), "dwh", "late_delivery_risk_error")
    mp.release()
    return out


def seller_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Publish the item lines that each seller should expect to sell in each of the weeks from ``FORECAST_START`` on.

    Sellers stock up and carriers are booked by it. Only earlier sales set the forecast.
    ``dwh.seller_demand_forecast_error`` compares its error with that of repeating the last known week.
    """
    mp, store = Marketplace(spark, root), Store.for_sources(spark, root)
    weekly = mp.keep(D.weekly_sales(mp.order_lines, FORECAST_START))
    history = mp.keep(D.sales_history(weekly, FORECAST_WEEKS))
    forecast = mp.keep(D.sales_forecast(weekly, history, D.best_span(history, FORECAST_WEEKS), FORECAST_WEEKS, FORECAST_START))
    out = store.write(forecast.drop("last_week"), "dwh", "seller_demand_forecast")
    store.write(D.forecast_error(forecast), "dwh", "seller_demand_forecast_error")
    mp.release()
    return out
