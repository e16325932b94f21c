"""The risk that an order arrives too late, from what is known when it is placed.

Features are the promised time, the basket, the distance between the parties and how often
earlier deliveries of the same seller and to the same state were late. "Earlier" means delivered
before the day of the purchase, so no feature of an order depends on its own outcome or on
anything that happened after it was placed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import parse_ts, whole_days
from marketlens.operators.finance import SLA_GRACE_DAYS

FEATURES = ("promised_days", "weekend", "hour", "items", "freight", "price", "weight", "same_state", "seller_late", "state_late")
#: Late share taken for a seller or state without a history, and how many deliveries it weighs.
PRIOR_LATE, PRIOR_DELIVERIES = 0.05, 50


def outcomes(orders: DataFrame) -> DataFrame:
    """Orders with their times parsed and ``was_late``, null while there is no delivery."""
    o = orders.select("order_id", "customer_id", "order_status", parse_ts("order_purchase_timestamp").alias("purchased"),
                      parse_ts("order_delivered_customer_date").alias("delivered"),
                      parse_ts("order_estimated_delivery_date").alias("estimate"))
    late = whole_days(F.col("purchased"), F.col("delivered")) > whole_days(F.col("purchased"), F.col("estimate")) + SLA_GRACE_DAYS
    return o.withColumn("was_late", F.when((F.col("order_status") == "delivered") & F.col("delivered").isNotNull(), late))


def late_history(orders: DataFrame, key: str, out: str) -> DataFrame:
    """Per ``key`` and purchase day, the late share of the key's deliveries before that day, drawn towards ``PRIOR_LATE``.

    Deliveries are counted by day before they are added up, so a key's history has at most one row a day.
    """
    known = orders.where("was_late is not null and delivered >= purchased").groupBy(key, F.to_date("delivered").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("was_late").cast("long")).alias("late"))
    asked = orders.select(key, F.to_date("purchased").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("late")).distinct()
    days = known.union(asked).groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n, late = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "late"))
    return days.select(key, F.col("day").alias("purchase_date"),
                       ((late + PRIOR_LATE * PRIOR_DELIVERIES) / (n + PRIOR_DELIVERIES)).alias(out))


def features(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: ``purchase_date``, ``FEATURES`` and its outcome. Orders without lines have an empty basket."""
    basket = (items.join(products.select("product_id", "product_weight_g"), "product_id", "left").groupBy("order_id").agg(
        F.count("*").alias("items"), F.sum("freight_value").alias("freight"), F.sum("price").alias("price"),
        F.sum("product_weight_g").alias("weight"), F.min_by("seller_id", F.struct("order_item_id", "seller_id")).alias("seller_id")))
    o = (outcomes(orders).join(basket, "order_id", "left").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
         .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
         .withColumn("purchase_date", F.to_date("purchased")))
    for key, out in (("seller_id", "seller_late"), ("customer_state", "state_late")):
        o = o.join(late_history(o.where(F.col(key).isNotNull()), key, out), [key, "purchase_date"], "left")
    values = {"promised_days": whole_days(F.col("purchased"), F.col("estimate")), "weekend": F.weekday("purchase_date") >= 5,
              "hour": F.hour("purchased"), "same_state": F.col("seller_state") == F.col("customer_state")}
    default = {"seller_late": PRIOR_LATE, "state_late": PRIOR_LATE}
    return o.select("order_id", "purchase_date", "purchased", "delivered", "was_late", *[
        F.coalesce(values.get(f, F.col(f)).cast("double"), F.lit(default.get(f, 0.0))).alias(f) for f in FEATURES])


def fit(rows: DataFrame, before: dt.date) -> PipelineModel | None:
    """Learn from orders delivered, and so also placed, before a date; None if these don't hold both outcomes."""
    known = rows.where((F.col("delivered") < F.lit(before)) & (F.col("purchase_date") < F.lit(before)) & F.col("was_late").isNotNull())
    known = known.withColumn("label", F.col("was_late").cast("double"))
    if known.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(regParam=1e-4, maxIter=50)]).fit(known)


def late_risk(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``late_risk``, the probability that an order comes late; ``PRIOR_LATE`` for all without a model."""
    if model is None:
        return rows.withColumn("late_risk", F.lit(PRIOR_LATE))
    return (model.transform(rows).withColumn("late_risk", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def risk_error(scored: DataFrame) -> DataFrame:
    """One row: orders with a known outcome, their late share, and the mean squared error of their risks."""
    late = F.col("was_late").cast("double")
    return scored.where("was_late is not null").agg(
        F.count("*").alias("orders"), F.avg(late).alias("late_share"), F.avg((F.col("late_risk") - late) ** 2).alias("squared_error"))
