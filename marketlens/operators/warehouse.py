"""Star-schema modelling: dimensions, item-grain facts and their derived views.

All operators are projections, filters and equi-joins that Catalyst plans on its own:
dimension lookups become broadcast hash joins when the dimension is small, sort-merge
joins otherwise, and the order fact is never fanned out by joining items to items.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import date_id, money_sum, parse_ts

CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2023, 12, 31)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product; ``category`` is the English name, else the source name, else 'Unknown'.

    The match is exact (case, accents and spaces count). The translation table is a
    small lookup, so the join is a left join Catalyst can broadcast.
    """
    t = translation.select(
        F.col("product_category_name").alias("_tname"),
        F.col("product_category_name_english").alias("_english"),
    )
    p = products.alias("p")
    return (
        p.join(t, F.col("p.product_category_name") == F.col("_tname"), "left")
        .select(
            "product_id",
            F.coalesce("_english", "product_category_name", F.lit("Unknown")).alias("category"),
            "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        )
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    )


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END) -> DataFrame:
    """Inclusive calendar with date_id, year, month, quarter, English day name and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    return days.select(
        "date",
        date_id("date").alias("date_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_name"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item-grain order fact: orders inner-joined to their item lines on order_id.

    Repeated lines stay repeated; orders without lines and lines without an order drop
    out. Timestamps are parsed without zone, ``date_id`` is the purchase day.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status",
        parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"),
        parse_ts("order_approved_at").alias("order_approved_at"),
        parse_ts("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_ts("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    )
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    j = o.join(i, "order_id", "inner")
    return j.select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        date_id("order_purchase_timestamp").alias("date_id"),
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_value"),
        F.lit(None).cast("string").alias("marketing_channel"),
        F.lit(None).cast("decimal(18,2)").alias("acquisition_cost"),
        F.lit(None).cast("decimal(18,2)").alias("net_profit"),
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Review fact: line feeds in the message become spaces (CR stays); creation date parsed."""
    return reviews.select(
        "review_id", "order_id", "review_score", "review_comment_title",
        F.translate("review_comment_message", "\n", " ").alias("review_comment_message"),
        parse_ts("review_creation_date").alias("review_date"),
    )


def timeline(calendar: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Inclusive slice of the calendar."""
    return calendar.where(F.col("date").between(F.lit(start), F.lit(end)))


def order_rollup(fact: DataFrame, start_id: int = 20170101, end_id: int = 20180831) -> DataFrame:
    """Item lines rolled up to one row per order in a purchase-date window.

    seller_id and product_id are the greatest values over the order's lines (they may
    come from different lines); price and freight are summed over every line occurrence.
    The groupBy runs as a partial aggregate before the shuffle.
    """
    return (
        fact.where(F.col("date_id").between(start_id, end_id))
        .groupBy("order_id", "date_id")
        .agg(
            F.max("seller_id").alias("seller_id"),
            F.max("product_id").alias("product_id"),
            money_sum("price").alias("price"),
            money_sum("freight_value").alias("freight_value"),
            F.count(F.lit(1)).alias("items_count"),
        )
    )


def review_context(reviews: DataFrame, fact: DataFrame, products: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Reviews with product, category and customer location: one row per review row × item line."""
    lines = fact.select("order_id", "product_id", "customer_id")
    prods = products.select("product_id", "category")
    custs = customers.select("customer_id", "customer_state", "customer_city")
    return (
        reviews.select("review_id", "review_score", "review_comment_message", "order_id")
        .join(lines, "order_id")
        .join(prods, "product_id")
        .join(custs, "customer_id")
        .select("review_id", "review_score", "review_comment_message", "order_id", "product_id",
                "category", "customer_state", "customer_city")
    )


class DuplicateUpdateKey(ValueError):
    """An update table repeats a key, so the merge would be ambiguous."""


def check_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateUpdateKey`` if any key value occurs twice (a distributed check)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateUpdateKey(f"update key {keys} repeats, e.g. {dup[0].asDict()}")


def update_from(target: DataFrame, updates: DataFrame, key: str | list[str],
                columns: list[str], validate: bool = True) -> DataFrame:
    """Overwrite ``columns`` on target rows whose key has an update; other rows stay as they were.

    ``updates`` must be unique on the key (checked unless ``validate`` is False). This
    is a left join, so the target keeps its multiplicity and column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias("_matched"))
    if validate:
        check_unique(u, keys)
    j = target.join(u, keys, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in target.columns
    ]
    return j.select(*out)
