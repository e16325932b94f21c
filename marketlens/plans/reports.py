"""Reporting and profiling jobs over the warehouse and the finance facts.

Each job takes ``(spark, source_root)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the source tables; the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import micro_units, whole_days
from marketlens.operators import finance as FI
from marketlens.operators import profiling as P
from marketlens.operators.attribution import ORGANIC
from marketlens.plans.core import (
    DIM_PRODUCTS_CTE,
    FACT_ORDERS_CTE,
    FINANCE_CTE,
    FINANCIALS_CTE,
    FULL_CHAIN,
    MARKETING_CTE,
    PNL_CTE,
    SELLER_SUBSCRIPTION_BILLING_SQL,
    Marketplace,
    _store,
    with_ctes,
)
from marketlens.session import ScratchTables


def monthly_waste(spark: SparkSession, root: str) -> DataFrame:
    """Per month: spend, spend wasted on days without matching acquisition cost, and its share."""
    pnl = Marketplace(spark, root).daily_pnl
    g = pnl.groupBy((F.col("date_id") / 100).cast("int").alias("month_id")).agg(
        F.sum("total_marketing_spend").alias("total_marketing_spend"),
        F.sum("marketing_waste").alias("marketing_waste"))
    return g.withColumn("waste_pct", F.try_divide(F.col("marketing_waste"), F.col("total_marketing_spend")) * 100)


def monthly_income_statement(spark: SparkSession, root: str) -> DataFrame:
    """What the marketplace earned each month from all its revenue, seller subscriptions included.

    All marketing spend is charged, so orders needn't be attributed first.
    """
    mp = Marketplace(spark, root)
    lines = mp.order_lines
    nobody = spark.createDataFrame([], "date_id int, channel string, unit_cac double")
    economics = FI.item_economics(lines, FI.commission_by_hash(mp.src.shop_sellers), nobody)
    return FI.income_statement(economics, mp.marketing, FI.seller_subscriptions(FI.seller_rolling_gmv(lines)))


def channel_roi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and channel: spend, attributed orders, acquisition cost, commission and contribution."""
    mp = Marketplace(spark, root)
    m = mp.marketing.withColumn("month_id", (F.col("date_id") / 100).cast("int"))
    months = m.select("month_id").distinct()
    channels = mp.src.channel_params.select("channel").unionByName(
        spark.range(1).select(F.lit(ORGANIC).alias("channel"))).distinct()
    grid = months.crossJoin(F.broadcast(channels))
    spend = m.groupBy("month_id", "channel").agg(F.sum("spend").cast("double").alias("spend"))
    fin = mp.financials.withColumn("month_id", (F.col("date_id") / 100).cast("int")).groupBy(
        "month_id", F.col("marketing_channel").alias("channel")).agg(
        F.count_distinct("order_id").alias("attributed_orders"),
        F.sum("acquisition_cost").alias("acquisition_cost"),
        F.sum("commission_revenue").alias("commission_revenue"),
        F.sum("net_contribution").alias("net_contribution"))
    j = grid.join(spend, ["month_id", "channel"], "left").join(fin, ["month_id", "channel"], "left")
    return j.select(
        "month_id", "channel", F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("attributed_orders", F.lit(0)).cast("long").alias("attributed_orders"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("acquisition_cost", "commission_revenue", "net_contribution")])


def category_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Per product category: item lines, sold value, commission, penalties and net contribution."""
    mp = Marketplace(spark, root)
    fin = FI.round_money(mp.economics)
    j = fin.join(mp.dim_products.select("product_id", "category"), "product_id", "left")
    return j.groupBy(F.coalesce("category", F.lit("Unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("price").alias("gmv"),
        F.sum("commission_revenue").alias("commission_revenue"), F.sum("sla_penalty").alias("sla_penalty"),
        F.sum("net_contribution").alias("net_contribution"))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders, sold value, delivered and late orders, and mean review score."""
    mp = Marketplace(spark, root)
    f = mp.order_lines
    late = (F.col("order_status") == "delivered") & (
        whole_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
        > whole_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) + 2)
    per_order = f.groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("gmv"),
        F.max((F.col("order_status") == "delivered").cast("int")).alias("delivered"),
        F.max(late.cast("int")).alias("late"))
    base = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv"),
        F.sum("delivered").cast("long").alias("delivered_orders"), F.sum("late").cast("long").alias("late_orders"))
    reviews = mp.fact_reviews.distinct().select("order_id", "review_score")
    scores = per_order.select("seller_id", "order_id").join(reviews, "order_id").groupBy("seller_id").agg(
        F.avg("review_score").alias("avg_review_score"))
    return base.join(scores, "seller_id", "left")


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of payment rows and of paid value by payment type."""
    pay = Marketplace(spark, root).src.order_payments
    counts = P.value_counts(pay, "payment_type", "payments")
    value = pay.groupBy("payment_type").agg(F.sum("payment_value").alias("total_value"))
    return counts.join(value, "payment_type").select("payment_type", "payments", "share", "total_value", "rank")


def city_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """The ten customer cities with the most customer records, exact text."""
    return P.value_counts(Marketplace(spark, root).src.shop_customers, "customer_city", "customer_count",
                          top=10, share_of_non_null=True)


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(Marketplace(spark, root).dim_products, "category", "product_count")


def column_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.coverage(Marketplace(spark, root).fact_reviews)


def describe_item_price(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return P.describe(mp.keep(mp.order_lines.select("price")), "price")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(spark, Marketplace(spark, root).order_lines, "price", 50)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quantiles per product category, with exact line counts."""
    mp = Marketplace(spark, root)
    j = mp.order_lines.select("product_id", "price").join(
        mp.dim_products.select("product_id", "category"), "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("Unknown")))
    return P.approx_quantiles(j, "category", "price")


def flag_bad_category(spark: SparkSession, root: str) -> DataFrame:
    return P.flag_bad_category(Marketplace(spark, root).dim_products)


def missing_measures(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_measures(Marketplace(spark, root).src.shop_products)


def encode_category_labels(spark: SparkSession, root: str) -> DataFrame:
    return P.encode_labels(Marketplace(spark, root).dim_products, "category")


def product_dimension_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair dim_products, publish it, and publish a one-row report of reclassified products."""
    mp, st = Marketplace(spark, root), _store(spark, root)
    scratch = ScratchTables(spark)
    repaired = P.repair_products(mp.dim_products, scratch=scratch)
    repaired = scratch.keep(repaired.select("product_id", "category", "product_weight_g", "product_length_cm",
                                            "product_height_cm", "product_width_cm", "volume_cm3", "reclassified"))
    out = st.write(repaired.drop("reclassified"), "dwh", "dim_products")
    st.write(repaired.agg(F.count_if("reclassified").alias("reclassified_products")), "dwh", "product_repair_report")
    scratch.drop()
    mp.release()
    return out


def restated_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Campaign days whose spend was restated by a later load, with first and final figures."""
    ad = Marketplace(spark, root).src.ad_spend.dropDuplicates(["spend_date", "campaign_id", "loaded_at"])
    g = ad.groupBy("spend_date", "campaign_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max_by("channel", "loaded_at").alias("channel"),
        F.min_by("spend", "loaded_at").alias("first_spend"),
        F.max_by("spend", "loaded_at").alias("final_spend"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    return g.where("loads >= 2").select(
        "spend_date", "campaign_id", "channel", "loads", "first_spend", "final_spend",
        (F.col("final_spend") - F.col("first_spend")).cast("decimal(18,2)").alias("change"),
        F.floor(F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")) / 86400).cast("int").alias("lag_days"))


# Result SQL -------------------------------------------------------------------------

MONTHLY_WASTE_SQL = with_ctes(*FULL_CHAIN, PNL_CTE, final="""
SELECT CAST(date_id // 100 AS INTEGER) AS month_id, sum(total_marketing_spend) AS total_marketing_spend,
  sum(marketing_waste) AS marketing_waste,
  sum(marketing_waste) / nullif(sum(total_marketing_spend), 0) * 100 AS waste_pct
FROM pnl GROUP BY 1""")

CHANNEL_ROI_MONTHLY_SQL = with_ctes(*FULL_CHAIN, FINANCIALS_CTE, final="""
, months AS (SELECT DISTINCT CAST(date_id // 100 AS INTEGER) AS month_id FROM marketing),
chans AS (SELECT channel FROM channel_params UNION SELECT 'Direct/Organic'),
sp AS (SELECT CAST(date_id // 100 AS INTEGER) AS month_id, channel, CAST(sum(spend) AS DOUBLE) AS spend
       FROM marketing GROUP BY 1, 2),
fin AS (SELECT CAST(date_id // 100 AS INTEGER) AS month_id, marketing_channel AS channel,
          count(DISTINCT order_id) AS attributed_orders, sum(acquisition_cost) AS acquisition_cost,
          sum(commission_revenue) AS commission_revenue, sum(net_contribution) AS net_contribution
        FROM financials GROUP BY 1, 2)
SELECT m.month_id, c.channel, coalesce(sp.spend, 0.0) AS spend,
  CAST(coalesce(fin.attributed_orders, 0) AS BIGINT) AS attributed_orders,
  coalesce(fin.acquisition_cost, 0.0) AS acquisition_cost,
  coalesce(fin.commission_revenue, 0.0) AS commission_revenue,
  coalesce(fin.net_contribution, 0.0) AS net_contribution
FROM months m CROSS JOIN chans c
LEFT JOIN sp ON sp.month_id = m.month_id AND sp.channel = c.channel
LEFT JOIN fin ON fin.month_id = m.month_id AND fin.channel = c.channel""")


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


CATEGORY_PROFITABILITY_SQL = with_ctes(*FULL_CHAIN, DIM_PRODUCTS_CTE, final=f"""
SELECT coalesce(p.category, 'Unknown') AS category, count(*) AS item_lines, sum({_r2('e.price')}) AS gmv,
  sum({_r2('e.commission_revenue')}) AS commission_revenue, sum({_r2('e.sla_penalty')}) AS sla_penalty,
  sum({_r2('e.net_contribution')}) AS net_contribution
FROM econ e LEFT JOIN dim_products p ON p.product_id = e.product_id GROUP BY 1""")

_LATE_SQL = ("(order_status = 'delivered' AND "
             "coalesce(CAST(floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS BIGINT), 0) > "
             "coalesce(CAST(floor(date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 86400.0) AS BIGINT), 0) + 2)")

SELLER_SCORECARD_SQL = with_ctes(FACT_ORDERS_CTE, final=f"""
, rv AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title,
           replace(review_comment_message, chr(10), ' ') AS m, try_cast(review_creation_date AS TIMESTAMP) AS d
         FROM order_reviews),
so AS (SELECT DISTINCT seller_id, order_id FROM fact_orders),
sc AS (SELECT so.seller_id, avg(rv.review_score) AS avg_review_score FROM so JOIN rv ON rv.order_id = so.order_id
       GROUP BY 1)
SELECT f.seller_id, count(DISTINCT f.order_id) AS orders, sum(f.price) AS gmv,
  count(DISTINCT f.order_id) FILTER (WHERE f.order_status = 'delivered') AS delivered_orders,
  count(DISTINCT f.order_id) FILTER (WHERE {_LATE_SQL}) AS late_orders,
  max(sc.avg_review_score) AS avg_review_score
FROM fact_orders f LEFT JOIN sc ON sc.seller_id = f.seller_id GROUP BY f.seller_id""")

PAYMENT_MIX_SQL = """
SELECT payment_type, count(*) AS payments, count(*) / (SELECT count(*) FROM order_payments) AS share,
  sum(payment_value) AS total_value,
  CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type) AS INTEGER) AS rank
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type"""

CITY_VALUE_COUNTS_SQL = """
SELECT * FROM (
  SELECT customer_city, count(*) AS customer_count,
    count(*) / (SELECT count(customer_city) FROM shop_customers) AS share,
    CAST(row_number() OVER (ORDER BY count(*) DESC, customer_city) AS INTEGER) AS rank
  FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY customer_city) WHERE rank <= 10"""

CATEGORY_VALUE_COUNTS_SQL = with_ctes(DIM_PRODUCTS_CTE, final="""
SELECT category, count(*) AS product_count, count(*) / (SELECT count(*) FROM dim_products) AS share,
  CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM dim_products GROUP BY category""")

COLUMN_COVERAGE_SQL = """
WITH r AS (SELECT review_id, order_id, review_score, review_comment_title,
  replace(review_comment_message, chr(10), ' ') AS review_comment_message,
  try_cast(review_creation_date AS TIMESTAMP) AS review_date FROM order_reviews)
SELECT * FROM (
  SELECT 'review_id' AS column_name, count(review_id) / count(*) AS coverage FROM r UNION ALL
  SELECT 'order_id', count(order_id) / count(*) FROM r UNION ALL
  SELECT 'review_score', count(review_score) / count(*) FROM r UNION ALL
  SELECT 'review_comment_title', count(review_comment_title) / count(*) FROM r UNION ALL
  SELECT 'review_comment_message', count(review_comment_message) / count(*) FROM r UNION ALL
  SELECT 'review_date', count(review_date) / count(*) FROM r)"""

DESCRIBE_ITEM_PRICE_SQL = with_ctes(FACT_ORDERS_CTE, final="""
SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS stddev, min(price) AS min,
  quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
  max(price) AS max
FROM fact_orders""")

PRICE_HISTOGRAM_SQL = with_ctes(FACT_ORDERS_CTE, final="""
, b AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 50.0 AS w FROM fact_orders),
c AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((f.price - b.lo) / b.w) AS INTEGER) + 1, 50) END AS bin,
        count(*) AS cnt
      FROM fact_orders f CROSS JOIN b WHERE f.price IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM range(1, 51) AS g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin""")

FLAG_BAD_CATEGORY_SQL = with_ctes(DIM_PRODUCTS_CTE, final="""
SELECT product_id, category,
  coalesce(category IS NULL OR regexp_full_match(category, '\\s*') OR category = 'Unknown', true) AS is_bad_category
FROM dim_products""")

MISSING_MEASURES_SQL = """
SELECT product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM shop_products
WHERE product_weight_g IS NULL OR product_weight_g = 0 OR product_length_cm IS NULL OR product_length_cm = 0
   OR product_height_cm IS NULL OR product_height_cm = 0 OR product_width_cm IS NULL OR product_width_cm = 0"""

ENCODE_CATEGORY_LABELS_SQL = with_ctes(DIM_PRODUCTS_CTE, final="""
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT category FROM dim_products WHERE category IS NOT NULL)""")

RESTATED_SPEND_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (spend_date, campaign_id, loaded_at) * FROM ad_spend)
SELECT spend_date, campaign_id, arg_max(channel, loaded_at) AS channel, count(*) AS loads,
  arg_min(spend, loaded_at) AS first_spend, arg_max(spend, loaded_at) AS final_spend,
  CAST(arg_max(spend, loaded_at) - arg_min(spend, loaded_at) AS DECIMAL(18,2)) AS change,
  CAST(floor(date_diff('second', min(loaded_at), max(loaded_at)) / 86400.0) AS INTEGER) AS lag_days
FROM d GROUP BY spend_date, campaign_id HAVING count(*) >= 2"""


def delivery_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: delivered orders, the share delivered late and the mean delay in days.

    An order is late when its floored elapsed days to delivery exceed the floored days to
    the estimate by more than the two-day grace; delay is actual minus estimated days.
    Delivered orders without a delivery time are counted but carry no delay.
    """
    o = Marketplace(spark, root).src.shop_orders.dropDuplicates(["order_id"])
    from marketlens.functions.exprs import parse_ts

    buy = parse_ts("order_purchase_timestamp")
    got = parse_ts("order_delivered_customer_date")
    est = parse_ts("order_estimated_delivery_date")
    delay = F.when(got.isNotNull(), whole_days(buy, got) - whole_days(buy, est))
    d = o.where(F.col("order_status") == "delivered").select(
        (F.year(buy) * 100 + F.month(buy)).alias("month_id"), delay.alias("delay"))
    return d.groupBy("month_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delay") > 2).alias("late_orders"),
        (F.count_if(F.col("delay") > 2) / F.count(F.lit(1))).alias("late_share"),
        F.avg("delay").alias("mean_delay_days"))


def customer_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort month (a person's first purchase month): people and the share who ordered again.

    People are ``customer_unique_id`` values; an order counts once however many lines it has.
    """
    src = Marketplace(spark, root).src
    from marketlens.functions.exprs import parse_ts

    orders = src.shop_orders.dropDuplicates(["order_id"]).select(
        "customer_id", parse_ts("order_purchase_timestamp").alias("ts"))
    people = src.shop_customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    per_person = orders.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.min("ts").alias("first"), F.count(F.lit(1)).alias("orders"))
    return per_person.groupBy((F.year("first") * 100 + F.month("first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        (F.count_if(F.col("orders") >= 2) / F.count(F.lit(1))).alias("repeat_share"))


DELIVERY_PERFORMANCE_MONTHLY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
d AS (
  SELECT year(try_cast(order_purchase_timestamp AS TIMESTAMP)) * 100 + month(try_cast(order_purchase_timestamp AS TIMESTAMP)) AS month_id,
    CASE WHEN try_cast(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL THEN
      CAST(floor(date_diff('second', try_cast(order_purchase_timestamp AS TIMESTAMP), try_cast(order_delivered_customer_date AS TIMESTAMP)) / 86400.0) AS BIGINT)
      - coalesce(CAST(floor(date_diff('second', try_cast(order_purchase_timestamp AS TIMESTAMP), try_cast(order_estimated_delivery_date AS TIMESTAMP)) / 86400.0) AS BIGINT), 0)
    END AS delay
  FROM o WHERE order_status = 'delivered')
SELECT CAST(month_id AS INTEGER) AS month_id, count(*) AS delivered_orders, count(*) FILTER (WHERE delay > 2) AS late_orders,
  count(*) FILTER (WHERE delay > 2) / count(*) AS late_share, avg(delay) AS mean_delay_days
FROM d GROUP BY month_id"""

CUSTOMER_REPEAT_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) customer_id, try_cast(order_purchase_timestamp AS TIMESTAMP) AS ts FROM shop_orders),
c AS (SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id FROM shop_customers),
p AS (SELECT c.customer_unique_id, min(o.ts) AS first, count(*) AS orders FROM o JOIN c USING (customer_id) GROUP BY 1)
SELECT CAST(year(first) * 100 + month(first) AS INTEGER) AS cohort_month, count(*) AS customers,
  count(*) FILTER (WHERE orders >= 2) AS repeat_customers, count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_share
FROM p GROUP BY 1"""


def seller_sla_trend(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Per seller and purchase month: delivered orders, late orders, the late share and its trailing trend.

    An order counts once per seller however many of its lines that seller shipped; it is late
    under the same rule as the seller scorecard (more than two whole days past the estimate).
    ``rolling_late_share`` is late over delivered across the current and the ``months - 1``
    preceding calendar months of that seller, so one bad month stands out against the trend.
    Each seller's window sees one row per active month, however large the seller.
    """
    f = Marketplace(spark, root).order_lines
    delivered = F.col("order_status") == "delivered"
    late = delivered & (
        whole_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
        > whole_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) + 2)
    per_order = f.groupBy("seller_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("ts"),
        F.max(delivered.cast("int")).alias("delivered"),
        F.max(late.cast("int")).alias("late"))
    monthly = per_order.where(F.col("delivered") == 1).groupBy(
        "seller_id", (F.year("ts") * 100 + F.month("ts")).alias("month_id"),
        (F.year("ts") * 12 + F.month("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("late").cast("long").alias("late_orders"))
    w = Window.partitionBy("seller_id").orderBy("_m").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "seller_id", "month_id", "delivered_orders", "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
        (F.sum("late_orders").over(w) / F.sum("delivered_orders").over(w)).alias("rolling_late_share"))


def payment_installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type and instalment count: payments, orders, paid value and the mean order value.

    An order's value is the sum of all its payment rows, whatever their type, so the mean
    shows how basket size moves with the number of instalments. Money is summed as exact
    millionths. Payment rows are reduced to (order, type, instalments) before the join with
    the per-order totals, so an order with many payment rows never meets itself row by row.
    """
    pay = Marketplace(spark, root).src.order_payments.select(
        "order_id", "payment_type", "payment_installments", micro_units("payment_value").alias("v"))
    per_order = pay.groupBy("order_id", "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("v").alias("v"))
    totals = pay.groupBy("order_id").agg(F.sum("v").alias("order_v"))
    j = per_order.join(totals, "order_id", "left")
    return j.groupBy("payment_type", "payment_installments").agg(
        F.sum("payments").alias("payments"),
        F.count("order_id").alias("orders"),
        (F.sum("v") / F.lit(1e6)).alias("paid_value"),
        (F.sum("order_v") / F.count("order_v") / F.lit(1e6)).alias("mean_order_value"))


def channel_weekday_response(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and ISO weekday (1 = Monday): spend, modelled clicks, attributed orders and their yields.

    Shows whether response per unit of spend follows the weekday pattern assumed by the
    spend models. Days come from the dense marketing fact; orders are the attributed orders
    of that weekday, so organic orders appear as their own channel with no spend.
    """
    mp = Marketplace(spark, root)
    spend = mp.marketing.groupBy("channel", _iso_weekday("date_id").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("clicks").cast("long").alias("clicks"))
    orders = mp.attributed.groupBy(F.col("marketing_channel").alias("channel"),
                                   _iso_weekday("date_id").alias("weekday")).agg(F.count(F.lit(1)).alias("orders"))
    j = spend.join(orders, ["channel", "weekday"], "full").select(
        "channel", "weekday", F.coalesce("days", F.lit(0).cast("long")).alias("days"), "spend", "clicks",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"))
    return j.withColumns({"clicks_per_spend": _per_spend("clicks"), "orders_per_spend": _per_spend("orders")})


def _iso_weekday(c: str):
    """ISO weekday (1 = Monday … 7 = Sunday) of an integer yyyyMMdd column."""
    return (F.dayofweek(F.to_date(F.col(c).cast("string"), "yyyyMMdd")) + 5) % 7 + 1


def _per_spend(c: str):
    """``c`` per unit of spend; null where nothing was spent."""
    return F.when(F.col("spend") > 0, F.col(c).cast("double") / F.col("spend").cast("double"))


SELLER_SLA_TREND_SQL = with_ctes(FACT_ORDERS_CTE, final=f"""
, po AS (
  SELECT seller_id, order_id, min(order_purchase_timestamp) AS ts,
    max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS delivered,
    max(CASE WHEN {_LATE_SQL} THEN 1 ELSE 0 END) AS late
  FROM fact_orders GROUP BY seller_id, order_id),
m AS (
  SELECT seller_id, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS month_id, year(ts) * 12 + month(ts) AS mi,
    count(*) AS delivered_orders, CAST(sum(late) AS BIGINT) AS late_orders
  FROM po WHERE delivered = 1 GROUP BY 1, 2, 3)
SELECT seller_id, month_id, delivered_orders, late_orders, late_orders / delivered_orders AS late_share,
  sum(late_orders) OVER w / sum(delivered_orders) OVER w AS rolling_late_share
FROM m WINDOW w AS (PARTITION BY seller_id ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)""")

PAYMENT_INSTALLMENT_PROFILE_SQL = """
WITH p AS (SELECT order_id, payment_type, payment_installments,
             CAST(round_even(payment_value * 1000000.0, 0) AS BIGINT) AS v FROM order_payments),
t AS (SELECT order_id, sum(v) AS order_v FROM p GROUP BY order_id),
g AS (SELECT order_id, payment_type, payment_installments, count(*) AS payments, sum(v) AS v
      FROM p GROUP BY 1, 2, 3)
SELECT g.payment_type, g.payment_installments, sum(g.payments) AS payments, count(g.order_id) AS orders,
  sum(g.v) / 1000000.0 AS paid_value, sum(t.order_v) / count(t.order_v) / 1000000.0 AS mean_order_value
FROM g LEFT JOIN t ON t.order_id = g.order_id GROUP BY 1, 2"""

CHANNEL_WEEKDAY_RESPONSE_SQL = with_ctes(*FULL_CHAIN[:3], final="""
, s AS (
  SELECT channel, isodow(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS weekday, count(*) AS days,
    CAST(sum(spend) AS DECIMAL(28,2)) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM marketing GROUP BY 1, 2),
o AS (
  SELECT marketing_channel AS channel, isodow(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS weekday,
    count(*) AS orders
  FROM attributed GROUP BY 1, 2)
SELECT coalesce(s.channel, o.channel) AS channel, CAST(coalesce(s.weekday, o.weekday) AS INTEGER) AS weekday,
  coalesce(s.days, 0) AS days, s.spend, s.clicks, coalesce(o.orders, 0) AS orders,
  CASE WHEN s.spend > 0 THEN CAST(s.clicks AS DOUBLE) / CAST(s.spend AS DOUBLE) END AS clicks_per_spend,
  CASE WHEN s.spend > 0 THEN CAST(coalesce(o.orders, 0) AS DOUBLE) / CAST(s.spend AS DOUBLE) END AS orders_per_spend
FROM s FULL JOIN o ON o.channel = s.channel AND o.weekday = s.weekday""")

MONTHLY_INCOME_STATEMENT_SQL = with_ctes(FACT_ORDERS_CTE, MARKETING_CTE, "fact_orders_attr AS (SELECT * FROM fact_orders)", FINANCE_CTE,
                                         final=f"""
, earned AS (
  SELECT date_id // 100 AS month_id, sum(commission_revenue) AS commission_revenue, sum(logistics_margin) AS logistics_margin,
    sum(ops_cost) AS ops_cost, sum(sla_penalty) AS sla_penalty FROM econ GROUP BY 1),
spent AS (SELECT date_id // 100 AS month_id, CAST(sum(spend) AS DOUBLE) AS marketing_spend FROM marketing GROUP BY 1),
billed AS (
  SELECT date_id // 100 AS month_id, sum(subscription_fee) AS subscription_revenue, count(*) AS billed_sellers
  FROM ({SELLER_SUBSCRIPTION_BILLING_SQL}) GROUP BY 1),
sides AS (
  SELECT month_id, coalesce(commission_revenue, 0) AS commission_revenue, coalesce(logistics_margin, 0) AS logistics_margin,
    coalesce(subscription_revenue, 0) AS subscription_revenue, coalesce(billed_sellers, 0) AS billed_sellers,
    coalesce(ops_cost, 0) AS ops_cost, coalesce(sla_penalty, 0) AS sla_penalty, coalesce(marketing_spend, 0) AS marketing_spend
  FROM earned FULL JOIN spent USING (month_id) FULL JOIN billed USING (month_id))
SELECT *, commission_revenue + logistics_margin + subscription_revenue - ops_cost - sla_penalty - marketing_spend AS net_result
FROM sides""")
