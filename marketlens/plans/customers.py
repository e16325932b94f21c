"""Jobs about people: where they lived when they ordered, how much they are worth, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cross_selling as X
from marketlens.operators import customers as C
from marketlens.plans.core import FACT_ORDERS_CTE, FULL_CHAIN, Marketplace, with_ctes
from marketlens.sources.store import Store


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish each person's successive addresses with the period in which each was valid.

    The table replaces the earlier copy, so orders that arrive late find their place in the history.
    """
    src = Marketplace(spark, root).src
    return Store.for_sources(spark, root).write(C.address_history(src.shop_orders, src.shop_customers), "dwh", "dim_customer_history")


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Score every person for recency, frequency and value of purchases, for retention and campaigns."""
    mp = Marketplace(spark, root)
    out = Store.for_sources(spark, root).write(C.value_segments(mp.order_lines, mp.src.shop_customers, mp.scratch),
                                               "dwh", "customer_value_segments")
    mp.release()
    return out


def channel_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Follow the people each channel first brought in, to see whether they pay back their acquisition cost."""
    mp = Marketplace(spark, root)
    value = C.channel_lifetime_value(mp.economics, mp.src.shop_orders, mp.src.shop_customers, mp.scratch)
    out = Store.for_sources(spark, root).write(value, "dwh", "channel_lifetime_value")
    mp.release()
    return out


def cross_sell_products(spark: SparkSession, root: str) -> DataFrame:
    """Publish for each product the ten that its buyers most often bought too, in the same order or another."""
    mp = Marketplace(spark, root)
    suggestions = X.also_bought(X.purchases(mp.order_lines, mp.src.shop_customers), mp.scratch)
    out = Store.for_sources(spark, root).write(suggestions, "dwh", "cross_sell_products")
    mp.release()
    return out


CUSTOMER_ADDRESS_HISTORY_SQL = r"""
WITH placed AS (
  SELECT customer_unique_id, order_id, customer_zip_code_prefix, customer_city, customer_state,
    try_cast(order_purchase_timestamp AS TIMESTAMP) AS t,
    customer_zip_code_prefix || '|' || customer_state || '|' ||
      strip_accents(lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))) AS place
  FROM shop_orders JOIN shop_customers USING (customer_id)),
marked AS (
  SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS moved FROM placed),
numbered AS (
  SELECT *, CAST(sum(CAST(moved AS INTEGER)) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS INTEGER) AS version FROM marked),
runs AS (
  SELECT customer_unique_id, version, count(*) AS orders, min(t) AS valid_from FROM numbered GROUP BY ALL)
SELECT r.customer_unique_id, r.version, customer_zip_code_prefix, customer_city, customer_state, valid_from,
  lead(valid_from) OVER (PARTITION BY r.customer_unique_id ORDER BY r.version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY r.customer_unique_id ORDER BY r.version) IS NULL AS is_current, orders
FROM runs r JOIN numbered n ON n.customer_unique_id = r.customer_unique_id AND n.version = r.version AND n.moved"""

CUSTOMER_VALUE_SEGMENTS_SQL = "WITH " + FACT_ORDERS_CTE + """,
people AS (
  SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_day, count(DISTINCT order_id) AS orders,
    CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sold_value
  FROM fact_orders JOIN shop_customers USING (customer_id) GROUP BY customer_unique_id),
scored AS (
  SELECT customer_unique_id, CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days, orders, sold_value,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY sold_value) - 1) // count(*) OVER () AS INTEGER) AS value_score
  FROM people)
SELECT *, concat(recency_score, frequency_score, value_score) AS segment FROM scored"""


CHANNEL_LIFETIME_VALUE_SQL = with_ctes(*FULL_CHAIN, final="""
, sold AS (
  SELECT c.customer_unique_id AS person, e.order_id, e.marketing_channel, try_cast(o.order_purchase_timestamp AS TIMESTAMP) AS t,
    commission_revenue + logistics_margin - ops_cost - sla_penalty AS contribution, acquisition_cost
  FROM econ e JOIN shop_orders o USING (order_id) JOIN shop_customers c USING (customer_id)),
firsts AS (
  SELECT person, date_trunc('month', t) AS start, marketing_channel AS channel FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY t, order_id) AS n FROM sold) WHERE n = 1),
cohorts AS (SELECT start, channel, count(*) AS customers FROM firsts GROUP BY ALL),
ages AS (
  SELECT c.*, CAST(a.age AS INTEGER) AS age FROM cohorts c, range(0, 1000) a(age)
  WHERE a.age <= date_diff('month', c.start, (SELECT max(t) FROM sold))),
cells AS (
  SELECT start, channel, date_diff('month', start, t) AS age, count(DISTINCT person) AS active,
    sum(contribution) AS contribution, sum(acquisition_cost) AS cost
  FROM sold JOIN firsts USING (person) GROUP BY ALL)
SELECT CAST(strftime(start, '%Y%m') AS INTEGER) AS cohort_month, channel AS marketing_channel, age, customers,
  coalesce(active, 0) AS active_customers, coalesce(contribution, 0) AS contribution, coalesce(cost, 0) AS acquisition_cost,
  sum(coalesce(contribution, 0) - coalesce(cost, 0)) OVER (PARTITION BY start, channel ORDER BY age) AS net_to_date
FROM ages LEFT JOIN cells USING (start, channel, age)""")

CROSS_SELL_PRODUCTS_SQL = "WITH " + FACT_ORDERS_CTE + """,
bought AS (SELECT DISTINCT customer_unique_id AS person, product_id FROM fact_orders JOIN shop_customers USING (customer_id)),
sizes AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS suggested_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.person = b.person AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT p.*, a.buyers, b.buyers AS others,
    row_number() OVER (PARTITION BY p.product_id ORDER BY shared_buyers DESC, b.buyers, suggested_product_id) AS rank
  FROM pairs p JOIN sizes a ON a.product_id = p.product_id JOIN sizes b ON b.product_id = suggested_product_id)
SELECT product_id, rank, suggested_product_id, shared_buyers, shared_buyers / buyers AS buyer_share,
  shared_buyers / buyers / (others / (SELECT count(DISTINCT person) FROM bought)) AS lift
FROM ranked WHERE rank <= 10"""
