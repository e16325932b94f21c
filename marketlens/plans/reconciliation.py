"""Data repair and reconciliation jobs: order lines that can't be trusted, and payments that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.store import Store
from marketlens.sources.tables import Sources

CENTS = "decimal(18,2)"


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Publish a clean order line table and the quarantined lines with a reason; return the latter.

    Equal rows are counted together first, so a line repeated very often is one row from then on.
    """
    src, store = Sources(spark, root), Store.for_sources(spark, root)
    columns = src.order_items.columns
    lines = src.order_items.groupBy(*columns).agg(F.count("*").alias("copies"))
    clashing = lines.groupBy("order_id", "order_item_id").agg((F.count("*") > 1).alias("clash"))
    known = src.shop_orders.select("order_id").distinct().withColumn("known", F.lit(True))
    lines = lines.join(clashing, ["order_id", "order_item_id"]).join(known, "order_id", "left")
    reason = (F.when(F.col("known").isNull(), "Unknown Order").when(F.col("clash"), "Conflicting Line")
              .when(F.col("copies") > 1, "Repeated Line"))
    lines = lines.withColumn("reason", reason)
    store.write(lines.where("reason is null or reason = 'Repeated Line'").select(*columns), "dwh", "clean_order_items")
    bad = lines.where("reason is not null").select(
        *columns, "reason", F.when(F.col("reason") == "Repeated Line", F.col("copies") - 1).otherwise(F.col("copies"))
        .alias("source_rows"))
    return store.write(bad, "dwh", "quarantined_order_items")


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare what each order was paid with what it sold, and classify the difference."""
    src = Sources(spark, root)
    money = lambda *columns: F.sum(sum(F.col(c).cast(CENTS) for c in columns)).cast(CENTS)
    sold = src.order_items.distinct().groupBy("order_id").agg(money("price", "freight_value").alias("sold"))
    paid = src.order_payments.distinct().groupBy("order_id").agg(money("payment_value").alias("paid"))
    orders = src.shop_orders.select("order_id", "order_status")
    rows = orders.join(sold, "order_id", "full").join(paid, "order_id", "full")
    zero = F.lit(0).cast(CENTS)
    rows = rows.select("order_id", "order_status", "sold", "paid", F.coalesce("sold", zero).alias("sold_value"),
                       F.coalesce("paid", zero).alias("paid_value"))
    rows = rows.withColumn("difference", (F.col("paid_value") - F.col("sold_value")).cast(CENTS))
    size = F.abs("difference")
    result = (F.when(size <= 0.01, "Balanced").when(size < 1, "Rounding Noise").when(F.col("paid").isNull(), "Unpaid")
              .when(F.col("sold").isNull(), "Paid Without Items").when(F.col("difference") > 0, "Overpaid")
              .otherwise("Underpaid"))
    return rows.select("order_id", "order_status", "sold_value", "paid_value", "difference", result.alias("result"))


ORDER_LINE_QUARANTINE_SQL = """
WITH l AS (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL),
c AS (SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS versions FROM l),
r AS (SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'Unknown Order'
  WHEN versions > 1 THEN 'Conflicting Line' WHEN copies > 1 THEN 'Repeated Line' END AS reason FROM c)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, reason,
  CASE WHEN reason = 'Repeated Line' THEN copies - 1 ELSE copies END AS source_rows
FROM r WHERE reason IS NOT NULL"""

PAYMENT_RECONCILIATION_SQL = """
WITH s AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS sold
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
a AS (SELECT order_id, order_status, sold, paid, coalesce(sold, 0) AS sv, coalesce(paid, 0) AS pv
  FROM shop_orders FULL JOIN s USING (order_id) FULL JOIN p USING (order_id))
SELECT order_id, order_status, CAST(sv AS DECIMAL(18,2)) AS sold_value, CAST(pv AS DECIMAL(18,2)) AS paid_value,
  CAST(pv - sv AS DECIMAL(18,2)) AS difference,
  CASE WHEN abs(pv - sv) <= 0.01 THEN 'Balanced' WHEN abs(pv - sv) < 1 THEN 'Rounding Noise' WHEN paid IS NULL THEN 'Unpaid'
    WHEN sold IS NULL THEN 'Paid Without Items' WHEN pv > sv THEN 'Overpaid' ELSE 'Underpaid' END AS result
FROM a"""
