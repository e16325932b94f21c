"""Unit economics, acquisition cost, daily profit and loss, seller billing and cost scenarios.

Everything stays at its declared grain: item economics are computed per fact_orders
line (an order's lines are never joined to each other), CAC is split over an order's
lines by a window partitioned by order_id (which reuses the join's partitioning), and
per-day and per-seller aggregates are reduced before any further join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import (
    adler32,
    cents_from_micro,
    crc32_text,
    date_id,
    micro_units,
    round_half_even,
    whole_days,
)

ORGANIC = "Direct/Organic"

# Commission tiers by Adler-32 bucket of the seller id: bucket < 20, < 80, else.
COMMISSION_TIERS = ((20, 0.10), (80, 0.15), (100, 0.20))
UNKNOWN_SELLER_RATE = 0.15
LOGISTICS_MARKUP = 1.10
OPS_COST_PER_ITEM = 1.50
SLA_GRACE_DAYS = 2
SLA_PENALTY_RATE = 0.5

# Subscription plans by trailing three-month GMV: (exclusive lower bound, plan, monthly fee).
SUBSCRIPTION_PLANS = ((10000.0, "Enterprise", 999.90), (2000.0, "Pro", 199.90))
BASE_PLAN = ("Basic", 49.90)

MONEY_COLUMNS = ("price", "acquisition_cost", "commission_revenue", "logistics_margin",
                 "ops_cost", "sla_penalty", "net_contribution")


def commission_by_hash(sellers: DataFrame) -> DataFrame:
    """Stable commission rate per seller from Adler-32 of its id's UTF-8 bytes, mod 100."""
    bucket = adler32("seller_id") % 100
    rate = None
    for bound, r in COMMISSION_TIERS:
        rate = F.when(bucket < bound, F.lit(r)) if rate is None else rate.when(bucket < bound, F.lit(r))
    return sellers.select("seller_id", rate.alias("rate")).dropDuplicates(["seller_id"])


def commission_by_region(sellers: DataFrame, low_states: tuple[str, ...] = ("SP", "RJ"),
                         low: float = 0.10, standard: float = 0.15) -> DataFrame:
    """Scenario commission: ``low`` in the listed states (exact match), else ``standard``."""
    return sellers.select(
        "seller_id", "seller_state",
        F.when(F.col("seller_state").isin(*low_states), F.lit(low)).otherwise(F.lit(standard)).alias("rate"),
    )


def flag_bulky(products: DataFrame) -> DataFrame:
    """Bulky: category contains 'furniture' in any case and weight over 5000 g; null gives false."""
    cond = F.lower(F.col("category")).contains("furniture") & (F.col("product_weight_g") > 5000)
    return products.select("product_id", F.coalesce(cond, F.lit(False)).alias("is_bulky"))


def delivery_sla(fact: DataFrame, grace: int = SLA_GRACE_DAYS, rate: float = SLA_PENALTY_RATE) -> DataFrame:
    """Adds actual_days, estimated_days and sla_penalty (rate × freight if delivered late)."""
    actual = whole_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    est = whole_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    late = (F.col("order_status") == "delivered") & (actual > est + grace)
    return fact.withColumns({
        "actual_days": actual, "estimated_days": est,
        "sla_penalty": F.when(late, F.col("freight_value") * F.lit(rate)).otherwise(F.lit(0.0)),
    })


def unit_cac(marketing: DataFrame, attributed_lines: DataFrame) -> DataFrame:
    """Spend ÷ distinct attributed orders per (date_id, channel); 0 when there are none."""
    orders = (attributed_lines.where(F.col("marketing_channel").isNotNull())
              .groupBy("date_id", F.col("marketing_channel").alias("channel"))
              .agg(F.count_distinct("order_id").alias("orders")))
    spend = marketing.groupBy("date_id", "channel").agg(F.sum("spend").alias("spend"))
    j = spend.join(orders, ["date_id", "channel"], "left")
    return j.select(
        "date_id", "channel",
        F.coalesce(F.try_divide(F.col("spend").cast("double"), F.col("orders").cast("double")),
                   F.lit(0.0)).alias("unit_cac"),
    )


def item_economics(fact: DataFrame, rates: DataFrame, cac: DataFrame) -> DataFrame:
    """Per fact_orders line, unrounded: commission, logistics margin, ops cost, penalty, CAC.

    Commission is price × rate when delivered (unknown seller: 0.15). CAC is the day's
    unit CAC split over the order's lines by price share; Direct/Organic, an unmatched
    day and a zero-priced order give 0.
    """
    f = delivery_sla(fact)
    f = f.join(rates, "seller_id", "left")
    c = cac.select("date_id", F.col("channel").alias("marketing_channel"), "unit_cac")
    f = f.join(c, ["date_id", "marketing_channel"], "left")
    order_price = F.sum("price").over(Window.partitionBy("order_id"))
    f = f.withColumn("_order_price", order_price)
    rate = F.coalesce(F.col("rate"), F.lit(UNKNOWN_SELLER_RATE))
    commission = F.when(F.col("order_status") == "delivered", F.col("price") * rate).otherwise(F.lit(0.0))
    share_cac = F.when(
        (F.col("marketing_channel") != ORGANIC) & F.col("unit_cac").isNotNull() & (F.col("_order_price") != 0),
        F.col("unit_cac") * F.col("price") / F.col("_order_price"),
    ).otherwise(F.lit(0.0))
    margin = F.col("freight_value") - F.lit(LOGISTICS_MARKUP) * F.col("freight_value")
    out = f.select(
        "order_id", "order_item_id", "seller_id", "product_id", "marketing_channel", "date_id",
        "order_status", "price",
        F.coalesce(share_cac, F.lit(0.0)).alias("acquisition_cost"),
        commission.alias("commission_revenue"),
        margin.alias("logistics_margin"),
        F.lit(OPS_COST_PER_ITEM).alias("ops_cost"),
        "sla_penalty",
    )
    return out.withColumn(
        "net_contribution",
        F.col("commission_revenue") + F.col("logistics_margin") - F.col("ops_cost")
        - F.col("sla_penalty") - F.col("acquisition_cost"),
    )


def round_money(df: DataFrame, columns=MONEY_COLUMNS, places: int = 2) -> DataFrame:
    return df.withColumns({c: round_half_even(c, places) for c in columns if c in df.columns})


def daily_spend(marketing: DataFrame) -> DataFrame:
    """Total marketing spend per day, as exact millionths (``spend_u``)."""
    return marketing.groupBy("date_id").agg(
        F.sum(micro_units(F.col("spend").cast("double"))).alias("spend_u"))


PNL_MEASURES = ("commission_revenue", "logistics_margin", "ops_cost", "sla_penalty", "acquisition_cost")


def daily_pnl(economics: DataFrame, spend: DataFrame) -> DataFrame:
    """Daily profit and loss over item economics (unrounded) and total marketing spend.

    Each item amount is summed as exact millionths, so a day's totals do not depend on
    how its rows are partitioned. marketing_waste = spend − CAC when that exceeds 0.01,
    else 0; net_profit_loss charges all spend, not only the allocated part. Every value
    is rounded half to even to cents at the end.
    """
    m = list(PNL_MEASURES)
    e = economics.groupBy("date_id").agg(*[F.sum(micro_units(c)).alias(f"{c}_u") for c in m])
    j = e.join(spend, "date_id", "full").fillna(0, subset=[f"{c}_u" for c in m] + ["spend_u"])
    gap = F.col("spend_u") - F.col("acquisition_cost_u")
    j = j.withColumns({
        "marketing_waste_u": F.when(gap > 10000, gap).otherwise(F.lit(0).cast("long")),
        "net_profit_loss_u": F.col("commission_revenue_u") + F.col("logistics_margin_u") - F.col("ops_cost_u")
        - F.col("sla_penalty_u") - F.col("spend_u"),
    })
    out = {"total_marketing_spend": "spend_u", **{c: f"{c}_u" for c in m},
           "marketing_waste": "marketing_waste_u", "net_profit_loss": "net_profit_loss_u"}
    return j.select(F.col("date_id").cast("int").alias("date_id"),
                    *[cents_from_micro(u).alias(name) for name, u in out.items()])


def seller_rolling_gmv(fact: DataFrame, months: int = 3) -> DataFrame:
    """Monthly GMV per seller, zero-filled between its first and last month, with a trailing mean.

    Lines are reduced to (seller, month) first, so the seller window sees one row per
    month however many lines a large seller has. GMV is kept as exact millionths
    (``gmv_u``), so plan thresholds do not depend on summation order.
    """
    month = F.trunc(F.to_date(F.col("order_purchase_timestamp")), "month")
    monthly = fact.groupBy("seller_id", month.alias("month")).agg(F.sum(micro_units("price")).alias("gmv_u"))
    span = monthly.groupBy("seller_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    dense = span.select("seller_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    j = dense.join(monthly, ["seller_id", "month"], "left").fillna(0, subset=["gmv_u"])
    w = Window.partitionBy("seller_id").orderBy("month").rowsBetween(-(months - 1), 0)
    return j.withColumns({
        "rolling_gmv_u": F.avg("gmv_u").over(w),
        "gmv": F.col("gmv_u") / F.lit(1e6),
    }).withColumn("rolling_gmv", F.col("rolling_gmv_u") / F.lit(1e6))


def seller_subscriptions(rolling: DataFrame) -> DataFrame:
    """Plan and fee per seller and month from the trailing GMV."""
    plan, fee = None, None
    for bound, name, amount in SUBSCRIPTION_PLANS:
        cond = F.col("rolling_gmv_u") > F.lit(bound * 1e6)
        plan = F.when(cond, F.lit(name)) if plan is None else plan.when(cond, F.lit(name))
        fee = F.when(cond, F.lit(amount)) if fee is None else fee.when(cond, F.lit(amount))
    return rolling.select(
        date_id("month").alias("date_id"), "seller_id",
        plan.otherwise(F.lit(BASE_PLAN[0])).alias("plan_type"),
        fee.otherwise(F.lit(BASE_PLAN[1])).alias("subscription_fee"),
    )


def income_statement(economics: DataFrame, marketing: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly revenue from commission, logistics and subscriptions, less operating, penalty and marketing cost.

    Each side is summed by month before they are joined, and nothing is rounded. A month that
    one side lacks counts 0 there.
    """
    month = F.expr("date_id div 100").cast("int").alias("month_id")
    items = ("commission_revenue", "logistics_margin", "ops_cost", "sla_penalty")
    earned = economics.groupBy(month).agg(*[F.sum(c).cast("double").alias(c) for c in items])
    spent = marketing.groupBy(month).agg(F.sum("spend").cast("double").alias("marketing_spend"))
    billed = subscriptions.groupBy(month).agg(F.sum("subscription_fee").alias("subscription_revenue"),
                                              F.count("*").alias("billed_sellers"))
    rows = earned.join(spent, "month_id", "full").join(billed, "month_id", "full").na.fill(0)
    net = (F.col("commission_revenue") + F.col("logistics_margin") + F.col("subscription_revenue")
           - F.col("ops_cost") - F.col("sla_penalty") - F.col("marketing_spend"))
    return rows.select("month_id", "commission_revenue", "logistics_margin", "subscription_revenue", "billed_sellers",
                       "ops_cost", "sla_penalty", "marketing_spend", net.alias("net_result"))


# Scenario costs -----------------------------------------------------------------------

BULKY_FREIGHT_MULTIPLE = 2.5
UNKNOWN_SELLER_SCENARIO_RATE = 0.20


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def carrier_cost(orders: DataFrame, bulky: DataFrame, freight_markup) -> DataFrame:
    """Bulky: freight × 2.5. Else freight × markup + 2 × (CRC-32(order_id) mod 100) / 100."""
    j = orders.join(bulky.select("product_id", "is_bulky"), "product_id", "left")
    is_bulky = F.coalesce(F.col("is_bulky"), F.lit(False))
    distance = F.lit(2.0) * (crc32_text("order_id") % 100).cast("double") / F.lit(100.0)
    cost = F.when(is_bulky, F.col("freight_value") * F.lit(BULKY_FREIGHT_MULTIPLE)) \
        .otherwise(F.col("freight_value") * _c(freight_markup) + distance)
    return j.withColumns({"is_bulky": is_bulky, "carrier_cost": cost})


def ops_cost(orders: DataFrame, calendar: DataFrame, ops_base, ops_item, weekend_tax) -> DataFrame:
    """base + items × per_item, times weekend_tax on calendar weekends (unknown dates: weekday)."""
    cal = calendar.select("date_id", F.col("is_weekend").alias("_we"))
    j = orders.join(F.broadcast(cal), "date_id", "left")
    is_weekend = F.coalesce(F.col("_we"), F.lit(False))
    base = _c(ops_base) + F.col("items_count") * _c(ops_item)
    return j.withColumns({
        "is_weekend": is_weekend,
        "ops_cost": F.when(is_weekend, base * _c(weekend_tax)).otherwise(base),
    }).drop("_we")


def order_economics(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """net_profit = price × rate + (freight − carrier) − ops − CAC, whatever the status.

    ``orders`` carries carrier_cost, ops_cost, marketing_channel and acquisition_cost.
    """
    j = orders.join(rates.select("seller_id", F.col("rate").alias("_rate")), "seller_id", "left")
    rate = F.coalesce(F.col("_rate"), F.lit(UNKNOWN_SELLER_SCENARIO_RATE))
    commission = F.col("price") * rate
    return j.withColumns({
        "commission_revenue": commission,
        "net_profit": commission + (F.col("freight_value") - F.col("carrier_cost"))
        - F.col("ops_cost") - F.col("acquisition_cost"),
    }).drop("_rate")
