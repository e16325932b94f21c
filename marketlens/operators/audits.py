"""Causal, temporal, financial, structural and physical audits of the facts.

Each audit returns its violating rows; the two reports count them. Money totals are
summed as exact millionths, so thresholds such as "drift above one cent" give the same
answer on any partitioning. Windows are partitioned by channel over at most one row
per day and channel; the only unpartitioned window (the rolling mass balance) runs on
one row per day, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import micro_units

UNPAID = ("Direct/Organic", "Organic_SEO")
UNPAID_SPEND_CHANNELS = ("Organic_SEO", "Direct", "Referral")
SKEW_EXCLUDED = ("Direct/Organic", "Unknown")


def _paid_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("marketing_channel").isNotNull() & ~F.col("marketing_channel").isin(*UNPAID))


def audit_impossible_orders(fact: DataFrame, marketing: DataFrame, lookback_rows: int = 30) -> DataFrame:
    """Paid (day, channel) groups whose spend over the current and 30 previous rows is 0, or absent."""
    w = Window.partitionBy("channel").orderBy("date_id").rowsBetween(-lookback_rows, 0)
    pool = marketing.select("date_id", F.col("channel").alias("marketing_channel"),
                            F.sum("spend").over(w).alias("pool"))
    groups = _paid_lines(fact).groupBy("date_id", "marketing_channel").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("price").alias("revenue_at_risk"))
    j = groups.join(pool, ["date_id", "marketing_channel"], "left")
    return j.where(F.col("pool").isNull() | (F.col("pool") == 0)).select(
        "date_id", "marketing_channel", "order_count", "revenue_at_risk",
        F.coalesce("pool", F.lit(0)).cast("decimal(28,2)").alias("historical_spend_pool"))


def audit_future_leakage(fact: DataFrame, marketing: DataFrame) -> DataFrame:
    """Paid orders dated before their channel's first marketing row; one row per order."""
    first = marketing.groupBy(F.col("channel").alias("marketing_channel")).agg(
        F.min("date_id").alias("first_channel_activity_date"))
    orders = _paid_lines(fact).select("order_id", F.col("date_id").alias("order_date"), "marketing_channel").distinct()
    return orders.join(F.broadcast(first), "marketing_channel").where(
        F.col("order_date") < F.col("first_channel_activity_date")).select(
        "order_id", "order_date", "marketing_channel", "first_channel_activity_date")


def daily_spend_and_cost(marketing: DataFrame, financials: DataFrame) -> DataFrame:
    """Per date_id in either fact: spend and acquisition cost as exact millionths."""
    s = marketing.groupBy("date_id").agg(F.sum(micro_units(F.col("spend").cast("double"))).alias("spend_u"))
    c = financials.groupBy("date_id").agg(F.sum(micro_units("acquisition_cost")).alias("cost_u"))
    return s.join(c, "date_id", "full").fillna(0, subset=["spend_u", "cost_u"])


def audit_financial_drift(marketing: DataFrame, financials: DataFrame) -> DataFrame:
    """Days where spend and ledger acquisition cost differ by more than a cent, classified."""
    d = daily_spend_and_cost(marketing, financials).withColumn("drift_u", F.col("spend_u") - F.col("cost_u"))
    a = F.abs(F.col("drift_u"))
    category = (F.when(a < 1_000_000, "Rounding Noise")
                .when((F.col("spend_u") > 0) & (F.col("cost_u") == 0), "Unallocated Waste (Critical)")
                .when((F.col("spend_u") == 0) & (F.col("cost_u") > 0), "Phantom Cost (Critical)")
                .otherwise("Allocation Logic Error"))
    return d.where(a > 10_000).select(
        F.col("date_id").cast("int").alias("date_id"),
        (F.col("drift_u") / F.lit(1e6)).alias("drift_amount"),
        category.alias("drift_category"),
        F.when(a > 1_000_000_000, "High Impact").otherwise("Low Impact").alias("monetary_severity"),
    )


def audit_grain(df: DataFrame, keys=("order_id", "order_item_id")) -> DataFrame:
    """Key values occurring in more than one row, with their frequency."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")


def audit_organic_spend(marketing: DataFrame, channels=UNPAID_SPEND_CHANNELS) -> DataFrame:
    """Marketing rows recording spend on unpaid channels."""
    return marketing.where(F.col("channel").isin(*channels) & (F.col("spend") > 0))


def audit_demand_overflow(marketing: DataFrame, financials: DataFrame, max_rate: float = 0.40) -> DataFrame:
    """(day, channel) pairs converting more item rows than clicks, or above ``max_rate``."""
    traffic = marketing.groupBy("date_id", "channel").agg(F.sum("clicks").cast("long").alias("traffic_in"))
    conv = financials.groupBy("date_id", F.col("marketing_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("conversions_out"))
    j = traffic.join(conv, ["date_id", "channel"]).withColumn(
        "conversion_rate", F.try_divide(F.col("conversions_out").cast("double"), F.col("traffic_in").cast("double")))
    return j.where((F.col("conversions_out") > F.col("traffic_in")) | (F.col("conversion_rate") > max_rate)).select(
        "date_id", "channel", "traffic_in", "conversions_out", "conversion_rate")


def audit_infinite_scaling(marketing: DataFrame, min_spend: float = 500, jump: float = 1.5,
                           excluded=("Email",)) -> DataFrame:
    """High-spend rows whose spend jumped by half and clicks rose over 1.5× the previous row's.

    The spend filter runs first, so "previous" is the previous high-spend row.
    """
    kept = marketing.where(F.col("spend") > min_spend)
    w = Window.partitionBy("channel").orderBy("date_id")
    j = kept.select("date_id", "channel", "spend", "clicks",
                    F.lag("spend").over(w).alias("prev_spend"), F.lag("clicks").over(w).alias("prev_clicks"))
    flagged = j.where(
        (F.col("spend") > F.lit(jump) * F.col("prev_spend"))
        & ((F.col("clicks") - F.col("prev_clicks")) > F.lit(jump) * F.col("prev_clicks"))
        & ~F.col("channel").isin(*excluded))
    return flagged.select(
        "date_id", "channel", "spend", "clicks", "prev_spend", "prev_clicks",
        (F.col("spend") - F.col("prev_spend")).cast("decimal(18,2)").alias("delta_spend"),
        (F.col("clicks") - F.col("prev_clicks")).alias("delta_clicks"))


def audit_attribution_skew(marketing: DataFrame, financials: DataFrame, threshold: float = 0.50) -> DataFrame:
    """Channels whose share of a day's paid item rows exceeds their share of its spend by > 0.5."""
    spend = marketing.groupBy("date_id", "channel").agg(F.sum("spend").cast("double").alias("spend"))
    day = Window.partitionBy("date_id")
    spend = spend.withColumn("share_of_spend", F.try_divide(F.col("spend"), F.sum("spend").over(day)))
    rows = financials.where(~F.col("marketing_channel").isin(*SKEW_EXCLUDED)).groupBy(
        "date_id", F.col("marketing_channel").alias("channel")).agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.withColumn("share_of_orders", F.col("rows") / F.sum("rows").over(day))
    j = spend.join(rows, ["date_id", "channel"])
    delta = F.col("share_of_orders") - F.col("share_of_spend")
    return j.where(delta > threshold).select(
        "date_id", "channel", F.round("share_of_spend", 2).alias("spend_share"),
        F.round("share_of_orders", 2).alias("order_share"), delta.alias("leverage_delta"))


def audit_mass_balance(marketing: DataFrame, financials: DataFrame, rows: int = 7) -> DataFrame:
    """Daily spend − acquisition cost and its trailing sum over ``rows`` rows, every day."""
    d = daily_spend_and_cost(marketing, financials).withColumn("diff_u", F.col("spend_u") - F.col("cost_u"))
    w = Window.orderBy("date_id").rowsBetween(-(rows - 1), 0)
    return d.select(
        F.col("date_id").cast("int").alias("date_id"),
        (F.col("diff_u") / F.lit(1e6)).alias("daily_diff"),
        (F.sum("diff_u").over(w) / F.lit(1e6)).alias("rolling_7d_drift"))


def causal_report(impossible: DataFrame, leakage: DataFrame, drift: DataFrame, grain: DataFrame) -> DataFrame:
    """One row per violation type: incidents, money at stake and the recommended action."""
    causal = impossible.agg(
        F.lit("Causal: Impossible Orders (No AdStock)").alias("violation_type"),
        F.count(F.lit(1)).alias("incident_count"),
        F.coalesce(F.sum("revenue_at_risk"), F.lit(0.0)).alias("financial_impact_value"),
        F.lit("Revoke Attribution").alias("recommended_action"))
    temporal = leakage.agg(
        F.lit("Temporal: Future Leakage").alias("violation_type"), F.count(F.lit(1)).alias("incident_count"),
        F.lit(0.0).alias("financial_impact_value"), F.lit("Fix Timezone/ETL Logic").alias("recommended_action"))
    financial = drift.groupBy("drift_category").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(F.abs("drift_amount")).alias("financial_impact_value")).select(
        F.concat(F.lit("Financial: "), "drift_category").alias("violation_type"), "incident_count",
        "financial_impact_value", F.lit("Audit Allocation Algo").alias("recommended_action"))
    structural = grain.agg(
        F.lit("Structural: Grain Violation").alias("violation_type"), F.count(F.lit(1)).alias("incident_count"),
        F.lit(0.0).alias("financial_impact_value"), F.lit("Deduplicate Source").alias("recommended_action"))
    return causal.unionByName(temporal).unionByName(financial).unionByName(structural)


def physics_verdict(overflow: DataFrame, scaling: DataFrame, skew: DataFrame, balance: DataFrame,
                    drift_limit: float = 500) -> DataFrame:
    """Four (check_type, failures) rows."""
    def count(df, name):
        return df.agg(F.lit(name).alias("check_type"), F.count(F.lit(1)).alias("failures"))

    return (count(overflow, "Conversion Physics (Demand)")
            .unionByName(count(scaling, "Saturation Physics (Scaling)"))
            .unionByName(count(skew, "Attribution Physics (Skew)"))
            .unionByName(count(balance.where(F.abs("rolling_7d_drift") > drift_limit), "Mass Balance (Rolling Drift)")))
