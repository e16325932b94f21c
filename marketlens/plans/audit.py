"""Audit jobs: causal, temporal, financial, structural and physics checks, and their reports.

The single checks compute their inputs lazily from the sources. The two reports first
freeze the order, marketing and financial facts as snapshot tables in the store's
``validation`` namespace, so every check in a report sees one state, and expose each
check's violating rows as a temporary view named ``validation_<check>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audits as V
from marketlens.plans.core import (
    FINANCIALS_CTE,
    FULL_CHAIN,
    Marketplace,
    _store,
    with_ctes,
)


class Facts:
    """The three audited facts: order lines with channels, marketing days and financial rows."""

    def __init__(self, orders: DataFrame, marketing: DataFrame, financials: DataFrame):
        self.orders, self.marketing, self.financials = orders, marketing, financials

    @classmethod
    def live(cls, spark: SparkSession, root: str) -> "Facts":
        mp = Marketplace(spark, root)
        return cls(mp.fact_orders_attributed, mp.marketing, mp.financials)

    @classmethod
    def snapshot(cls, spark: SparkSession, root: str) -> "Facts":
        """Freeze the facts as snapshot tables and return readers of the snapshots."""
        live, st = cls.live(spark, root), _store(spark, root)
        return cls(st.write(live.orders, "validation", "snapshot_fact_orders", sort_within=["date_id"]),
                   st.write(live.marketing, "validation", "snapshot_fact_marketing_daily"),
                   st.write(live.financials, "validation", "snapshot_fact_financials", sort_within=["date_id"]))


def _views(**checks: DataFrame) -> None:
    for name, df in checks.items():
        df.createOrReplaceTempView(f"validation_{name}")


def audit_impossible_orders(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_impossible_orders(f.orders, f.marketing)


def audit_future_leakage(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_future_leakage(f.orders, f.marketing)


def audit_financial_drift(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_financial_drift(f.marketing, f.financials)


def audit_grain(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_grain(Marketplace(spark, root).order_lines)


def audit_organic_spend(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_organic_spend(Marketplace(spark, root).marketing)


def audit_demand_overflow(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_demand_overflow(f.marketing, f.financials)


def audit_infinite_scaling(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_infinite_scaling(Marketplace(spark, root).marketing)


def audit_attribution_skew(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_attribution_skew(f.marketing, f.financials)


def audit_mass_balance(spark: SparkSession, root: str) -> DataFrame:
    f = Facts.live(spark, root)
    return V.audit_mass_balance(f.marketing, f.financials)


def causal_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the facts, then count causal, temporal, financial and structural violations."""
    f = Facts.snapshot(spark, root)
    checks = dict(
        impossible_orders=V.audit_impossible_orders(f.orders, f.marketing),
        future_leakage=V.audit_future_leakage(f.orders, f.marketing),
        financial_drift=V.audit_financial_drift(f.marketing, f.financials),
        grain=V.audit_grain(f.orders),
        organic_spend=V.audit_organic_spend(f.marketing),
    )
    _views(**checks)
    return V.causal_report(checks["impossible_orders"], checks["future_leakage"], checks["financial_drift"],
                           checks["grain"])


def physics_verdict_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the facts, then count failures of the four marketing physics checks."""
    f = Facts.snapshot(spark, root)
    checks = dict(
        demand_overflow=V.audit_demand_overflow(f.marketing, f.financials),
        infinite_scaling=V.audit_infinite_scaling(f.marketing),
        attribution_skew=V.audit_attribution_skew(f.marketing, f.financials),
        mass_balance=V.audit_mass_balance(f.marketing, f.financials),
    )
    _views(**checks)
    return V.physics_verdict(checks["demand_overflow"], checks["infinite_scaling"], checks["attribution_skew"],
                             checks["mass_balance"])


# Result SQL -------------------------------------------------------------------------

_FIN = (*FULL_CHAIN, FINANCIALS_CTE)

_IMPOSSIBLE = """
, pool_spend AS (
  SELECT date_id, channel,
    sum(spend) OVER (PARTITION BY channel ORDER BY date_id ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS pool
  FROM marketing),
impossible AS (
  SELECT g.date_id, g.marketing_channel, g.order_count, g.revenue_at_risk,
    CAST(coalesce(p.pool, 0) AS DECIMAL(28,2)) AS historical_spend_pool
  FROM (SELECT date_id, marketing_channel, count(*) AS order_count, sum(price) AS revenue_at_risk
        FROM fact_orders_attr
        WHERE marketing_channel IS NOT NULL AND marketing_channel NOT IN ('Direct/Organic', 'Organic_SEO')
        GROUP BY 1, 2) g
  LEFT JOIN pool_spend p ON p.date_id = g.date_id AND p.channel = g.marketing_channel
  WHERE p.pool IS NULL OR p.pool = 0)"""

_LEAKAGE = """
, leakage AS (
  SELECT DISTINCT f.order_id, f.date_id AS order_date, f.marketing_channel, fa.first_channel_activity_date
  FROM fact_orders_attr f
  JOIN (SELECT channel, min(date_id) AS first_channel_activity_date FROM marketing GROUP BY 1) fa
    ON fa.channel = f.marketing_channel
  WHERE f.marketing_channel NOT IN ('Direct/Organic', 'Organic_SEO') AND f.date_id < fa.first_channel_activity_date)"""

_DAILY_U = """
, daily_u AS (
  SELECT coalesce(s.date_id, c.date_id) AS date_id, coalesce(s.spend_u, 0) AS spend_u, coalesce(c.cost_u, 0) AS cost_u
  FROM (SELECT date_id, sum(CAST(round_even(CAST(spend AS DOUBLE) * 1000000.0, 0) AS BIGINT)) AS spend_u
        FROM marketing GROUP BY 1) s
  FULL JOIN (SELECT date_id, sum(CAST(round_even(acquisition_cost * 1000000.0, 0) AS BIGINT)) AS cost_u
             FROM financials GROUP BY 1) c ON c.date_id = s.date_id)"""

_DRIFT = _DAILY_U + """
, drift AS (
  SELECT CAST(date_id AS INTEGER) AS date_id, (spend_u - cost_u) / 1e6 AS drift_amount,
    CASE WHEN abs(spend_u - cost_u) < 1000000 THEN 'Rounding Noise'
         WHEN spend_u > 0 AND cost_u = 0 THEN 'Unallocated Waste (Critical)'
         WHEN spend_u = 0 AND cost_u > 0 THEN 'Phantom Cost (Critical)'
         ELSE 'Allocation Logic Error' END AS drift_category,
    CASE WHEN abs(spend_u - cost_u) > 1000000000 THEN 'High Impact' ELSE 'Low Impact' END AS monetary_severity
  FROM daily_u WHERE abs(spend_u - cost_u) > 10000)"""

_GRAIN = """
, grain AS (SELECT order_id, order_item_id, count(*) AS frequency FROM fact_orders GROUP BY 1, 2 HAVING count(*) > 1)"""

_OVERFLOW = """
, overflow AS (
  SELECT t.date_id, t.channel, t.traffic_in, c.conversions_out,
    CAST(c.conversions_out AS DOUBLE) / nullif(CAST(t.traffic_in AS DOUBLE), 0) AS conversion_rate
  FROM (SELECT date_id, channel, CAST(sum(clicks) AS BIGINT) AS traffic_in FROM marketing GROUP BY 1, 2) t
  JOIN (SELECT date_id, marketing_channel AS channel, count(*) AS conversions_out FROM financials GROUP BY 1, 2) c
    ON c.date_id = t.date_id AND c.channel = t.channel
  WHERE c.conversions_out > t.traffic_in
     OR CAST(c.conversions_out AS DOUBLE) / nullif(CAST(t.traffic_in AS DOUBLE), 0) > 0.40)"""

_SCALING = """
, kept AS (
  SELECT date_id, channel, spend, clicks,
    lag(spend) OVER (PARTITION BY channel ORDER BY date_id) AS prev_spend,
    lag(clicks) OVER (PARTITION BY channel ORDER BY date_id) AS prev_clicks
  FROM marketing WHERE spend > 500),
scaling AS (
  SELECT date_id, channel, spend, clicks, prev_spend, prev_clicks,
    CAST(spend - prev_spend AS DECIMAL(18,2)) AS delta_spend, clicks - prev_clicks AS delta_clicks
  FROM kept WHERE spend > 1.5 * prev_spend AND (clicks - prev_clicks) > 1.5 * prev_clicks
    AND channel NOT IN ('Email'))"""

_SKEW = """
, sp AS (
  SELECT date_id, channel, CAST(sum(spend) AS DOUBLE) AS spend FROM marketing GROUP BY 1, 2),
sp2 AS (SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY date_id), 0) AS share_of_spend FROM sp),
rw AS (
  SELECT date_id, marketing_channel AS channel, count(*) AS n FROM financials
  WHERE marketing_channel NOT IN ('Direct/Organic', 'Unknown') GROUP BY 1, 2),
rw2 AS (SELECT *, n / sum(n) OVER (PARTITION BY date_id) AS share_of_orders FROM rw),
skew AS (
  SELECT s.date_id, s.channel, round(s.share_of_spend, 2) AS spend_share, round(r.share_of_orders, 2) AS order_share,
    r.share_of_orders - s.share_of_spend AS leverage_delta
  FROM sp2 s JOIN rw2 r ON r.date_id = s.date_id AND r.channel = s.channel
  WHERE r.share_of_orders - s.share_of_spend > 0.50)"""

_BALANCE = _DAILY_U + """
, balance AS (
  SELECT CAST(date_id AS INTEGER) AS date_id, (spend_u - cost_u) / 1e6 AS daily_diff,
    sum(spend_u - cost_u) OVER (ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 1e6 AS rolling_7d_drift
  FROM daily_u)"""

AUDIT_IMPOSSIBLE_ORDERS_SQL = with_ctes(*FULL_CHAIN[:3], final=_IMPOSSIBLE + "\nSELECT * FROM impossible")
AUDIT_FUTURE_LEAKAGE_SQL = with_ctes(*FULL_CHAIN[:3], final=_LEAKAGE + "\nSELECT * FROM leakage")
AUDIT_FINANCIAL_DRIFT_SQL = with_ctes(*_FIN, final=_DRIFT + "\nSELECT * FROM drift")
AUDIT_GRAIN_SQL = with_ctes(FULL_CHAIN[0], final=_GRAIN + "\nSELECT * FROM grain")
AUDIT_ORGANIC_SPEND_SQL = with_ctes(FULL_CHAIN[1], final="""
SELECT * FROM marketing WHERE channel IN ('Organic_SEO', 'Direct', 'Referral') AND spend > 0""")
AUDIT_DEMAND_OVERFLOW_SQL = with_ctes(*_FIN, final=_OVERFLOW + "\nSELECT * FROM overflow")
AUDIT_INFINITE_SCALING_SQL = with_ctes(FULL_CHAIN[1], final=_SCALING + "\nSELECT * FROM scaling")
AUDIT_ATTRIBUTION_SKEW_SQL = with_ctes(*_FIN, final=_SKEW + "\nSELECT * FROM skew")
AUDIT_MASS_BALANCE_SQL = with_ctes(*_FIN, final=_BALANCE + "\nSELECT * FROM balance")

CAUSAL_AUDIT_REPORT_SQL = with_ctes(*_FIN, final=_IMPOSSIBLE + _LEAKAGE + _DRIFT + _GRAIN + """
SELECT 'Causal: Impossible Orders (No AdStock)' AS violation_type, count(*) AS incident_count,
  coalesce(sum(revenue_at_risk), 0.0) AS financial_impact_value, 'Revoke Attribution' AS recommended_action
FROM impossible
UNION ALL
SELECT 'Temporal: Future Leakage', count(*), 0.0, 'Fix Timezone/ETL Logic' FROM leakage
UNION ALL
SELECT 'Financial: ' || drift_category, count(*), sum(abs(drift_amount)), 'Audit Allocation Algo'
FROM drift GROUP BY drift_category
UNION ALL
SELECT 'Structural: Grain Violation', count(*), 0.0, 'Deduplicate Source' FROM grain""")

PHYSICS_VERDICT_REPORT_SQL = with_ctes(*_FIN, final=_OVERFLOW + _SCALING + _SKEW + _BALANCE + """
SELECT 'Conversion Physics (Demand)' AS check_type, count(*) AS failures FROM overflow
UNION ALL SELECT 'Saturation Physics (Scaling)', count(*) FROM scaling
UNION ALL SELECT 'Attribution Physics (Skew)', count(*) FROM skew
UNION ALL SELECT 'Mass Balance (Rolling Drift)', count(*) FROM balance WHERE abs(rolling_7d_drift) > 500""")
