"""The core marketplace jobs: warehouse, marketing fact, attribution and finance.

Each public job takes ``(spark, source_root)``: it reads the source tables under that
folder, builds its result as one lazy plan, publishes the tables it owns through the
versioned ``Store`` and returns its result. Upstream steps are recomputed lazily from
the sources, so any job can run on its own; the staged runner in ``plans.stages``
instead publishes every stage and reads the previous stage's tables, which cuts the
lineage between stages on large inputs.

The ``*_SQL`` constants state each result in plain SQL over the source tables (as
DuckDB views named like the tables); the tests compare the jobs with them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import attribution as A
from marketlens.operators import finance as FI
from marketlens.operators import marketing as M
from marketlens.operators import warehouse as W
from marketlens.session import ScratchTables
from marketlens.sources.store import Store
from marketlens.sources.tables import Sources


class Marketplace:
    """Lazily built warehouse and fact DataFrames over one source folder.

    Facts that several branches of one plan read (the order fact, the marketing fact,
    the attributed orders and the item economics) are written once as scratch tables, so
    each is computed once per job instead of once per branch and later plans stay
    short. ``release`` removes the scratch files once the job has published.
    """

    def __init__(self, spark: SparkSession, root: str, seed: int = 42, reuse: bool = True):
        self.spark = spark
        self.root = root
        self.src = Sources(spark, root)
        self.seed = seed
        self.reuse = reuse
        self.scratch = ScratchTables(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` once as a scratch table, cutting its lineage.

        Later plans start from the written files in the shared checkpoint folder, so
        they are planned and run without replaying the upstream joins, and survive the
        loss of the executors that computed them.
        """
        if not self.reuse:
            return df
        return self.scratch.keep(df)

    def keep_small(self, df: DataFrame) -> DataFrame:
        """Materialise a table of days or values once and broadcast it if it is small."""
        return self.scratch.keep_small(df) if self.reuse else df

    def release(self) -> None:
        """Remove the scratch tables this object wrote; call once results are published."""
        self.scratch.drop()

    # warehouse ------------------------------------------------------------
    @property
    def order_lines(self) -> DataFrame:
        """The order fact as a plan, for jobs that read it once: only the columns they need are read."""
        return W.fact_orders(self.src.shop_orders, self.src.order_items)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The order fact, written once for jobs of which several branches read it."""
        return self.keep(self.order_lines)

    @cached_property
    def dim_products(self) -> DataFrame:
        return W.dim_products(self.src.shop_products, self.src.category_translation)

    @cached_property
    def dim_date(self) -> DataFrame:
        return W.dim_date(self.spark)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return W.fact_reviews(self.src.order_reviews)

    # marketing ------------------------------------------------------------
    @cached_property
    def marketing(self) -> DataFrame:
        return self.keep(M.marketing_daily(self.spark, self.src.ad_spend, self.src.channel_params))

    # attribution ----------------------------------------------------------
    @cached_property
    def attributed(self) -> DataFrame:
        return self.keep(A.attribute_weighted(self.fact_orders, self.marketing, self.seed,
                                              self.scratch if self.reuse else None))

    @cached_property
    def fact_orders_attributed(self) -> DataFrame:
        return self.keep(W.update_from(self.fact_orders, self.attributed.select("order_id", "marketing_channel"),
                                       "order_id", ["marketing_channel"], validate=False))

    # finance --------------------------------------------------------------
    @cached_property
    def economics(self) -> DataFrame:
        """Unrounded item economics."""
        rates = FI.commission_by_hash(self.src.shop_sellers)
        cac = self.keep_small(FI.unit_cac(self.marketing, self.fact_orders_attributed))
        return self.keep(FI.item_economics(self.fact_orders_attributed, rates, cac))

    @cached_property
    def financials(self) -> DataFrame:
        return FI.round_money(self.economics).select(*FINANCIALS_COLUMNS)

    @cached_property
    def daily_pnl(self) -> DataFrame:
        return FI.daily_pnl(self.economics, FI.daily_spend(self.marketing))


FINANCIALS_COLUMNS = ["order_id", "order_item_id", "seller_id", "marketing_channel", "date_id", "price",
                      "acquisition_cost", "commission_revenue", "logistics_margin", "ops_cost",
                      "sla_penalty", "net_contribution"]


def _store(spark: SparkSession, root: str) -> Store:
    return Store.for_sources(spark, root)


# Jobs ------------------------------------------------------------------------------


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star schema; return the item-grain order fact."""
    mp, st = Marketplace(spark, root), _store(spark, root)
    st.write(mp.dim_products, "dwh", "dim_products")
    st.write(W.dim_sellers(mp.src.shop_sellers), "dwh", "dim_sellers")
    st.write(W.dim_customers(mp.src.shop_customers), "dwh", "dim_customers")
    st.write(mp.dim_date, "dwh", "dim_date")
    st.write(W.fact_payments(mp.src.order_payments), "dwh", "fact_payments")
    st.write(mp.fact_reviews, "dwh", "fact_reviews")
    out = st.write(mp.order_lines, "dwh", "fact_orders", cluster_by="date_id")
    mp.release()
    return out


def marketing_daily_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dense daily channel marketing fact."""
    mp = Marketplace(spark, root)
    out = _store(spark, root).write(mp.marketing, "dwh", "fact_marketing_daily", sort_within=["date_id"])
    mp.release()
    return out


def attribute_orders(spark: SparkSession, root: str) -> DataFrame:
    """Attribute every order; publish the order fact with its channel; return one row per order."""
    mp, st = Marketplace(spark, root), _store(spark, root)
    attributed = st.write(mp.attributed, "dwh", "attributed_orders")
    merged = W.update_from(mp.fact_orders, attributed.select("order_id", "marketing_channel"),
                           "order_id", ["marketing_channel"])
    st.write(merged, "dwh", "fact_orders", sort_within=["date_id"])
    mp.release()
    return attributed


def update_channels_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the attributed channels into the order fact, rejecting repeated update keys."""
    mp, st = Marketplace(spark, root), _store(spark, root)
    merged = W.update_from(mp.fact_orders, mp.attributed.select("order_id", "marketing_channel"),
                           "order_id", ["marketing_channel"])
    out = st.write(merged, "dwh", "fact_orders", sort_within=["date_id"])
    mp.release()
    return out.select("order_id", "order_item_id", "seller_id", "product_id", "date_id", "price",
                      "freight_value", "marketing_channel")


def unified_financials(spark: SparkSession, root: str) -> DataFrame:
    """Publish item-grain economics (money rounded to cents) as fact_financials."""
    mp = Marketplace(spark, root)
    out = _store(spark, root).write(mp.financials, "dwh", "fact_financials", sort_within=["date_id"])
    mp.release()
    return out


def daily_profit_and_loss(spark: SparkSession, root: str) -> DataFrame:
    """What the marketplace earned or lost each day, and the spend no order absorbed."""
    mp = Marketplace(spark, root)
    out = _store(spark, root).write(mp.daily_pnl, "dwh", "fact_daily_pnl")
    mp.release()
    return out


def seller_subscription_billing(spark: SparkSession, root: str) -> DataFrame:
    """Publish each seller's monthly plan, chosen by trailing three-month GMV."""
    mp = Marketplace(spark, root)
    subs = FI.seller_subscriptions(FI.seller_rolling_gmv(mp.order_lines))
    out = _store(spark, root).write(subs, "dwh", "fact_seller_subscriptions")
    mp.release()
    return out


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return W.order_rollup(Marketplace(spark, root).order_lines)


def dim_products_build(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).dim_products


def fact_reviews_clean(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).fact_reviews


def review_context(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return W.review_context(mp.fact_reviews, mp.order_lines, mp.dim_products, mp.src.shop_customers)


def lookback_pool(spark: SparkSession, root: str) -> DataFrame:
    return A.lookback_pool(Marketplace(spark, root).marketing)


def click_inventory(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    names = [r["channel"] for r in mp.src.channel_params.select("channel").distinct().collect()]
    return A.click_inventory(mp.marketing, A.order_channels(names))


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return A.attribution_summary(mp.attributed, mp.marketing)


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: total spend, total modelled clicks and the plain mean of daily CTR."""
    m = Marketplace(spark, root).marketing
    return m.groupBy("channel").agg(
        F.sum("spend").cast("decimal(28,2)").alias("total_spend"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.avg("effective_ctr").alias("avg_ctr"),
    )


def adstock_carryover(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return M.adstock_carryover(spark, mp.src.ad_spend, mp.src.channel_params)


def phase_budget(spark: SparkSession, root: str) -> DataFrame:
    return M.phase_budget(spark, Marketplace(spark, root).src.channel_params)


def cpc_clicks(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return M.cpc_clicks(mp.src.ad_spend, mp.src.channel_params)


def carryover_pool(spark: SparkSession, root: str) -> DataFrame:
    mp = Marketplace(spark, root)
    return M.carryover_pool(M.cpc_clicks(mp.src.ad_spend, mp.src.channel_params))


# Result SQL -------------------------------------------------------------------------

FACT_ORDERS_CTE = """
fact_orders AS (
  SELECT o.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, o.order_status,
    try_cast(o.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
    try_cast(o.order_approved_at AS TIMESTAMP) AS order_approved_at,
    try_cast(o.order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
    try_cast(o.order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
    CAST(strftime(try_cast(o.order_purchase_timestamp AS TIMESTAMP), '%Y%m%d') AS INTEGER) AS date_id,
    i.price, i.freight_value, i.price + i.freight_value AS total_value,
    CAST(NULL AS VARCHAR) AS marketing_channel,
    CAST(NULL AS DECIMAL(18,2)) AS acquisition_cost, CAST(NULL AS DECIMAL(18,2)) AS net_profit
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id)"""

DIM_PRODUCTS_CTE = """
dim_products AS (
  SELECT p.product_id,
    coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
    p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM shop_products p LEFT JOIN category_translation t
    ON p.product_category_name = t.product_category_name)"""

LATEST_LOADS_CTE = """
latest_loads AS (
  SELECT spend_date, campaign_id, channel, spend, impressions, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY loaded_at DESC) AS rn
    FROM ad_spend) WHERE rn = 1),
daily_spend AS (
  SELECT spend_date, channel, sum(spend) AS spend, sum(coalesce(impressions, 0)) AS imps,
    count(*) AS campaigns
  FROM latest_loads GROUP BY spend_date, channel)"""

MARKETING_CTE = LATEST_LOADS_CTE + """,
mk_days AS (
  SELECT CAST(d AS DATE) AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
  FROM generate_series(TIMESTAMP '2016-09-01', TIMESTAMP '2018-10-31', INTERVAL 1 DAY) AS t(d)),
mk_x AS (
  SELECT g.date, g.date_id, c.channel, coalesce(s.spend, 0) AS spend,
    CASE WHEN c.cpm > 0 THEN CAST(coalesce(s.spend, 0) AS DOUBLE) / c.cpm * 1000.0
         ELSE CAST(coalesce(s.imps, 0) AS DOUBLE) END AS x,
    c.base_ctr, c.saturation_cap, greatest(0.001, 1.0 - c.decay) AS alpha,
    row_number() OVER (PARTITION BY c.channel ORDER BY g.date_id) AS t
  FROM mk_days g CROSS JOIN channel_params c
  LEFT JOIN daily_spend s ON s.spend_date = g.date AND s.channel = c.channel),
mk_stock(channel, t, ad_stock) AS (
  SELECT channel, t, x FROM mk_x WHERE t = 1
  UNION ALL
  SELECT x.channel, x.t, x.alpha * x.x + (1.0 - x.alpha) * s.ad_stock
  FROM mk_stock s JOIN mk_x x ON x.channel = s.channel AND x.t = s.t + 1),
mk_full AS (
  SELECT x.date, x.date_id, x.channel, x.spend, x.x, s.ad_stock,
    CASE WHEN x.saturation_cap > 0
      THEN x.base_ctr * (1.0 / (1.0 + (s.ad_stock / x.saturation_cap) * sqrt(s.ad_stock / x.saturation_cap)))
      ELSE x.base_ctr * 1.0 END AS ctr
  FROM mk_x x JOIN mk_stock s ON s.channel = x.channel AND s.t = x.t),
marketing_full AS (
  SELECT date, date_id, channel, CAST(spend AS DECIMAL(18,2)) AS spend,
    CAST(trunc(x) AS BIGINT) AS impressions, CAST(trunc(ad_stock * ctr) AS BIGINT) AS clicks,
    round_even(ctr * 10000.0, 0) / 10000.0 AS effective_ctr, round_even(ad_stock, 0) AS ad_stock,
    ad_stock AS raw_ad_stock
  FROM mk_full),
marketing AS (
  SELECT date_id, channel, spend, impressions, clicks, effective_ctr, ad_stock FROM marketing_full)"""

ATTRIBUTION_CTE = """
orders_d AS (SELECT DISTINCT order_id, date_id FROM fact_orders),
pool AS (
  SELECT CAST(strftime(m.date + l.lag, '%Y%m%d') AS INTEGER) AS date_id, m.channel,
    CAST(sum(m.clicks * l.w) AS BIGINT) AS pool6
  FROM marketing_full m CROSS JOIN (VALUES (0, 6), (1, 3), (2, 2)) AS l(lag, w)
  WHERE m.clicks > 0 GROUP BY 1, 2 HAVING sum(m.clicks * l.w) > 0),
pool_cum AS (
  SELECT date_id, channel, pool6,
    sum(pool6) OVER (PARTITION BY date_id ORDER BY channel ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
    sum(pool6) OVER (PARTITION BY date_id) AS t6
  FROM pool),
quota AS (
  SELECT p.date_id, p.n, coalesce(t.t6, 0) AS t6,
    CASE WHEN coalesce(t.t6, 0) < 6 THEN 0 WHEN t.t6 >= 6 * p.n THEN p.n ELSE t.t6 // 6 END AS quota
  FROM (SELECT date_id, count(*) AS n FROM orders_d GROUP BY date_id) p
  LEFT JOIN (SELECT DISTINCT date_id, t6 FROM pool_cum) t ON t.date_id = p.date_id),
ranked AS (
  SELECT o.order_id, o.date_id, q.quota, q.t6,
    row_number() OVER (PARTITION BY o.date_id ORDER BY o.order_id) AS rnk
  FROM orders_d o JOIN quota q ON q.date_id = o.date_id),
drawn AS (
  SELECT order_id, date_id, quota > 0 AND rnk <= quota AS paid,
    CASE WHEN quota > 0 AND rnk <= quota
      THEN ('0x' || substr(md5('42|attribution|' || order_id), 1, 13))::BIGINT % t6 END AS rv
  FROM ranked),
attributed AS (
  SELECT d.order_id, d.date_id, coalesce(pc.channel, 'Direct/Organic') AS marketing_channel
  FROM drawn d LEFT JOIN pool_cum pc
    ON d.paid AND pc.date_id = d.date_id AND d.rv >= pc.hi - pc.pool6 AND d.rv < pc.hi),
fact_orders_attr AS (
  SELECT f.* REPLACE (a.marketing_channel AS marketing_channel)
  FROM fact_orders f JOIN attributed a ON a.order_id = f.order_id)"""


def _adler32_sql(col: str) -> str:
    hx = f"hex(encode({col}))"
    bs = f"list_transform(range(0, length({hx}) // 2), lambda i: ('0x' || substr({hx}, 2 * i + 1, 2))::BIGINT)"
    n = f"length({hx}) // 2"
    a = f"((1 + coalesce(list_sum({bs}), 0)) % 65521)"
    b = f"(({n} + coalesce(list_sum(list_transform({bs}, lambda x, i: x * ({n} - i + 1))), 0)) % 65521)"
    return f"({b} * 65536 + {a})"


def _whole_days_sql(a: str, b: str) -> str:
    return f"coalesce(CAST(floor(date_diff('second', {a}, {b}) / 86400.0) AS BIGINT), 0)"


FINANCE_CTE = f"""
rates AS (
  SELECT seller_id, CASE WHEN adl % 100 < 20 THEN 0.10 WHEN adl % 100 < 80 THEN 0.15 ELSE 0.20 END AS rate
  FROM (SELECT DISTINCT seller_id, {_adler32_sql('seller_id')} AS adl FROM shop_sellers)),
cac AS (
  SELECT m.date_id, m.channel,
    coalesce(CAST(m.spend AS DOUBLE) / CAST(nullif(a.orders, 0) AS DOUBLE), 0.0) AS unit_cac
  FROM marketing m LEFT JOIN (
    SELECT date_id, marketing_channel AS channel, count(DISTINCT order_id) AS orders
    FROM fact_orders_attr WHERE marketing_channel IS NOT NULL GROUP BY 1, 2) a
    ON a.date_id = m.date_id AND a.channel = m.channel),
econ_base AS (
  SELECT f.order_id, f.order_item_id, f.seller_id, f.product_id, f.marketing_channel, f.date_id,
    f.order_status, f.price,
    CASE WHEN f.marketing_channel <> 'Direct/Organic' AND c.unit_cac IS NOT NULL
              AND sum(f.price) OVER (PARTITION BY f.order_id) <> 0
         THEN c.unit_cac * f.price / sum(f.price) OVER (PARTITION BY f.order_id) ELSE 0.0 END AS acquisition_cost,
    CASE WHEN f.order_status = 'delivered' THEN f.price * coalesce(r.rate, 0.15) ELSE 0.0 END AS commission_revenue,
    f.freight_value - 1.10 * f.freight_value AS logistics_margin,
    1.50 AS ops_cost,
    CASE WHEN f.order_status = 'delivered'
              AND {_whole_days_sql('f.order_purchase_timestamp', 'f.order_delivered_customer_date')}
                  > {_whole_days_sql('f.order_purchase_timestamp', 'f.order_estimated_delivery_date')} + 2
         THEN f.freight_value * 0.5 ELSE 0.0 END AS sla_penalty
  FROM fact_orders_attr f
  LEFT JOIN rates r ON r.seller_id = f.seller_id
  LEFT JOIN cac c ON c.date_id = f.date_id AND c.channel = f.marketing_channel),
econ AS (
  SELECT *, commission_revenue + logistics_margin - ops_cost - sla_penalty - acquisition_cost AS net_contribution
  FROM econ_base)"""


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


FINANCIALS_CTE = f"""
financials AS (
  SELECT order_id, order_item_id, seller_id, marketing_channel, date_id, {_r2('price')} AS price,
    {_r2('acquisition_cost')} AS acquisition_cost, {_r2('commission_revenue')} AS commission_revenue,
    {_r2('logistics_margin')} AS logistics_margin, {_r2('ops_cost')} AS ops_cost,
    {_r2('sla_penalty')} AS sla_penalty, {_r2('net_contribution')} AS net_contribution
  FROM econ)"""

def _micro_sql(x: str) -> str:
    return f"CAST(round_even(({x}) * 1000000.0, 0) AS BIGINT)"


def _cents_sql(s: str) -> str:
    q = f"CAST(floor(({s}) / 10000.0) AS BIGINT)"
    return (f"(CAST({q} + CASE WHEN ({s}) - {q} * 10000 > 5000 THEN 1 "
            f"WHEN ({s}) - {q} * 10000 = 5000 AND {q} % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 100.0)")


PNL_CTE = f"""
pnl_raw AS (
  SELECT coalesce(e.date_id, s.date_id) AS date_id,
    coalesce(s.spend_u, 0) AS spend_u, coalesce(e.commission_u, 0) AS commission_u,
    coalesce(e.margin_u, 0) AS margin_u, coalesce(e.ops_u, 0) AS ops_u,
    coalesce(e.penalty_u, 0) AS penalty_u, coalesce(e.cac_u, 0) AS cac_u
  FROM (SELECT date_id, sum({_micro_sql('commission_revenue')}) AS commission_u,
          sum({_micro_sql('logistics_margin')}) AS margin_u, sum({_micro_sql('ops_cost')}) AS ops_u,
          sum({_micro_sql('sla_penalty')}) AS penalty_u, sum({_micro_sql('acquisition_cost')}) AS cac_u
        FROM econ GROUP BY date_id) e
  FULL JOIN (SELECT date_id, sum({_micro_sql('CAST(spend AS DOUBLE)')}) AS spend_u FROM marketing GROUP BY date_id) s
    ON s.date_id = e.date_id),
pnl AS (
  SELECT CAST(date_id AS INTEGER) AS date_id, {_cents_sql('spend_u')} AS total_marketing_spend,
    {_cents_sql('commission_u')} AS commission_revenue, {_cents_sql('margin_u')} AS logistics_margin,
    {_cents_sql('ops_u')} AS ops_cost, {_cents_sql('penalty_u')} AS sla_penalty,
    {_cents_sql('cac_u')} AS acquisition_cost,
    {_cents_sql('CASE WHEN spend_u - cac_u > 10000 THEN spend_u - cac_u ELSE 0 END')} AS marketing_waste,
    {_cents_sql('commission_u + margin_u - ops_u - penalty_u - spend_u')} AS net_profit_loss
  FROM pnl_raw)"""


def msum(x: str) -> str:
    """SQL for the exact money sum used by the jobs: Σ round_even(x × 10^6) / 10^6."""
    return f"(sum(CAST(round_even(({x}) * 1000000.0, 0) AS BIGINT)) / 1000000.0)"


def with_ctes(*ctes: str, final: str) -> str:
    """Join CTE fragments into one recursive WITH query ending in ``final``."""
    return "WITH RECURSIVE " + ",".join(c.strip("\n") for c in ctes) + "\n" + final


FULL_CHAIN = (FACT_ORDERS_CTE, MARKETING_CTE, ATTRIBUTION_CTE, FINANCE_CTE)

BUILD_WAREHOUSE_SQL = with_ctes(FACT_ORDERS_CTE, final="SELECT * FROM fact_orders")
DIM_PRODUCTS_BUILD_SQL = with_ctes(DIM_PRODUCTS_CTE, final="SELECT * FROM dim_products")
FACT_REVIEWS_CLEAN_SQL = """
SELECT review_id, order_id, review_score, review_comment_title,
  replace(review_comment_message, chr(10), ' ') AS review_comment_message,
  try_cast(review_creation_date AS TIMESTAMP) AS review_date
FROM order_reviews"""
MARKETING_DAILY_BUILD_SQL = with_ctes(MARKETING_CTE, final="SELECT * FROM marketing")
ADSTOCK_CARRYOVER_SQL = with_ctes(
    MARKETING_CTE, final="SELECT date_id, channel, raw_ad_stock AS ad_stock FROM marketing_full")
CHANNEL_PERFORMANCE_SQL = with_ctes(MARKETING_CTE, final="""
SELECT channel, CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend, CAST(sum(clicks) AS BIGINT) AS total_clicks,
  avg(effective_ctr) AS avg_ctr
FROM marketing GROUP BY channel""")
LOOKBACK_POOL_SQL = with_ctes(MARKETING_CTE, FACT_ORDERS_CTE, ATTRIBUTION_CTE, final="""
SELECT date_id, channel, pool6 / 6.0 AS pool, pool6 FROM pool""")
CLICK_INVENTORY_SQL = with_ctes(MARKETING_CTE, final="""
SELECT date_id,
  CAST(coalesce(sum(clicks) FILTER (WHERE channel = 'Facebook_Ads'), 0) AS BIGINT) AS Facebook_Ads,
  CAST(coalesce(sum(clicks) FILTER (WHERE channel = 'Google_Search'), 0) AS BIGINT) AS Google_Search,
  CAST(coalesce(sum(clicks) FILTER (WHERE channel = 'Influencer_Instagram'), 0) AS BIGINT) AS Influencer_Instagram,
  CAST(coalesce(sum(clicks) FILTER (WHERE channel = 'Email_Marketing'), 0) AS BIGINT) AS Email_Marketing,
  CAST(coalesce(sum(clicks) FILTER (WHERE channel = 'Organic_SEO'), 0) AS BIGINT) AS Organic_SEO
FROM marketing WHERE clicks > 0 GROUP BY date_id""")
ATTRIBUTE_ORDERS_SQL = with_ctes(*FULL_CHAIN[:3], final="SELECT * FROM attributed")
ATTRIBUTION_SUMMARY_SQL = with_ctes(*FULL_CHAIN[:3], final="""
SELECT (SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM marketing) AS total_clicks,
  count(*) AS total_orders,
  count(*) FILTER (WHERE marketing_channel <> 'Direct/Organic') AS paid_orders,
  count(*) FILTER (WHERE marketing_channel = 'Direct/Organic') AS organic_orders
FROM attributed""")
UPDATE_CHANNELS_MERGE_SQL = with_ctes(*FULL_CHAIN[:3], final="""
SELECT order_id, order_item_id, seller_id, product_id, date_id, price, freight_value, marketing_channel
FROM fact_orders_attr""")
UNIFIED_FINANCIALS_SQL = with_ctes(*FULL_CHAIN, FINANCIALS_CTE, final="SELECT * FROM financials")
DAILY_PROFIT_AND_LOSS_SQL = with_ctes(*FULL_CHAIN, PNL_CTE, final="SELECT * FROM pnl")
SELLER_SUBSCRIPTION_BILLING_SQL = with_ctes(FACT_ORDERS_CTE, final="""
, monthly AS (
  SELECT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
    sum(CAST(round_even(price * 1000000.0, 0) AS BIGINT)) AS gmv_u
  FROM fact_orders GROUP BY 1, 2),
span AS (SELECT seller_id, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1),
dense AS (
  SELECT s.seller_id, CAST(m AS DATE) AS month
  FROM span s, LATERAL generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)),
rolled AS (
  SELECT d.seller_id, d.month,
    avg(coalesce(m.gmv_u, 0)) OVER (PARTITION BY d.seller_id ORDER BY d.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_u
  FROM dense d LEFT JOIN monthly m ON m.seller_id = d.seller_id AND m.month = d.month)
SELECT CAST(strftime(month, '%Y%m%d') AS INTEGER) AS date_id, seller_id,
  CASE WHEN rolling_u > 10000000000 THEN 'Enterprise' WHEN rolling_u > 2000000000 THEN 'Pro' ELSE 'Basic' END AS plan_type,
  CASE WHEN rolling_u > 10000000000 THEN 999.90 WHEN rolling_u > 2000000000 THEN 199.90 ELSE 49.90 END::DOUBLE
    AS subscription_fee
FROM rolled""")
ORDER_ROLLUP_SQL = with_ctes(FACT_ORDERS_CTE, final="""
SELECT order_id, date_id, max(seller_id) AS seller_id, max(product_id) AS product_id,
  """ + msum("price") + """ AS price, """ + msum("freight_value") + """ AS freight_value, count(*) AS items_count
FROM fact_orders WHERE date_id BETWEEN 20170101 AND 20180831 GROUP BY order_id, date_id""")
REVIEW_CONTEXT_SQL = with_ctes(FACT_ORDERS_CTE, DIM_PRODUCTS_CTE, final="""
SELECT r.review_id, r.review_score, replace(r.review_comment_message, chr(10), ' ') AS review_comment_message,
  r.order_id, f.product_id, p.category, c.customer_state, c.customer_city
FROM order_reviews r JOIN fact_orders f ON f.order_id = r.order_id
JOIN dim_products p ON p.product_id = f.product_id
JOIN shop_customers c ON c.customer_id = f.customer_id""")
PHASE_BUDGET_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2016-09-01', TIMESTAMP '2018-10-31', INTERVAL 1 DAY) t(d)),
f AS (
  SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id,
    (CASE WHEN month(date) = 11 AND day(date) BETWEEN 20 AND 28 THEN 3.5
          WHEN month(date) = 12 AND day(date) BETWEEN 1 AND 15 THEN 1.8
          WHEN month(date) = 1 THEN 0.8
          WHEN month(date) = 2 AND day(date) BETWEEN 5 AND 12 THEN 1.3
          WHEN month(date) = 5 AND day(date) BETWEEN 1 AND 10 THEN 1.4 ELSE 1.0 END)::DOUBLE
    * (CASE WHEN isodow(date) IN (6, 7) THEN 0.9 ELSE 1.0 END)::DOUBLE AS factor
  FROM days)
SELECT f.date_id, c.channel, greatest(0.0, c.daily_budget * 1.0 * f.factor) AS spend
FROM f CROSS JOIN channel_params c"""
CPC_CLICKS_SQL = with_ctes(LATEST_LOADS_CTE, final="""
SELECT CAST(strftime(s.spend_date, '%Y%m%d') AS INTEGER) AS date_id, s.channel,
  CAST(s.spend AS DECIMAL(18,2)) AS spend, c.cpc / 1.0 AS unit_cost,
  CAST(trunc(CAST(s.spend AS DOUBLE) / (c.cpc / 1.0)) AS BIGINT) AS clicks
FROM daily_spend s JOIN channel_params c ON c.channel = s.channel WHERE c.cpc IS NOT NULL""")
CARRYOVER_POOL_SQL = with_ctes(LATEST_LOADS_CTE, final="""
, cpc AS (
  SELECT s.spend_date, s.channel, c.cpc / 1.0 AS unit_cost,
    CAST(trunc(CAST(s.spend AS DOUBLE) / (c.cpc / 1.0)) AS BIGINT) AS clicks
  FROM daily_spend s JOIN channel_params c ON c.channel = s.channel WHERE c.cpc IS NOT NULL),
parts AS (
  SELECT cpc.spend_date + l.lag AS day, cpc.channel, (cpc.clicks * l.tenths) // 10 AS part, cpc.unit_cost
  FROM cpc CROSS JOIN (VALUES (0, 6), (1, 3), (2, 1)) AS l(lag, tenths))
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, channel, CAST(sum(part) AS BIGINT) AS clicks,
  sum(part * unit_cost) AS total_cost, sum(part * unit_cost) / sum(part) AS unit_cost
FROM parts WHERE part > 0 AND day <= DATE '2018-08-31' GROUP BY 1, 2""")
