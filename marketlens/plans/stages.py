"""Ingest, export and the staged pipeline runner.

``run_all_stages`` runs ingest → warehouse → marketing → attribution → finance in
order. Each stage publishes its tables and the next stage reads them back, so on
large inputs every stage starts from stored tables instead of replaying the lineage
of the ones before it. The first failing stage stops the run; later stages are
reported as skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession


from marketlens.operators import attribution as A
from marketlens.operators import finance as FI
from marketlens.operators import marketing as M
from marketlens.operators import warehouse as W
from marketlens.plans.core import (
    ATTRIBUTION_CTE,
    FACT_ORDERS_CTE,
    FINANCE_CTE,
    FINANCIALS_COLUMNS,
    FINANCIALS_CTE,
    FULL_CHAIN,
    MARKETING_CTE,
    Marketplace,
    _store,
    with_ctes,
)
from marketlens.session import ScratchTables, ensure_checkpoint_dir
from marketlens.sources.sinks import export_json
from marketlens.sources.store import Store
from marketlens.sources.tables import RAW_SOURCES, read_source

log = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name string, row_count bigint, status string"
STAGES_SCHEMA = "stage_order int, stage string, status string, rows_written bigint"


def ingest_sources(spark: SparkSession, root: str, store: Store, sources=RAW_SOURCES) -> list[tuple]:
    """Load each source under its declared schema into ``raw.<name>``; one status per source."""
    rows = []
    for name in sources:
        try:
            out = store.write(read_source(spark, root, name), "raw", name)
            rows.append((name, out.count(), "loaded"))
        except Exception as exc:  # a broken or missing source fails only its own row
            log.warning("ingest of %s failed: %s", name, str(exc).splitlines()[0] if str(exc) else exc)
            rows.append((name, None, "failed"))
    return rows


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw marketplace source into its own raw table and report a status per source."""
    rows = ingest_sources(spark, root, _store(spark, root))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def export_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Export item-level financials as JSON Lines keeping null fields, and read them back."""
    mp = Marketplace(spark, root)
    cols = ["order_id", "order_item_id", "seller_id", "marketing_channel", "date_id", "price",
            "acquisition_cost", "commission_revenue", "net_contribution"]
    out = export_json(mp.financials.select(*cols), _store(spark, root), "fact_financials_json")
    mp.release()
    return out


class _RawSources:
    """Sources for later stages: the published raw tables, others from the source folder."""

    def __init__(self, spark: SparkSession, root: str, store: Store):
        self.spark, self.root, self.store = spark, root, store

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in RAW_SOURCES:
            return self.store.read("raw", name)
        return read_source(self.spark, self.root, name)


def _stage_warehouse(spark, root, st) -> int:
    src = _RawSources(spark, root, st)
    st.write(W.dim_products(src.shop_products, src.category_translation), "dwh", "dim_products")
    st.write(W.dim_sellers(src.shop_sellers), "dwh", "dim_sellers")
    st.write(W.dim_customers(src.shop_customers), "dwh", "dim_customers")
    st.write(W.dim_date(spark), "dwh", "dim_date")
    st.write(W.fact_payments(src.order_payments), "dwh", "fact_payments")
    st.write(W.fact_reviews(src.order_reviews), "dwh", "fact_reviews")
    return st.write(W.fact_orders(src.shop_orders, src.order_items), "dwh", "fact_orders",
                    sort_within=["date_id"]).count()


def _stage_marketing(spark, root, st) -> int:
    src = _RawSources(spark, root, st)
    return st.write(M.marketing_daily(spark, src.ad_spend, src.channel_params), "dwh", "fact_marketing_daily",
                    sort_within=["date_id"]).count()


def _stage_attribution(spark, root, st) -> int:
    fact, marketing = st.read("dwh", "fact_orders"), st.read("dwh", "fact_marketing_daily")
    scratch = ScratchTables(spark)
    attributed = st.write(A.attribute_weighted(fact, marketing, scratch=scratch), "dwh", "attributed_orders")
    merged = W.update_from(fact, attributed.select("order_id", "marketing_channel"), "order_id",
                           ["marketing_channel"])
    st.write(merged, "dwh", "fact_orders", sort_within=["date_id"])
    scratch.drop()
    return attributed.count()


def _stage_finance(spark, root, st) -> int:
    src = _RawSources(spark, root, st)
    fact, marketing = st.read("dwh", "fact_orders"), st.read("dwh", "fact_marketing_daily")
    rates = FI.commission_by_hash(src.shop_sellers)
    scratch = ScratchTables(spark)
    econ = scratch.keep(FI.item_economics(fact, rates, scratch.keep_small(FI.unit_cac(marketing, fact))))
    fin = st.write(FI.round_money(econ).select(*FINANCIALS_COLUMNS), "dwh", "fact_financials",
                   sort_within=["date_id"])
    st.write(FI.daily_pnl(econ, FI.daily_spend(marketing)), "dwh", "fact_daily_pnl")
    st.write(FI.seller_subscriptions(FI.seller_rolling_gmv(fact)), "dwh", "fact_seller_subscriptions")
    n = fin.count()
    scratch.drop()
    return n


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Run the five stages in order, stopping at the first failure; one status row per stage."""
    ensure_checkpoint_dir(spark)
    st = _store(spark, root)
    rows: list[tuple] = []
    failed = False

    def ingest(spark, root, st) -> int:
        status = ingest_sources(spark, root, st)
        if any(s[2] != "loaded" for s in status):
            raise RuntimeError("some sources failed to load: " + ", ".join(s[0] for s in status if s[2] != "loaded"))
        return sum(s[1] for s in status)

    stages = [("ingest", ingest), ("warehouse", _stage_warehouse), ("marketing", _stage_marketing),
              ("attribution", _stage_attribution), ("finance", _stage_finance)]
    for order, (name, fn) in enumerate(stages, start=1):
        if failed:
            rows.append((order, name, "skipped", None))
            continue
        try:
            rows.append((order, name, "ok", int(fn(spark, root, st))))
        except Exception as exc:  # the first failing stage stops the run
            log.warning("stage %s failed: %s", name, str(exc).splitlines()[0] if str(exc) else exc)
            rows.append((order, name, "failed", None))
            failed = True
    return spark.createDataFrame(rows, STAGES_SCHEMA)


# Result SQL -------------------------------------------------------------------------

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, 'loaded' AS status FROM {n}" for n in RAW_SOURCES)

EXPORT_JSON_RECORDS_SQL = with_ctes(*FULL_CHAIN, FINANCIALS_CTE, final="""
SELECT order_id, order_item_id, seller_id, marketing_channel, date_id, price, acquisition_cost,
  commission_revenue, net_contribution FROM financials""")

RUN_ALL_STAGES_SQL = with_ctes(FACT_ORDERS_CTE, MARKETING_CTE, ATTRIBUTION_CTE, FINANCE_CTE, final=f"""
SELECT 1 AS stage_order, 'ingest' AS stage, 'ok' AS status,
  CAST(({' + '.join(f'(SELECT count(*) FROM {n})' for n in RAW_SOURCES)}) AS BIGINT) AS rows_written
UNION ALL SELECT 2, 'warehouse', 'ok', (SELECT count(*) FROM fact_orders)
UNION ALL SELECT 3, 'marketing', 'ok', (SELECT count(*) FROM marketing)
UNION ALL SELECT 4, 'attribution', 'ok', (SELECT count(*) FROM attributed)
UNION ALL SELECT 5, 'finance', 'ok', (SELECT count(*) FROM econ)""")


