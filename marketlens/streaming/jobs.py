"""Structured Streaming jobs over the marketplace sources.

Every job reads a source as a file stream, keeps its progress in a checkpoint folder
and writes its result through ``foreachBatch`` into the versioned store, so a rerun
after a stop resumes from the last committed batch. A micro-batch that is replayed
after a failure rewrites the same result: upserts recompute "latest wins" from the
previous version plus the batch, and appends skip parts that are already complete.
No line is dropped for lateness: nothing is keyed on event-time watermarks, because
restatements and late orders may arrive any time after their date.
"""

from __future__ import annotations

import json
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import parse_ts
from marketlens.operators import text as T
from marketlens.session import dataset_tag, warehouse_root
from marketlens.sources.store import Store, _new_version
from marketlens.sources.tables import read_source, read_source_stream

CAMPAIGN_DAY = ["spend_date", "campaign_id"]
CAMPAIGN_DAY_SCHEMA = ("spend_date date, campaign_id bigint, channel string, spend decimal(18,2), "
                       "impressions bigint, loaded_at timestamp_ntz, load_times array<timestamp_ntz>")
CHANNEL_DAILY_SCHEMA = "spend_date date, channel string, spend decimal(28,2), campaigns bigint, restated bigint"
LINE_COLUMNS = ["channel", "spend", "impressions", "loaded_at"]


def stream_store(spark: SparkSession, root: str, base: str | None = None) -> Store:
    b = (base or warehouse_root(spark)).rstrip("/")
    return Store(spark, f"{b}/marketlens/{dataset_tag(root)}")


def checkpoint_for(store: Store, table_dir: str, has_output: bool) -> str:
    """The checkpoint folder of a stream writing to ``table_dir``.

    Resumes the newest checkpoint while the output holds data. When the output has no
    complete data (never written, or written in another layout), a fresh checkpoint is
    started so the stream reprocesses its source instead of resuming past lost output.
    """
    fs, p = store._fs(table_dir)
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)
                    if st.isDirectory() and st.getPath().getName().startswith("_checkpoint")), reverse=True) \
        if fs.exists(p) else []
    if has_output and names:
        return f"{table_dir}/{names[0]}"
    return f"{table_dir}/_checkpoint-{_new_version()}"


def merge_campaign_days(prev: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Latest load per campaign day over the previous table and new report lines.

    Keeps the distinct load times seen, so restatements can be counted. Applying the
    same lines twice gives the same table.
    """
    new = lines.select(*CAMPAIGN_DAY, *LINE_COLUMNS, F.array("loaded_at").alias("load_times"))
    both = new if prev is None else prev.unionByName(new)
    g = both.groupBy(*CAMPAIGN_DAY).agg(
        F.max_by(F.struct(*LINE_COLUMNS), "loaded_at").alias("l"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_times")))).alias("load_times"))
    return g.select(*CAMPAIGN_DAY, *[F.col(f"l.{c}").alias(c) for c in LINE_COLUMNS], "load_times")


def channel_daily(campaign_days: DataFrame) -> DataFrame:
    """Per (spend_date, channel): counted spend, campaign days and restated campaign days."""
    return campaign_days.groupBy("spend_date", "channel").agg(
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(F.size("load_times") >= 2).alias("restated"))


class MonthlyTable:
    """A table partitioned by month where each write replaces only the months it contains.

    Every write is one job: a new version folder ``v=<id>`` holding ``month=<yyyyMM>``
    sub-folders, complete once Spark's commit writes ``_SUCCESS``. Readers take, for each
    month, the newest complete version that contains it, so an upsert rewrites just the
    months a micro-batch touches and a failed write is never visible.
    """

    def __init__(self, store: Store, namespace: str, name: str):
        self.store, self.namespace, self.name = store, namespace, name

    def _current(self) -> dict[int, str]:
        store = self.store
        root = store.table_dir(self.namespace, self.name)
        fs, p = store._fs(root)
        if not fs.exists(p):
            return {}
        jvm = store.spark.sparkContext._jvm
        versions = sorted((st.getPath().getName() for st in fs.listStatus(p)
                           if st.isDirectory() and st.getPath().getName().startswith("v=")), reverse=True)
        current: dict[int, str] = {}
        for v in versions:
            vdir = jvm.org.apache.hadoop.fs.Path(f"{root}/{v}")
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{v}/_SUCCESS")):
                continue
            for st in fs.listStatus(vdir):
                name = st.getPath().getName()
                if st.isDirectory() and name.startswith("month="):
                    current.setdefault(int(name.split("=", 1)[1]), f"{root}/{v}/{name}")
        return current

    def months(self) -> list[int]:
        return sorted(self._current())

    def read(self, months: list[int] | None = None) -> DataFrame | None:
        current = self._current()
        keys = sorted(current) if months is None else sorted(set(months) & set(current))
        paths = [current[m] for m in keys]
        return self.store.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, month_col: str, sort_within: list[str] | None = None) -> None:
        """Write ``df`` (all rows of every month it contains) as the new version of those months."""
        out = df.withColumn("month", _month(month_col))
        if sort_within:
            out = out.sortWithinPartitions("month", *sort_within)
        out.write.partitionBy("month").parquet(f"{self.store.table_dir(self.namespace, self.name)}/v={_new_version()}")


def _month(col: str):
    return (F.year(col) * 100 + F.month(col)).cast("int")


def run_ad_spend_stream(spark: SparkSession, root: str, store: Store, table: str = "campaign_day_spend",
                        max_files: int | None = None, checkpoint: str | None = None) -> None:
    """Upsert streamed report lines into the campaign-day table and refresh channel totals.

    Both tables are kept per month; each micro-batch rewrites only the months its lines
    fall in (the list of touched months is the only thing collected to the driver).
    """
    days = MonthlyTable(store, "streams", table)
    daily = MonthlyTable(store, "streams", f"{table}_channel_daily")
    cp = checkpoint or checkpoint_for(store, store.table_dir("streams", table), bool(days.months()))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(_month("spend_date")).distinct().collect()]
        merged = merge_campaign_days(days.read(months), batch)
        days.write(merged, "spend_date", sort_within=["spend_date"])
        daily.write(channel_daily(days.read(months)), "spend_date")

    q = (read_source_stream(spark, root, "ad_spend", max_files).writeStream
         .option("checkpointLocation", cp).foreachBatch(upsert).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_ad_spend_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-day spend kept current from streamed report lines, the latest load winning."""
    st = stream_store(spark, root)
    run_ad_spend_stream(spark, root, st)
    out = MonthlyTable(st, "streams", "campaign_day_spend").read()
    return (out if out is not None else spark.createDataFrame([], CAMPAIGN_DAY_SCHEMA)).drop("load_times")


def stream_channel_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per channel from streamed report lines, restatements replacing earlier figures."""
    st = stream_store(spark, root)
    run_ad_spend_stream(spark, root, st)
    out = MonthlyTable(st, "streams", "campaign_day_spend_channel_daily").read()
    return out if out is not None else spark.createDataFrame([], CHANNEL_DAILY_SCHEMA)


ORDERS_DAILY_SCHEMA = "purchase_date date, orders bigint, delivered bigint, with_delivery_time bigint"


def orders_daily_counts(orders: DataFrame) -> DataFrame:
    """Per purchase date: distinct orders, delivered orders and orders with a delivery time."""
    return orders.groupBy(F.to_date(parse_ts("order_purchase_timestamp")).alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.count(parse_ts("order_delivered_customer_date")).alias("with_delivery_time"))


def run_orders_stream(spark: SparkSession, root: str, store: Store, table: str = "orders_daily",
                      max_files: int | None = None, checkpoint: str | None = None) -> None:
    """Count orders per purchase day as records arrive; each order id counts once.

    The stream first drops repeated order ids (state kept in the checkpoint), then
    aggregates per day in update mode; each batch's updated days replace their rows.
    """
    cp = checkpoint or checkpoint_for(store, store.table_dir("streams", table), store.exists("streams", table))
    counts = orders_daily_counts(read_source_stream(spark, root, "shop_orders", max_files).dropDuplicates(["order_id"]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if store.exists("streams", table):
            prev = store.read("streams", table)
            batch = prev.join(batch.select("purchase_date"), "purchase_date", "left_anti").unionByName(batch)
        store.write(batch, "streams", table, sort_within=["purchase_date"])

    q = (counts.writeStream.outputMode("update").option("checkpointLocation", cp).foreachBatch(upsert)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    st = stream_store(spark, root)
    run_orders_stream(spark, root, st)
    if not st.exists("streams", "orders_daily"):  # no orders have arrived yet
        return spark.createDataFrame([], ORDERS_DAILY_SCHEMA)
    return st.read("streams", "orders_daily")


SCORED_SCHEMA = "review_id string, order_id string, review_score int, compound double, hybrid_score double"


def score_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound sentiment and blended raw satisfaction of review rows (line feeds flattened)."""
    r = reviews.withColumn("review_comment_message", F.translate("review_comment_message", "\n", " "))
    s = T.message_compound(r, "review_comment_message", lexicon)
    return s.select("review_id", "order_id", "review_score", "compound",
                    T.hybrid_score(F.col("review_score"), F.col("compound"),
                                   F.col("review_comment_message")).alias("hybrid_score"))


def run_review_stream(spark: SparkSession, root: str, store: Store, table: str = "scored_reviews",
                      max_files: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score review rows as they arrive; exact repeats (in any batch) are scored once.

    The state that tells repeats holds a digest of each row, whatever the length of its texts.

    Parts are named by checkpoint and batch. A stream whose checkpoint was lost starts over under a
    new name, so that its first batches aren't taken for those of the earlier stream.
    """
    has_parts = store.read_parts("streams", table, SCORED_SCHEMA).inputFiles() != []
    cp = checkpoint or checkpoint_for(store, store.table_dir("streams", table), has_parts)
    lexicon = read_source(spark, root, "sentiment_lexicon")
    rows = read_source_stream(spark, root, "order_reviews", max_files)
    distinct_rows = rows.withColumn("_digest", F.md5(F.to_json(F.struct(*rows.columns)))).dropDuplicates(["_digest"])

    def append(batch: DataFrame, batch_id: int) -> None:
        store.write_part(score_reviews(batch, lexicon), "streams", table, f"{_stream_id(spark, cp)}-{batch_id:012d}")

    q = (distinct_rows.writeStream.option("checkpointLocation", cp).foreachBatch(append)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.read_parts("streams", table, SCORED_SCHEMA, _stream_id(spark, cp))


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint was made."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def stream_review_scoring(spark: SparkSession, root: str) -> DataFrame:
    return run_review_stream(spark, root, stream_store(spark, root))


# Result SQL -------------------------------------------------------------------------

_LATEST = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY loaded_at DESC) AS rn FROM ad_spend)
  WHERE rn = 1)"""

STREAM_AD_SPEND_UPSERT_SQL = _LATEST + """
SELECT spend_date, campaign_id, channel, spend, impressions, loaded_at FROM latest"""

STREAM_CHANNEL_SPEND_DAILY_SQL = _LATEST + """,
loads AS (SELECT spend_date, campaign_id, count(DISTINCT loaded_at) AS n FROM ad_spend GROUP BY 1, 2)
SELECT l.spend_date, l.channel, CAST(sum(l.spend) AS DECIMAL(28,2)) AS spend, count(*) AS campaigns,
  count(*) FILTER (WHERE d.n >= 2) AS restated
FROM latest l JOIN loads d ON d.spend_date = l.spend_date AND d.campaign_id = l.campaign_id
GROUP BY l.spend_date, l.channel"""

STREAM_ORDERS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT CAST(try_cast(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date, count(*) AS orders,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
  count(try_cast(order_delivered_customer_date AS TIMESTAMP)) AS with_delivery_time
FROM o GROUP BY 1"""


def _stream_review_sql() -> str:
    from marketlens.plans.reviews import _COMPOUND_CTE, _hybrid_sql

    return ("WITH fact_reviews AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, "
            "replace(review_comment_message, chr(10), ' ') AS review_comment_message, review_creation_date, "
            "review_answer_timestamp FROM order_reviews)," + _COMPOUND_CTE + f"""
SELECT r.review_id, r.order_id, r.review_score,
  coalesce(ms.s, 0.0) / sqrt(coalesce(ms.s, 0.0) * coalesce(ms.s, 0.0) + 15.0) AS compound,
  {_hybrid_sql('r.review_score', 'coalesce(ms.s, 0.0)', 'r.review_comment_message')} AS hybrid_score
FROM fact_reviews r LEFT JOIN msg_scores ms ON ms.m = r.review_comment_message""")


STREAM_REVIEW_SCORING_SQL = _stream_review_sql()
