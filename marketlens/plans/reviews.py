"""Review jobs: sentiment, satisfaction scores, topics and the enriched review table.

Rows are reviews joined to their order's item lines and product and customer context
(one row per review row × item line). Each job takes ``(spark, source_root)``; the
``*_SQL`` constants state the exactly defined results in plain SQL for the tests.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import inv_norm_cdf_sql
from marketlens.operators import text as T
from marketlens.operators import warehouse as W
from marketlens.plans.core import DIM_PRODUCTS_CTE, FACT_ORDERS_CTE, Marketplace, _store, with_ctes

DOC_KEYS = ["review_id", "order_id", "product_id"]
MIN_SIDE_DOCS = 10


class Reviews:
    """Lazily built review tables over one source folder."""

    def __init__(self, spark: SparkSession, root: str, approx: bool = False):
        self.mp = Marketplace(spark, root)
        self.approx = approx
        self.models: dict[str, T.NMF] = {}

    @cached_property
    def context(self) -> DataFrame:
        mp = self.mp
        return mp.keep(W.review_context(mp.fact_reviews, mp.order_lines, mp.dim_products, mp.src.shop_customers))

    @cached_property
    def sentiment(self) -> DataFrame:
        """fact_reviews rows with the compound score of their message."""
        return T.message_compound(self.mp.fact_reviews, "review_comment_message", self.mp.src.sentiment_lexicon)

    @cached_property
    def hybrid(self) -> DataFrame:
        s = self.sentiment
        return s.withColumns({
            "has_comment": T.has_comment(F.col("review_comment_message")),
            "hybrid_score": T.hybrid_score(F.col("review_score"), F.col("compound"), F.col("review_comment_message")),
        })

    @cached_property
    def scored_context(self) -> DataFrame:
        """Context rows with the hybrid score of their review row and the 0-100 satisfaction."""
        c = T.message_compound(self.context, "review_comment_message", self.mp.src.sentiment_lexicon)
        c = self.mp.keep(c.withColumn("hybrid_score", T.hybrid_score(F.col("review_score"), F.col("compound"),
                                                                      F.col("review_comment_message"))))
        return T.quantile_normal(c, "hybrid_score", "satisfaction_score", approx=self.approx,
                                 scratch=self.mp.scratch)

    @cached_property
    def split(self) -> DataFrame:
        return self.mp.keep(T.split_by_mean(self.scored_context))

    @cached_property
    def texts(self) -> DataFrame:
        """Comments with their side, for topics: these need no sentiment."""
        return self.mp.keep(T.split_by_mean(self.context).select(*DOC_KEYS, "clean_text", "side"))

    def docs(self, side: str) -> DataFrame:
        return self.texts.where(F.col("side") == side)

    def weights(self, side: str) -> DataFrame:
        return T.tfidf_weights(self.docs(side), DOC_KEYS)

    def model(self, side: str) -> T.NMF | None:
        """The side's topic model, or None when it has fewer than ten documents."""
        if side not in self.models:
            if self.docs(side).limit(MIN_SIDE_DOCS).count() < MIN_SIDE_DOCS:
                self.models[side] = None
            else:
                self.models[side] = T.NMF(k=4, keep=self.mp.keep).fit(self.weights(side), [*DOC_KEYS, "clean_text"])
        return self.models[side]

    def topics(self, side: str) -> DataFrame | None:
        """Per document row of the side: its dominant topic (0 when it has no vocabulary term)."""
        model = self.model(side)
        if model is None:
            return None
        keys = [*DOC_KEYS, "clean_text"]
        per_doc = model.transform(keys).select(*[F.col(k).alias(f"_t_{k}") for k in keys], "topic").distinct()
        d = self.docs(side).select(*keys)
        cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
        return d.join(per_doc, cond, "left").select(*keys, F.coalesce("topic", F.lit(0)).alias("topic"))

    def labels(self, side: str) -> DataFrame | None:
        model = self.model(side)
        if model is None:
            return None
        spark = self.mp.spark
        rows = [(side, i, terms) for i, terms in enumerate(model.top_terms(5))]
        df = spark.createDataFrame(rows, "side string, topic int, top_terms array<string>")
        return df.withColumn("label", T.topic_label(F.col("top_terms"), side))

    @cached_property
    def reasons(self) -> DataFrame:
        """Every context row with its satisfaction reason."""
        keys = [*DOC_KEYS, "clean_text"]
        labelled = []
        for side in ("low", "high"):
            t, lab = self.topics(side), self.labels(side)
            if t is None:
                continue
            labelled.append(t.join(F.broadcast(lab.select("topic", "label")), "topic")
                            .select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.lit(side).alias("_side"),
                                    F.col("label").alias("_reason")).distinct())
        base = self.split
        if not labelled:
            return base.withColumn("satisfaction_reason", F.lit(T.NEUTRAL_REASON))
        lab = labelled[0]
        for extra in labelled[1:]:
            lab = lab.unionByName(extra)
        lab = self.mp.keep(lab)
        cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys] + [F.col("side") == F.col("_side")]
        j = base.join(lab, cond, "left")
        return j.select(*base.columns, F.coalesce("_reason", F.lit(T.NEUTRAL_REASON)).alias("satisfaction_reason"))


# Jobs ------------------------------------------------------------------------------


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return Reviews(spark, root).sentiment.select("review_id", "order_id", "review_score", "compound")


def hybrid_score(spark: SparkSession, root: str) -> DataFrame:
    return Reviews(spark, root).hybrid.select("review_id", "order_id", "review_score", "has_comment", "hybrid_score")


def normalize_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return Reviews(spark, root).scored_context.select(*DOC_KEYS, "hybrid_score", "satisfaction_score")


def approx_satisfaction_normalization(spark: SparkSession, root: str) -> DataFrame:
    return Reviews(spark, root, approx=True).scored_context.select(*DOC_KEYS, "hybrid_score", "satisfaction_score")


def split_by_mean(spark: SparkSession, root: str) -> DataFrame:
    return T.split_by_mean(Reviews(spark, root).context).select(
        *DOC_KEYS, "review_score", "clean_text", "side")


def review_tfidf(spark: SparkSession, root: str, side: str = "low") -> DataFrame:
    w = Reviews(spark, root).weights(side)
    return T.explode_multiplicity(w).select(*DOC_KEYS, "term", "weight")


def nmf_topics(spark: SparkSession, root: str, side: str = "low") -> DataFrame:
    """Dominant topic and topic weights of each document row of one side."""
    r = Reviews(spark, root)
    model = r.model(side)
    if model is None:
        return spark.createDataFrame([], "review_id string, order_id string, product_id string, topic int, "
                                         "topic_weights array<double>")
    keys = [*DOC_KEYS, "clean_text"]
    known = model.transform(keys).select(*[F.col(k).alias(f"_t_{k}") for k in keys], "topic", "topic_weights").distinct()
    texts = r.docs(side).select(*keys)
    # A text without a term of the vocabulary belongs to no topic more than another: topic 0, all weights 0.
    rows = texts.join(known, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys], "left")
    return rows.select(*DOC_KEYS, F.coalesce("topic", F.lit(0)).alias("topic"),
                       F.coalesce("topic_weights", F.array(*[F.lit(0.0)] * model.k)).alias("topic_weights"))


def label_topics(spark: SparkSession, root: str) -> DataFrame:
    r = Reviews(spark, root)
    out = [df for df in (r.labels("low"), r.labels("high")) if df is not None]
    if not out:
        return spark.createDataFrame([], "side string, topic int, top_terms array<string>, label string")
    return out[0].unionByName(out[1]) if len(out) == 2 else out[0]


def satisfaction_reasons(spark: SparkSession, root: str) -> DataFrame:
    return Reviews(spark, root).reasons.select(*DOC_KEYS, "side", "satisfaction_score", "satisfaction_reason")


def review_satisfaction_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Publish the enriched review table (a new table, message text dropped)."""
    r = Reviews(spark, root)
    out = r.reasons.select("review_id", "order_id", "product_id", "category", "customer_state", "customer_city",
                           "review_score", "satisfaction_score", "satisfaction_reason")
    published = _store(spark, root).write(out, "dwh", "fact_reviews_enriched")
    r.mp.release()
    return published


def review_topic_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each satisfaction reason occurs per product category, with its mean score."""
    e = Reviews(spark, root).reasons
    g = e.groupBy("category", "satisfaction_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("satisfaction_score").alias("mean_score"))
    tot = e.groupBy("category").agg(F.count(F.lit(1)).alias("_cat_rows"))
    return g.join(tot, "category").select("category", "satisfaction_reason", "rows",
                                          (F.col("rows") / F.col("_cat_rows")).alias("share"), "mean_score")


# Result SQL -------------------------------------------------------------------------

_TOKENS = ("list_filter(list_transform(string_split_regex(lower(coalesce({m}, '')), '[ \\t\\r\\n]+'), "
           "lambda t: regexp_replace(t, '^[.,;:!?\"''()]+|[.,;:!?\"''()]+$', '', 'g')), lambda t: length(t) > 0)")

_REVIEWS_CTE = """
fact_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title,
    replace(review_comment_message, chr(10), ' ') AS review_comment_message,
    try_cast(review_creation_date AS TIMESTAMP) AS review_date
  FROM order_reviews)"""

_COMPOUND_CTE = f"""
msg_scores AS (
  SELECT m, sum(CAST(round_even(l.valence * 1000000.0, 0) AS BIGINT)) / 1e6 AS s
  FROM (SELECT m, unnest({_TOKENS.format(m='m')}) AS term
        FROM (SELECT DISTINCT review_comment_message AS m FROM fact_reviews WHERE review_comment_message IS NOT NULL))
  JOIN sentiment_lexicon l USING (term) GROUP BY m)"""


def _hybrid_sql(score: str, s: str, msg: str) -> str:
    stars = f"((CAST({score} AS DOUBLE) - 1.0) / 4.0)"
    comp = f"({s} / sqrt({s} * {s} + 15.0))"
    return (f"CASE WHEN {msg} IS NOT NULL AND {msg} <> '' THEN 0.5 * {stars} + 0.5 * ({comp} + 1.0) / 2.0 "
            f"ELSE {stars} END")


LEXICON_SENTIMENT_SQL = with_ctes(_REVIEWS_CTE, _COMPOUND_CTE, final="""
SELECT r.review_id, r.order_id, r.review_score,
  coalesce(ms.s, 0.0) / sqrt(coalesce(ms.s, 0.0) * coalesce(ms.s, 0.0) + 15.0) AS compound
FROM fact_reviews r LEFT JOIN msg_scores ms ON ms.m = r.review_comment_message""")

HYBRID_SCORE_SQL = with_ctes(_REVIEWS_CTE, _COMPOUND_CTE, final=f"""
SELECT r.review_id, r.order_id, r.review_score,
  (r.review_comment_message IS NOT NULL AND r.review_comment_message <> '') AS has_comment,
  {_hybrid_sql('r.review_score', 'coalesce(ms.s, 0.0)', 'r.review_comment_message')} AS hybrid_score
FROM fact_reviews r LEFT JOIN msg_scores ms ON ms.m = r.review_comment_message""")

_CONTEXT_CTE = f"""
context AS (
  SELECT r.review_id, r.review_score, r.review_comment_message, r.order_id, f.product_id, p.category,
    c.customer_state, c.customer_city,
    {_hybrid_sql('r.review_score', 'coalesce(ms.s, 0.0)', 'r.review_comment_message')} AS hybrid_score
  FROM fact_reviews r JOIN fact_orders f ON f.order_id = r.order_id
  JOIN dim_products p ON p.product_id = f.product_id
  JOIN shop_customers c ON c.customer_id = f.customer_id
  LEFT JOIN msg_scores ms ON ms.m = r.review_comment_message)"""

_STEP = "(1.0 / (pm.m - 1))"
_Q_EXPR = f"""
  CASE WHEN v.h <= pts[1] THEN 0.0 WHEN v.h >= pts[len(pts)] THEN 1.0
       WHEN le > lt THEN ((le - 1) * {_STEP} + lt * {_STEP}) / 2.0
       ELSE (v.h - pts[lt]) * {_STEP} / (pts[lt + 1] - pts[lt]) + (lt - 1) * {_STEP} END"""

NORMALIZE_SATISFACTION_SQL = with_ctes(FACT_ORDERS_CTE, DIM_PRODUCTS_CTE, _REVIEWS_CTE, _COMPOUND_CTE,
                                       _CONTEXT_CTE, final=f"""
, pm AS (SELECT least(1000, count(hybrid_score)) AS m, count(hybrid_score) AS n,
         list_sort(list(hybrid_score)) AS xs FROM context WHERE hybrid_score IS NOT NULL),
pp AS (
  SELECT list_transform(range(0, pm.m), lambda k:
    CASE WHEN (pm.n - 1) * (k / (pm.m - 1)) - floor((pm.n - 1) * (k / (pm.m - 1))) > 0
         THEN pm.xs[CAST(floor((pm.n - 1) * (k / (pm.m - 1))) AS BIGINT) + 1]
              + ((pm.n - 1) * (k / (pm.m - 1)) - floor((pm.n - 1) * (k / (pm.m - 1))))
              * (pm.xs[CAST(floor((pm.n - 1) * (k / (pm.m - 1))) AS BIGINT) + 2]
                 - pm.xs[CAST(floor((pm.n - 1) * (k / (pm.m - 1))) AS BIGINT) + 1])
         ELSE pm.xs[CAST(floor((pm.n - 1) * (k / (pm.m - 1))) AS BIGINT) + 1] END) AS pts
  FROM pm),
v AS (SELECT DISTINCT hybrid_score AS h FROM context),
vq AS (
  SELECT v.h, greatest(1e-7, least(1 - 1e-7, {_Q_EXPR})) AS q
  FROM (SELECT v.h, pp.pts, len(list_filter(pp.pts, lambda p: p < v.h)) AS lt,
          len(list_filter(pp.pts, lambda p: p <= v.h)) AS le FROM v CROSS JOIN pp) v(h, pts, lt, le)
  CROSS JOIN pm),
vs AS (SELECT h, least(100.0, greatest(0.0, 15.0 * {inv_norm_cdf_sql('q')} + 50.0)) AS satisfaction_score FROM vq)
SELECT c.review_id, c.order_id, c.product_id, c.hybrid_score, vs.satisfaction_score
FROM context c JOIN vs ON vs.h = c.hybrid_score""")

SPLIT_BY_MEAN_SQL = with_ctes(FACT_ORDERS_CTE, DIM_PRODUCTS_CTE, _REVIEWS_CTE, _COMPOUND_CTE, _CONTEXT_CTE,
                              final="""
, mu AS (SELECT avg(review_score) AS mu FROM context)
SELECT c.review_id, c.order_id, c.product_id, c.review_score, lower(coalesce(c.review_comment_message, '')) AS clean_text,
  CASE WHEN c.review_score < mu.mu AND length(lower(coalesce(c.review_comment_message, ''))) > 3 THEN 'low'
       WHEN c.review_score > mu.mu AND length(lower(coalesce(c.review_comment_message, ''))) > 3 THEN 'high' END AS side
FROM context c CROSS JOIN mu""")

_STOP_VALUES = ", ".join("('" + w + "')" for w in T.PT_STOPWORDS)

REVIEW_TFIDF_SQL = SPLIT_BY_MEAN_SQL.replace("\nSELECT c.review_id", "\n, split AS (SELECT c.review_id", 1) + f""")
, docs AS (SELECT row_number() OVER () AS doc, * FROM split WHERE side = 'low'),
n AS (SELECT count(*) AS n FROM docs),
stop AS (SELECT * FROM (VALUES {_STOP_VALUES}) s(term)),
toks AS (
  SELECT doc, term FROM (SELECT doc, unnest(regexp_extract_all(clean_text, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM docs)
  WHERE term NOT IN (SELECT term FROM stop)),
tf AS (SELECT doc, term, count(*) AS tf FROM toks GROUP BY 1, 2),
freq AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY 1),
vocab AS (
  SELECT f.term, f.df FROM freq f CROSS JOIN n WHERE f.df >= 2 AND f.df <= 0.95 * n.n
  ORDER BY f.total DESC, f.term LIMIT 1000),
raw AS (
  SELECT tf.doc, tf.term, tf.tf * (ln((1.0 + n.n) / (1.0 + v.df)) + 1.0) AS raw
  FROM tf JOIN vocab v USING (term) CROSS JOIN n)
SELECT d.review_id, d.order_id, d.product_id, raw.term,
  raw.raw / sqrt(sum(raw.raw * raw.raw) OVER (PARTITION BY raw.doc)) AS weight
FROM raw JOIN docs d USING (doc)"""
