"""Review text: lexicon sentiment, blended satisfaction, quantile-normal scores and topics.

Sentiment is a join of message tokens to a word-valence table, computed once per
distinct message and joined back. Scores are mapped through a reference-point table of
at most 1000 quantiles, computed per distinct raw score. Topics come from TF-IDF
weights factorised by a distributed non-negative matrix factorisation: each iteration
is one pass over the documents that solves every document's topic weights exactly
(four weights, so every active set can be tried) and reduces the k × vocabulary
statistics that update the topic matrix on the driver.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from marketlens.functions.exprs import inv_norm_cdf, lexicon_tokens, micro_units, word_tokens
from marketlens.session import ScratchTables

# Portuguese stop words removed before topic modelling.
PT_STOPWORDS = (
    "de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "é", "com", "não", "uma", "os", "no",
    "se", "na", "por", "mais", "as", "dos", "como", "mas", "foi", "ao", "ele", "das", "tem", "à",
    "seu", "sua", "ou", "ser", "quando", "muito", "nos", "já", "eu", "também", "só", "pelo", "pela",
    "até", "isso", "ela", "entre", "era", "depois", "sem", "mesmo", "aos", "ter", "seus", "quem",
    "nas", "me", "esse", "eles", "estão", "você", "tinha", "foram", "essa", "num", "nem", "suas",
    "meu", "às", "minha", "têm", "numa", "pelos", "elas", "havia", "seja", "qual", "será", "nós",
    "tenho", "lhe", "deles", "essas", "esses", "pelas", "este", "fosse", "dele", "estou", "está", "sao",
)

# Keyword sets that name a topic from its heaviest terms.
TOPIC_KEYWORDS = {
    "delivery": ("prazo", "entrega", "chegou", "dias", "demora", "atraso", "rapida", "antes", "envio", "correios"),
    "not_received": ("recebi", "ainda", "nao", "aguardando", "nada"),
    "product": ("produto", "veio", "defeito", "qualidade", "quebrado", "errado", "peca", "material"),
    "service": ("atendimento", "vendedor", "loja", "resposta", "email"),
    "recommendation": ("recomendo", "indico", "compraria"),
    "praise": ("bom", "otimo", "excelente", "gostei", "adoro", "super", "parabens"),
}

# Topic labels per side, first matching rule wins; the last entry is the fallback.
TOPIC_RULES = {
    "low": [
        (("not_received",), "Order Not Received"),
        (("delivery",), "Delivery Delay / Issues"),
        (("product",), "Product Quality / Defect"),
        (("service",), "Customer Service Issue"),
        ((("bom", "gostei"),), "Mixed Feedback / Partial Satisfaction"),
        ((), "General Dissatisfaction"),
    ],
    "high": [
        (("delivery",), "Fast / On-time Delivery"),
        (("product",), "Good Product Quality"),
        (("service",), "Great Customer Service"),
        (("recommendation", "praise"), "Highly Recommended / General Praise"),
        ((), "General Satisfaction"),
    ],
}

NEUTRAL_REASON = "No Comment / Neutral"


def _ship_module_by_value() -> None:
    """Pickle this module's helpers by value, so executors need not have the package installed."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass
VADER_ALPHA = 15.0
#: Lexicon terms that are looked up as a map in each row; Spark searches a map from end to end.
MAPPED_TERMS = 500


# Sentiment --------------------------------------------------------------------


def message_compound(df: DataFrame, text_col: str, lexicon: DataFrame, out: str = "compound") -> DataFrame:
    """Add the lexicon compound score of ``text_col``: s / sqrt(s² + 15), s the summed valences.

    Valences are summed as exact millionths; a null, empty or unmatched message scores 0. A
    lexicon of up to ``MAPPED_TERMS`` terms is looked up as a map in each row. A larger one is
    joined to the distinct messages, and null messages stay out of that join.
    """
    lexicon = lexicon.where("term is not null").groupBy("term").agg(F.sum("valence").alias("valence"))
    if lexicon.limit(MAPPED_TERMS + 1).count() <= MAPPED_TERMS:
        return (df.crossJoin(F.broadcast(lexicon_map(lexicon)))
                .withColumn(out, compound_from_map(F.coalesce(F.col(text_col), F.lit("")), F.col("_lexicon"))).drop("_lexicon"))
    msgs = df.select(F.col(text_col).alias("_msg")).where(F.col("_msg").isNotNull()).distinct()
    toks = msgs.select("_msg", F.explode(lexicon_tokens("_msg")).alias("term"))
    lex = lexicon.select("term", micro_units("valence").alias("_vu"))
    sums = toks.join(lex, "term").groupBy("_msg").agg((F.sum("_vu") / F.lit(1e6)).alias("_s"))
    silent = df.where(F.col(text_col).isNull()).withColumns({"_msg": F.lit(None), "_s": F.lit(None)})
    j = df.where(F.col(text_col).isNotNull()).join(sums, F.col(text_col) == F.col("_msg"), "left").union(silent)
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    return j.withColumn(out, s / F.sqrt(s * s + F.lit(VADER_ALPHA))).drop("_msg", "_s")


def lexicon_map(lexicon: DataFrame) -> DataFrame:
    """The lexicon as one row holding a term → valence map, for stream-side lookups."""
    return lexicon.agg(F.map_from_entries(F.collect_list(F.struct("term", "valence"))).alias("_lexicon"))


def compound_from_map(text: Column, lex_map: Column) -> Column:
    """Compound score of ``text`` with the valences looked up in ``lex_map`` (no join)."""
    vals = F.transform(lexicon_tokens(text), lambda t: micro_units(F.coalesce(F.element_at(lex_map, t), F.lit(0.0))))
    s = F.aggregate(vals, F.lit(0).cast("long"), lambda a, b: a + b) / F.lit(1e6)
    return s / F.sqrt(s * s + F.lit(VADER_ALPHA))


def has_comment(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def hybrid_score(score: Column, compound: Column, text: Column) -> Column:
    """stars = (score − 1) / 4; with a comment, 0.5 × stars + 0.5 × (compound + 1) / 2."""
    stars = (score.cast("double") - F.lit(1.0)) / F.lit(4.0)
    blended = F.lit(0.5) * stars + F.lit(0.5) * (compound + F.lit(1.0)) / F.lit(2.0)
    return F.when(has_comment(text), blended).otherwise(stars)


# Quantile-normal scores ---------------------------------------------------------------


def reference_points(df: DataFrame, value: str, levels: list[float], n: int,
                     values_per_bucket: int = 50000, max_buckets: int = 4096) -> DataFrame:
    """One row holding the exact quantiles of ``value`` at ``levels``, as ``_pts``.

    Linear interpolation between order statistics at position (n − 1) × level, written
    v_lo + frac × (v_hi − v_lo) so that a point inside a run of equal values is exactly
    that value. Order statistics come from the histogram of distinct values, which is
    never gathered in one place: distinct values are cut into buckets at approximate
    quantile boundaries, each bucket gets its running counts from a window and its
    offset from the few bucket totals, and the at most 2 × len(levels) positions needed
    are looked up by an equi-join on the bucket. Only the points themselves (one per
    level) end up in one row.
    """
    spark = df.sparkSession
    hist = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    distinct = hist.count()
    buckets = max(1, min(max_buckets, distinct // values_per_bucket + 1))
    if buckets > 1:
        qs = [i / buckets for i in range(1, buckets)]
        cuts = hist.agg(F.percentile_approx("v", qs, 10 * buckets).alias("q")).first()["q"]
        splits = [float("-inf")] + sorted(set(float(x) for x in cuts)) + [float("inf")]
        from pyspark.ml.feature import Bucketizer

        hist = Bucketizer(splits=splits, inputCol="v", outputCol="_bd", handleInvalid="keep").transform(hist) \
            .select("v", "c", F.col("_bd").cast("int").alias("b"))
    else:
        hist = hist.withColumn("b", F.lit(0))
    totals = hist.groupBy("b").agg(F.sum("c").alias("t"))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("b", "t", F.coalesce(F.sum("t").over(before), F.lit(0)).cast("long").alias("off"))
    running = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ends = hist.withColumn("e_in", F.sum("c").over(running)).join(F.broadcast(offsets.select("b", "off")), "b") \
        .select("b", "v", (F.col("off") + F.col("e_in")).alias("e"), (F.col("off") + F.col("e_in") - F.col("c"))
                .alias("e0"))

    lv = spark.createDataFrame([(k, float(x)) for k, x in enumerate(levels)], "k int, level double")
    lv = lv.select("k", (F.lit(float(n - 1)) * F.col("level")).alias("pos")).select(
        "k", F.floor("pos").alias("lo"), (F.col("pos") - F.floor("pos")).alias("frac"))
    wanted = lv.select(F.col("lo").alias("i")).unionByName(
        lv.where(F.col("frac") > 0).select((F.col("lo") + 1).alias("i"))).distinct()
    placed = wanted.join(F.broadcast(offsets), (F.col("i") >= F.col("off")) & (F.col("i") < F.col("off") + F.col("t")))
    stats = placed.select("b", "i").join(ends, "b").where((F.col("i") >= F.col("e0")) & (F.col("i") < F.col("e"))) \
        .select("i", "v")
    lo_v = stats.select(F.col("i").alias("lo"), F.col("v").alias("v_lo"))
    hi_v = stats.select((F.col("i") - 1).alias("lo"), F.col("v").alias("v_hi"))
    pts = lv.join(lo_v, "lo", "left").join(hi_v, "lo", "left").select(
        "k", F.when(F.col("frac") > 0, F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
        .otherwise(F.col("v_lo")).alias("p"))
    return pts.agg(F.transform(F.sort_array(F.collect_list(F.struct("k", "p"))), lambda x: x["p"]).alias("_pts"))


def quantile_normal(df: DataFrame, value: str, out: str, approx: bool = False, mean: float = 50.0,
                    std: float = 15.0, max_points: int = 1000, accuracy: int = 100000,
                    scratch: ScratchTables | None = None) -> DataFrame:
    """Map ``value`` to ``std`` × Φ⁻¹(q) + ``mean`` clipped to [0, 100], q its empirical quantile.

    Reference points are the quantiles of ``value`` at m = min(1000, n) evenly spaced
    levels, exact or (``approx``) from a sketch with rank error 1 / ``accuracy``. A
    value equal to points takes the middle of their levels, the least value 0 and the
    greatest 1; q is clipped to [1e-7, 1 - 1e-7]. The mapping is computed per distinct
    value against one broadcast row of points and joined back; ``scratch`` lets that table be
    written and, if it is small, broadcast, so that rows of one common value stay spread.
    """
    v = F.col(value)
    n = df.where(v.isNotNull()).count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("double"))
    m = min(max_points, n)
    levels = [k / (m - 1) for k in range(m)] if m > 1 else [0.0]
    if approx:
        pts = df.agg(F.percentile_approx(v, levels, accuracy).cast("array<double>").alias("_pts"))
    else:
        pts = reference_points(df, value, levels, n)
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).distinct().crossJoin(F.broadcast(pts))
    x = F.col("_v")
    # Each step is its own projection so the array scans run once per value, not once
    # per reference in the formulas below.
    vals = vals.select("_v", "_pts", F.size(F.filter("_pts", lambda p: p < x)).alias("_lt"),
                       F.size(F.filter("_pts", lambda p: p <= x)).alias("_le"))
    lt, le = F.col("_lt"), F.col("_le")
    vals = vals.select("_v", "_lt", "_le", F.element_at("_pts", 1).alias("_first"),
                       F.element_at("_pts", -1).alias("_last"),
                       F.when(lt > 0, F.element_at("_pts", F.greatest(lt, F.lit(1)))).alias("_lo"), F.try_element_at("_pts", lt + 1).alias("_hi"))
    step = F.lit(1.0 / (m - 1)) if m > 1 else F.lit(0.0)
    eq_q = ((le - 1).cast("double") * step + lt.cast("double") * step) / F.lit(2.0)
    between_q = (x - F.col("_lo")) * step / (F.col("_hi") - F.col("_lo")) + (lt - 1).cast("double") * step
    q = (F.when(x <= F.col("_first"), F.lit(0.0)).when(x >= F.col("_last"), F.lit(1.0))
         .when(le > lt, eq_q).otherwise(between_q))
    vals = vals.select("_v", F.least(F.greatest(q, F.lit(1e-7)), F.lit(1 - 1e-7)).alias("_q"))
    score = F.least(F.greatest(F.lit(std) * inv_norm_cdf(F.col("_q")) + F.lit(mean), F.lit(0.0)), F.lit(100.0))
    mapping = vals.select("_v", score.alias(out))
    if scratch:
        mapping = scratch.keep_small(mapping)
    return df.join(mapping, v == F.col("_v"), "left").drop("_v")


# Topic modelling ----------------------------------------------------------------


def split_by_mean(rows: DataFrame, text_col: str = "review_comment_message") -> DataFrame:
    """clean_text = lower-cased text ('' for null); side 'low' / 'high' around the mean score."""
    mu = rows.agg(F.avg("review_score").alias("_mu"))
    clean = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    j = rows.withColumn("clean_text", clean).crossJoin(F.broadcast(mu))
    long_enough = F.length("clean_text") > 3
    side = (F.when((F.col("review_score") < F.col("_mu")) & long_enough, F.lit("low"))
            .when((F.col("review_score") > F.col("_mu")) & long_enough, F.lit("high")))
    return j.withColumn("side", side).drop("_mu")


def tfidf_weights(docs: DataFrame, keys: list[str], text_col: str = "clean_text",
                  stopwords=PT_STOPWORDS, min_df: int = 2, max_df: float = 0.95,
                  max_features: int = 1000) -> DataFrame:
    """TF-IDF weights per distinct document, with its multiplicity ``_mult``.

    Identical rows are identical documents, so they are weighed once and carry a count.
    Vocabulary: terms in at least ``min_df`` and at most ``max_df`` × n documents, then the
    ``max_features`` with the highest total count (ties by term). idf = ln((1+n)/(1+df)) + 1;
    each document's weights have unit Euclidean norm.
    """
    spark = docs.sparkSession
    d = docs.groupBy(*keys, text_col).agg(F.count(F.lit(1)).alias("_mult"))
    n_row = d.agg(F.sum("_mult").alias("_n"))
    stop = spark.createDataFrame([(w,) for w in stopwords], "term string")
    toks = d.select(*keys, text_col, "_mult", F.explode(word_tokens(text_col)).alias("term"))
    toks = toks.join(F.broadcast(stop), "term", "left_anti")
    tf = toks.groupBy(*keys, text_col, "_mult", "term").agg(F.count(F.lit(1)).alias("tf"))
    freq = tf.groupBy("term").agg(F.sum("_mult").alias("df"), F.sum(F.col("tf") * F.col("_mult")).alias("total"))
    freq = freq.crossJoin(F.broadcast(n_row)).where(
        (F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("_n")))
    vocab = freq.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    w = tf.join(F.broadcast(vocab.select("term", "df", "_n")), "term")
    raw = F.col("tf") * (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    w = w.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*keys, text_col)))
    return w.select(*keys, text_col, "_mult", "term", (F.col("_raw") / norm).alias("weight"))


def explode_multiplicity(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_mult").cast("int")))).drop("_k", "_mult")


_SUBSETS_CACHE: dict[int, list[tuple[int, ...]]] = {}


def _subsets(k: int) -> list[tuple[int, ...]]:
    if k not in _SUBSETS_CACHE:
        _SUBSETS_CACHE[k] = [s for r in range(1, k + 1) for s in itertools.combinations(range(k), r)]
    return _SUBSETS_CACHE[k]


def nnls_small(G: np.ndarray, R: np.ndarray) -> np.ndarray:
    """Solve min_w wᵀGw − 2wᵀr, w ≥ 0, for every row r of R, by trying every active set.

    Exact for small k (2^k − 1 sets); G is k × k positive semi-definite, R is n × k.
    """
    n, k = R.shape
    best = np.zeros((n, k))
    best_obj = np.zeros(n)
    for s in _subsets(k):
        idx = list(s)
        g = G[np.ix_(idx, idx)]
        try:
            sol = np.linalg.solve(g, R[:, idx].T).T
        except np.linalg.LinAlgError:
            sol = (np.linalg.pinv(g) @ R[:, idx].T).T
        ok = np.all(sol >= 0, axis=1)
        obj = np.einsum("ni,ij,nj->n", sol, g, sol) - 2 * np.einsum("ni,ni->n", sol, R[:, idx])
        better = ok & (obj < best_obj - 1e-15)
        if better.any():
            full = np.zeros((int(better.sum()), k))
            full[:, idx] = sol[better]
            best[better] = full
            best_obj[better] = obj[better]
    return best


def _doc_weights(pdf: pd.DataFrame, H: np.ndarray, G: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Topic weights W (docs × k) of a batch given H; also flat indices, values, row ids."""
    lens = pdf["idx"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(pdf)), lens)
    idx = np.concatenate(pdf["idx"].to_numpy()) if len(pdf) else np.zeros(0, dtype=int)
    val = np.concatenate(pdf["val"].to_numpy()) if len(pdf) else np.zeros(0)
    idx = idx.astype(np.int64)
    k = H.shape[0]
    R = np.zeros((len(pdf), k))
    np.add.at(R, rows, val[:, None] * H[:, idx].T)
    return nnls_small(G, R), idx, val, rows


class NMF:
    """Non-negative factorisation V ≈ W H of a (document, term, weight) table.

    Alternating non-negative least squares: with H fixed, every document's weights are
    solved exactly inside its partition; the partial sums WᵀV (k × T) and WᵀW (k × k)
    are reduced by a grouped sum (one row per matrix entry reaches the driver), which
    then solves H column by column. H (k × vocabulary) is the only state and stays
    model-sized.
    """

    def __init__(self, k: int = 4, max_iter: int = 50, tol: float = 1e-4, seed: int = 42, keep=None):
        self.k, self.max_iter, self.tol, self.seed = k, max_iter, tol, seed
        self._keep = keep
        self._scratch: ScratchTables | None = None
        self.H: np.ndarray | None = None
        self.terms: list[str] = []
        self.errors: list[float] = []

    def fit(self, weights: DataFrame, keys: list[str]) -> "NMF":
        _ship_module_by_value()
        terms = sorted(r["term"] for r in weights.select("term").distinct().collect())
        self.terms = terms
        T, k = len(terms), self.k
        if T == 0:
            self.H = np.zeros((k, 0))
            return self
        spark = weights.sparkSession
        tix = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, _ti int")
        docs = (weights.join(F.broadcast(tix), "term")
                .groupBy(*keys, "_mult").agg(F.sort_array(F.collect_list(F.struct("_ti", "weight"))).alias("_s"))
                .select(*keys, "_mult", F.col("_s._ti").alias("idx"), F.col("_s.weight").alias("val")))
        if self._keep is None:
            self._scratch = ScratchTables(spark)
            self._keep = self._scratch.keep
        self._docs = self._keep(docs)
        total = docs.select(F.sum(F.col("_mult") * F.aggregate("val", F.lit(0.0), lambda a, b: a + b)).alias("s"),
                            F.sum("_mult").alias("n")).collect()[0]
        mean_v = (total["s"] or 0.0) / max(1.0, float(total["n"] or 1) * T)
        rng = np.random.default_rng(self.seed)
        H = np.sqrt(max(mean_v, 1e-12) / k) * np.abs(rng.standard_normal((k, T)))
        schema = StructType([StructField("A", ArrayType(DoubleType())), StructField("B", ArrayType(DoubleType())),
                             StructField("err", DoubleType())])
        prev = None
        for _ in range(self.max_iter):
            G = H @ H.T
            Hb, Gb = H, G

            def stats(it, Hb=Hb, Gb=Gb):
                A = np.zeros((k, T))
                B = np.zeros((k, k))
                err = 0.0
                for pdf in it:
                    if pdf.empty:
                        continue
                    W, idx, val, rows = _doc_weights(pdf, Hb, Gb)
                    m = pdf["_mult"].to_numpy().astype(float)
                    np.add.at(A.T, idx, (m[rows] * val)[:, None] * W[rows])
                    B += (W * m[:, None]).T @ W
                    vv = np.zeros(len(pdf))
                    np.add.at(vv, rows, val * val)
                    R = np.zeros((len(pdf), k))
                    np.add.at(R, rows, val[:, None] * Hb[:, idx].T)
                    err += float(np.sum(m * (vv - 2 * np.einsum("nk,nk->n", W, R)
                                             + np.einsum("ni,ij,nj->n", W, Gb, W))))
                yield pd.DataFrame({"A": [A.ravel()], "B": [B.ravel()], "err": [err]})

            parts = self._docs.mapInPandas(stats, schema)
            flat = parts.select(F.posexplode(F.concat("A", "B", F.array("err"))).alias("i", "v"))
            vec = np.zeros(k * T + k * k + 1)
            for r in flat.groupBy("i").agg(F.sum("v").alias("v")).collect():
                vec[r["i"]] = r["v"]
            A = vec[: k * T].reshape(k, T)
            B = vec[k * T: k * T + k * k].reshape(k, k)
            err = float(vec[-1])
            self.errors.append(err)
            H = nnls_small(B, A.T).T
            if prev is not None and abs(prev - err) <= self.tol * max(prev, 1e-12):
                break
            prev = err
        self.H = H
        return self

    def transform(self, keys: list[str]) -> DataFrame:
        """Per distinct document: topic weights and the dominant topic (0 for an all-zero row)."""
        H, k = self.H, self.k
        G = H @ H.T
        schema = StructType([*[f for f in self._docs.schema.fields if f.name in keys or f.name == "_mult"],
                             StructField("topic_weights", ArrayType(DoubleType())),
                             StructField("topic", IntegerType())])
        cols = [f.name for f in schema.fields[:-2]]

        def score(it):
            for pdf in it:
                if pdf.empty:
                    continue
                W, _, _, _ = _doc_weights(pdf, H, G)
                out = pdf[cols].copy()
                out["topic_weights"] = list(W)
                out["topic"] = np.where(W.max(axis=1) > 0, W.argmax(axis=1), 0).astype("int32")
                yield out

        return self._docs.mapInPandas(score, schema)

    def release(self) -> None:
        """Remove the document table written by ``fit`` (when this model wrote it)."""
        if self._scratch is not None:
            self._scratch.drop()

    def top_terms(self, n: int = 5) -> list[list[str]]:
        """The ``n`` heaviest terms of each topic, ties broken by term."""
        out = []
        for row in self.H:
            order = sorted(range(len(self.terms)), key=lambda i: (-row[i], self.terms[i]))
            out.append([self.terms[i] for i in order[:n]])
        return out


def topic_label(top_terms: Column, side: str) -> Column:
    """The label of the first rule of ``side`` whose keywords meet ``top_terms``."""
    expr = None
    fallback = None
    for groups, label in TOPIC_RULES[side]:
        if not groups:
            fallback = label
            continue
        words: list[str] = []
        for g in groups:
            words.extend(g if isinstance(g, tuple) else TOPIC_KEYWORDS[g])
        cond = F.arrays_overlap(top_terms, F.array(*[F.lit(w) for w in words]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))
