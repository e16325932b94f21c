"""Exact top-k search by inner product over integer vectors.

Vectors are sorted by length, longest first, and packed into blocks; the queries are packed
the same way. The longest vectors give each query a first bound on its k-th best score. After
that, Cauchy-Schwarz rules out vectors by length alone: a block of queries is sent only to
blocks of vectors long enough to reach a bound. There it rules out single vectors: an SVD of all vectors rotates them so
that the first dimensions carry most of their length, and the partial sum over these plus the
product of the remaining lengths bounds the score. Only the survivors get an exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

BLOCK = 1024
#: Blocks of vectors that meet a copy of the queries in one task.
HAND = 4
BLOCK_SCHEMA = "dim int, longest double, ids binary, codes binary"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``code`` (floor(scale * x) of each component) and ``length``.

    Leaves out vectors that are null or empty or hold null or non-finite components.
    """
    real = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(real & (F.size(vector_col) > 0)).select(
        vectors[id_col].cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("code"))
    square = F.aggregate("code", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(square))


def pack(rows: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of one dimension, in the order of the rows."""

    def run(batches):
        for batch in batches:
            code, length = batch.column("code"), batch.column("length").to_numpy()
            sizes = np.diff(code.offsets.to_numpy())
            for dim in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == dim)
                for a in range(0, len(at), BLOCK):
                    part = at[a:a + BLOCK]
                    part = part[np.argsort(-length[part], kind="stable")]
                    taken = code.take(pa.array(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), pa.array([length[part[0]]]),
                         pa.array([batch.column("id").to_numpy()[part].tobytes()], pa.binary()),
                         pa.array([taken.flatten().to_numpy().tobytes()], pa.binary())],
                        names=["dim", "longest", "ids", "codes"])

    return rows.mapInArrow(run, BLOCK_SCHEMA)


def rotation(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each dimension, an orthogonal basis that gathers the vectors' length in its first directions.

    Tasks add up products of components; the driver gets one matrix of sums for each dimension.
    """

    def run(batches):
        for batch in batches:
            for dim, codes in zip(batch.column("dim").to_pylist(), batch.column("codes")):
                x = np.frombuffer(codes.as_py(), np.int64).reshape(-1, dim).astype(float)
                product = x.T @ x
                yield pa.RecordBatch.from_arrays([pa.array([dim] * dim, pa.int32()), pa.array(np.arange(dim), pa.int32()),
                                                  pa.array(list(product))], names=["dim", "i", "sums"])

    cells = rows.mapInArrow(run, "dim int, i int, sums array<double>").select("dim", "i", F.posexplode("sums"))
    table = cells.groupBy("dim", "i", "pos").agg(F.sum("col").alias("s")).toArrow()
    out = {}
    dims, i, j, s = (table[c].to_numpy() for c in ("dim", "i", "pos", "s"))
    for dim in np.unique(dims).tolist():
        gram, own = np.zeros((dim, dim)), dims == dim
        gram[i[own], j[own]] = s[own]
        out[dim] = np.linalg.svd(gram)[0]
    return out


def _scores(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact inner products of paired rows."""
    return np.einsum("ij,ij->i", q, v)


def search(batches, bases, k: int, lead: int):
    """Per pair of blocks, the vectors that may be among the ``k`` best of a query, with exact scores."""
    for batch in batches:
        for row in batch.to_pylist():
            dim = row["dim"]
            q, v = (np.frombuffer(row[c], np.int64).reshape(-1, dim) for c in ("q_codes", "codes"))
            q_id, v_id = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids"))
            least = np.frombuffer(row["least"], float)
            basis = bases.value[dim]
            rq, rv = q @ basis, v @ basis
            lq, lv = np.sqrt((rq * rq).sum(1)), np.sqrt((rv * rv).sum(1))
            slack = 1 + 1e-9 * lq * row["longest"]
            able = np.flatnonzero(lq * row["longest"] + slack >= least)
            if not len(able):
                continue
            tail_q, tail_v = (np.sqrt((r[:, lead:] ** 2).sum(1)) for r in (rq, rv))
            bound = rq[able, :lead] @ rv[:, :lead].T + tail_q[able, None] * tail_v
            a, b = np.nonzero(bound + slack[able, None] >= least[able, None])
            a = able[a]
            other = q_id[a] != v_id[b]
            a, b = a[other], b[other]
            score = np.concatenate([_scores(q[a[i:i + 65536]], v[b[i:i + 65536]]) for i in range(0, len(a), 65536)]
                                   or [np.empty(0, np.int64)])
            order = np.lexsort((v_id[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            top = rank < k
            yield pa.RecordBatch.from_arrays([pa.array(q_id[a[top]]), pa.array(v_id[b[top]]), pa.array(score[top])],
                                             names=["query_id", "vec_id", "score"])


def meetings(blocks: DataFrame, asked: DataFrame) -> DataFrame:
    """Join each block of queries with the blocks of vectors that can score among the best of any of its queries.

    ``reach`` is how long a vector must be for that. Blocks of about equal length form a class, eight
    for each doubling, so the table of classes stays small. Queries are copied only to classes within
    reach, once for every ``HAND`` blocks there.
    """
    classed = blocks.withColumn("class", F.floor(F.log2(F.col("longest") + 1) * 8))
    classes = classed.groupBy("dim", "class").agg(F.max("longest").alias("top"), F.ceil(F.count("*") / HAND).alias("hands"))
    within = F.col("top") * 1.000001 + 1 >= F.col("reach")
    sent = asked.join(classes, "dim").where(within).withColumn("hand", F.explode(F.sequence(F.lit(0).cast("long"), F.col("hands") - 1)))
    dealt = classed.join(classes.drop("top"), ["dim", "class"]).withColumn("hand", F.pmod(F.xxhash64("ids"), "hands")).drop("hands")
    met = dealt.join(sent.drop("top", "hands"), ["dim", "class", "hand"])
    return met.where(F.col("longest") * 1.000001 + 1 >= F.col("reach"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024, lead: int = 16) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Components count as floor(scale * x) and scores are exact while they fit in 64 bits. Ties
    go to the smaller id; a query never finds rows of its own id and only vectors of its own
    dimension. Vectors or queries that are null, empty or hold null or non-finite components
    take no part. Repeated rows are vectors of their own. Other columns are ignored.
    """
    spark, scratch = vectors.sparkSession, ScratchTables(vectors.sparkSession)
    blocks = scratch.keep(pack(integer_vectors(vectors, id_col, vector_col, scale).orderBy(F.desc("length"))))
    asked = scratch.keep(pack(integer_vectors(queries, id_col, vector_col, scale)))
    bases = spark.sparkContext.broadcast(rotation(blocks))
    longest = (blocks.withColumn("n", F.row_number().over(Window.partitionBy("dim").orderBy(F.desc("longest"))))
               .where("n = 1").drop("n"))

    def first_bounds(batches):
        for batch in batches:
            out, reach = [], []
            for row in batch.to_pylist():
                q, v = (np.frombuffer(row[c], np.int64).reshape(-1, row["dim"]) for c in ("q_codes", "codes"))
                q_id, v_id = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids"))
                score = np.where(q_id[:, None] == v_id, -np.inf, q.astype(float) @ v.T.astype(float))
                least = np.sort(score, 1)[:, -k] if len(v) >= k else np.full(len(q), -np.inf)
                out.append((least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))).tobytes())
                length = np.sqrt((q.astype(float) ** 2).sum(1))
                reach.append(float(np.min(np.maximum(least, 0) / np.maximum(length, 1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("dim"), batch.column("q_ids"), batch.column("q_codes"), pa.array(out, pa.binary()),
                 pa.array(reach, pa.float64())], names=["dim", "q_ids", "q_codes", "least", "reach"])

    asked = asked.select("dim", F.col("ids").alias("q_ids"), F.col("codes").alias("q_codes"))
    asked = scratch.keep(asked.join(longest, "dim").mapInArrow(
        first_bounds, "dim int, q_ids binary, q_codes binary, least binary, reach double"))
    met = meetings(blocks, asked)
    found = met.mapInArrow(lambda b: search(b, bases, k, lead), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
