"""How far groups of texts differ in their words: each source against the others and its language.

A word is a run of ASCII letters and of any characters beyond ASCII, after A-Z are lower-cased. A
language keeps the words that at least ``LEAST_DOCS`` of its documents hold. The share p of a word in
a group is counted in billionths with one occurrence added to each word, and the divergence of p from
another share q is the whole part of (p - q)² / q. All of it is integer arithmetic.

1. Tasks count the words of their documents and send one row for each group and word they hold.
2. Each group becomes sorted arrays of (word id, count), cut into blocks that share a range of
   hashes, so that no row grows with the vocabulary.
3. The arrays of each unordered pair of sources meet in one group per block. A galloping search
   finds the common words, and each pair of shares is priced both ways: words of both groups,
   words of one, and once for all the words that neither holds.
4. The words that set a source apart from its language come from a join with the language's counts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

LEAST_DOCS = 3
#: Words of a group that are listed, the most telling first.
TERMS = 200
#: Words of a language in one block of a group's array, on average.
BLOCK = 1 << 16
#: Different words that a task holds before it sends its counts.
HELD = 1 << 18
#: Bytes of a text that are split at once.
SLICE = 1 << 20

_LETTER = np.ones(256, bool)
_LETTER[:0x41] = _LETTER[0x5B:0x61] = _LETTER[0x7B:0x80] = False
#: Maps bytes to what words are made of: small letters, and blanks for what separates words.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if _LETTER[b] else 0x20 for b in range(256))


def words(text: bytes):
    """Lists of the words of a UTF-8 text, one for each slice of it."""
    at = 0
    while at < len(text):
        part = text[at:at + SLICE].translate(_WORD_BYTES)
        if at + SLICE < len(text):  # end the slice after a whole word
            part = part[:part.rfind(b" ") + 1] or text[at:].translate(_WORD_BYTES).split(b" ", 1)[0] + b" "
        yield part.split()
        at += len(part)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs``, summed within tasks only.

    Every group also has a row whose term is null, so that groups without words are known.
    """

    def run(batches):
        counts: dict[tuple, tuple[Counter, Counter]] = {}

        def send():
            for (lang, source), (n, held) in counts.items():
                rows = len(n) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * rows, pa.string()), pa.array([source] * rows, pa.string()),
                     pa.array([None, *n], pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                     pa.array([0, *(held[t] for t in n)], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary() if pa.types.is_large_string(batch.column("text").type) else pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                n, held = counts.setdefault((lang, source), (Counter(), Counter()))
                own = Counter()
                for part in words(text.as_py()):
                    own.update(part)
                n.update(own)
                held.update(own.keys())
                if sum(len(c[0]) for c in counts.values()) > HELD:
                    yield from send()
        yield from send()

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def shares(count: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(10⁹ (count + 1) / size), by long division in steps that fit in 64 bits."""
    whole, rest = np.divmod(count + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def gallop(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the common elements in two sorted arrays of distinct numbers.

    All elements of the shorter one search at once. Each starts at its proportional place in the
    longer one, moves by steps that double until it has passed its like, and halves what lies between.
    """
    end = len(long)
    if not len(short) or not end:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.arange(len(short)) * end // len(short)
    high, step = low.copy(), 1
    while (beyond := (low > 0) & (long[low] > short)).any():
        high[beyond] = low[beyond]
        low[beyond] = np.maximum(low[beyond] - step, 0)
        step *= 2
    step = 1
    while (before := (high < end) & (long[np.minimum(high, end - 1)] < short)).any():
        low[before] = high[before]
        high[before] = np.minimum(high[before] + step, end)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        less = (low < high) & (long[np.minimum(middle, end - 1)] < short)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    hit = np.flatnonzero((low < end) & (long[np.minimum(low, end - 1)] == short))
    return hit, low[hit]


def price_pair(key, left: pa.Table, right: pa.Table) -> pa.Table:
    """One block of two groups: the summed divergence both ways and the number of words that either holds."""
    sizes = (left if left.num_rows else right).select(["size_a", "size_b"]).to_pylist()[0]

    def entries(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not side.num_rows:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ids, counts = (side.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "counts"))
        return ids, counts

    (id_a, n_a), (id_b, n_b) = entries(left), entries(right)
    if len(id_a) <= len(id_b):
        in_a, in_b = gallop(id_a, id_b)
    else:
        in_b, in_a = gallop(id_b, id_a)
    only_a, only_b = np.ones(len(id_a), bool), np.ones(len(id_b), bool)
    only_a[in_a] = only_b[in_b] = False
    count_a = np.concatenate((n_a[in_a], n_a[only_a], np.zeros(only_b.sum(), np.int64)))
    count_b = np.concatenate((n_b[in_b], np.zeros(only_a.sum(), np.int64), n_b[only_b]))
    p, q = shares(count_a, sizes["size_a"]), shares(count_b, sizes["size_b"])
    square = (p - q) * (p - q)
    return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "a": pa.array([key[1].as_py()], pa.string()),
                     "b": pa.array([key[2].as_py()], pa.string()), "ab": [int((square // q).sum())],
                     "ba": [int((square // p).sum())], "held": [len(count_a)]})


def _share(count: str, size: str) -> str:
    return f"1 + (cast({count} + 1 as decimal(20,0)) * 1000000000BD) div {size}"


def audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 in each source and part).

    Part ``pair`` has every other source of the language with its divergence summed over all kept
    words; part ``term`` the up to ``TERMS`` words that the source uses more than its language,
    with the divergence of each. The greatest value comes first, ties go by item. Null texts,
    languages and sources count as empty strings, repeated rows as documents of their own. A
    source without kept words takes part in pairs. Other columns are ignored.
    """
    scratch = ScratchTables(docs.sparkSession)
    rows = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(n) for c, n in
                         ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counted = scratch.keep(count_words(rows).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = scratch.keep(counted.where("term is not null").groupBy("lang", "term")
                        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS)
                        .select("lang", "term", "total", F.monotonically_increasing_id().alias("id")))
    own = scratch.keep(counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "n", "total"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_n"))
    groups = (counted.where("term is null").select("lang", "source")
              .join(own.groupBy("lang", "source").agg(F.sum("n").alias("own_n")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0))
    groups = scratch.keep_small(groups.select("lang", "source", "kept", (F.col("own_n") + F.col("kept")).alias("size"),
                                              (F.col("lang_n") + F.col("kept")).alias("lang_size")))

    found = (own.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("n", "size")))
             .withColumn("q", F.expr(_share("total", "lang_size"))).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TERMS)

    a, b = (groups.select("lang", "kept", F.col("source").alias(s), F.col("size").alias(f"size_{s}")) for s in "ab")
    pairs = scratch.keep_small(a.join(b.drop("kept"), "lang").where("a < b"))
    block = F.pmod(F.xxhash64("id"), F.expr(f"1 + kept div {BLOCK}"))
    arrays = (own.join(groups, ["lang", "source"]).groupBy("lang", "source", block.alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("words")))
    arrays = scratch.keep(arrays.select("lang", "source", "block", F.col("words.id").alias("ids"), F.col("words.n").alias("counts")))
    keys = ["lang", "a", "b", "block"]
    columns = [*keys, "size_a", "size_b", "ids", "counts"]
    left, right = (arrays.withColumnRenamed("source", s).join(pairs, ["lang", s]).select(*columns)
                   .toDF(*columns).groupBy(*keys) for s in "ab")  # names anew, since both sides come from one table
    priced = left.cogroup(right).applyInArrow(price_pair, "lang string, a string, b string, ab long, ba long, held long")
    priced = priced.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("ab", "ba", "held")])
    # words that neither holds all have the same two shares
    priced = (pairs.join(priced, ["lang", "a", "b"], "left").na.fill(0)
              .withColumn("p", F.expr(f"if(kept = 0, 1, {_share('0', 'greatest(size_a, 1)')})"))
              .withColumn("q", F.expr(f"if(kept = 0, 1, {_share('0', 'greatest(size_b, 1)')})")))
    both = F.explode(F.array(*[F.struct(F.col(s).alias("source"), F.lit("pair").alias("part"), F.col(o).alias("item"),
                                        F.expr(f"{s}{o} + (kept - held) * ((p - q) * (p - q) div {by})").alias("value"))
                               for s, o, by in (("a", "b", "q"), ("b", "a", "p"))]))
    ranked = priced.select("lang", both.alias("r")).select("lang", "r.*").withColumn("rank", F.row_number().over(order))
    return ranked.union(terms)
