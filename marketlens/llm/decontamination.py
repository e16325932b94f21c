"""Benchmark decontamination: find the windows of benchmark items that documents repeat.

A prefix-filtered set join. Each window of an item (ten consecutive words, or the whole of a
shorter item) is a set of word shingles that a document must contain in full, so its rarest
shingle is a sufficient prefix: only document positions that hold it are candidates. Shingles
are ranked by their number of occurrences in the whole corpus, which keeps passages that many
documents share from flooding the join. Candidates are joined to the windows by Spark, held
against the bounds of the document, and verified word for word.

What tasks receive from outside their rows is one bit table of fixed size; the windows
themselves are a table that Spark joins, broadcasting it only if it is small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import text_rows, text_slices
from marketlens.llm.words import shingles, split_words
from marketlens.session import ScratchTables

#: Slots of the table of shingles that tasks look up; more benchmark text wants more slots.
FILTER_SLOTS = 1 << 24

WINDOWS = "item string, start int, words int, window string, offset int, size int, shingle long"
FOUND = "id {id}, text_key long, n_words long, at int, first int, context string, size int, shingle long"


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """A row for each shingle of each window of each item; items without words have none."""

    def run(batches):
        for batch in batches:
            for first, data, off in text_slices(batch.column("text")):
                w = split_words(data, off)
                out = []
                for row in range(len(off) - 1):
                    a, b = np.searchsorted(w.row, (row, row + 1))
                    size = min(shingle, b - a, window)
                    if size:
                        at, code = shingles(w.hash[a:b], w.row[a:b], size)
                        length = min(window, b - a)
                        item = batch.column("id")[first + row].as_py()
                        for s in range(b - a - length + 1):
                            text = w.text(a + s, a + s + length)
                            out += [(item, s, length, text, o, size, int(code[s + o].view(np.int64)))
                                    for o in range(length - size + 1)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.int32(), pa.string(),
                                                                   pa.int32(), pa.int32(), pa.int64()))],
                        names=["item", "start", "words", "window", "offset", "size", "shingle"])

    rows = items.select(items[id_col].cast("string").alias("id"), items[text_col].alias("text"))
    return rows.mapInArrow(run, WINDOWS)


def _filter(spark: SparkSession, windows: DataFrame, slots: int):
    """Broadcast bit table of the shingles in ``windows``, and the shingle sizes that occur.

    Spark folds 64 slots into each row it sends, so the driver gets ``slots / 64`` rows at most.
    """
    slot = F.pmod("shingle", F.lit(slots))
    rows = (windows.groupBy(F.shiftright(slot, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(shingle, {slots}L) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(slots >> 6, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(table), sorted(r["size"] for r in windows.select("size").distinct().collect())


def _held(bits: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Which shingles fall on a set bit."""
    slot = np.mod(code.view(np.int64), np.int64(len(bits) * 64))
    return (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0


def shingle_counts(texts: DataFrame, known, sizes: list[int]) -> DataFrame:
    """Occurrences, in all texts, of the shingles that are in the filter."""

    def run(batches):
        for batch in batches:
            for _, data, off in text_slices(batch.column("text")):
                w = split_words(data, off)
                for size in sizes:
                    code = shingles(w.hash, w.row, size)[1]
                    code, count = np.unique(code[_held(known.value, code)], return_counts=True)
                    if len(code):
                        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(count, pa.int64())],
                                                         names=["shingle", "n"])

    return texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_candidates(texts: DataFrame, known, sizes: list[int], window: int) -> DataFrame:
    """One row for each text with its number of words, and one for each position that holds a prefix shingle."""
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, data, off in text_slices(batch.column("text")):
                w = split_words(data, off)
                edge = np.searchsorted(w.row, np.arange(len(off)))
                rows, ats, froms, contexts, kinds, codes = [], [], [], [], [], []
                for size in sizes:
                    at, code = shingles(w.hash, w.row, size)
                    hit = _held(known.value, code)
                    for i, c in zip(at[hit].tolist(), code[hit].view(np.int64).tolist()):
                        r = int(w.row[i])
                        lo, hi = max(int(edge[r]), i - window + size), min(int(edge[r + 1]), i + window)
                        rows.append(r), ats.append(i - int(edge[r])), froms.append(lo - int(edge[r]))
                        contexts.append(w.text(lo, hi)), kinds.append(size), codes.append(c)
                n = len(off) - 1
                take = pa.array(np.concatenate((np.arange(n), np.array(rows, np.int64))) + first)
                none = [None] * n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(take), batch.column("text_key").take(take),
                     pa.array(np.diff(edge)[take.to_numpy() - first], pa.int64()), pa.array(none + ats, pa.int32()),
                     pa.array(none + froms, pa.int32()), pa.array(none + contexts, pa.string()),
                     pa.array(none + kinds, pa.int32()), pa.array(none + codes, pa.int64())],
                    names=["id", "text_key", "n_words", "at", "first", "context", "size", "shingle"])

    return texts.mapInArrow(run, FOUND.format(id=id_type))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       shingle: int = 5, slots: int = FILTER_SLOTS) -> DataFrame:
    """Per document row: ``id``, ``text_key``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` lists the
    ids (as strings, sorted) of the items with such windows. Null and empty texts have no
    words; repeated rows each get a result row; items without words match nothing, and hits
    of items without an id count but are not listed. An empty table on either side gives no
    hits. Other columns of both tables are ignored.
    """
    spark, scratch = docs.sparkSession, ScratchTables(docs.sparkSession)
    texts = text_rows(docs, id_col, text_col)
    windows = scratch.keep(item_windows(items, item_id_col, item_text_col, window, shingle))
    known, sizes = _filter(spark, windows, slots)
    counts = shingle_counts(texts, known, sizes)
    prefix = scratch.keep(
        windows.join(counts, "shingle")  # a window with a shingle that no text holds occurs nowhere
        .groupBy("item", "start", "words", "window", "size")
        .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"), F.count_distinct("offset").alias("held"))
        .where(F.col("held") == F.col("words") - F.col("size") + 1)
        .select("item", "words", "window", "size", "rarest.shingle", "rarest.offset"))
    known, sizes = _filter(spark, prefix, slots)
    found = scratch.keep(find_candidates(texts, known, sizes, window))

    start = F.col("at") - F.col("offset")
    hits = (found.where("at is not null").join(prefix, ["shingle", "size"])
            .where((start >= 0) & (start + F.col("words") <= F.col("n_words")))
            .where(F.array_join(F.slice(F.split("context", " "), start - F.col("first") + 1, F.col("words")), " ")
                   == F.col("window"))
            .groupBy("id", "text_key")
            .agg(F.collect_set(F.struct(start.alias("start"), F.col("words").alias("words"))).alias("spans"),
                 F.array_sort(F.collect_set("item")).alias("items")))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1))))
    hits = hits.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "items",
                       F.size(covered).cast("long").alias("n_hit"))
    rows = found.where("at is null")
    return (rows.join(hits, rows["id"].eqNullSafe(hits["_id"]) & (rows["text_key"] == hits["_key"]), "left")
            .select("id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
