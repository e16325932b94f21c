"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. A line is the set of its five-word shingles (a shorter line is
one shingle), and two lines match if the Jaccard similarity of their sets is at least 0.8.
Lines with equal sets form a class, and only classes are joined:

1. Shingles are ranked by rarity. Two sets can only match if they share one of their rarest
   few shingles, the prefix, so only prefixes are joined. Rarity comes from the counts of all
   shingles in a table of fixed size; shingles that fall on one slot share its rank, which
   changes how many candidates there are but never the result.
2. The classes that share a prefix shingle are compared in order of their first appearance.
   Sizes and positions in the prefix bound the overlap that is still possible, and a bitmap of
   each set bounds their difference. What remains is verified set against set.
3. A class with an earlier match is removed wherever it occurs; other classes stay at their
   first appearance only.

A class is first verified against its earliest candidate, and only if that fails against all
others, so that each line of a large group of similar ones costs one link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.columns import text_rows, text_slices
from marketlens.llm.groups import deal_pairs, whole_groups
from marketlens.llm.words import mix, shingles, split_words
from marketlens.session import ScratchTables

#: Slots of the table of shingle counts.
COUNT_SLOTS = 1 << 16
#: Classes of one prefix shingle that a task compares; larger groups are split.
GROUP = 4096
_SEEN = 1 << 18


class LineSets:
    """Shingle sets of the lines of a slice of texts, each in order of rarity."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: int, rank: np.ndarray | None = None):
        breaks = np.flatnonzero(data == 10)
        start = np.concatenate((offsets[:-1], breaks + 1))
        row = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1))
        order = np.lexsort((row, start))
        start, self.row = start[order], row[order]
        self.number = np.arange(len(start)) - np.searchsorted(self.row, self.row)
        w = split_words(data, offsets)
        line = np.searchsorted(start, w.start, "right") - 1
        held = np.bincount(line, minlength=len(start))
        at, code = shingles(w.hash, line, words)
        line_of, codes = [line[at]], [code]
        for size in range(1, words):
            at, code = shingles(w.hash, line, size)
            whole = held[line[at]] == size
            line_of.append(line[at[whole]])
            codes.append(code[whole])
        self.line, self.code = np.concatenate(line_of), np.concatenate(codes)
        if rank is not None:
            self._sort(rank, len(start))

    def _sort(self, rank: np.ndarray, lines: int) -> None:
        level = rank[(self.code & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)]
        key = (self.line.astype(np.uint64) << np.uint64(44)) | (level.astype(np.uint64) << np.uint64(36)) | (
            self.code >> np.uint64(28))
        order = np.argsort(key)
        key, code = key[order], self.code[order]
        if lines >= 1 << 20 or ((key[1:] == key[:-1]) & (code[1:] != code[:-1])).any():
            order = np.lexsort((self.code, level, self.line))
            code = self.code[order]
        line = self.line[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (line[1:] != line[:-1])
        self.line, self.code = line[new], code[new]
        #: lines with words, where their sets begin, and the sizes and hashes of the sets
        self.first = np.flatnonzero(np.diff(self.line, prepend=-1))
        self.lines = self.line[self.first]
        self.size = np.diff(self.first, append=len(self.line))
        total = np.add.reduceat(mix(self.code), self.first) if len(self.first) else np.empty(0, np.uint64)
        self.set_hash = mix(total + self.size.astype(np.uint64)).view(np.int64)


def bit_table(classes: DataFrame, most: int = 1 << 27) -> np.ndarray:
    """A table of bits that is set for every ``set_hash`` of ``classes``, with 4 bits a row or more, up to ``most``.

    Other classes are set too, the more often the fuller the table is, so it only saves work.
    """
    bits = min(most, max(1 << 12, 1 << (4 * classes.count()).bit_length()))
    slot = F.col("set_hash").bitwiseAND(F.lit(bits - 1))
    rows = (classes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(bits >> 6, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def in_table(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Which classes (hashes of sets) have their bit set."""
    slot = classes & (64 * len(table) - 1)
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles on each slot are, over all texts, on a logarithmic scale of 0 to 255."""

    def run(batches):
        count = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for _, data, off in text_slices(batch.column("text")):
                code = LineSets(data, off, words).code
                count += np.bincount((code & np.uint64(COUNT_SLOTS - 1)).astype(np.int64), minlength=COUNT_SLOTS)
        slot = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(count[slot])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(COUNT_SLOTS)
    count[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(255, 4 * np.log2(count + 1)).astype(np.uint8)


def prefix_size(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of a set's rarest elements one of its matches must share with it at least once."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def shared_prefixes(texts: DataFrame, ranks, words: int, similarity: float) -> DataFrame:
    """Prefix shingles that two or more classes hold: ``shingle``, ``set_hash`` and its position ``at`` in the set."""

    def prefixes(batches):
        seen = np.zeros(_SEEN, np.int64)  # classes this task has sent; copies of a line are sent again only if evicted
        for batch in batches:
            for _, data, off in text_slices(batch.column("text")):
                s = LineSets(data, off, words, ranks.value)
                slot = s.set_hash & (_SEEN - 1)
                fresh = seen[slot] != s.set_hash
                seen[slot[fresh]] = s.set_hash[fresh]
                begin, long = s.first[fresh], prefix_size(s.size[fresh], similarity)
                step = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.code[np.repeat(begin, long) + step].view(np.int64)),
                     pa.array(np.repeat(s.set_hash[fresh], long)), pa.array(step)], names=["shingle", "set_hash", "at"])

    def shared(batches):
        last, sent = None, True  # the last distinct row, and whether it is out already
        for batch in batches:
            pair = np.stack([batch.column(i).to_numpy() for i in range(3)])
            if last is not None:
                pair = np.concatenate((last, pair), axis=1)
            new = np.ones(pair.shape[1], bool)
            new[1:] = (pair[:, 1:] != pair[:, :-1]).any(0)
            pair = pair[:, new]
            if not pair.shape[1]:
                continue
            same = pair[0, 1:] == pair[0, :-1]
            out = np.append(same, False) | np.append(False, same)
            out_last = bool(out[-1])
            if last is not None and sent:
                out[0] = False
            if pair.shape[1] == 1 and last is not None:
                out_last = sent
            last, sent = pair[:, -1:], out_last
            yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in pair], names=["shingle", "set_hash", "at"])

    schema = "shingle long, set_hash long, at long"
    return (texts.select("text").mapInArrow(prefixes, schema).repartition("shingle")
            .sortWithinPartitions("shingle", "set_hash").mapInArrow(shared, schema))


def line_classes(texts: DataFrame, ranks, wanted, words: int) -> DataFrame:
    """Every line with words: its text's ``id`` and ``text_key``, its number and its class.

    Lines of wanted classes also have their set, its size and its bitmap, at least once in each task.
    """
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, text_key long, line int, set_hash long, codes binary, "
              "size int, bits0 long, bits1 long, bits2 long, bits3 long")

    def run(batches):
        seen = np.zeros(_SEEN, np.int64)
        for batch in batches:
            for first, data, off in text_slices(batch.column("text")):
                s = LineSets(data, off, words, ranks.value)
                row = pa.array(s.row[s.lines] + first)
                slot = s.set_hash & (_SEEN - 1)
                send = in_table(wanted.value, s.set_hash) & (seen[slot] != s.set_hash)
                seen[slot[send]] = s.set_hash[send]
                sets = [s.code[a:a + n] for a, n in zip(s.first[send].tolist(), s.size[send].tolist())]
                at = np.full(len(send), -1)
                at[send] = np.arange(len(sets))
                at = pa.array(at, mask=~send)
                bits = np.stack([_bitmap(x) for x in sets], 1).view(np.int64) if sets else np.empty((4, 0), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("text_key").take(row),
                     pa.array(s.number[s.lines], pa.int32()), pa.array(s.set_hash),
                     pa.array([x.tobytes() for x in sets], pa.binary()).take(at),
                     pa.array(s.size[send], pa.int32()).take(at), *[pa.array(b).take(at) for b in bits]],
                    names=["id", "text_key", "line", "set_hash", "codes", "size", "bits0", "bits1", "bits2", "bits3"])

    return texts.mapInArrow(run, schema)


def _bitmap(codes: np.ndarray) -> np.ndarray:
    """256 bits that each element flips one of: two sets differ in at least as many elements as their bitmaps."""
    bits = np.bincount((codes >> np.uint64(20)).astype(np.int64) & 255, minlength=256) & 1
    return np.packbits(bits.astype(bool)).view(np.uint64)


def needed_overlap(total: np.ndarray, similarity: float) -> np.ndarray:
    """Common elements that two sets of ``total`` elements together need for their similarity."""
    return np.ceil(similarity / (1 + similarity) * total - 1e-9)


def candidates(grouped: DataFrame, keys: list[str], similarity: float) -> DataFrame:
    """Pairs ``set_hash`` and an earlier ``match`` that pass the filters, from rows in order of appearance.

    Classes marked ``open`` get all of their candidates, others the earliest of each group.
    """

    def run(batches):
        for rows, starts in whole_groups(batches, keys):
            code, size, at, *bits = (rows.column(c).to_numpy().astype(np.int64) for c in
                                     ("set_hash", "size", "at", "bits0", "bits1", "bits2", "bits3"))
            bits, open_ = np.stack(bits, 1), rows.column("open").to_numpy(zero_copy_only=False)
            place = np.arange(len(code)) - np.repeat(starts, np.diff(starts, append=len(code)))
            found, later = [], np.flatnonzero(place)
            first = np.full(len(code), -1)
            for back in range(1, int(place.max()) + 1):  # each row against the one so many places before it
                later = later[place[later] >= back]
                other = later - back
                need = needed_overlap(size[later] + size[other], similarity)
                left = np.minimum(at[later], at[other]) + np.minimum(size[later] - at[later], size[other] - at[other])
                able = (np.minimum(size[later], size[other]) >= need) & (left >= need)
                i, j = later[able], other[able]
                close = np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)).sum(1) <= size[i] + size[j] - 2 * need[able]
                i, j = i[close], j[close]
                first[i] = j
                found.append((i[open_[i]], j[open_[i]]))
            one = np.flatnonzero((first >= 0) & ~open_)
            i, j = (np.concatenate(x) for x in zip((one, first[one]), *found))
            yield pa.RecordBatch.from_arrays([pa.array(code[i]), pa.array(code[j])], names=["set_hash", "match"])

    return grouped.mapInArrow(run, "set_hash long, match long").distinct()


def verify(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` with the column ``matches``: whether the two sets are similar enough.

    Most sets in ``lines`` belong to no pair, so these are left out before the others are shuffled.
    """
    paired = pairs.sparkSession.sparkContext.broadcast(
        bit_table(pairs.select("set_hash").union(pairs.select(F.col("match").alias("set_hash"))).distinct()))

    def own(batches):
        for batch in batches:
            yield batch.filter(pa.array(in_table(paired.value, batch.column("set_hash").to_numpy())))

    def run(batches):
        for batch in batches:
            good = []
            for a, b in zip(batch.column("codes"), batch.column("other")):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                good.append(bool(common >= needed_overlap(len(a) + len(b), similarity)))
            yield pa.RecordBatch.from_arrays([batch.column("set_hash"), batch.column("match"), pa.array(good, pa.bool_())],
                                             names=["set_hash", "match", "matches"])

    sets = (lines.where("codes is not null").select("set_hash", "codes").mapInArrow(own, "set_hash long, codes binary")
            .dropDuplicates(["set_hash"]))
    other = sets.select(F.col("set_hash").alias("match"), F.col("codes").alias("other"))
    return (pairs.join(sets, "set_hash").join(other, "match")
            .select("set_hash", "match", "codes", "other").mapInArrow(run, "set_hash long, match long, matches boolean"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """The lines to remove: ``id``, ``text_key``, ``lines`` (their numbers from 0) and ``sources``.

    A line goes if an earlier line (by id, text hash and line number) matches it. ``sources``
    lists the ids of the texts in which those earlier lines first appear. Only texts with such
    lines have a row; rows that repeat both id and text count as one text. Null and empty texts
    and lines without words never match. Other columns are ignored.
    """
    spark, scratch = docs.sparkSession, ScratchTables(docs.sparkSession)
    texts = text_rows(docs, id_col, text_col)
    ranks = spark.sparkContext.broadcast(shingle_ranks(texts, words))
    shared = scratch.keep(shared_prefixes(texts, ranks, words, similarity))

    wanted = spark.sparkContext.broadcast(bit_table(shared))
    lines = scratch.keep(line_classes(texts, ranks, wanted, words))

    place = F.struct("id", "text_key", "line")
    classes = scratch.keep(lines.groupBy("set_hash").agg(
        F.min(place).alias("first"), F.max(place).alias("last"),
        *[F.max(c).alias(c) for c in ("size", "bits0", "bits1", "bits2", "bits3")]))
    keys = ["shingle", "p", "q"]

    def grouped(prefixes: DataFrame, open_: DataFrame) -> DataFrame:
        rows = deal_pairs(prefixes, ["shingle"], "set_hash", GROUP).join(classes.where("size is not null"), "set_hash")
        return (rows.join(open_, "set_hash", "left").withColumn("open", F.coalesce("open", F.lit(False)))
                .repartition(*keys).sortWithinPartitions(*keys, "first", "set_hash").drop("first", "last"))

    none = spark.createDataFrame([], "set_hash long, open boolean")
    pairs = scratch.keep(candidates(grouped(shared, none), keys, similarity))
    tried = scratch.keep(verify(pairs, lines, similarity))
    matches = tried.where("matches")
    failed = tried.groupBy("set_hash").agg((~F.bool_or("matches")).alias("open")).where("open")
    if not failed.isEmpty():
        theirs = shared.join(shared.join(failed, "set_hash").select("shingle").distinct(), "shingle", "left_semi")
        again = candidates(grouped(theirs, failed), keys, similarity).join(failed, "set_hash", "left_semi")
        again = verify(scratch.keep(again), lines, similarity)
        matches = matches.union(scratch.keep(again).where("matches"))

    origin = classes.select(F.col("set_hash").alias("match"), F.col("first").alias("origin"))
    matches = matches.join(origin, "match").groupBy("set_hash").agg(F.min("origin").alias("origin"))
    repeats = (classes.join(matches, "set_hash", "left").where("origin is not null or first <> last")
               .select("set_hash", "first", "origin"))
    gone = (lines.select("id", "text_key", "line", "set_hash").join(repeats, "set_hash")
            .where(F.col("origin").isNotNull() | ~place.eqNullSafe(F.col("first"))))
    gone = ScratchTables(spark).keep(gone.groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.array_sort(F.collect_set(F.coalesce("origin", "first")["id"])).alias("sources")))
    scratch.drop()
    return gone


def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; null where there are none to drop."""

    def cut(t, gone):
        gone = set(gone)
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([None if t is None else cut(t, n) for t, n in zip(text, lines)], dtype=object)


#: Declared as nondeterministic so that a filter on the result doesn't run it a second time.
_cut = F.pandas_udf(_without, T.StringType()).asNondeterministic()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          similarity: float = 0.8) -> DataFrame:
    """``docs`` with its repeated lines cut from ``text_col``, and two more columns.

    ``removed_lines`` counts the lines cut and ``line_sources`` lists the ids of the texts that
    hold their first appearance (both replace columns of these names). Texts without repeated
    lines, null ones included, stay as they are. See ``repeated_lines``.
    """
    gone = repeated_lines(docs, id_col, text_col, words, similarity).select(
        F.col("id").alias("_gone_id"), F.col("text_key").alias("_gone_key"), F.col("lines").alias("_gone_lines"),
        F.col("sources").alias("_gone_sources"))
    docs = docs.drop("removed_lines", "line_sources")
    text = F.when(F.col("_gone_lines").isNotNull(), docs[text_col])
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["_gone_id"])
                       & (F.xxhash64(docs[text_col]) == gone["_gone_key"]), "left")
    return joined.select(*[F.coalesce(_cut(text, "_gone_lines"), docs[text_col]).alias(c) if c == text_col
                           else docs[c] for c in docs.columns],
                         F.coalesce(F.size("_gone_lines"), F.lit(0)).alias("removed_lines"),
                         F.coalesce("_gone_sources", F.array().cast(gone.schema["_gone_sources"].dataType))
                         .alias("line_sources"))
