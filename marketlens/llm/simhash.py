"""SimHash near-duplicate detection through Gray-order hierarchical indexes.

Each document gets a 64-bit fingerprint of its word shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form components.

Fingerprints are first made distinct, so groups of copies cost one row each. Two fingerprints
within ``d`` bits agree on at least one of ``d + 1`` bands of bits, which deals them out to
groups. Large tables are cut into more bands and dealt out by several of them at once, so that
groups stay small and a fingerprint goes to a few dozen at most. A group beyond ``GROUP`` members is cut into parts, and each pair of parts is
searched by a task of its own. A group's index sorts its fingerprints by Gray rank, so that
neighbours share bits, and builds a tree: a node holds the bits that everything below it
shares and that its parent doesn't already hold. A search adds up the differing bits on the
way down and drops a whole group of fingerprints once the sum exceeds ``d``. Groups return
one edge for each member of a local component, not all of its pairs.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import text_bytes, text_rows
from marketlens.llm.components import connected_components
from marketlens.llm.groups import deal_pairs
from marketlens.session import ScratchTables

#: Fingerprints that one index holds; larger groups are split.
GROUP = 2048
FAN_OUT = 8
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words; 0 for a text without words.

    A-Z are lower-cased and words are what ASCII white space separates. A bit is 1 if it is
    set in over half of the shingles' hashes (XXH64, seed 42). A text of fewer words is one
    shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    del parts
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(ends) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        codes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``text_key`` and ``fp`` (the fingerprint as a signed long) of each row."""

    def run(batches):
        for batch in batches:
            data, off = text_bytes(batch.column("text"))
            fps = np.array([fingerprint(data[a:b].tobytes(), words) for a, b in zip(off[:-1], off[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(fps.view(np.int64))],
                                             names=["id", "text_key", "fp"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text_key long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over Gray-sorted fingerprints; each level factors out the bits that its groups share."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        ones, zeros, levels = self.codes, ~self.codes, []
        while len(ones) > FAN_OUT or not levels:
            cut = np.arange(0, len(ones), FAN_OUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cut), np.bitwise_and.reduceat(zeros, cut)
            levels.append((ones, ones | zeros))
        self.levels = levels[::-1]

    def links(self, first: int, last: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j), i < j and ``first`` <= i < ``last``, of codes that differ in ``most`` bits at most."""
        wanted = self.codes[first:last]
        shared, mask = self.levels[0]
        q = np.repeat(np.arange(last - first), len(shared))
        node = np.tile(np.arange(len(shared)), last - first)
        differ = np.zeros(len(q), np.uint8)
        above = np.zeros(len(q), np.uint64)
        for depth, (shared, mask) in enumerate(self.levels):
            differ = differ + np.bitwise_count((wanted[q] ^ shared[node]) & mask[node] & ~above)
            keep = (differ <= most) & ((node + 1) * FAN_OUT ** (len(self.levels) - depth) > q + first)
            q, node, differ = q[keep], node[keep], differ[keep]
            below = len(self.levels[depth + 1][0]) if depth + 1 < len(self.levels) else len(self.codes)
            above = np.repeat(mask[node], FAN_OUT)
            q, differ = np.repeat(q, FAN_OUT), np.repeat(differ, FAN_OUT)
            node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            real = node < below
            q, node, differ, above = q[real], node[real], differ[real], above[real]
        differ = differ + np.bitwise_count((wanted[q] ^ self.codes[node]) & ~above)
        keep = (differ <= most) & (node > q + first)
        return q[keep] + first, node[keep]


def local_roots(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes that have a link within the group, each with a root of its local component."""
    index = GrayIndex(codes)
    label = np.arange(len(codes))
    for first in range(0, len(codes), 256):
        a, b = index.links(first, min(first + 256, len(codes)), most)
        while len(a):
            la, lb = label[a], label[b]
            open_ = la != lb
            a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
            np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
            while (up := label[label]).tobytes() != label.tobytes():
                label = up
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return index.codes[moved], index.codes[label[moved]]


def bit_masks(count: int, most: int, group: int) -> list[int]:
    """Masks of which at least one hides every difference of up to ``most`` bits.

    The 64 bits are cut into more than ``most`` bands, and each choice of ``most`` bands to leave
    out gives a mask of the others, no wider than ``count`` fingerprints need to fall into groups
    of ``group``. More bands give wider masks but more of them; the number that makes the fewest
    copies of a fingerprint is taken.
    """
    wanted = max(0, math.ceil(math.log2(max(1, count) / group)))
    choices = []
    for bands in range(most + 1, min(most + 4, 64) + 1):
        cuts = [round(64 * i / bands) for i in range(bands + 1)]
        masks = set()
        for left_out in itertools.combinations(range(bands), most):
            bits = [bit for i in range(bands) if i not in left_out for bit in range(cuts[i], cuts[i + 1])]
            masks.add(sum(1 << bit for bit in bits[:wanted]))
        size = count / 2 ** min(m.bit_count() for m in masks)
        choices.append((len(masks) * max(1.0, 2 * size / group), sorted(masks)))
    return min(choices)[1]


def fingerprint_links(fps: DataFrame, most: int, group: int = GROUP) -> DataFrame:
    """Edges ``u``, ``v`` that connect all distinct ``fp`` within ``most`` bits of each other."""
    masks = np.array(bit_masks(fps.count(), most, group), np.uint64).view(np.int64).tolist()
    keys = [F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(masks)]
    dealt = fps.select("fp", F.explode(F.array(*keys)).alias("at")).select("fp", "at.*")
    dealt = deal_pairs(dealt, ["band", "value"], "fp", group)

    def search(table: pa.Table) -> pa.Table:
        u, v = local_roots(table.column("fp").to_numpy().view(np.uint64), most)
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return dealt.groupBy("band", "value", "p", "q").applyInArrow(search, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    most: int = 4) -> DataFrame:
    """Per document row: ``id``, ``text_key``, ``fp``, ``component_id`` and ``component_fp``.

    Rows are linked if their fingerprints differ in ``most`` bits at most; ``component_id`` is
    the least id among all rows that links reach (null if none has an id) and ``component_fp``
    names the component whatever its ids are. Texts that are null, empty or without words have
    fingerprint 0 and are linked like any other. Repeated rows each get a result row. Other
    columns are ignored.
    """
    scratch = ScratchTables(docs.sparkSession)
    rows = scratch.keep(fingerprints(text_rows(docs, id_col, text_col), words))
    fps = scratch.keep(rows.groupBy("fp").agg(F.min("id").alias("least")))
    roots = connected_components(fingerprint_links(fps.select("fp"), most), scratch)
    fps = scratch.keep(fps.join(roots, fps["fp"] == roots["node"], "left")
                       .select("fp", "least", F.coalesce("root", "fp").alias("component_fp")))
    ids = fps.groupBy("component_fp").agg(F.min("least").alias("component_id"))
    named = fps.select("fp", "component_fp").join(ids, "component_fp")
    return rows.join(named, "fp").select("id", "text_key", "fp", "component_id", "component_fp")
