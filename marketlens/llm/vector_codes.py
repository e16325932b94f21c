"""Compress vectors to one code byte for each of four parts, with codebooks learned from all of them.

Components become integers. The codebook of a part starts as that part of the first vectors by id
and is improved in rounds: every part is assigned to its nearest entry, and each entry becomes the
mean of its parts, rounded down. Only the codebooks and the sums behind them, of a fixed size, pass
through the driver.

Distances come from dictionaries. A task lists the distinct integers of each dimension of its
vectors and tabulates the squared difference of each to all entries. The distance of a part to every
entry is then a few rows of these tables, gathered by dictionary code and added.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

PARTS = 4
ENTRIES = 256
#: Vectors whose distances a task holds at once.
ROWS = 4096
#: Components beyond this would take squared distances out of 64 bits.
GREATEST = 1 << 26


def integers(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    """floor(scale · x) of all components, one vector a row."""
    values = batch.column("vector")
    x = np.floor(values.flatten().to_numpy().astype(np.float64) * scale)
    if len(x) and np.abs(x).max() > GREATEST:
        raise ValueError(f"a component lies beyond {GREATEST / scale:,.0f}, where distances aren't exact")
    return x.astype(np.int64).reshape(len(values), -1)


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each row's nearest entry; ties go to the lower index."""
    far = np.zeros((len(part), len(book)), np.int64)
    for d in range(part.shape[1]):
        values, code = np.unique(part[:, d], return_inverse=True)
        table = (values[:, None] - book[:, d]) ** 2
        far += table[code]
    best = far.argmin(1)
    return best, far[np.arange(len(far)), best]


def _assigned(batches, books: np.ndarray, scale: int):
    """Per slice of a batch: its rows, its integer vectors by part, and each part's entry and error."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            x = integers(rows, scale).reshape(rows.num_rows, PARTS, -1)
            found = [nearest(x[:, p], books[p]) for p in range(PARTS)]
            yield rows, x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def improved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round over all vectors; entries without parts stay."""

    def run(batches):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # sums, then the count
        for _, x, code, _ in _assigned(batches, books, scale):
            for p in range(PARTS):
                np.add.at(total[p], code[:, p], np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(total[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part * ENTRIES + entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                         names=["entry", "sums"])

    cells = vectors.mapInArrow(run, "entry long, sums array<long>").select("entry", F.posexplode("sums"))
    sums = cells.groupBy("entry", "pos").agg(F.sum("col").alias("s")).toArrow()
    total = np.zeros((PARTS, ENTRIES, books.shape[2] + 1), np.int64)
    total.reshape(PARTS * ENTRIES, -1)[sums["entry"].to_numpy(), sums["pos"].to_numpy()] = sums["s"].to_numpy()
    total = total[:, :books.shape[1]]
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
             scale: int = 1024, rounds: int = 4) -> DataFrame:
    """``id``, ``group``, ``code``, ``error``, ``group_error`` and ``codebooks_sha256`` of every vector.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance of a vector
    to its entries, and ``group_error`` its sum over the rows of its group; null is a group too. The digest is that of all entries' components, joined by commas. Vectors that are
    null or empty or hold null or non-finite components are left out. All others need the same
    length, a multiple of four. Repeated rows are vectors of their own; where ids repeat or are
    null, the vectors' components decide which come first. Other columns are ignored.
    """
    scratch = ScratchTables(vectors.sparkSession)
    real = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(real & (F.size(vector_col) > 0)).select(
        vectors[id_col].alias("id"), vectors[group_col].alias("group"), vectors[vector_col].alias("vector"))
    sizes = [r[0] for r in rows.select(F.size("vector")).distinct().limit(2).collect()]
    if len(sizes) > 1 or sizes and sizes[0] % PARTS:
        raise ValueError(f"vectors need one length that is a multiple of {PARTS}, not {sizes}")

    books = np.zeros((PARTS, 0, 0), np.int64)
    if sizes:
        first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
        x = integers(first.combine_chunks().to_batches()[0], scale)
        books = x.reshape(len(x), PARTS, -1).transpose(1, 0, 2)
        for _ in range(rounds):
            books = improved(rows, books, scale)

    def run(batches):
        for part, _, code, error in _assigned(batches, books, scale):
            text = [bytes(c).hex() for c in code.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("group"), pa.array(text), pa.array(error.sum(1))],
                                             names=["id", "group", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = scratch.keep(rows.mapInArrow(run, f"id {kind['id']}, group {kind['group']}, code string, error long"))
    sums = scratch.keep_small(coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("group_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("group").eqNullSafe(F.col("of"))).select(
        "id", "group", "code", "error", "group_error", F.lit(digest).alias("codebooks_sha256"))
