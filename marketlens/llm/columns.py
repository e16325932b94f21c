"""Helpers shared by the corpus operators: row keys, Arrow text buffers and anti-joins on rows.

Rows are told apart by their id *and* a hash of their text, so tables whose ids repeat or
are null are handled row by row without inventing row numbers that a rerun might change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step works on; keeps a task's arrays to some tens of MB.
SLICE_BYTES = 1 << 20


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key`` (hash of the text) and ``text``; other columns, whatever their names, are left out."""
    return docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       docs[text_col].alias("text"))


def without_rows(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose (id, text hash) is not in ``gone`` (columns ``id`` and ``text_key``)."""
    g = gone.select(F.col("id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    return docs.join(g, docs[id_col].eqNullSafe(g["_gone_id"]) & (F.xxhash64(docs[text_col]) == g["_gone_key"]),
                     "left_anti")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and the offset of each row in them; null rows are empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), off.astype(np.int64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: (first row, their bytes, offsets from 0).

    A longer text makes a slice of its own.
    """
    if not len(column):
        return
    data, off = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(off, off[first] + limit, "right")) - 1)
        yield first, data[off[first]:off[last]], off[first:last + 1] - off[first]
        first = last
