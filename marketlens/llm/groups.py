"""Deal the members of groups out to tasks so that every pair of a group's members meets somewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Add the part numbers ``p`` and ``q``: rows of a group that share both are searched together.

    A group of up to ``most`` rows stays whole. A larger one is cut into parts by a hash of
    ``member``, and each pair of its parts forms a group of about ``most`` rows.
    """
    large = (rows.groupBy(*keys).count().where(F.col("count") > most)
             .select(*keys, F.ceil(F.col("count") * 2 / most).cast("int").alias("parts")))
    return (rows.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("parts < 2 or part <> other")
            .withColumn("p", F.least("part", "other")).withColumn("q", F.greatest("part", "other"))
            .drop("parts", "part", "other"))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut batches of rows sorted by integer ``keys`` into one batch for each group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            key = tuple(values[:, a].tolist())
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield _joined(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows sorted by integer ``keys``, cut so that groups stay whole, and where each group begins."""
    held: list[pa.RecordBatch] = []

    def starts(rows: pa.RecordBatch) -> np.ndarray:
        values = np.stack([rows.column(k).to_numpy().astype(np.int64) for k in keys])
        return np.concatenate(([0], np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1))

    for batch in batches:
        if batch.num_rows:
            rows = _joined([*held, batch])
            at = starts(rows)
            if len(at) > 1:
                yield rows.slice(0, at[-1]), at[:-1]
            held = [rows.slice(at[-1])]
    if held:
        yield held[0], np.zeros(1, np.int64)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
