"""Assign rows to shards by jump consistent hashing, and number them inside their shards.

A row's shard follows from its key and the number of shards alone, without a table of hash
ranges. Adding a shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import ScratchTables

#: Numbering splits each shard into so many blocks, so that no task numbers a whole shard.
BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard, at, jump = np.zeros(len(state), np.int64), np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(at):
        shard[at] = jump
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((jump + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        on = jump < shards
        at, state, jump = at[on], state[on], jump[on]
    return shard


def shard_of(key, shards: int):
    """Column: the shard of a column of any type; null keys share one shard."""

    @F.pandas_udf(T.IntegerType())
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards), dtype="int32")

    return shard(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's number in its shard.

    Slots count from 0 without gaps, in the order of blocks of keys and, inside them, of
    ``key`` and ``order``; rows equal in all of these may swap slots. Null keys are keys like
    any other. Existing columns of the added names are replaced.
    """
    scratch = ScratchTables(rows.sparkSession)
    rows = rows.drop("shard", "grown_shard", "slot")
    block = F.pmod(F.hash(rows[key]), F.lit(BLOCKS))
    rows = scratch.keep(rows.select("*", shard_of(rows[key], shards).alias("shard"),
                                    shard_of(rows[key], shards + 1).alias("grown_shard"), block.alias("_block")))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key, *order)) - 1
    return (rows.withColumn("_inside", inside).join(offsets, ["shard", "_block"])
            .withColumn("slot", F.col("_inside") + F.col("_before")).drop("_block", "_inside", "_before"))
