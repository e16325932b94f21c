"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ScratchTables


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u``: the least of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map every node of ``edges`` (long columns ``u`` and ``v``) to the least node it can reach.

    Returns ``node`` and ``root``, without the roots themselves. Alternates large-star and
    small-star steps: each links nodes to the least node they know, so the number of rounds
    grows with the logarithm of the longest chain. A round writes its edges to shared
    storage, which cuts the lineage; the driver sees only a count and a checksum.
    """
    edges = scratch.keep(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                         .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = scratch.keep(large.distinct())
        least = _least_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = scratch.keep(small.union(least.select("u", F.col("m").alias("v"))).distinct())
