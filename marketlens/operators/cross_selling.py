"""What the buyers of a product also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

#: People who bought more products than this are counted by kinds of products, not by pairs of products.
WIDE = 200


def purchases(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Each ``person`` and ``product_id`` that occur together on an order line, once."""
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    return lines.select("customer_id", "product_id").join(people, "customer_id").select("person", "product_id").distinct()


def _pairs(bought: DataFrame, item: str) -> DataFrame:
    """``a``, ``b`` and ``n``: how many people have both items, for ``a`` <= ``b``."""
    other = bought.select("person", F.col(item).alias("b"))
    return (bought.select("person", F.col(item).alias("a")).join(other, "person").where("a <= b")
            .groupBy("a", "b").agg(F.count("*").alias("n")))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))


def _first(rows: DataFrame, group: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each group, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def _with_wide_buyers(pairs: DataFrame, bought: DataFrame, buyers: DataFrame, most: int, scratch: ScratchTables) -> DataFrame:
    """Add the people of ``bought``, who bought very many products, to the counts of ``pairs``.

    Products that exactly the same of these people bought are of one kind, and people are counted
    by pairs of kinds. Pairs that only wide buyers share are added as far as they can be among a
    product's first ``most``: of all products of a kind the same ones come first, but for the
    product itself, so one more than ``most`` is enough.
    """
    marks = [F.bit_xor(F.xxhash64("person", F.lit(salt))).alias(f"mark{salt}") for salt in (1, 2)]
    sets = bought.groupBy("product_id").agg(F.count("*").alias("size"), *marks)
    kinds = scratch.keep(sets.groupBy("size", "mark1", "mark2").agg(F.min("product_id").alias("kind"))
                         .join(sets, ["size", "mark1", "mark2"]).select("product_id", "kind"))
    by_kind = bought.join(kinds, "product_id").where("product_id = kind")
    shared = scratch.keep(_both_ways(_pairs(by_kind, "kind")).select(
        F.col("a").alias("kind"), F.col("b").alias("other_kind"), F.col("n").alias("wide")))

    other_kinds = kinds.select(F.col("product_id").alias("b"), F.col("kind").alias("other_kind"))
    known = (pairs.join(kinds.withColumnRenamed("product_id", "a"), "a", "left").join(other_kinds, "b", "left")
             .join(shared, ["kind", "other_kind"], "left").select("a", "b", (F.col("n") + F.coalesce("wide", F.lit(0))).alias("n")))

    leaders = _first(kinds.join(buyers, "product_id"), "kind", ["buyers", "product_id"], most + 1)
    leaders = leaders.select(F.col("kind").alias("other_kind"), F.col("product_id").alias("b"), "buyers")
    offers = _first(shared.join(leaders, "other_kind"), "kind", [F.desc("wide"), "buyers", "b"], most + 1)
    added = kinds.withColumnRenamed("product_id", "a").join(offers, "kind").where("a <> b").select("a", "b", F.col("wide").alias("n"))
    return known.union(added).groupBy("a", "b").agg(F.max("n").alias("n"))


def also_bought(bought: DataFrame, scratch: ScratchTables, most: int = 10, wide: int = WIDE) -> DataFrame:
    """Per product, the up to ``most`` others that most of its buyers also bought.

    ``bought`` holds each ``person`` and ``product_id`` once. Ties go to the suggestion with fewer
    buyers, then to the smaller id. ``lift`` compares the share of buyers with that of all people.
    A person with up to ``wide`` products adds one to each pair of them. That would be far too many
    pairs for a reseller who buys half the catalogue; ``_with_wide_buyers`` counts those, with the
    same result.
    """
    bought = scratch.keep(bought)
    buyers = scratch.keep(bought.groupBy("product_id").agg(F.count("*").alias("buyers")))
    people = bought.select("person").distinct().count()
    many = scratch.keep(bought.groupBy("person").count().where(F.col("count") > wide).select("person"))
    pairs = _both_ways(_pairs(bought.join(many, "person", "left_anti"), "product_id").where("a <> b"))
    if not many.isEmpty():
        pairs = _with_wide_buyers(pairs, scratch.keep(bought.join(many, "person", "left_semi")), buyers, most, scratch)
    rows = pairs.join(buyers.select(F.col("product_id").alias("b"), F.col("buyers").alias("others")), "b")
    rows = _first(rows, "a", [F.desc("n"), "others", "b"], most).join(buyers.withColumnRenamed("product_id", "a"), "a")
    return rows.select(F.col("a").alias("product_id"), "rank", F.col("b").alias("suggested_product_id"), F.col("n").alias("shared_buyers"),
                       (F.col("n") / F.col("buyers")).alias("buyer_share"),
                       (F.col("n").cast("double") * people / (F.col("buyers").cast("double") * F.col("others"))).alias("lift"))
