"""Jobs over a folder of corpus tables: each applies one operator to its whole table.

A folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, divergence, inner_products, licenses, line_dedup, pieces, secrets, sharding, simhash,
                            toxicity, vector_codes, warc)
from marketlens.session import checkpoint_root

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and return what each record holds."""
    path = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_records(spark, path).select(
        warc.record_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        warc.record_number("refers_to").alias("refers_to"), "uri")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the component of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=4, most=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), toxicity.toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat ten-word windows of benchmark items, and of which items."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence families that its paragraphs name, and where."""
    return licenses.scan_licenses(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id").drop("text_key")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten greatest inner products of every hundredth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return inner_products.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards by its id, and say where it goes once there are 25."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS, ["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and whether these decode to its text again."""
    done = pieces.encode_pieces(table(spark, folder, "documents"))
    same = F.xxhash64(pieces.decode_pieces("tokens")) == F.col("text_key")
    return done.select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", same.alias("round_trip"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the spans of credentials in its text, and a digest of those found by their form."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))


def vector_part_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four code bytes, its error, and the error summed over its label."""
    return vector_codes.compress(table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "code", "error", F.col("group_error").alias("label_error"), "codebooks_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, how far the sources' words differ from one another and from the language as a whole."""
    return divergence.audit(table(spark, folder, "documents"))
