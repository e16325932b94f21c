"""Clean a document corpus for language-model training, stage by stage, and encode what is left.

Each stage takes ``(spark, docs, folder)``, works on all documents that its predecessor kept and
returns documents with the same columns; the last one returns token ids. ``run`` writes each
stage's result as Parquet to the session's shared checkpoint folder and reads it back, so a
stage starts from files and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_dedup, pieces, simhash, toxicity
from marketlens.llm.columns import without_rows
from marketlens.llm.queries import table
from marketlens.session import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below 0.5 for toxicity."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model, docs["text"]) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; one of which nothing is left goes altogether."""
    cut = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 or text <> ''").drop("line_sources")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the least id."""
    found = ScratchTables(spark).keep(simhash.near_duplicates(docs, words=4, most=4))
    kept = found.where("id <=> component_id").groupBy("component_fp").agg(F.min("text_key").alias("kept_key"))
    gone = found.join(kept, "component_fp").where("not id <=> component_id or text_key <> kept_key")
    docs = without_rows(docs, gone)
    if found.groupBy("id", "text_key").count().where("count > 1").isEmpty():
        return docs
    return docs.dropDuplicates(["doc_id", "text"])  # rows that repeat both id and text


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return without_rows(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return pieces.encode_pieces(docs).select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    scratch, docs = ScratchTables(spark), table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
