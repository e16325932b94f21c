"""The corpus pipeline: every stage keeps clean documents and its decisions take effect."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages(spark, documents, tmp_path):
    rnd = random.Random(9)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    item = prose(15)
    rows = [(5000, f"{prose(40)} {item} {prose(40)}"), (5001, prose(80)), (5002, prose(30) + "\n" + prose(30))]
    rows.append((5003, rows[1][1]))
    extra = spark.createDataFrame([(i, t, "en", "s", len(t), "", "", "", 1) for i, t in rows], documents.schema)
    documents.union(extra).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    spark.createDataFrame([(5001, 0)], "doc_id long, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    folder, docs = str(tmp_path), spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.schema == docs.schema, name
        out.write.parquet(os.path.join(tmp_path, name))
        docs = spark.read.parquet(os.path.join(tmp_path, name))
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 5000 not in kept and 5003 not in kept
    assert kept[5001] == rows[1][1] and kept[5002] == rows[2][1]
    assert corpus_pipeline.run(spark, folder).count() == len(docs.collect())
    docs.limit(0).write.parquet(os.path.join(tmp_path, "none"))
    none = spark.read.parquet(os.path.join(tmp_path, "none"))
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
