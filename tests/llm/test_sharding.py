"""Jump consistent hashing: stable shards, few moves, gapless slots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.sharding import assign_shards, jump_hash


def slow_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) & (1 << 64) - 1
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_jump_hash():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2)
    for n in (1, 2, 24, 25):
        assert jump_hash(keys, n).tolist() == [slow_jump(int(k), n) for k in keys]
    old, new = jump_hash(keys, 24), jump_hash(keys, 25)
    assert set(new[old != new]) == {24} and 0.02 < (old != new).mean() < 0.06


def test_slots_have_no_gaps(documents, corpus):
    out = assign_shards(documents.withColumn("slot", F.lit("clash")), "doc_id", 4, ["text"])
    rows = out.collect()
    assert len(rows) == len(corpus) and len(out.columns) == len(documents.columns) + 3
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["doc_id"] == 3}) == 1
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert assign_shards(documents.limit(0), "doc_id", 4, []).count() == 0
