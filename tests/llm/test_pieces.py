"""Piece encoding against the model's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.pieces import PieceModel, decode_pieces, encode_pieces, settle


@pytest.fixture(scope="module")
def model():
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_chunks_join_up_to_the_whole_encoding(model):
    rnd = random.Random(3)
    alphabet = ["a", "b", "the", "ing", " ", "  ", "\n", "é", "漢", "🤖", "internationalisation", "===", "▁", "0"]
    texts = ["".join(rnd.choices(alphabet, k=rnd.randint(1, 60))) for _ in range(60)]
    texts += ["a" * 300, "antidisestablishmentarianism" * 12, "=" * 333, "漢字仮名" * 40, "aab" * 90]
    for text in texts:
        full = model.lead + text
        for size in (7, 90):
            cuts = [*range(0, len(full), size), len(full)]
            spans = list(zip(cuts, cuts[1:]))
            states = [0, *settle([model.transfer(full, a, b) for a, b in spans]), 0]
            ends = [model.states(full, c)[s][1] for c, s in zip(cuts, states)]
            ids = [i for a, b in zip(ends, ends[1:]) if a < b for i in model.part.encode(full[a:b])]
            assert ids == model.encode(text), (text, size)


def test_tokens_and_round_trip(documents, corpus, model):
    got = encode_pieces(documents, chunk=1500)
    rows = got.withColumn("same", F.xxhash64(decode_pieces("tokens")) == F.col("text_key")).collect()
    want = [(str(i), None if t is None else model.encode(t)) for i, t in corpus]
    key = lambda x: (x[0], x[1] or [], x[1] is None)
    assert sorted(((str(r["id"]), r["tokens"]) for r in rows), key=key) == sorted(want, key=key)
    assert all(r["same"] for r in rows)


def test_empty_table(documents):
    assert encode_pieces(documents.limit(0)).count() == 0
