"""Toxicity scores on texts that training never saw, with insults in new spellings."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.toxicity import WORD_SLICE, fit, held_out, toxicity_score, train


def test_held_out_accuracy(spark):
    rnd = random.Random(6)
    vocab = ["".join(rnd.choices("aeioubdlmnrst", k=rnd.randint(3, 8))) for _ in range(400)]
    insults = ["worthlessfool", "stupididiot", "patheticloser"]  # made up for the test

    def misspelt(word):
        i = rnd.randrange(3, len(word) - 3)
        return word[:i] + rnd.choice("013*") + word[i:]

    rows = []
    for i in range(1500):
        words, toxic = rnd.choices(vocab, k=rnd.randint(20, 60)), i % 4 == 0
        for _ in range(3 * toxic):
            words[rnd.randrange(len(words))] = misspelt(rnd.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(2001, None, 1), (2002, "", 0), (None, "no id", 1), (2003, "word " * 100_000, None), rows[3]]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i != 3], "doc_id long, toxic int")
    model = fit(docs, labels)
    got = docs.select("doc_id", held_out("doc_id").alias("held"), toxicity_score(model, "text").alias("p")).collect()
    assert len(got) == len(rows) and all(0 <= r["p"] <= 1 for r in got)
    truth = {i: y for i, _, y in rows}
    judged = [(r["p"] >= 0.5) == bool(truth[r["doc_id"]]) for r in got if r["held"] and r["doc_id"] < 1500]
    assert len(judged) > 200 and sum(judged) / len(judged) > 0.95
    none = docs.select(toxicity_score(fit(docs, labels.limit(0)), "text").alias("p"))
    assert none.agg(F.max("p")).first()[0] < 0.01


def test_all_of_a_long_word_counts():
    insult = "worthlessfool"  # made up for the test
    texts = [f"plain words here {insult if i % 2 else 'friend'}" for i in range(200)]
    model = train(texts, np.arange(200) % 2)
    for length in (70, 500, 2 * WORD_SLICE):
        plain, toxic = model.scores(["z" * length + "friend", "z" * length + insult], {})
        assert toxic > plain
