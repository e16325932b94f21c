"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams, each with a learned vector, and a text is the
average of its words' vectors; a softmax layer over that average gives the score. Vectors and
layer are trained together, so an insult in a spelling that training never saw still shares
most of its n-grams, and so its vector, with the spellings that it did see.

Training uses a bounded sample of labelled texts. For scoring, the layer is folded into the
n-gram vectors: each word adds one number, which a task computes once for each distinct word.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts that training takes at most: toxic ones, others, and the longest that it considers.
TRAIN_TOXIC, TRAIN_OTHER, TRAIN_LONGEST = 1500, 3000, 50_000
#: Training ignores words that fewer texts hold: it could only learn those texts by heart.
LEAST_TEXTS = 3
#: Neutral words that every average includes, so that very short texts aren't judged by one odd word.
NEUTRAL = 8
BUCKETS, WIDTH, GRAMS = 1 << 16, 4, (3, 4, 5)
WORD = re.compile(r"\w+")
#: Distinct words whose values a task remembers at a time, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 64
#: Characters of a word whose n-grams are held at a time; scripts without spaces make very long words.
WORD_SLICE = 1 << 16


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def subwords(word: str) -> Iterator[list[int]]:
    """Buckets of a word and of its character n-grams, with marks at its ends, for each slice of the word."""
    marked = f"<{word}>"
    for at in range(0, len(marked), WORD_SLICE):
        grams = {marked[i:i + n] for n in GRAMS for i in range(at, min(at + WORD_SLICE, len(marked) - n + 1))}
        if not at:
            grams.add(marked)
        yield [zlib.crc32(g.encode()) % BUCKETS for g in sorted(grams)]


@dataclass
class ToxicityModel:
    """Value of each subword bucket, and a constant: a text's log odds are the mean of its words' values plus it."""

    value: np.ndarray
    bias: float

    def word_value(self, word: str) -> float:
        total, n = 0.0, 0
        for buckets in subwords(word):
            total += float(self.value[np.array(buckets, np.int64)].sum())
            n += len(buckets)
        return total / n

    def scores(self, texts: Iterable[str | None], known: dict[str, float]) -> list[float]:
        """Probability that each text is toxic; ``known`` keeps the values of words between calls."""
        out = []
        for text in texts:
            words = distinct_words(text or "")
            if len(known) > REMEMBERED:
                known.clear()
            total = 0.0
            for w in words:
                value = known.get(w)
                if value is None:
                    value = self.word_value(w)
                    if len(w) <= REMEMBERED_LENGTH:
                        known[w] = value
                total += value
            odds = total / (len(words) + NEUTRAL) + self.bias
            out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        return out


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + size[i] - 1, for each i in turn."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def train(texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 2.0,
          seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax layer by Adagrad on the cross entropy of the labels."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 40.0 if len(labels) and labels[0] else -40.0)
    rnd = np.random.default_rng(seed)
    known: dict[str, int] = {}
    texts_of = Counter(w for t in texts for w in distinct_words(t))
    docs = []
    for t in texts:
        words = distinct_words(t)
        own = [known.setdefault(w, len(known)) for w in sorted(words) if texts_of[w] >= LEAST_TEXTS]
        docs.append((np.array(own, np.int64), np.full(len(own), 1 / (len(words) + NEUTRAL))))
    grams = [np.concatenate([np.array(b, np.int64) for b in subwords(w)]) for w in known]
    gram_size = np.array([len(g) for g in grams], np.int64)
    gram_at = np.cumsum(gram_size) - gram_size
    gram = np.concatenate(grams or [np.empty(0, np.int64)])
    vectors = rnd.normal(0, 0.01, (WIDTH, BUCKETS))
    layer, bias = rnd.normal(0, 0.5, (2, WIDTH)), np.zeros(2)
    seen = [np.full_like(x, 1e-6) for x in (vectors, layer, bias)]
    for epoch in range(epochs):
        order = rnd.permutation(len(docs))
        step = rate * (1 - epoch / epochs)
        for i in range(0, len(order), batch):
            part = [docs[k] for k in order[i:i + batch]]
            size = np.array([len(w) for w, _ in part])
            row = np.repeat(np.arange(len(part)), size)
            word, at = np.unique(np.concatenate([w for w, _ in part]).astype(np.int64), return_inverse=True)
            share = np.concatenate([c for _, c in part])
            n = gram_size[word]
            own = gram[_ranges(gram_at[word], n)]
            owner = np.repeat(np.arange(len(word)), n)
            words = np.stack([np.bincount(owner, v[own], len(word)) for v in vectors]) / np.maximum(n, 1)
            text = np.stack([np.bincount(row, w[at] * share, len(part)) for w in words])
            logits = layer @ text + bias[:, None]
            odds = np.exp(logits - logits.max(0))
            odds /= odds.sum(0)
            odds[labels[order[i:i + batch]], np.arange(len(part))] -= 1
            odds /= len(part)
            back = layer.T @ odds
            by_word = np.stack([np.bincount(at, b[row] * share, len(word)) for b in back]) / np.maximum(n, 1)
            change = (np.stack([np.bincount(own, b[owner], BUCKETS) for b in by_word]), odds @ text.T, odds.sum(1))
            for x, g, s in zip((vectors, layer, bias), change, seen):
                s += g * g
                x -= step * g / np.sqrt(s)
    return ToxicityModel((layer[1] - layer[0]) @ vectors, float(bias[1] - bias[0]))


def held_out(id_col) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of the labelled texts that are not held out.

    Takes up to ``TRAIN_TOXIC`` texts with label 1 and ``TRAIN_OTHER`` with label 0, those with
    the least hashes of their ids, of up to ``TRAIN_LONGEST`` characters. Null ids, texts and
    labels take no part. With labels of one kind only, every score is that label; without any,
    every score is near 0.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    texts = texts.where(F.char_length("text") <= TRAIN_LONGEST)
    marks = labels.where(~held_out(id_col)).select(labels[id_col].alias("id"), labels[label_col].alias("label"))
    marks = marks.join(texts.select("id"), "id", "left_semi")
    picked = [marks.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(n)
              for label, n in ((1, TRAIN_TOXIC), (0, TRAIN_OTHER))]
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "id").toArrow().sort_by([("id", "ascending")])
    return train(sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int64))


def toxicity_score(model: ToxicityModel, text) -> Column:
    """Column: the probability, from 0 to 1, that a text is toxic; null and empty texts get the score of no words."""
    known: dict[str, float] = {}

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts, known), dtype=float)

    return score(text)
