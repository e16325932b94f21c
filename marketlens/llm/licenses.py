"""Scan paragraphs for licence notices with a trained classifier and confirm them by template.

A logistic regression over sparse word n-grams names the licence family of a passage or calls
it unknown. It is trained on notices made from the templates below, alone and amid words of the
corpus, and, for the unknown class, on paragraphs of the corpus itself; a temperature fitted on
notices and paragraphs that training didn't see calibrates its probabilities. A family counts
only if the passage also holds most of the n-grams of one of the family's templates.

A notice may stand anywhere in a long paragraph. So in each paragraph that holds enough of a
template's n-grams, the windows of about the template's length that hold the most are judged,
and the paragraph as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import text_rows, text_slices
from marketlens.llm.words import shingles, split_words

#: Short notices of each licence family, in the wording that files and pages commonly carry.
TEMPLATES = {
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software under the terms of the GNU Affero General Public License."],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "Apache License 2.0",
               "You may not use this file except in compliance with the Apache License."],
    "BSD": ["Licensed under the BSD 3-Clause License.", "BSD 2-Clause License", "BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "CC-BY": ["Licensed under CC BY 4.0.", "CC BY 4.0", "CC BY 3.0", "CC BY 2.0", "Creative Commons Attribution License",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "CC BY-NC 3.0", "CC BY-NC-SA 4.0",
                 "Creative Commons Attribution-NonCommercial License",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0", "CC BY-SA 3.0",
                 "Creative Commons Attribution-ShareAlike License",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright to this work."],
    "EPL": ["Eclipse Public License",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software under the terms of the GNU General Public License."],
    "ISC": ["ISC License",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software under the terms of the GNU Lesser General Public License."],
    "MIT": ["MIT License", "Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL": ["Mozilla Public License 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Proprietary": ["All rights reserved.", "Unauthorized copying of this file is strictly prohibited."],
}
#: Identifiers that source files carry after "SPDX-License-Identifier:".
SPDX = {
    "AGPL": ["AGPL-3.0"], "Apache": ["Apache-2.0"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC0": ["CC0-1.0"], "EPL": ["EPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-3.0"], "ISC": ["ISC"], "LGPL": ["LGPL-2.1", "LGPL-3.0"], "MIT": ["MIT"], "MPL": ["MPL-2.0"],
}
#: Names of one word and the words they stand with. One word alone is no template: its hash could be another word's.
NAMES = {"AGPL": ["AGPLv3"], "GPL": ["GPLv2", "GPLv3"], "LGPL": ["LGPLv2", "LGPLv3"]}
BESIDE = ("the {}", "under {}", "GNU {}", "license {}", "{} license")
FAMILIES = ["unknown", *TEMPLATES]
#: Paragraphs of the corpus that the unknown class learns from, at most, and their characters.
UNKNOWN_ROWS, UNKNOWN_CHARS = 2000, 2000
SLOTS = 1 << 16
#: Share of a template's n-grams that a passage must hold, and the least probability.
OVERLAP, SURE = 0.7, 0.5
#: Lengths of the windows in which a template is sought, in its own lengths.
WINDOWS = (1, 1.5, 2)


def paragraph_grams(data: np.ndarray, offsets: np.ndarray):
    """Slots of the one- to three-word n-grams that begin at each word, or -1, the line of each word, and the rows and
    numbers of lines."""
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate((offsets[:-1], breaks + 1))
    row = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1))
    order = np.lexsort((row, start))
    start, row = start[order], row[order]
    w = split_words(data, offsets)
    line = np.searchsorted(start, w.start, "right") - 1
    slot = np.full((3, len(line)), -1)
    for n in (1, 2, 3):
        at, code = shingles(w.hash, line, n)
        slot[n - 1, at] = (code & np.uint64(SLOTS - 1)).astype(np.int64)
    return slot, line, row, np.arange(len(row)) - np.searchsorted(row, row)


def _grams_of(texts: list[str]) -> list[np.ndarray]:
    data = "\n".join(texts).replace("\r", " ").encode()
    slot, line, row, _ = paragraph_grams(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return [own[own >= 0] for own in np.split(slot, np.searchsorted(line, np.arange(1, len(row))), axis=1)]


def best_windows(grams: np.ndarray, wanted: np.ndarray, size: int, least: float) -> list[int]:
    """Where windows of ``size`` words begin that hold at least ``least`` distinct n-grams out of ``wanted``.

    ``grams`` has the features of the n-grams that begin at each word, and ``wanted`` a mark for each
    feature. Of windows that begin at successive words, only the one with the most is returned.
    """
    n, at = np.nonzero((grams >= 0) & wanted[grams])
    own = grams[n, at]
    order = np.lexsort((at, own))
    n, at, own = n[order], at[order], own[order]
    before = np.full(len(at), -1)  # where the same n-gram began last
    before[1:] = np.where(own[1:] == own[:-1], at[:-1], -1)
    words = grams.shape[1]
    first = np.maximum(before + 1, at + n + 1 - size)  # windows from here to the n-gram itself count it
    keep = first <= at
    held = np.cumsum(np.bincount(np.maximum(first[keep], 0), minlength=words + 1)
                     - np.bincount(at[keep] + 1, minlength=words + 1))[:words - size + 1]
    good = np.flatnonzero(held >= least)
    runs = np.split(good, np.flatnonzero(np.diff(good) > 1) + 1) if len(good) else []
    return [int(r[held[r].argmax()]) for r in runs]


@dataclass
class LicenseModel:
    """Weights of each family over template n-grams, a calibration temperature, and the templates' n-grams."""

    known: np.ndarray  # slot -> feature number, or -1
    weights: np.ndarray  # features and a constant, by family
    temperature: float
    templates: list[tuple[int, np.ndarray]]
    lengths: list[int]  # words of each template

    def odds(self, feature: np.ndarray, owner: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Scores by paragraph and family; a paragraph's features share a total of one over all its n-grams."""
        share = 1 / np.maximum(size, 1)[owner]
        sums = [np.bincount(owner, w[feature] * share, len(size)) for w in self.weights[:-1].T]
        return np.stack(sums, 1) + self.weights[-1]

    def judge(self, grams: np.ndarray) -> tuple[int, float]:
        """The likeliest family of a passage, given the feature of each of its n-grams or -1, and its probability."""
        own = grams[grams >= 0]
        odds = self.odds(own, np.zeros(len(own), np.int64), np.array([grams.size]))[0] / self.temperature
        odds = np.exp(odds - odds.max())
        return int(odds.argmax()), float(odds.max() / odds.sum())

    def classify(self, slot: np.ndarray, line: np.ndarray, lines: int):
        """Confirmed families of each line: its number, the family, and the probability and overlap of its best passage."""
        feature = np.where(slot >= 0, self.known[slot], -1)
        wanted = np.zeros((len(self.templates), len(self.weights)), bool)
        for mark, (_, t) in zip(wanted, self.templates):
            mark[self.known[t]] = True
        n, at = np.nonzero(feature >= 0)
        pair = np.unique(line[at] * len(self.weights) + feature[n, at])
        owner, held = pair // len(self.weights), pair % len(self.weights)
        begin = np.searchsorted(line, np.arange(lines + 1))
        enough = [np.flatnonzero(np.bincount(owner[mark[held]], minlength=lines) >= OVERLAP * mark.sum()) for mark in wanted]
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for (family, t), words, mark, found in zip(self.templates, self.lengths, wanted, enough):
            for i in found.tolist():
                grams = feature[:, begin[i]:begin[i + 1]]
                whole = grams.shape[1]
                for size in sorted({min(whole, int(words * w)) for w in WINDOWS} | {whole}):
                    for start in best_windows(grams, mark, size, OVERLAP * mark.sum()):
                        own = np.concatenate([grams[k, start:start + max(0, size - k)] for k in range(3)])
                        likeliest, probability = self.judge(own)
                        if likeliest == family and probability >= SURE:
                            overlap = len(np.unique(own[(own >= 0) & mark[own]])) / len(t)
                            best[i, family] = max(best.get((i, family), (0.0, 0.0)), (overlap, probability))
        return [(i, FAMILIES[family], probability, overlap) for (i, family), (overlap, probability) in sorted(best.items())]


def train(unknown: list[str], seed: int = 0, steps: int = 400) -> LicenseModel:
    """Fit the classifier on variations of the templates and on ``unknown`` paragraphs."""
    rnd = np.random.default_rng(seed)
    templates = [(FAMILIES.index(f), t) for f, ts in TEMPLATES.items() for t in ts]
    templates += [(FAMILIES.index(f), f"SPDX-License-Identifier: {name}") for f, names in SPDX.items() for name in names]
    templates += [(FAMILIES.index(f), phrase.format(name)) for f, names in NAMES.items() for name in names for phrase in BESIDE]
    grams = [np.unique(g) for g in _grams_of([t for _, t in templates])]
    known = np.full(SLOTS, -1)
    features = np.unique(np.concatenate(grams))
    known[features] = np.arange(len(features))
    texts, marks = [], []
    for text, own in zip(unknown, _grams_of([u.replace("\n", " ") for u in unknown]) if unknown else []):
        if not any(np.isin(t, own).mean() >= OVERLAP for t in grams):  # an unlabelled notice teaches nothing here
            texts.append(text.replace("\n", " "))
            marks.append(0)
    plain = [words for t in texts if len(words := t.split()) > 1]
    for family, template in templates:
        words = template.split(" ")
        for i in range(36):
            keep = [w for w in words if i == 0 or rnd.random() > 0.04]
            before, after = ["Copyright", "(c)", "2021", "The", "authors."][:rnd.integers(0, 6)] if i % 3 == 2 else [], []
            if i % 3 == 1 and plain:  # amid other text, as in a window of up to twice the notice's length
                other = plain[rnd.integers(len(plain))]
                at = rnd.integers(len(other))
                other = other[at:at + rnd.integers(1, len(words) + 1)]
                cut = rnd.integers(len(other) + 1)
                before, after = other[:cut], other[cut:]
            texts.append(" ".join([*before, *keep, *after]))
            marks.append(family)
    texts += ["", "the license of this work", "rights of all", "free software", "under the terms of this work is"]
    marks += [0] * 5
    rows, marks = _grams_of(texts), np.array(marks)
    size = np.array([len(r) for r in rows])
    owner, feature = np.repeat(np.arange(len(rows)), size), known[np.concatenate(rows)]
    owner, feature = owner[feature >= 0], feature[feature >= 0]
    share = 1 / size[owner]
    test = rnd.random(len(rows)) < 0.2
    model = LicenseModel(known, np.zeros((len(features) + 1, len(FAMILIES))), 1.0, [(f, g) for (f, _), g in zip(templates, grams)],
                         [len(re.findall(r"[^\W_]+", t)) for _, t in templates])
    weight = np.where(test, 0, 1 / np.bincount(marks, minlength=len(FAMILIES))[marks])
    target, seen = np.eye(len(FAMILIES))[marks], np.full_like(model.weights, 1e-8)
    for _ in range(steps):
        odds = model.odds(feature, owner, size)
        odds = np.exp(odds - odds.max(1, keepdims=True))
        miss = (odds / odds.sum(1, keepdims=True) - target) * weight[:, None]
        step = np.vstack([np.stack([np.bincount(feature, m[owner] * share, len(features)) for m in miss.T], 1), miss.sum(0)])
        step += 1e-5 * model.weights
        seen += step * step
        model.weights -= 0.5 * step / np.sqrt(seen)
    odds = model.odds(feature, owner, size)[test]

    def loss(temperature: float) -> float:
        z = odds / temperature
        z -= z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), marks[test]]).mean())

    model.temperature = min(np.geomspace(0.25, 8, 26).tolist(), key=loss)
    return model


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: ``id``, ``text_key``, ``families`` (sorted) and ``notices``.

    ``notices`` lists each paragraph (line) and each family that it has a notice of: the paragraph's
    number from 0, ``family``, calibrated ``probability`` and ``overlap`` with the closest template. Null and empty texts and
    those without notices have empty lists; repeated rows each get a result row. Other columns
    are ignored. The unknown class learns from the first paragraphs of ``UNKNOWN_ROWS`` texts.
    """
    texts = text_rows(docs, id_col, text_col)
    keys = texts.where("text is not null").select("text_key").distinct().orderBy("text_key").limit(UNKNOWN_ROWS)
    paragraph = F.substring_index("text", "\n", 1).substr(1, UNKNOWN_CHARS)
    sample = texts.join(F.broadcast(keys), "text_key").groupBy("text_key").agg(F.min(paragraph).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(train([r["text"] for r in sample.orderBy("text_key").collect()]))
    notice = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])

    def run(batches):
        for batch in batches:
            for first, data, off in text_slices(batch.column("text")):
                slot, line, row, number = paragraph_grams(data, off)
                notices = [[] for _ in range(len(off) - 1)]
                for i, family, probability, overlap in model.value.classify(slot, line, len(row)):
                    notices[row[i]].append({"paragraph": int(number[i]), "family": family, "probability": probability,
                                            "overlap": overlap})
                part = batch.slice(first, len(off) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"),
                     pa.array([sorted({n["family"] for n in own}) for own in notices], pa.list_(pa.string())),
                     pa.array(notices, pa.list_(notice))], names=["id", "text_key", "families", "notices"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, text_key long, families array<string>, notices array<struct<"
                                 "paragraph int, family string, probability double, overlap double>>")
