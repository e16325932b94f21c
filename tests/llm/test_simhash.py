"""SimHash near-duplicates against a brute-force version."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from marketlens.llm import simhash
from marketlens.llm.simhash import GrayIndex, bit_masks, gray_rank, near_duplicates


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_components_equal_all_pairs(documents, corpus):
    got = {(r["id"], r["text_key"]): r for r in near_duplicates(documents).collect()}
    fps = [slow_fingerprint(t) for _, t in corpus]
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 4:
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(corpus):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    want = sorted((str(doc), fps[i], least.get(find(i))) for i, (doc, _) in enumerate(corpus))
    rows = near_duplicates(documents).collect()
    assert sorted((str(r["id"]), r["fp"] & (1 << 64) - 1, r["component_id"]) for r in rows) == want
    assert len(got) < len(rows) == len(corpus)


@pytest.mark.parametrize("count", [1, 10**5, 10**8, 10**10, 10**12])
def test_a_mask_hides_every_small_difference(count):
    masks = bit_masks(count, 4, 2048)
    rnd = np.random.default_rng(6)
    for _ in range(2000):
        differ = sum(1 << int(b) for b in rnd.choice(64, 4, False))
        assert any(not differ & m for m in masks)
    assert len(masks) <= 70 and all(2048 * 2 ** m.bit_count() >= count / 4 for m in masks)


@pytest.mark.parametrize("expected, group", [(None, 64), (10**8, 2048)])
def test_large_groups_are_split_without_losing_links(spark, monkeypatch, expected, group):
    if expected:  # the masks of a table of this many fingerprints
        masks = bit_masks(expected, 4, group)
        assert len(masks) > 5
        monkeypatch.setattr(simhash, "bit_masks", lambda *_: masks)

    from marketlens.llm.components import connected_components
    from marketlens.llm.simhash import fingerprint_links
    from marketlens.session import ScratchTables

    rnd = np.random.default_rng(1)
    centre = rnd.integers(0, 1 << 63, 3, np.uint64)
    codes = np.unique([int(c) ^ sum(1 << int(b) for b in rnd.choice(64, rnd.integers(0, 6), False))
                       for c in centre for _ in range(300)]).astype(np.uint64)
    df = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(df, 4, group), ScratchTables(spark))
             .collect()}
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    label = np.arange(len(codes))
    for _ in range(len(codes)):
        new = np.where(near, label, len(codes)).min(1)
        if (new == label).all():
            break
        label = new
    groups = {}
    for c, r in zip(codes.view(np.int64).tolist(), label.tolist()):
        groups.setdefault(r, set()).add(roots.get(c, c))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_gray_index_finds_every_link():
    rnd = np.random.default_rng(5)
    codes = np.unique(rnd.integers(0, 1 << 16, 900, np.uint64) << np.uint64(20))
    index = GrayIndex(codes)
    a, b = index.links(0, len(codes), 3)
    near = np.triu(np.bitwise_count(index.codes[:, None] ^ index.codes) <= 3, 1)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))
    steps = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(steps ^ (steps >> np.uint64(1))) == steps).all()


def test_empty_table(documents):
    assert near_duplicates(documents.limit(0)).count() == 0
