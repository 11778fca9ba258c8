"""Near-duplicates on shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row

from eventide.llm import minhash

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, width):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(docs, width=4, percent=80):
    """The smallest id that each document reaches, by comparing all with all."""
    sets = [(i, shingles(t, width)) for i, t in docs]
    group = {i: i for i, _ in sets}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"x{rng.random()}"
    return out


def made_up_texts():
    """Invented texts: groups around one original whose copies differ from each other, chains, and short ones."""
    rng, texts = random.Random(3), []
    for group in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 30, 120, 400]))]
        texts += [" ".join(edited(rng, base, rng.randrange(1 + len(base) // 25))) for _ in range(12)]
        chain = base
        for _ in range(6):
            chain = edited(rng, chain, max(1, len(base) // 50))
            texts.append(" ".join(chain).upper() if rng.random() < 0.3 else "\t ".join(chain))
    texts += ["one", "One", "one two", "one two three four five", "one two three four five six", "", None, " \n", "é É", "É é", "é É"]
    texts += ["long " * 70_000, " ".join(f"n{i}" for i in range(70_000)), " ".join(f"n{i}" for i in range(69_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("tile", [minhash.TILE_SHINGLES, 300])
def test_components_equal_a_comparison_of_all_pairs(spark, tile):
    docs = made_up_texts()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame, 4, tile_shingles=tile).collect()}
    assert found == components(docs)


def test_odd_rows(spark):
    rows = [(None, "a b c d e", None), (7, "a b c d e", None), (7, "other words stand in here", None), (7, "a b c d e", None),
            (None, "alone without an id here", None), (3, None, None), (3, "", None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert sorted(found, key=repr) == sorted([
        Row(doc_id=None, n_shingles=2, component_id=7, kept=False), Row(doc_id=7, n_shingles=2, component_id=7, kept=True),
        Row(doc_id=7, n_shingles=2, component_id=7, kept=True), Row(doc_id=7, n_shingles=2, component_id=7, kept=True),
        Row(doc_id=None, n_shingles=2, component_id=None, kept=True), Row(doc_id=3, n_shingles=0, component_id=3, kept=True),
        Row(doc_id=3, n_shingles=0, component_id=3, kept=True)], key=repr)
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    for size in (5, 50, 5000):
        agree = []
        for _ in range(60):
            both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            cut = max(1, size // 5)
            agree.append((minhash.minima(np.sort(both), 360) == minhash.minima(np.sort(both[cut:]), 360)).mean())
        assert abs(np.mean(agree) - (1 - cut / size)) < 0.04
