"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from eventide.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def scored_all(docs, items, k=20):
    counts = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(n > 0 for *_, n in counts), sum(n for *_, n in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in holders.items()}
    out = []
    for item, text in items:
        found = []
        for i, c, n in counts:
            m = 100 - 25 + 25 * n * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def made_up_tables():
    """Invented texts over few words, with ties, odd separators and one very long text."""
    rng = random.Random(11)
    word = lambda: f"t{int(rng.paretovariate(0.6)) % 900}"
    docs = [(i, rng.choice([" ", "-", "\x00", "_"]).join(word() for _ in range(rng.randrange(60)))) for i in range(1500)]
    docs += [(2000 + i, "T1 t2 É t3") for i in range(40)] + [(3000, None), (3001, ""), (3002, "t1 t5 " * 50_000), (3003, "é É")]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(25)]
    return docs, items + [(90, "t1 t1 t1 t2"), (91, None), (92, "nowhere"), (93, "É"), (94, "")]


@pytest.mark.parametrize("block", [search.BLOCK_TERMS, 100])
def test_best_documents_equal_scoring_all(spark, block):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(i, t, 1.0, "x") for i, t in docs], "doc_id long, text string, score double, rank string").repartition(6)
    asked = spark.createDataFrame(items + items[:3], "item_id int, text string")
    found = search.best_documents(frame, asked, block_terms=block)
    assert sorted(map(tuple, found.collect())) == scored_all(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "c")], "item_id long, text string")
    found = search.best_documents(docs, items).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found) == [(None, 1, 1), (None, 2, 1)]
    assert search.best_documents(docs.where("false"), items).collect() == []
    assert search.best_documents(docs, items.where("false")).collect() == []
