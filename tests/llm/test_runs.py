"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm import queries, runs


def all_runs(words, min_length=24, min_periods=3):
    n, out = len(words), []
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q) if q % d == 0)
            if length >= max(min_length, min_periods * q) and not smaller:
                out.append((i, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def longest_lyndon_words(s):
    ends = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) for i in range(len(s))]
    return [end - i for i, end in enumerate(ends)]


def test_sequences_of_few_numbers():
    rng = random.Random(1)
    for _ in range(1500):
        s = [rng.randrange(1 + rng.randrange(3)) for _ in range(rng.randrange(1, 45))]
        assert runs.lyndon_lengths(np.array(s)).tolist() == longest_lyndon_words(s)
        assert runs.runs_of(np.array(s), 6, 3) == all_runs(s, 6, 3)
        assert runs.runs_of(np.array(s), 1, 2) == all_runs(s, 1, 2)


def made_up_text(rng):
    """Invented words with planted repetitions, some broken by one word."""
    words = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(4)):
        period = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 14))]
        repeated = (period * 9)[:rng.randrange(10, 9 * len(period) + 11)]
        if rng.random() < 0.3:
            repeated[rng.randrange(len(repeated))] = "broken"
        at = rng.randrange(len(words) + 1)
        words[at:at] = repeated
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_documents(spark):
    rng = random.Random(4)
    docs = [(i, made_up_text(rng), 0) for i in range(400)] + [(None, "a " * 24, 0), (3, "a " * 23, 0), (3, None, 0), (4, "", 0), (5, "a b " * 60_000, 0)]
    found = runs.without_runs(spark.createDataFrame(docs, "doc_id long, text string, runs int").coalesce(1)).collect()
    assert len(found) == len(docs)
    assert sum(len(r.runs) for r in found) > 300
    for (doc_id, text, _), row in zip(docs, found):
        words = (text or "").split()
        expected = all_runs(words) if len(words) < 10_000 else [(0, 120_000, 2)]
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, expected)
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert runs.without_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_run_with_most_periods(spark):
    text = " ".join("a b c".split() * 8 + ["x"] + "d e f".split() * 8 + ["y"] + "g h i j".split() * 6)
    row = queries.periodic_runs(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in row] == [(1, 3, 0, 24, 3, 8000), (2, 0, None, None, None, None)]
