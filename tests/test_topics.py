"""Topic model: planted topics are recovered up to relabelling; laws of the outputs hold."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from eventide.operators import topics

PLANTED = [["river", "flood", "rain", "storm", "water", "dam"],
           ["vote", "party", "election", "ballot", "minister", "seat"],
           ["market", "price", "trade", "bank", "rates", "stock"]]


def test_planted_topics_are_recovered(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(240):
        group = i % 3
        words = [rnd.choice(PLANTED[group]) for _ in range(30)]
        rows.append((i, group, words))
    rows.append((999, -1, []))
    tokens = spark.createDataFrame(rows, "doc long, grp int, tokens array<string>")
    vocab = topics.vocabulary(tokens)
    model = topics.fit(tokens, ["doc"], vocab, iterations=30, subsampling_rate=1.0)
    words = topics.top_words(model, topics.vocabulary_frame(spark, vocab))
    got = words.collect()
    assert len(got) == 15
    for t in range(3):
        ws = sorted((r for r in got if r.topic == t), key=lambda r: r.rank)
        assert len({r.word for r in ws}) == 5
        assert all(0 < r.weight <= 1 for r in ws)
        assert all(a.weight >= b.weight for a, b in zip(ws, ws[1:]))
    labelled = topics.assign(model, tokens, ["doc"], words).join(tokens.select("doc", "grp"), "doc")
    rows = labelled.collect()
    for r in rows:
        assert abs(sum(r.topic_distribution) - 1.0) < 1e-6
    assert [r.most_likely_topic for r in rows if r.grp == -1] == [None]
    by_group = {}
    for r in rows:
        if r.grp >= 0:
            by_group.setdefault(r.grp, collections.Counter()).update([r.most_likely_topic])
    majority = {g: c.most_common(1)[0] for g, c in by_group.items()}
    assert len({t for t, _ in majority.values()}) == 3
    assert all(n >= 0.9 * 80 for _, n in majority.values())


def test_same_seed_same_topics(spark):
    rows = [(i, [PLANTED[i % 3][j % 6] for j in range(i % 5 + 3)]) for i in range(60)]
    tokens = spark.createDataFrame(rows, "doc long, tokens array<string>")
    vocab = topics.vocabulary(tokens)
    runs = []
    for _ in range(2):
        model = topics.fit(tokens, ["doc"], vocab)
        runs.append(sorted(topics.top_words(model, topics.vocabulary_frame(spark, vocab))
                           .select("topic", "rank", "word", F.round("weight", 12)).collect()))
    assert runs[0] == runs[1]
