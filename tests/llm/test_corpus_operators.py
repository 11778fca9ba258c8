"""Corpus operators against plain-Python versions on small rows, odd ones included.  All texts are made up."""

from __future__ import annotations

import collections
import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import boosted_rules, contamination, passages, shard_tree, simhash
from eventide.llm.components import smallest_reachable
from eventide.llm.words import BLOCK_WORDS, WordHashes, window_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, chunk string, id string, seed string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    out = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d", "é\u00a0x y\x1cz w v", "x" * 5000]
    for i in range(60):
        words = [word() for _ in range(rng.randint(1, 120))]
        if i % 4 == 0:
            words[len(words) // 2:len(words) // 2] = passage[rng.randint(0, 20):rng.randint(30, 60)]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    long = " ".join(word() for _ in range(20_000))
    near = out[30].split()
    return out + [long, long, out[20], out[20] + " end"] + [" ".join(near[:k] + ["new"] + near[k + 1:]) for k in range(0, len(near), 9)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s", None, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[12]], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_word_hashes_keep_no_words():
    hashes, words = WordHashes(), [b"%d" % i for i in range(50_000)] + [b"", "\u00e9".encode(), b"7"]
    tracemalloc.start()
    try:
        assert hashes.of(words).tolist() == [xxhash.xxh3_64_intdigest(w) for w in words]
        assert tracemalloc.get_traced_memory()[0] < 100_000
    finally:
        tracemalloc.stop()
    assert len(hashes.of([])) == 0


def test_window_hashes_are_the_same_in_blocks():
    ids = np.random.default_rng(4).integers(0, 1 << 63, 2 * BLOCK_WORDS + 50).astype(np.uint64)
    found = window_hashes(ids, 35)
    assert len(found) == len(ids) - 34
    for at in (0, BLOCK_WORDS - 35, BLOCK_WORDS - 1, BLOCK_WORDS, 2 * BLOCK_WORDS, len(found) - 1):
        assert window_hashes(ids[at:at + 35], 35).tolist() == [found[at]]
    assert len(window_hashes(ids[:34], 35)) == 0


@pytest.mark.parametrize("width, chunk_bytes", [(5, 24 << 20), (35, 24 << 20), (35, 9_000)])
def test_passages_match_brute_force(docs, width, chunk_bytes):
    rows = docs.select("doc_id", "text").collect()
    counts = collections.Counter(tuple(w[i:i + width]) for r in rows if (w := words_of(r.text)) for i in range(len(w) - width + 1))
    expected = []
    for r in rows:
        words = words_of(r.text)
        gone = {i + k for i in range(len(words) - width + 1) if counts[tuple(words[i:i + width])] > 1 for k in range(width)}
        expected.append((r.doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = passages.without_repeated_passages(docs, width, chunk_bytes).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(0 < e[2] < e[1] for e in expected)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(docs, texts):
    prints = [brute_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(len(texts), links)))}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected
    assert len({c for _, c in expected.values()}) < len(texts) - 5


@pytest.mark.parametrize("tile_rows", [4, 4096])
def test_crowded_tiles_lose_no_link(spark, tile_rows):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64), 12345):
        for _ in range(40):
            values.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted(values)
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    stars = simhash.linked_fingerprints(df, 4, tile_rows).collect()
    at = {v: i for i, v in enumerate(signed)}
    assert all((values[at[s.a]] ^ values[at[s.b]]).bit_count() <= 64 for s in stars)
    every = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    assert components(len(values), [(at[s.a], at[s.b]) for s in stars]) == components(len(values), every)


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 160)] + [(130, 90)]
    df = spark.createDataFrame(chain + hub + [(7, 7), (500, 500)], "a long, b long")
    found = {r.node: r.component for r in smallest_reachable(df).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 90 for i in [90, *range(100, 160)]}
    assert smallest_reachable(df.where("a < 0")).count() == 0


def test_quality_counts(spark):
    rng = np.random.default_rng(1)
    rows = rng.random((3000, len(boosted_rules.STATISTICS)))
    labels = (rows[:, 2] + 0.3 * rng.random(3000) < 0.7).astype(float)
    trees = boosted_rules.fit_boosted_trees(rows, labels, list(boosted_rules.STATISTICS.values()))
    assert ((trees.probability(rows) >= 0.5) == labels).mean() > 0.85
    for column in (i for i, d in enumerate(boosted_rules.STATISTICS.values()) if d < 0):
        grid = np.repeat(rows[:50], 40, axis=0)
        grid[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.probability(grid).reshape(50, 40), axis=1) <= 1e-12).all()
    text = "a b c d e\nx # |\nx # |\n\n a b c d e f g"
    df = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("w " * 3, 4)], "text string, rules int")
    found = [r.rules for r in boosted_rules.judged_documents(df, trees).collect()]
    assert tuple(found[0])[:5] == (18, 18, 4, 1, 10) and found[0].base_failed and not found[0].kept
    assert all(r.base_failed and not r.kept for r in found[1:])


def test_trees_without_both_labels():
    trees = boosted_rules.fit_boosted_trees(np.empty((0, 10)), np.empty(0), [0] * 10)
    assert trees.probability(np.zeros((2, 10))).tolist() == [0.5, 0.5]


def test_large_ids_stay_exact_beside_nulls(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a b c"), (None, "x y z")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {2**53 + 1: 2**53 + 1, None: None}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(400)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in (13, 15, 20, 40, 5)]
    texts = [None, "", "short one"]
    for i in range(80):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(10, 60))]
        part = list(items[i % 5])
        for _ in range(i % 4):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join(words[:7] + part * (i % 2) + words[7:]).title().replace(" ", ", ", 3))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (9, "")], "item_id long, text string")
    plain = lambda t: [w for w in (t or "").lower().replace(",", "").split()]
    near = set()
    for i, t in enumerate(texts):
        w = plain(t)
        for j, item in enumerate(items):
            gaps = [sum(a != b for a, b in zip(w[p:p + 13], item[q:q + 13])) for p in range(len(w) - 12) for q in range(len(item) - 12)]
            if gaps and min(gaps) <= 2:
                near.add((i, j))
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_passages(docs, bench).collect()}
    assert found == near and len(near) > 20
    kept = {r.doc_id for r in contamination.without_benchmark(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in found}


def test_short_benchmark_items_are_found_word_for_word(spark):
    long = " ".join(f"w{i}" for i in range(30))
    texts = ["Who wrote Hamlet?", f"{long} who wrote hamlet", f"who wrote hamlet {long}, who wrote Hamlet", f"{long} who wrote macbeth",
             "wrote hamlet", f"{long} why", f"{long} a b c d e f g h i j k l", f"{long} a b c d e f g h i j k", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = ["who wrote Hamlet", "Why?", "a b c d e f g h i j k l", " ".join(f"x{i}" for i in range(20)), "", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted(map(tuple, contamination.contaminated_passages(docs, bench).collect()))
    assert found == [(0, 0, 0, 1, 0, 3, True), (1, 0, 30, 1, 0, 3, False), (2, 0, 0, 2, 0, 3, False), (5, 1, 30, 1, 0, 1, False),
                     (6, 2, 30, 1, 0, 12, False)]
    assert sorted(r.doc_id for r in contamination.without_benchmark(docs, bench, min_tokens=1).collect()) == [3, 4, 7, 8, 9]
    # a few words that are an item stand in clean texts too
    assert sorted(r.doc_id for r in contamination.without_benchmark(docs, bench).collect()) == [1, 2, 3, 4, 5, 7, 8, 9]


def test_matches_do_not_carry_the_whole_text(spark):
    # every word begins a match: with the text in each of them they would take 10 GB
    text = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, text)], "item_id long, text string")
    assert list(map(tuple, contamination.contaminated_passages(docs, bench).collect())) == [(1, 5, 0, 19_988, 0, 20_000, True)]


def test_slots_are_gapless(spark):
    df = spark.range(40_000).select(F.col("id").alias("key"), shard_tree.shard_of("id", shard_tree.even_tree(40)).alias("shard"))
    rows = shard_tree.numbered_in_shards(df, "shard", "key", part_rows=500).toPandas()
    assert len(rows) == 40_000 and (rows.shard.value_counts() > 850).all() and rows.shard.nunique() == 40
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    # rows that are equal or have no key get slots of their own, in any order
    odd = spark.createDataFrame([(None, 1), (None, 1), (7, 1), (7, 2)], "key long, shard int")
    assert sorted((r.shard, r.slot) for r in shard_tree.numbered_in_shards(odd, "shard", "key").collect()) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert shard_tree.numbered_in_shards(odd.limit(0), "shard", "key").collect() == []


def test_one_more_shard_takes_rows_only_into_itself(spark):
    counts = range(1, 61)
    rows = spark.range(3000).select(*[shard_tree.shard_of("id", shard_tree.even_tree(n)).alias(f"s{n}") for n in counts]).toPandas()
    for n in counts[:-1]:
        moved = rows[f"s{n + 1}"][rows[f"s{n}"] != rows[f"s{n + 1}"]]
        assert set(moved) == {n} and abs(len(moved) - 3000 / (n + 1)) < 6 * (3000 / (n + 1)) ** 0.5


def test_weight_moves_rows_only_within_its_subtree(spark):
    tree = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}, "b": {"z": {3: 4.0, 4: 0.0}}}
    heavier = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}, "b": {"z": {3: 8.0, 4: 0.0}}}
    df = spark.range(20_000).select(shard_tree.shard_of("id", tree).alias("old"), shard_tree.shard_of("id", heavier).alias("new"))
    counts = {(r.old, r.new): r["count"] for r in df.groupBy("old", "new").count().collect()}
    assert all(old == new or new == 3 for old, new in counts)
    assert abs(sum(n for (old, _), n in counts.items() if old == 3) / 20_000 - 0.5) < 0.02
