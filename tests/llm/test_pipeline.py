"""The pipeline's stages on small rows with nulls, repeated rows and repeated ids.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rules string, _row string"
STAGES = dict(pipeline.STAGES)


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 8))) for _ in range(n))


PASSAGE = sentence(1, 50)
EXAM = sentence(2, 20)
ODD = [(None, None, None, None, None), (None, None, None, None, None), (1, "", "en", "s", 0)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def kept(frame):
    assert frame.columns == list(pipeline.COLUMNS)
    return sorted(map(tuple, frame.collect()), key=repr)


def row(doc_id, text):
    return doc_id, text, "en", "s", len(text)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, second, third = sentence(3, 300), sentence(4, 300), sentence(5, 300)
    rows = [row(7, first), row(7, first), row(8, first), row(7, second), row(None, third), row(None, first)]
    found = STAGES["near duplicates"](spark, table(spark, rows + ODD), None)
    expected = [row(7, first), row(7, second), row(None, third), ODD[2]]  # texts without words are one group
    assert kept(found) == sorted(expected, key=repr)


def test_repeated_passages_are_cut_and_other_texts_stay_as_they_are(spark):
    spaced, other = sentence(6, 40) + "\n\n x ", sentence(7, 10)
    rows = [row(1, f"{other} {PASSAGE}"), row(1, PASSAGE), row(2, spaced), row(None, f"{PASSAGE} end"), row(3, f"a\n\nb  c\n{PASSAGE}\td\n")]
    found = STAGES["repeated passages"](spark, table(spark, rows + ODD), None)
    expected = [row(1, other), row(2, spaced), row(None, "end"), row(3, "a\n\nb  c\nd"), *ODD]
    assert kept(found) == sorted(expected, key=repr)


def test_documents_with_a_benchmark_passage_go_whatever_their_id(spark, scratch):
    spark.createDataFrame([(1, EXAM), (2, None), (3, "short")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = row(5, sentence(8, 60))
    rows = [clean, clean, row(5, f"{PASSAGE} {EXAM}"), row(None, EXAM.upper()), row(None, PASSAGE)]
    found = STAGES["benchmark overlaps"](spark, table(spark, rows + ODD), scratch)
    assert kept(found) == sorted([clean, clean, row(None, PASSAGE), *ODD], key=repr)


@pytest.mark.parametrize("empty", [False, True])
def test_whole_pipeline(spark, scratch, empty):
    rows = [] if empty else [row(i, sentence(100 + i, 80)) for i in range(40)] + ODD + [row(40, sentence(100, 80))]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0 if empty else 40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, EXAM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = pipeline.run(spark, scratch, f"{scratch}/run").collect()
    (spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/labels.parquet"))
    assert pipeline.run(spark, scratch, f"{scratch}/run").count() == len(found)  # complete stages don't run again
    assert sorted(r.doc_id for r in found) == list(range(0 if empty else 40))
    assert all(r.token_ids for r in found)
