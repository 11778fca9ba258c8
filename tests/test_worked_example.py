"""A small hand-worked feed: seven events over three daily files.

Every expected value below was worked out by hand from the definitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import codes, dedup, layers, ranking
from eventide.schema import EVENT_COLUMNS, bronze_struct

ROWS = [
    # id, day, url, actor1, actor2, event, goldstein, mentions, sources, articles, tone
    (1, 20240811, "a", "USAGOV", "BUS", "010", 1.0, 4, 6, 4, -6.0),
    (2, 20240811, "a", "COP", None, "042", 3.0, 8, 2, 8, -2.0),
    (3, 20240811, "b", "GOVX", "ZZZ", "010", None, 2, 1, 2, 8.0),
    (4, 20240812, "a", "USAGOV", "GOV", "190", -10.0, 2, 2, 2, 2.0),
    (5, 20240812, "c", "BUS", None, "042", 2.0, 3, 3, 3, 5.0),
    (6, 20240812, "c", "BUS", None, "-x-", 4.0, 3, 3, 3, -5.0),
    (7, 20240806, "d", None, None, "010", 0.0, 16, 8, 16, 1.0),
]
FILE_OF = {1: "20240811", 2: "20240811", 3: "20240811", 4: "20240812", 5: "20240812", 6: "20240812", 7: "20240813"}
DICTIONARY = [(1, "BUS", "Trade"), (2, "USA", "United States"), (3, "GOV", "Government"), (4, "COP", "Police forces"),
              (5, "BUS", "Business"), (6, "010", "Make statement"), (7, "042", "Make a visit"), (8, "190", "Use force")]


@pytest.fixture(scope="module")
def events(spark):
    schema = bronze_struct()
    records = []
    for gid, day, url, a1, a2, ev, gs, men, src, art, tone in ROWS:
        rec = dict.fromkeys(EVENT_COLUMNS)
        rec.update(global_event_id=gid, day=day, source_url=url, actor1_code=a1, actor2_code=a2, event_code=ev,
                   goldstein_scale=gs, num_mentions=men, num_sources=src, num_articles=art, avg_tone=tone,
                   date_added=int(FILE_OF[gid]), month_year=day // 100, year=day // 10000, fraction_date=2024.6)
        rec["file_name"] = FILE_OF[gid] + ".export.CSV"
        records.append(tuple(rec.get(f.name) for f in schema.fields))
    return spark.createDataFrame(records, schema).drop("file_date")


@pytest.fixture(scope="module")
def dictionary(spark):
    return codes.code_dictionary(spark.createDataFrame(DICTIONARY, "entry_no int, code string, description string"))


def test_silver_means(events):
    got = {(r.source_url, r.day): r for r in layers.silver(events).collect()}
    a = got[("a", 20240811)]
    assert (a.avg_num_sources, a.avg_tone, a.avg_goldstein_scale, a.avg_num_articles, a.n_rows) == (4.0, -4.0, 2.0, 6.0, 2)
    assert got[("b", 20240811)].avg_goldstein_scale is None


def test_importance_against_all_silver(events):
    gold = {(r.source_url, r.day): r.importance for r in layers.gold(layers.silver(events)).collect()}
    assert gold == pytest.approx({("a", 20240811): 1.5, ("b", 20240811): 1.25, ("a", 20240812): 0.75,
                                  ("c", 20240812): 0.75, ("d", 20240806): 2.125})


def test_top_stories_order_and_repeats(events):
    gold = layers.gold(layers.silver(events))
    got = [(r.rank, r.source_url) for r in ranking.top_stories(gold, 20240811, 20240812).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "a"), (4, "c")]


def test_top_stories_from_files_uses_their_own_maxima(events):
    got = ranking.top_stories_from_files(events, "2024-08-11", "2024-08-12").collect()
    assert [r.source_url for r in got] == ["a", "b", "c", "a"]
    assert [r.importance for r in got] == pytest.approx([2.5, 1.5, 1.5, 1.25])


def test_scores_per_file(events):
    scored = ranking.score_per_file(ranking.url_means_per_file(events))
    got = {(str(r.file_date), r.source_url): r.importance for r in scored.collect()}
    assert got == pytest.approx({("2024-08-11", "a"): 2.5, ("2024-08-11", "b"): 1.5, ("2024-08-12", "a"): 7 / 3,
                                 ("2024-08-12", "c"): 2.0, ("2024-08-13", "d"): 3.0})


def test_zero_tone_everywhere_gives_null_scores(events):
    flat = events.withColumn("avg_tone", F.lit(0.0))
    assert all(r.importance is None for r in layers.gold(layers.silver(flat)).collect())


def test_modes_may_match_no_row(events):
    a = [r for r in dedup.master_table_modes(events).collect() if r.source_url == "a"][0]
    assert (a.num_sources, a.avg_tone) == (2, -6.0)
    assert a.global_event_id == 1


def test_descriptions(events, dictionary):
    keyed = ranking.with_file_date(events)
    tokens = codes.code_tokens(keyed, ["file_date", "source_url"], [F.col("global_event_id"), F.col("file_name")])
    got = {(str(r.file_date), r.source_url): r.description
           for r in codes.descriptions(tokens, ["file_date", "source_url"], dictionary).collect()}
    assert got[("2024-08-11", "a")] == "United States Government Police forces Business Make statement a visit"
    assert got[("2024-08-11", "b")] == "Make statement"
    assert got[("2024-08-12", "a")] == "United States Government Use force"
    assert got[("2024-08-12", "c")] == "Business Make a visit"


def test_top_fraction_counts(spark):
    sizes = [6, 7, 20, 100]
    rows = [(f"2024-08-{10 + i:02d}", f"u{j:03d}", float(j % 5 + 1), float(j % 7)) for i, n in enumerate(sizes)
            for j in range(n)]
    means = spark.createDataFrame(rows, "d string, source_url string, avg_num_sources double, avg_tone double") \
        .select(F.col("d").cast("date").alias("file_date"), "source_url", "avg_num_sources", "avg_tone")
    kept = ranking.top_fraction_per_file(means).groupBy("file_date").count().collect()
    assert sorted(r["count"] for r in kept) == [1, 3, 15]
