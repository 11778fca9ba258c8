"""Tables made from landed feeds, keyword search, digests for requests, and categories of stories."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from eventide.operators import categories, dedup, keywords, ranking, reports
from eventide.sources import inferred

LINES = "feed string, url string, volume int, member string, line_no long, line string"


def landed(spark, feed, *lines):
    return spark.createDataFrame([(feed, "u", 1, "m", i, line) for i, line in enumerate(lines, 1)], LINES)


def test_types_hold_all_values(spark):
    values = {"small": ["1", "-20", "0"], "large": ["1", "3000000000", ""], "huge": ["1", "99999999999999999999", "2"],
              "share": ["-0.5", "5e-05", "7"], "code": ["010", "1", "2"], "plus": ["+1", "1", ""], "blank": ["", "", ""], "text": ["1", "x", " "]}
    rows = ["\t".join(v) for v in zip(*values.values())]
    lines = landed(spark, "gkg", "\t".join(values) + "\r", *rows, "cut\toff", "\t".join(["�"] * len(values)))
    cells = inferred.feed_rows(lines)
    types = inferred.column_types(cells)
    assert {r.column_name: (r.type, r.n_values) for r in types.collect()} == {
        "small": ("int", 3), "large": ("bigint", 2), "huge": ("string", 3), "share": ("double", 3), "code": ("string", 3),
        "plus": ("string", 2), "blank": ("string", 0), "text": ("string", 3)}
    table = inferred.typed_table(cells, types, "gkg").orderBy("small").collect()
    assert [(r.small, r.large, r.share, r.code) for r in table] == [(-20, 3_000_000_000, 5e-05, "1"), (0, None, 7.0, "2"), (1, 1, -0.5, "010")]
    assert inferred.column_types(inferred.feed_rows(landed(spark, "gkg", "A\tB"))).count() == 2


def test_context_counts_records_once_per_article(spark):
    header = "CAMEOEVENTIDS\tTHEMES\tLOCATIONS\tPERSONS\tORGANIZATIONS\r"
    lines = landed(spark, "gkg", header, "1,2\tTAX;TAX;;WAR\tRome\t\tUN", "1\tTAX\t\t\t\r", "9\tTAX\t\t\t", "1\tTAX")
    events = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (1, None)], "global_event_id long, source_url string")
    assert {tuple(r) for r in reports.story_context(lines, events).collect()} == {
        ("A", "theme", "TAX", 2), ("A", "theme", "WAR", 1), ("A", "location", "Rome", 1), ("A", "organization", "UN", 1),
        ("B", "theme", "TAX", 1), ("B", "theme", "WAR", 1), ("B", "location", "Rome", 1), ("B", "organization", "UN", 1)}


def test_latest_version_of_an_event_wins(spark):
    stored = spark.createDataFrame([(1, "old", "20240801.csv"), (2, "b", "20240803.csv"), (2, "a", "20240803.CSV"), (3, "kept", "20240809.csv"),
                                    (4, "undated", "x.csv"), (5, "only", "x.csv")], "global_event_id long, actor1_name string, file_name string")
    sent = spark.createDataFrame([(1, None, "20240801.export.CSV", "20240801", "u", 1, "m", 4), (2, "early", "20240802.export.CSV", "20240802", "u", 1, "m", 1),
                                  (4, "new", "y", None, "u", 1, "m", 2), (4, "newer", "y", None, "u", 2, "m", 1), (6, "added", "y", None, "u", 1, "m", 3)],
                                 "global_event_id long, actor1_name string, file_name string, day string, url string, volume int, member string, line_no long")
    sent = sent.selectExpr("* except (day)", "to_date(day, 'yyyyMMdd') as file_date")
    merged = dedup.merged_events(stored, sent)
    assert {r.global_event_id: r.actor1_name for r in merged.collect()} == {1: None, 2: "a", 3: "kept", 4: "newer", 5: "only", 6: "added"}
    assert sorted(map(tuple, dedup.merged_events(merged, sent).collect())) == sorted(map(tuple, merged.collect()))


def test_search_ranks_as_worked_out_by_hand(spark, scratch):
    page = lambda title, body: f"<html><title>{title}</title><body><article><p>{body}</p></article></body></html>"
    pages = [(1, "a", page("Budget vote", "The budget, the BUDGET and the election.")), (2, "b", page("Rain", "Rain fell on the town.")),
             (3, "c", page("Vote", "An election was held.")), (4, "a", page("Budget", "Budget talks went on."))]  # the latest page of "a"
    rows = spark.createDataFrame([(i, u, datetime(2024, 8, i), 200, h) for i, u, h in pages],
                                 "page_id long, url string, fetched_at timestamp, http_status int, html string")
    keywords.store_index(rows, scratch)
    found = keywords.best_articles(spark, scratch, ["Election, BUDGET!", "budget election", "nowhere"]).collect()
    words = {"a": 5, "b": 6, "c": 5}
    score = lambda f, url: math.log(1 + 2.5 / 1.5) * 2.2 * f / (f + 0.3 + 0.9 * words[url] / (16 / 3))
    want = [(1, "a", "Budget", round(score(2, "a"), 9)), (2, "c", "Vote", round(score(1, "c"), 9))]
    for search in ("Election, BUDGET!", "budget election"):
        assert sorted((r.rank, r.url, r.title, round(r.score, 9)) for r in found if r.search == search) == want
    assert len(found) == 4


def test_stories_are_classified_by_their_words(spark, scratch):
    rng = random.Random(2)
    themes = {"Political": "vote law minister", "Economical": "price bank trade", "Social": "school choir nurse"}  # invented
    rows = [(i, " ".join(rng.choices(themes[c].split(), k=4) + ["the", "Town"]), c) for i in range(240) for c in [rng.choice(list(themes))]]
    stories = spark.createDataFrame(rows + [(900, None, None), (901, " ,", None)], "story_id long, description string, category string")
    got = {r.story_id: r.category for r in categories.classified_stories(stories.drop("category"), stories.where("story_id % 2 = 0"), scratch).collect()}
    assert len(got) == 242 and got[900] is got[901] is None
    assert sum(got[i] == c for i, _, c in rows) >= 0.95 * len(rows)


def test_release_hour_of_a_time_with_a_zone():
    as_of = datetime(2024, 8, 7, 11, tzinfo=timezone(timedelta(hours=3)))
    assert ranking.served_yesterday_range(as_of) is None
    assert ranking.served_yesterday_range(as_of.astimezone(timezone(timedelta(hours=-9))) + timedelta(hours=2)) == (20240806, 20240806)
