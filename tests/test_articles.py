"""Page text, topics of described stories, quantiles under a hot value and the enriched digest."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import permutations
from eventide.operators.ordered import exact_quantiles
from eventide.plans import articles, topics
from tests.conftest import data_dir


def test_quantiles_when_one_value_holds_most_rows(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", 2.0), ("b", None)], "g string, v double")
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(rows, "g", "v", [0.0, 0.01, 0.5, 0.95, 1.0]).collect()}
    ordered = sorted(values)
    at = lambda p: ordered[int(p * 999)] + (p * 999 % 1) * (ordered[min(999, int(p * 999) + 1)] - ordered[int(p * 999)])
    assert all(abs(x - at(p)) < 1e-9 for x, p in zip(got["a"], [0.0, 0.01, 0.5, 0.95, 1.0]))
    assert got["b"][2] == 1.5


def test_topics_recover_the_themes_of_stories(spark):
    themes = ["ballot minister parliament treaty embassy coalition senate decree campaign cabinet",
              "factory wages exports tariff bank harvest merger inflation shares freight",
              "school clinic festival parish nurses library museum families housing choir"]
    texts = dict(spark.read.parquet(data_dir("sf0.01") + "/story_descriptions.parquet").collect())
    found = []
    for row in topics.story_themes(spark, data_dir("sf0.01")).collect():
        assert abs(sum(row.topic_distribution) - 1) < 1e-6
        words = (texts[row.story_id] or "").lower().replace(",", " ").split()
        hits = [sum(w in t.split() for w in words) for t in themes]
        assert words or row.most_likely_topic is None
        if hits.count(max(hits)) == 1:
            found.append((row.most_likely_topic, hits.index(max(hits))))
    assert max(sum(match[theme] == topic for topic, theme in found) for match in permutations(range(3))) >= 0.95 * len(found)


def test_digest_calls_the_model_once_an_hour(spark, scratch):
    as_of = datetime(2024, 8, 15, 6, 30)
    stored = lambda: spark.read.parquet(f"{scratch}/model_replies").count()
    run = lambda at: sorted(map(tuple, articles.news_digest_enriched(spark, data_dir("sf0.01"), as_of=at, store_dir=scratch).collect()))
    first = run(as_of)
    calls = stored()
    assert first and calls
    assert run(as_of + timedelta(minutes=20)) == first and stored() == calls
