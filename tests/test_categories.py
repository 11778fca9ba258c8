"""Summaries and categories made without an outside model.  All texts are made up."""

from __future__ import annotations

import random

from eventide.operators import categories

TOPICS = {"Economical": "market prices trade bank rates", "Social": "school family hospital housing health",
          "Political": "vote minister treaty election senate"}
COMMON = "the of city said today people report week new old"


def article(category: str, rng: random.Random) -> str:
    words = [rng.choice((TOPICS[category] if rng.random() < 0.3 else COMMON).split()) for _ in range(40)]
    return " ".join(words).capitalize() + "."


def test_categories_of_unseen_articles_beat_the_most_common_one(spark):
    rng = random.Random(3)
    rows = [(c, article(c, rng)) for c in rng.choices(list(TOPICS), (5, 3, 2), k=400)]
    model = categories.fit_categories(spark.createDataFrame([*rows[:200], (None, "no label"), ("Other", "vote")], "category string, text string"))
    unseen = spark.createDataFrame(rows[200:], "truth string, text string")
    found = categories.with_category(unseen, model).collect()
    most_common = max(sum(r.truth == c for r in found) for c in TOPICS)
    assert sum(r.truth == r.category for r in found) > 1.5 * most_common
    assert sum(r.truth == r.category for r in found) > 0.9 * len(found)


def test_each_article_gets_its_best_sentences_and_a_category(spark):
    text = "Trade trade rose. Rain fell. Trade fell."
    pages = spark.createDataFrame([(1, "a", text), (1, "a", text), (2, "b", "Vote."), (3, None, None)], "page_id long, url string, text string")
    known = spark.createDataFrame([("a", "Economical"), ("b", "Political"), ("c", None)], "url string, category string")
    found = {r.page_id: (r.url, r.summary, r.category) for r in categories.summarized_articles(pages, known, 2).collect()}
    assert found[1] == ("a", "Trade trade rose. Trade fell.", "Economical")
    assert found[2] == ("b", "Vote.", "Political")
    assert found[3][:2] == (None, None)
    assert len(found) == 3


def test_without_known_categories_there_is_none(spark):
    pages = spark.createDataFrame([(1, "a", "Trade rose.")], "page_id long, url string, text string")
    known = spark.createDataFrame([], "url string, category string")
    assert [(r.summary, r.category) for r in categories.summarized_articles(pages, known).collect()] == [("Trade rose.", None)]
