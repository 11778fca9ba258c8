"""Article, enrichment and digest jobs over a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import articles, categories, keywords, ranking
from eventide.plans import stories
from eventide.session import materialize, run_dir
from eventide.sources import sinks
from eventide.sources.tables import news_events, path_exists, read_table, stored_or_empty


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_pages")


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title of every fetched article page."""
    return articles.extract_titles(_pages(spark, data_dir))


def extract_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every fetched article page, with an extraction status."""
    return articles.extract_bodies(_pages(spark, data_dir))


def events_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event URL with the title of its latest successful page fetch."""
    return articles.events_with_titles(news_events(spark, data_dir), _pages(spark, data_dir))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summarise-and-classify request for each usable article body."""
    return articles.build_prompts(articles.extract_bodies(_pages(spark, data_dir)))


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary and category read out of each stored model reply."""
    return articles.parse_replies(_replies(spark, data_dir))


def fresh_enrichments(spark: SparkSession, data_dir: str,
                      as_of: datetime = datetime(2024, 8, 15, 12, 0),
                      lifetime_s: int = articles.ENRICHMENT_LIFETIME_S) -> DataFrame:
    """Per URL, whether a stored model result is fresh enough to reuse."""
    return articles.fresh_enrichments(_replies(spark, data_dir), as_of, lifetime_s)


def valid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose title, summary and category are all usable for the digest."""
    return articles.valid_articles(_replies(spark, data_dir), _pages(spark, data_dir))


def summarize_classify(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """A summary and a category for each usable article.

    ``model`` maps a prompt to a model's reply text.  Without one the summary is
    made of the article's best sentences, and a classifier fitted on the articles
    with a stored model reply gives the category.
    """
    bodies = articles.extract_bodies(_pages(spark, data_dir))
    if model is not None:
        return articles.summarize_classify(articles.build_prompts(bodies), model)
    usable = bodies.where((F.col("status") == "ok") & articles.not_blocked(F.col("url")))
    return categories.summarized_articles(usable, articles.latest_replies(_replies(spark, data_dir)))


def fetch_article_pages(spark: SparkSession, data_dir: str, fetcher=None, urls_per_task: int = 50) -> DataFrame:
    """Download the page of every event URL in parallel, failures kept as rows.

    Without a ``fetcher`` the stored page archive answers: a URL's latest
    stored fetch is returned, and a URL never fetched is a 'not_fetched' row.
    """
    urls = news_events(spark, data_dir).select(F.col("source_url").alias("url"))
    if fetcher is not None:
        return articles.fetch_pages(urls, fetcher, urls_per_task)
    latest = _pages(spark, data_dir).groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "http_status", "html")).alias("_p"))
    distinct = urls.where(F.col("url").isNotNull()).distinct()
    joined = distinct.join(latest, "url", "left")
    status = (F.when(F.col("_p").isNull(), F.lit("not_fetched"))
              .when(F.col("_p.http_status").isNull(), F.lit("request_failed"))
              .when(F.col("_p.http_status") == 200, F.lit("ok")).otherwise(F.lit("http_error")))
    return joined.select("url", F.col("_p.http_status").alias("http_status"), F.col("_p.html").alias("html"),
                         status.alias("status"), F.col("_p.fetched_at").alias("fetched_at"))


def _candidates(spark: SparkSession, data_dir: str, start_day: int, end_day: int, gold_dir: str | None) -> DataFrame:
    return ranking.top_stories(stories.gold_of(spark, data_dir, gold_dir), start_day, end_day, ranking.CANDIDATES, max_days=ranking.MAX_RANGE_DAYS)


def enrich_candidates(spark: SparkSession, candidates: DataFrame, replies: DataFrame, pages: DataFrame,
                      model, as_of: datetime, store_dir: str, template: str = articles.PROMPT_TEMPLATE) -> DataFrame:
    """Bring the candidates' model results up to date and return all replies to judge them by.

    Blocked URLs are dropped before anything is fetched or sent to the model;
    a URL with a reply younger than the lifetime reuses it (rejections too);
    the rest are summarised from their stored page and the new replies are
    appended to the reply store, with ``as_of`` as their time.
    """
    wanted = candidates.where(articles.not_blocked(F.col("source_url"))).select(
        F.col("source_url").alias("url")).distinct()
    store = f"{store_dir}/model_replies"
    schema = "reply_id bigint, url string, requested_at timestamp, reply string"
    known = replies.select("reply_id", "url", "requested_at", "reply").unionByName(stored_or_empty(spark, store, schema))
    fresh = articles.fresh_enrichments(known.join(wanted, "url", "left_semi"), as_of)
    stale = wanted.join(fresh.where("reuse"), "url", "left_anti")
    bodies = articles.extract_bodies(articles.latest_successful_pages(pages).join(stale, "url", "left_semi")
                                     .join(pages.select("page_id", "fetched_at", "http_status"), "page_id"))
    new = articles.call_model(articles.build_prompts(bodies, template=template), model).where(F.col("reply").isNotNull())
    # ids stay above all known ones, so a later reply has the larger id
    last = known.agg(F.coalesce(F.max("reply_id"), F.lit(0))).first()[0]
    sinks.append_table(new.select((F.monotonically_increasing_id() + last + 1).alias("reply_id"), "url",
                                  articles.instant(as_of).alias("requested_at"), "reply"), store)
    return replies.select("reply_id", "url", "requested_at", "reply").unionByName(stored_or_empty(spark, store, schema))


def news_digest(spark: SparkSession, data_dir: str, start_day: int = 20240715, end_day: int = 20240805,
                n: int = 10, category: str = "All", model=None,
                as_of: datetime | None = None, store_dir: str | None = None, gold_dir: str | None = None) -> DataFrame:
    """Titled, summarised, categorised top stories of a day range.

    The first n valid stories among the top 100 candidates, then the category
    filter.  With a ``model``, stale or missing enrichments of the candidates
    are refreshed first (see ``enrich_candidates``).  With ``gold_dir`` only the
    days asked for are read, from the gold table stored there.
    """
    candidates = _candidates(spark, data_dir, start_day, end_day, gold_dir)
    replies, pages = _replies(spark, data_dir), _pages(spark, data_dir)
    if model is not None:
        replies = enrich_candidates(spark, candidates, replies, pages, model, as_of or datetime.utcnow(),
                                    store_dir or run_dir(spark, "enrichment"))
    return articles.news_digest(candidates, articles.valid_articles(replies, pages), n, category)


def outline_model(text: str) -> str:
    """Stands in for a summarising model where none is given: the text's first 80 characters, and a category by its length."""
    return f"Summary: {text[:80]}\nCategory: {('Political', 'Economical', 'Social')[len(text) % 3]}"


def news_digest_enriched(spark: SparkSession, data_dir: str, start_day: int = 20240715, end_day: int = 20240805,
                         n: int = 10, category: str = "All", model=outline_model, template: str = "%s",
                         as_of: datetime = datetime(2024, 8, 15, 6, 30), store_dir: str | None = None,
                         gold_dir: str | None = None) -> DataFrame:
    """The digest judged by fresh model results only.

    Candidates without a reply of the last hour are sent to the model first;
    replies are kept in ``store_dir`` for later runs.  Older replies never count.
    ``template`` makes the model's input from a page's text.
    """
    candidates = materialize(_candidates(spark, data_dir, start_day, end_day, gold_dir))
    pages = _pages(spark, data_dir)
    replies = enrich_candidates(spark, candidates, _replies(spark, data_dir), pages, model, as_of,
                                store_dir or run_dir(spark, "enrichment"), template)
    return articles.news_digest(candidates, articles.valid_articles(articles.fresh_replies(replies, as_of), pages), n, category)


def category_counts(spark: SparkSession, data_dir: str, start_day: int = 20240715, end_day: int = 20240805,
                    n: int = 10, gold_dir: str | None = None) -> DataFrame:
    """How many digest articles fall in each category, zeros included."""
    return articles.category_counts(news_digest(spark, data_dir, start_day, end_day, n, "All", gold_dir=gold_dir))


def served_digests(spark: SparkSession, data_dir: str, n: int = 10, gold_dir: str | None = None) -> DataFrame:
    """The digest for every logged request, served from gold stored by day."""
    served = materialize(stories.served_stories(spark, data_dir, gold_dir))
    asked = served.select(F.col("source_url").alias("url")).where(articles.not_blocked(F.col("url"))).distinct()
    valid = articles.valid_articles(_replies(spark, data_dir).join(asked, "url", "left_semi"),
                                    _pages(spark, data_dir).join(asked, "url", "left_semi"))
    return articles.served_digests(served, valid, n)


def article_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = ("election budget", "hospital strike", "flood talks"),
                   index_dir: str | None = None) -> DataFrame:
    """The ten articles that match each search best, from a keyword index of all fetched articles.

    The index is stored under ``index_dir`` and reused if it is there already.
    """
    path = index_dir or run_dir(spark, "article_index")
    if not path_exists(spark, f"{path}/articles/_SUCCESS"):
        keywords.store_index(_pages(spark, data_dir), path)
    return keywords.best_articles(spark, path, searches)


# Reference SQL (DuckDB dialect, tables as views under their names) stating the results above.
PARSE_REPLIES_SQL = r"""
SELECT reply_id, url,
  CASE WHEN contains(reply, 'Summary:') THEN nullif(regexp_replace(
    regexp_extract(reply, '(?s)Summary:(.*?)(?:Summary:|Category:|\z)', 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
    'None') END AS summary,
  CASE WHEN contains(reply, 'Category:') THEN nullif(nullif(
    regexp_extract(reply, '(?s)Category:[ \t\r\n\f\v]*([^ \t\r\n\f\v]+)', 1), ''), 'None') END AS category
FROM model_replies
"""

FRESH_ENRICHMENTS_SQL = """
WITH fresh AS (
  SELECT url, reply_id, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM model_replies
  WHERE requested_at BETWEEN TIMESTAMPTZ '2024-08-15 11:00:00+00' AND TIMESTAMPTZ '2024-08-15 12:00:00+00')
SELECT u.url, f.reply_id IS NOT NULL AS reuse, f.reply_id
FROM (SELECT DISTINCT url FROM model_replies) u LEFT JOIN (SELECT url, reply_id FROM fresh WHERE rn = 1) f USING (url)
"""
