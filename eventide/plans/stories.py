"""Layer building and story ranking over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import layers, places, ranking
from eventide.session import materialize, run_dir
from eventide.sources import sinks
from eventide.sources.tables import news_events, read_table


def gold_of(spark: SparkSession, data_dir: str, gold_dir: str | None) -> DataFrame:
    """The gold table stored in ``gold_dir``, or gold worked out from the events without one."""
    if gold_dir:
        return spark.read.parquet(gold_dir)
    return layers.gold(layers.silver(news_events(spark, data_dir), with_counts=False))


def build_silver(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse bronze to one row per (URL, event day) with mean measures.

    Adds a transform timestamp and overwrites the silver table (partitioned
    by day), keeping columns of an older table and accepting new ones.
    """
    path = f"{out_dir or run_dir(spark, 'silver')}/silver"
    silver_df = sinks.stamp(layers.silver(news_events(spark, data_dir)), "transform_timestamp")
    laid_out = sinks.laid_out_for(silver_df, ["day"], "source_url", news_events(spark, data_dir))
    return sinks.overwrite_merging_schema(laid_out, path, ["day"]).select(*layers.SILVER_COLUMNS, "n_rows")


def build_gold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every silver row by importance against maxima over all of silver.

    Overwrites the gold table partitioned by day.
    """
    path = f"{out_dir or run_dir(spark, 'gold')}/gold"
    # Silver feeds both the maxima and the scores: aggregate the events once.
    silver_df = materialize(layers.silver(news_events(spark, data_dir), with_counts=False))
    gold_df = sinks.stamp(layers.gold(silver_df), "transform_timestamp")
    laid_out = sinks.laid_out_for(gold_df, ["day"], "source_url", silver_df)
    return sinks.overwrite_table(laid_out, path, ["day"]).select(*layers.GOLD_COLUMNS)


def score_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest mean sources and largest absolute mean tone over all silver rows."""
    return layers.score_maxima(layers.silver(news_events(spark, data_dir), with_counts=False))


def top_stories(spark: SparkSession, data_dir: str, start_day: int = 20240715, end_day: int = 20240805,
                k: int = ranking.CANDIDATES, gold_dir: str | None = None) -> DataFrame:
    """The k most important stories whose event day lies in the range (both ends included).

    With ``gold_dir`` only the days asked for are read, from the gold table stored there.
    """
    return ranking.top_stories(gold_of(spark, data_dir, gold_dir), start_day, end_day, k)


def yesterday_top_stories(spark: SparkSession, data_dir: str,
                          as_of: datetime = datetime(2024, 8, 7, 12, 0), gold_dir: str | None = None) -> DataFrame:
    """Stories served for 'yesterday' at clock time ``as_of`` (UTC): none before 10:00."""
    return ranking.yesterday_top_stories(gold_of(spark, data_dir, gold_dir), as_of)


def top_stories_from_files(spark: SparkSession, data_dir: str, start="2024-08-01", end="2024-08-06",
                           k: int = ranking.CANDIDATES) -> DataFrame:
    """Rank the stories of a range of daily files straight from the event rows."""
    return ranking.top_stories_from_files(news_events(spark, data_dir), start, end, k)


def served_stories(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The top stories for every logged request, read from gold stored by day.

    ``gold_dir`` names a gold table stored before; without it, gold is built and stored first.
    """
    gold = spark.read.parquet(gold_dir) if gold_dir else build_gold(spark, data_dir)
    return ranking.served_stories(gold, read_table(spark, data_dir, "story_requests"))


def country_stories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most important stories of each month for every country where they took place."""
    return places.country_stories(news_events(spark, data_dir), k)


def url_means_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measures of each article URL within each daily file."""
    return ranking.url_means_per_file(news_events(spark, data_dir))


def top_fraction_per_file(spark: SparkSession, data_dir: str,
                          fraction: float = ranking.TOP_FRACTION) -> DataFrame:
    """The most important 15 percent of URLs of each daily file, against that file's maxima."""
    means = ranking.url_means_per_file(news_events(spark, data_dir))
    return ranking.top_fraction_per_file(means, fraction).select(
        "file_date", "source_url", "importance", "rank")


# Reference SQL (DuckDB dialect, tables as views under their names) stating the results above.
SILVER_SQL = """
SELECT source_url, day, avg(num_sources) AS avg_num_sources, avg(avg_tone) AS avg_tone,
       avg(goldstein_scale) AS avg_goldstein_scale, avg(num_articles) AS avg_num_articles,
       count(*) AS n_rows
FROM news_events GROUP BY source_url, day
"""

GOLD_SQL = """
WITH silver AS (
  SELECT source_url, day, avg(num_sources) AS avg_num_sources, avg(avg_tone) AS avg_tone,
         avg(goldstein_scale) AS avg_goldstein_scale, avg(num_articles) AS avg_num_articles
  FROM news_events GROUP BY source_url, day),
m AS (SELECT max(avg_num_sources) AS ms, max(abs(avg_tone)) AS mt FROM silver)
SELECT source_url, day, avg_num_sources, avg_tone, avg_goldstein_scale, avg_num_articles,
       2 * avg_num_sources / nullif(ms, 0) + abs(avg_tone) / nullif(mt, 0) AS importance
FROM silver, m
"""

SCORE_MAXIMA_SQL = """
WITH silver AS (SELECT avg(num_sources) AS s, avg(avg_tone) AS t FROM news_events GROUP BY source_url, day)
SELECT CAST(max(s) AS DOUBLE) AS max_sources, CAST(max(abs(t)) AS DOUBLE) AS max_abs_tone FROM silver
"""

_TOP_STORIES_SQL = """
WITH silver AS (
  SELECT source_url, day, avg(num_sources) AS s, avg(avg_tone) AS t FROM news_events GROUP BY source_url, day),
m AS (SELECT max(s) AS ms, max(abs(t)) AS mt FROM silver),
gold AS (SELECT source_url, day, 2 * s / nullif(ms, 0) + abs(t) / nullif(mt, 0) AS importance FROM silver, m)
SELECT CAST(row_number() OVER (ORDER BY importance DESC NULLS LAST, source_url ASC NULLS LAST, day) AS INTEGER)
         AS rank, source_url, day, importance
FROM gold WHERE day BETWEEN {lo} AND {hi}
ORDER BY importance DESC NULLS LAST, source_url ASC NULLS LAST, day LIMIT {k}
"""
TOP_STORIES_SQL = _TOP_STORIES_SQL.format(lo=20240715, hi=20240805, k=100)
YESTERDAY_TOP_STORIES_SQL = _TOP_STORIES_SQL.format(lo=20240806, hi=20240806, k=100)

SERVED_STORIES_SQL = """
WITH silver AS (
  SELECT source_url, day, avg(num_sources) AS s, avg(avg_tone) AS t FROM news_events GROUP BY source_url, day),
m AS (SELECT max(s) AS ms, max(abs(t)) AS mt FROM silver),
gold AS (SELECT source_url, day, 2 * s / nullif(ms, 0) + abs(t) / nullif(mt, 0) AS importance FROM silver, m),
asked AS (SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS today, hour(requested_at AT TIME ZONE 'UTC') AS h
          FROM story_requests),
ranges AS (
  SELECT request_id, today - 1 AS a, today - 1 AS b FROM asked WHERE choice = 'yesterday' AND h >= 10
  UNION ALL
  SELECT request_id, start_date, end_date FROM asked
  WHERE choice = 'dates' AND start_date >= DATE '2023-08-13' AND start_date <= end_date AND end_date < today
    AND end_date - start_date <= 31),
ranked AS (
  SELECT request_id, source_url, day, importance, CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY importance DESC NULLS LAST, source_url ASC NULLS LAST, day) AS INTEGER) AS rank
  FROM ranges JOIN gold ON day BETWEEN CAST(strftime(a, '%Y%m%d') AS INTEGER) AND CAST(strftime(b, '%Y%m%d') AS INTEGER))
SELECT request_id, rank, source_url, day, importance FROM ranked WHERE rank <= 100
"""

URL_MEANS_PER_FILE_SQL = """
SELECT strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE AS file_date, source_url,
       avg(num_sources) AS avg_num_sources, avg(avg_tone) AS avg_tone,
       avg(goldstein_scale) AS avg_goldstein_scale, avg(num_articles) AS avg_num_articles,
       avg(num_mentions) AS avg_num_mentions
FROM news_events WHERE source_url IS NOT NULL GROUP BY 1, 2
"""

TOP_STORIES_FROM_FILES_SQL = """
WITH r AS (
  SELECT strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE AS file_date, source_url, num_sources, avg_tone
  FROM news_events WHERE source_url IS NOT NULL),
means AS (
  SELECT file_date, source_url, avg(num_sources) AS s, avg(avg_tone) AS t FROM r
  WHERE file_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-06' GROUP BY 1, 2),
m AS (SELECT max(s) AS ms, max(abs(t)) AS mt FROM means),
scored AS (SELECT file_date, source_url, 2 * s / nullif(ms, 0) + abs(t) / nullif(mt, 0) AS importance
           FROM means, m)
SELECT CAST(row_number() OVER (ORDER BY importance DESC NULLS LAST, source_url, file_date) AS INTEGER) AS rank,
       file_date, source_url, importance
FROM scored ORDER BY importance DESC NULLS LAST, source_url, file_date LIMIT 100
"""

TOP_FRACTION_PER_FILE_SQL = """
WITH means AS (
  SELECT strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE AS file_date, source_url,
         avg(num_sources) AS s, avg(avg_tone) AS t
  FROM news_events WHERE source_url IS NOT NULL GROUP BY 1, 2),
m AS (SELECT file_date, max(s) AS ms, max(abs(t)) AS mt, count(*) AS n FROM means GROUP BY file_date),
scored AS (
  SELECT means.file_date, source_url, 2 * s / nullif(ms, 0) + abs(t) / nullif(mt, 0) AS importance, n
  FROM means JOIN m USING (file_date)),
ranked AS (
  SELECT file_date, source_url, importance, n,
         CAST(row_number() OVER (PARTITION BY file_date ORDER BY importance DESC NULLS LAST, source_url)
              AS INTEGER) AS rank
  FROM scored)
SELECT file_date, source_url, importance, rank FROM ranked WHERE rank <= floor(0.15 * n)
"""

COUNTRY_STORIES_SQL = """
WITH gold AS (""" + GOLD_SQL + """),
places AS (SELECT DISTINCT source_url, day, action_geo_country_code AS country FROM news_events WHERE action_geo_country_code IS NOT NULL),
ranked AS (
  SELECT country, g.day // 100 AS month, g.source_url, g.day, importance,
         row_number() OVER (PARTITION BY country, g.day // 100
           ORDER BY importance DESC NULLS LAST, g.source_url NULLS LAST, g.day) AS rank
  FROM gold g JOIN places p ON g.source_url IS NOT DISTINCT FROM p.source_url AND g.day = p.day)
SELECT country, month, rank, source_url, day, importance FROM ranked WHERE rank <= 10
"""
