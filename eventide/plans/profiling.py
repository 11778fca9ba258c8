"""Profiling and de-duplication jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import dedup, places, profile
from eventide.schema import MEASURES
from eventide.session import run_dir
from eventide.sources import sinks
from eventide.sources.tables import news_events


def url_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many event rows each non-null article URL has."""
    return profile.url_value_counts(news_events(spark, data_dir))


def most_repeated_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single URL with the most event rows and its count."""
    return profile.most_repeated_url(news_events(spark, data_dir))


def top_url_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the five measures over the rows of the most repeated URL."""
    return profile.top_url_measures(news_events(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str, all_numbers: bool = False) -> DataFrame:
    """Summary statistics of the five measures, or of all numeric columns, over the whole event table."""
    events = news_events(spark, data_dir)
    return profile.describe_measures(events, profile.numeric_columns(events) if all_numbers else MEASURES)


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct actor-1 codes, null included, with their row counts."""
    return profile.distinct_with_counts(news_events(spark, data_dir), "actor1_code")


def max_code_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the longest actor-1 code (0 when none)."""
    return profile.max_code_length(news_events(spark, data_dir), "actor1_code")


def code_value_counts(spark: SparkSession, data_dir: str, column: str = "actor2_type3_code") -> DataFrame:
    """Frequency of each non-null value of one code column."""
    return profile.value_counts(news_events(spark, data_dir), column, value_name="value")


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after collapsing to one row per URL, and distinct whole rows."""
    return profile.dedup_counts(news_events(spark, data_dir))


def approx_distinct_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct URLs per event day, with exact row counts."""
    return profile.approx_distinct_urls_per_day(news_events(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the five measures over the whole table."""
    return profile.approx_measure_quantiles(news_events(spark, data_dir))


def _stored_and_exported(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    base = out_dir or run_dir(spark, name)
    sinks.overwrite_table(df, f"{base}/{name}")
    stored = spark.read.parquet(f"{base}/{name}")
    sinks.export_csv(stored, f"{base}/{name}_csv")
    return stored


def master_table_first(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One whole event row per URL (the first seen), exported as CSV with a header."""
    return _stored_and_exported(spark, dedup.master_table_first(news_events(spark, data_dir)),
                                "master_table_first", out_dir)


def master_table_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first event row per URL, exported as comma-separated files and read back from them."""
    base = out_dir or run_dir(spark, "master_table_reload")
    table = dedup.master_table_first(news_events(spark, data_dir))
    sinks.export_csv(table, f"{base}/master_table_csv")
    return sinks.read_csv(spark, f"{base}/master_table_csv", table.schema)


def repair_bronze(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event table with each event once, written beside the damaged one."""
    path = f"{out_dir or run_dir(spark, 'repair')}/news_events"
    events = news_events(spark, data_dir)
    sinks.overwrite_table(dedup.repaired_events(events), path)
    return spark.read.schema(events.schema).parquet(path)


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of what each news site reports is confirmed elsewhere, and how charged its tone is."""
    return places.source_reliability(news_events(spark, data_dir))


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, conflict share and tone of the news on each country, and those of the trailing week."""
    return profile.country_trends(dedup.repaired_events(news_events(spark, data_dir)))


def master_table_modes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per URL with modal measures and the rest of its first row, exported as CSV."""
    return _stored_and_exported(spark, dedup.master_table_modes(news_events(spark, data_dir)),
                                "master_table_modes", out_dir)


# Reference SQL (DuckDB dialect, tables as views under their names) stating the results above.
URL_VALUE_COUNTS_SQL = """
SELECT source_url, count(*) AS n FROM news_events WHERE source_url IS NOT NULL GROUP BY source_url
"""

MOST_REPEATED_URL_SQL = """
SELECT source_url, count(*) AS n FROM news_events WHERE source_url IS NOT NULL
GROUP BY source_url ORDER BY n DESC, source_url LIMIT 1
"""

DISTINCT_CODES_SQL = "SELECT actor1_code, count(*) AS n FROM news_events GROUP BY actor1_code"

MAX_CODE_LENGTH_SQL = "SELECT CAST(coalesce(max(length(actor1_code)), 0) AS INTEGER) AS max_len FROM news_events"

CODE_VALUE_COUNTS_SQL = """
SELECT actor2_type3_code AS value, count(*) AS n FROM news_events
WHERE actor2_type3_code IS NOT NULL GROUP BY actor2_type3_code
"""

DEDUP_COUNTS_SQL = """
SELECT (SELECT count(*) FROM news_events) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT source_url FROM news_events)) AS rows_after,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM news_events)) AS distinct_rows
"""

_MEASURE_STATS_SQL = """
WITH rows AS ({rows}),
long AS (
  SELECT 'goldstein_scale' AS measure, CAST(goldstein_scale AS DOUBLE) AS v FROM rows UNION ALL
  SELECT 'num_mentions', CAST(num_mentions AS DOUBLE) FROM rows UNION ALL
  SELECT 'num_sources', CAST(num_sources AS DOUBLE) FROM rows UNION ALL
  SELECT 'num_articles', CAST(num_articles AS DOUBLE) FROM rows UNION ALL
  SELECT 'avg_tone', CAST(avg_tone AS DOUBLE) FROM rows)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY measure
"""
DESCRIBE_MEASURES_SQL = _MEASURE_STATS_SQL.format(rows="SELECT * FROM news_events")
TOP_URL_MEASURES_SQL = _MEASURE_STATS_SQL.format(rows="""
  SELECT * FROM news_events WHERE source_url = (
    SELECT source_url FROM news_events WHERE source_url IS NOT NULL
    GROUP BY source_url ORDER BY count(*) DESC, source_url LIMIT 1)""")

MASTER_TABLE_FIRST_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_url
                               ORDER BY substr(file_name, 1, 8), global_event_id, file_name) AS _rn
  FROM news_events)
WHERE _rn = 1
"""

_MODE_SQL = """(SELECT {c} FROM (SELECT source_url AS u, {c}, count(*) AS k FROM news_events
   WHERE source_url IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2) x
   WHERE x.u = f.source_url ORDER BY k DESC, {c} LIMIT 1) AS {c}"""

MASTER_TABLE_MODES_SQL = """
WITH f AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_url
                                 ORDER BY substr(file_name, 1, 8), global_event_id, file_name) AS _rn
    FROM news_events WHERE source_url IS NOT NULL)
  WHERE _rn = 1)
SELECT source_url, """ + ", ".join(_MODE_SQL.format(c=c) for c in
                                   ["goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone"]) + """,
  global_event_id, day, month_year, year, fraction_date, actor1_code, actor1_name, actor1_country_code,
  actor1_known_group_code, actor1_ethnic_code, actor1_religion1_code, actor1_religion2_code, actor1_type1_code,
  actor1_type2_code, actor1_type3_code, actor2_code, actor2_name, actor2_country_code, actor2_known_group_code,
  actor2_ethnic_code, actor2_religion1_code, actor2_religion2_code, actor2_type1_code, actor2_type2_code,
  actor2_type3_code, is_root_event, event_code, event_base_code, event_root_code, quad_class,
  actor1_geo_type, actor1_geo_full_name, actor1_geo_country_code, actor1_geo_adm1_code, actor1_geo_lat,
  actor1_geo_long, actor1_geo_feature_id, actor2_geo_type, actor2_geo_full_name, actor2_geo_country_code,
  actor2_geo_adm1_code, actor2_geo_lat, actor2_geo_long, actor2_geo_feature_id, action_geo_type,
  action_geo_full_name, action_geo_country_code, action_geo_adm1_code, action_geo_lat, action_geo_long,
  action_geo_feature_id, date_added, file_name
FROM f
"""

REPAIR_BRONZE_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY global_event_id
    ORDER BY try_strptime(substr(file_name, 1, 8), '%Y%m%d') DESC NULLS LAST, file_name) AS _rn FROM news_events)
WHERE _rn = 1
"""

COUNTRY_TRENDS_SQL = """
WITH e AS (
  SELECT action_geo_country_code AS country, day, try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS d, quad_class, avg_tone
  FROM (""" + REPAIR_BRONZE_SQL + """) WHERE action_geo_country_code IS NOT NULL),
daily AS (
  SELECT country, day, d, count(*) AS n, avg(CASE WHEN quad_class IN (3, 4) THEN 1.0 WHEN quad_class IS NOT NULL THEN 0.0 END) AS share,
         avg(avg_tone) AS tone FROM e WHERE d IS NOT NULL GROUP BY ALL)
SELECT country, day, n AS n_events, share AS conflict_share, tone AS avg_tone,
       (SELECT count(*) FROM e WHERE e.country = daily.country AND e.d BETWEEN daily.d - 6 AND daily.d) AS n_events_7d,
       (SELECT avg(avg_tone) FROM e WHERE e.country = daily.country AND e.d BETWEEN daily.d - 6 AND daily.d) AS avg_tone_7d
FROM daily
"""

SOURCE_RELIABILITY_SQL = """
WITH e AS (
  SELECT *, lower(regexp_extract(source_url, '^.*?://([^/?#]*)', 1, 's')) AS site FROM (""" + REPAIR_BRONZE_SQL + """)),
c AS (
  SELECT site, avg_tone, coalesce(num_sources >= 2, false) OR EXISTS (
    SELECT 1 FROM e o WHERE o.day = e.day AND o.actor1_code = e.actor1_code AND o.actor2_code = e.actor2_code
      AND o.event_code = e.event_code AND o.site <> e.site AND o.site <> '') AS confirmed
  FROM e WHERE site <> '')
SELECT site, count(*) AS n_events, count(*) FILTER (confirmed) AS n_confirmed,
       count(*) FILTER (confirmed) / count(*) AS confirmed_share, avg(abs(avg_tone)) AS avg_abs_tone
FROM c GROUP BY site
"""
