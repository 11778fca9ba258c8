"""Feed jobs over a data folder: archive index, landing listing, raw lines and the daily refresh."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.dates import base_name
from eventide.operators import dedup, reports
from eventide.operators.articles import spread_urls
from eventide.schema import EVENT_COLUMNS, bronze_struct
from eventide.session import materialize, run_dir
from eventide.sources import archives, inferred, landing, raw_events, sinks
from eventide.sources.tables import news_events, read_table, stored_or_empty
from eventide.streaming import refresh

BRONZE_COLUMNS = EVENT_COLUMNS + ["file_name", "file_date"]


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_objects")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor link of every stored index page with its position."""
    return archives.extract_links(_index(spark, data_dir))


def route_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive links of the index pages as absolute URLs, feeds and landing names."""
    return archives.route_archives(_index(spark, data_dir))


def landed_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """File date and feed of every object in the landing store listing."""
    return landing.landed_file_dates(_listing(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed file date per feed."""
    return landing.high_water_mark(_listing(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str, start="2023-08-13", end="2024-08-13") -> DataFrame:
    """Days of the range with no landed daily events file."""
    return landing.missing_days(_listing(spark, data_dir), start, end)


def new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives on the newest index pages strictly newer than their feed's landed mark."""
    return archives.new_archives(_index(spark, data_dir), landing.high_water_mark(_listing(spark, data_dir)))


def archive_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every archive download, and whether its content is the one landed."""
    return archives.fetch_log(read_table(spark, data_dir, "archive_files"))


def land_archives(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """The raw lines of all downloaded archives, landed by feed and file date.

    Pass the same ``landing_dir`` again to land later downloads beside earlier ones.
    """
    return archives.land_archives(read_table(spark, data_dir, "archive_files"), landing_dir or run_dir(spark, "landing"))


def story_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of people reported killed, wounded and so on for each article, from the knowledge-graph count feed."""
    return reports.story_reported_counts(_landed_feed(spark, data_dir, "gkgcounts"), news_events(spark, data_dir))


def _landed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The landed lines of one feed."""
    fetches = read_table(spark, data_dir, "archive_files").where(archives.feed_of(F.col("url")) == feed)
    return archives.land_archives(fetches, run_dir(spark, f"{feed}_lines")).where(F.col("feed") == feed)


def story_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes, places, people and organisations of each article, from the knowledge-graph feed."""
    return reports.story_context(_landed_feed(spark, data_dir, "gkg"), news_events(spark, data_dir))


def merge_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event table brought up to date from the downloaded archives.

    Writes the merged events, and the lines that cannot be loaded with their reason.
    """
    base, place = out_dir or run_dir(spark, "merged"), ["url", "volume", "member", "line_no"]
    lines = _landed_feed(spark, data_dir, "events").select(
        *place, F.col("file_date").alias("sent_date"), F.regexp_replace("line", r"\r\z", "").alias("line"),
        F.regexp_replace(base_name(F.col("url")), r"\.zip\z", "").alias("file_name"))
    bad = raw_events.with_reason(lines).where("reason is not null").select(*place, "line", "reason")
    sinks.overwrite_table(bad, f"{base}/quarantine")
    sent = raw_events.parse_valid(lines, keep=[*place, "sent_date"]).drop("file_date").withColumnRenamed("sent_date", "file_date")
    events = news_events(spark, data_dir)
    return sinks.overwrite_table(dedup.merged_events(events, sent), f"{base}/events").select(*EVENT_COLUMNS, "file_name")


def infer_feed_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The column types of every landed feed, found from its lines; each feed is then stored as a table of these types."""
    base = out_dir or run_dir(spark, "feeds")
    lines = archives.land_archives(read_table(spark, data_dir, "archive_files"), f"{base}/landing")
    cells = materialize(inferred.feed_rows(lines))
    types = sinks.overwrite_table(inferred.column_types(cells), f"{base}/column_types")
    for feed in [r.feed for r in types.select("feed").distinct().collect()]:  # the feeds of the archive index
        sinks.overwrite_table(inferred.typed_table(cells, types, feed), f"{base}/tables/{feed}")
    return types


def backfill_archives(spark: SparkSession, data_dir: str, start="2024-08-01", end="2024-08-13",
                      fetcher=None, out_dir: str | None = None) -> DataFrame:
    """Every daily archive of the newest index pages within a file-date range, landed by feed and date.

    With a ``fetcher`` (url -> (status, zip bytes)) each archive is downloaded
    first, and the downloads are stored.  Without one, archives downloaded
    before are landed.  Failed and damaged downloads stay in the fetch log.
    """
    listing = archives.archives_in_range(_index(spark, data_dir), start, end)
    base = out_dir or run_dir(spark, "backfill")
    if fetcher is not None:
        path = f"{base}/downloads-{uuid.uuid4().hex}"
        download_archives(listing.select("url").distinct(), fetcher).write.parquet(path)
        fetches = spark.read.parquet(path)
    else:
        fetches = read_table(spark, data_dir, "archive_files").join(listing, "url", "left_semi")
    archives.land_archives(fetches, f"{base}/landing")
    return listing


def download_archives(urls: DataFrame, fetcher, urls_per_task: int = 8) -> DataFrame:
    """Download each URL: (archive_id, url, volume, fetched_at, http_status, content).

    A failed request gives a row without status and content.  Each archive is
    handed on as soon as it has arrived, so a task holds one at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, url in zip(batch["archive_id"], batch["url"]):
                try:
                    code, body = fetcher(url)
                except Exception:  # a failed download is a result row, not a task failure
                    code, body = None, None
                yield pd.DataFrame({"archive_id": [archive_id], "url": [url], "volume": [1],
                                    "fetched_at": [pd.Timestamp.now(tz="UTC")],
                                    "http_status": pd.array([code], dtype="Int32"), "content": [body]})

    download = F.xxhash64("url", F.lit(uuid.uuid4().hex))  # the same URL has another id each time
    return (spread_urls(urls, urls_per_task).select(download.alias("archive_id"), "url").mapInPandas(
        run, "archive_id bigint, url string, volume int, fetched_at timestamp, http_status int, content binary"))


def quarantine_event_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw event line that cannot be loaded, with its reason, written to a quarantine table."""
    path = f"{out_dir or run_dir(spark, 'quarantine')}/quarantine"
    bad = raw_events.quarantine(read_table(spark, data_dir, "event_files"))
    return sinks.overwrite_table(bad, path)


def _bronze_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in BRONZE_COLUMNS])


def load_lines(lines: DataFrame, bronze_path: str, quarantine_path: str) -> None:
    """Append the valid lines to bronze (stamped, by file date) and the others to quarantine."""
    valid = sinks.stamp(raw_events.parse_valid(lines), "ingestion_timestamp")
    layout = ["file_date", "file_name"]
    sinks.overwrite_partitions(sinks.laid_out_for(valid, layout, "global_event_id", lines), bronze_path, layout)
    bad = raw_events.quarantine(lines)
    sinks.overwrite_partitions(bad, quarantine_path, ["file_name"])


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return stored_or_empty(spark, path, bronze_struct()).select(*BRONZE_COLUMNS)


def bulk_load_bronze(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all landed raw event lines into bronze rows stamped with their file date."""
    base = out_dir or run_dir(spark, "bronze")
    load_lines(read_table(spark, data_dir, "event_files"), f"{base}/bronze", f"{base}/quarantine")
    return read_bronze(spark, f"{base}/bronze")


def daily_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily job: archives newer than the landed mark are loaded into bronze, then
    silver and gold are rebuilt with importance.

    ``state_dir`` keeps this job's landing records, bronze additions,
    quarantine, silver and gold; running again with the same state adds
    nothing.  An archive is recorded with its number of lines once these are
    loaded, so content that arrives later, in whole or in part, is loaded then.
    """
    state = state_dir or run_dir(spark, "daily_refresh")
    landed_path = f"{state}/landed_files"
    marks = landing.high_water_mark(_listing(spark, data_dir).select("object_key"))
    fresh = (archives.new_archives(_index(spark, data_dir), marks).where(F.col("feed") == "events")
             .select(F.col("landing_name").alias("file_name")).distinct())
    landed = stored_or_empty(spark, landed_path, "file_name string, n_lines bigint").groupBy("file_name").agg(F.max("n_lines").alias("had"))
    lines = read_table(spark, data_dir, "event_files").join(fresh, "file_name", "left_semi")
    arrived = materialize(lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")).join(landed, "file_name", "left")
                          .where("had is null or n_lines > had").drop("had"))
    load_lines(lines.join(arrived, "file_name", "left_semi"), f"{state}/bronze", f"{state}/quarantine")
    sinks.append_table(arrived, landed_path)
    bronze = (news_events(spark, data_dir).select(*EVENT_COLUMNS)
              .unionByName(read_bronze(spark, f"{state}/bronze").select(*EVENT_COLUMNS)))
    return refresh.build_layers(bronze, state)


# Reference SQL (DuckDB dialect, tables as views under their names) stating the results above.
LANDED_FILE_DATES_SQL = """
SELECT object_key,
       CASE WHEN starts_with(object_key, 'landing/') THEN regexp_extract(object_key, '^landing/([^/]*)', 1) END AS feed,
       regexp_extract(object_key, '([^/]*)$', 1) AS base_name,
       CASE WHEN regexp_matches(regexp_extract(object_key, '([^/]*)$', 1), '^[0-9]{8}[.]')
            THEN try_strptime(substr(regexp_extract(object_key, '([^/]*)$', 1), 1, 8), '%Y%m%d')::DATE END AS file_date
FROM landed_objects
"""

HIGH_WATER_MARK_SQL = """
WITH d AS (""" + LANDED_FILE_DATES_SQL + """)
SELECT feed, coalesce(max(file_date), DATE '1970-01-01') AS mark FROM d
WHERE feed IS NOT NULL AND feed <> '' GROUP BY feed
"""

MISSING_DAYS_SQL = """
WITH d AS (""" + LANDED_FILE_DATES_SQL + """),
days AS (SELECT CAST(x AS DATE) AS file_date FROM range(DATE '2023-08-13', DATE '2024-08-14', INTERVAL 1 DAY) t(x))
SELECT file_date FROM days
WHERE file_date NOT IN (SELECT file_date FROM d WHERE feed = 'events' AND file_date IS NOT NULL)
"""

EXTRACT_LINKS_SQL = """
WITH tags AS (
  SELECT snapshot_id, unnest(regexp_extract_all(html, '(?i)<a\\s[^>]*>')) AS tag FROM index_pages),
hrefs AS (
  SELECT snapshot_id, tag, row_number() OVER () AS ord FROM tags
  WHERE regexp_matches(tag, '(?i)\\shref\\s*=\\s*("[^"]*"|''[^'']*'')'))
SELECT snapshot_id, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY ord) AS INTEGER) AS pos,
       coalesce(nullif(regexp_extract(tag, '(?i)\\shref\\s*=\\s*"([^"]*)"', 1), ''),
                regexp_extract(tag, '(?i)\\shref\\s*=\\s*''([^'']*)''', 1)) AS href
FROM hrefs
"""
