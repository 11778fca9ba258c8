"""The landing store listing: feeds, file dates, the landed mark and missing days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.dates import base_name, dotted_file_date, to_date

EPOCH = "1970-01-01"
LANDING_PREFIX = "landing/"


def feed_of(key: Column) -> Column:
    """The path segment right after 'landing/', null for keys outside it."""
    return F.when(key.startswith(LANDING_PREFIX), F.regexp_extract(key, r"^landing/([^/]*)", 1))


def landed_file_dates(listing: DataFrame) -> DataFrame:
    """(object_key, feed, base_name, file_date) of every object in the listing."""
    key = F.col("object_key")
    return listing.select("object_key", feed_of(key).alias("feed"), base_name(key).alias("base_name"),
                          dotted_file_date(base_name(key)).alias("file_date"))


def high_water_mark(listing: DataFrame) -> DataFrame:
    """(feed, mark): the newest landed file date per feed, 1970-01-01 when a feed has none."""
    dated = landed_file_dates(listing).where(F.col("feed").isNotNull() & (F.col("feed") != ""))
    return dated.groupBy("feed").agg(F.coalesce(F.max("file_date"), F.lit(EPOCH).cast("date")).alias("mark"))


def missing_days(listing: DataFrame, start, end, feed: str = "events") -> DataFrame:
    """(file_date) of each day in [start, end] with no landed file of ``feed``."""
    spark = listing.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(to_date(start)), F.lit(to_date(end)))).alias("file_date"))
    present = landed_file_dates(listing).where((F.col("feed") == feed) & F.col("file_date").isNotNull())
    return days.join(present.select("file_date"), "file_date", "left_anti")
