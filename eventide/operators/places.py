"""The news by place and by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import dedup, layers


def country_stories(events: DataFrame, k: int = 10) -> DataFrame:
    """(country, month, rank, source_url, day, importance): the k most important gold rows per country and month.

    A gold row belongs to every country where one of its events took place.
    """
    places = events.groupBy("source_url", "day").agg(F.collect_set("action_geo_country_code").alias("countries"))
    gold = layers.gold(layers.silver(events, with_counts=False)).select("source_url", "day", "importance")
    of = places.select(F.col("source_url").alias("_url"), F.col("day").alias("_day"), "countries")
    placed = gold.join(of, gold["source_url"].eqNullSafe(of["_url"]) & (gold["day"] == of["_day"]))
    order = [F.desc_nulls_last("importance"), F.asc_nulls_last("source_url"), F.asc("day")]
    place = F.row_number().over(Window.partitionBy("country", "month").orderBy(*order))
    return (placed.select(F.explode("countries").alias("country"), F.floor(F.col("day") / 100).cast("int").alias("month"),
                          "source_url", "day", "importance")
            .withColumn("rank", place).where(F.col("rank") <= k)
            .select("country", "month", "rank", "source_url", "day", "importance"))


SAME_EVENT = ["day", "actor1_code", "actor2_code", "event_code"]


def source_reliability(events: DataFrame) -> DataFrame:
    """(site, n_events, n_confirmed, confirmed_share, avg_abs_tone) of every news site.

    An event is confirmed if several sources report it, or if another site has an
    event of the same day, actors and kind.
    """
    site = F.lower(F.regexp_extract("source_url", r"(?s)^.*?://([^/?#]*)", 1))
    told = (dedup.repaired_events(events.select("global_event_id", "file_name", "source_url", *SAME_EVENT, "num_sources", "avg_tone"))
            .select(site.alias("site"), *SAME_EVENT, "num_sources", "avg_tone").where("site <> ''"))
    elsewhere = (told.dropna(subset=SAME_EVENT).groupBy(*SAME_EVENT).agg(F.min("site").alias("_a"), F.max("site").alias("_b"))
                 .where("_a <> _b").select(*SAME_EVENT, F.lit(True).alias("_elsewhere")))
    confirmed = F.coalesce(F.col("num_sources") >= 2, F.lit(False)) | F.coalesce("_elsewhere", F.lit(False))
    return (told.join(elsewhere, SAME_EVENT, "left").groupBy("site")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(confirmed).alias("n_confirmed"),
                 F.avg(F.abs("avg_tone")).alias("avg_abs_tone"))
            .select("site", "n_events", "n_confirmed", (F.col("n_confirmed") / F.col("n_events")).alias("confirmed_share"), "avg_abs_tone"))
