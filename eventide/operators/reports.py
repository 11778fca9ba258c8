"""Reports of the knowledge-graph count feed, linked to articles through their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER = ["url", "volume", "member"]


def feed_records(lines: DataFrame, *names: str) -> DataFrame:
    """(url, volume, member, line_no) and the named fields of each record.

    The first line of a member names its columns.  Lines with another number of
    fields are left out.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1)
    headers = lines.where("line_no = 1").select(*MEMBER, fields.alias("_names"))
    named = lambda name: F.get("_fields", (F.array_position("_names", F.lit(name)) - 1).cast("int"))
    return (lines.where("line_no > 1").select(*MEMBER, "line_no", fields.alias("_fields")).join(headers, MEMBER)
            .where(F.size("_fields") == F.size("_names"))
            .select(*MEMBER, "line_no", *[named(name).alias(name) for name in names]))


def count_reports(lines: DataFrame) -> DataFrame:
    """(url, volume, member, line_no, count_type, number, event_ids) of each report with a NUMBER made of digits."""
    return (feed_records(lines, "COUNTTYPE", "NUMBER", "CAMEOEVENTIDS").where(F.col("NUMBER").rlike(r"^[0-9]+\z"))
            .select(*MEMBER, "line_no", F.col("COUNTTYPE").alias("count_type"), F.col("NUMBER").try_cast("bigint").alias("number"),
                    F.split("CAMEOEVENTIDS", ",").alias("event_ids")))


def records_of_urls(records: DataFrame, events: DataFrame, event_ids: str) -> DataFrame:
    """(url, volume, member, line_no, source_url): the article URLs of each record's events, each once."""
    linked = (records.select(*MEMBER, "line_no", F.explode(event_ids).alias("_id"))
              .select(*MEMBER, "line_no", F.col("_id").try_cast("bigint").alias("global_event_id")))
    urls = events.where("source_url is not null").select("global_event_id", "source_url").distinct()
    return linked.join(urls, "global_event_id").select(*MEMBER, "line_no", "source_url").distinct()


# Fields of a record that list what it is about, and what an entry of each is.
CONTEXT = {"THEMES": "theme", "LOCATIONS": "location", "PERSONS": "person", "ORGANIZATIONS": "organization"}


def story_context(lines: DataFrame, events: DataFrame) -> DataFrame:
    """(source_url, kind, value, n_records): themes, places, people and organisations of each article's records."""
    def entries(name: str, kind: str) -> Column:
        listed = F.array_distinct(F.array_remove(F.split(F.coalesce(name, F.lit("")), ";"), ""))
        return F.transform(listed, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    records = (feed_records(lines, "CAMEOEVENTIDS", *CONTEXT)
               .select(*MEMBER, "line_no", F.split("CAMEOEVENTIDS", ",").alias("event_ids"),
                       F.concat(*[entries(name, kind) for name, kind in CONTEXT.items()]).alias("entries")))
    found = records_of_urls(records, events, "event_ids").join(records.select(*MEMBER, "line_no", "entries"), [*MEMBER, "line_no"])
    return (found.select("source_url", F.inline("entries")).groupBy("source_url", "kind", "value")
            .agg(F.count(F.lit(1)).alias("n_records")))


def story_reported_counts(lines: DataFrame, events: DataFrame) -> DataFrame:
    """(source_url, count_type, n_reports, max_number) of the reports on each article's events.

    A report counts once per URL, however many of its events lead there.
    """
    report = [*MEMBER, "line_no"]
    linked = (count_reports(lines).select(*report, "count_type", "number", F.explode("event_ids").alias("_id"))
              .withColumn("global_event_id", F.col("_id").try_cast("bigint")).drop("_id"))
    urls = events.where("source_url is not null").select("global_event_id", "source_url").distinct()
    return (linked.join(urls, "global_event_id").select(*report, "count_type", "number", "source_url").distinct()
            .groupBy("source_url", "count_type")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.max("number").alias("max_number")))
