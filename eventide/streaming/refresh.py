"""Incremental upkeep of silver and gold after new bronze rows arrive.

The columns of bronze that silver needs are kept a second time, laid out by event
day.  A daily file that is new, or has more rows than before, is added there as a
load of its own, and a record of each file's latest load tells which rows count.
Only the event days of such files are read again and aggregated.  The maxima are
then taken from silver; if either moved, every gold score changes and gold is
written in full, otherwise only the touched days are.

The record is written last, and silver and gold are replaced by whole partitions.
A run that stops at any point is therefore repeated in full by the next one, and
what it left behind never counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import layers
from eventide.session import materialize
from eventide.sources import sinks
from eventide.sources.tables import stored_or_empty

MAXIMA = "max_sources double, max_abs_tone double"
ABSORBED = "file_name string, n_rows bigint, load string, number int"
MEASURED = {"source_url": "string", "day": "int", "num_sources": "int", "avg_tone": "double", "goldstein_scale": "double",
            "num_articles": "int", "file_name": "string", "load": "string"}


def build_layers(bronze: DataFrame, state_dir: str) -> DataFrame:
    """Build silver and gold in full from all bronze rows, and return gold.

    Silver keeps the columns that an older table had.
    """
    silver = sinks.stamp(layers.silver(bronze, with_counts=False), "transform_timestamp")
    stored = sinks.overwrite_merging_schema(sinks.laid_out_for(silver, ["day"], "source_url", bronze), f"{state_dir}/silver", ["day"])
    gold = sinks.stamp(layers.gold(stored.select(*layers.SILVER_COLUMNS)), "transform_timestamp")
    return sinks.overwrite_table(sinks.laid_out_for(gold, ["day"], "source_url", stored), f"{state_dir}/gold",
                                 ["day"]).select(*layers.GOLD_COLUMNS)


def _rescore(spark: SparkSession, state_dir: str, days: list[int]) -> None:
    """Score gold anew: all of it if a maximum moved, else the given days."""
    silver = stored_or_empty(spark, f"{state_dir}/silver", layers.SILVER_SCHEMA)
    maxima = layers.score_maxima(silver).first()
    new = spark.createDataFrame([maxima], MAXIMA)
    if stored_or_empty(spark, f"{state_dir}/maxima", MAXIMA).first() == maxima:
        silver = silver.where(F.col("day").isin(days))
    scored = sinks.stamp(layers.gold(silver, new), "transform_timestamp")
    sinks.overwrite_partitions(sinks.laid_out_for(scored, ["day"], "source_url", silver), f"{state_dir}/gold", ["day"])
    sinks.overwrite_table(new, f"{state_dir}/maxima")


def latest_loads(absorbed: DataFrame) -> DataFrame:
    """The latest load of each daily file."""
    return absorbed.groupBy("file_name").agg(F.max(F.struct("number", "load", "n_rows")).alias("l")).select("file_name", "l.*")


def measures_of_days(spark: SparkSession, state_dir: str, days: list[int], loads: DataFrame) -> DataFrame:
    """The rows that count among those stored for some event days; other days are not read."""
    stored = stored_or_empty(spark, f"{state_dir}/measures_by_day", ", ".join(f"{c} {t}" for c, t in MEASURED.items()))
    return stored.where(F.col("day").isin(days)).join(loads, ["file_name", "load"], "left_semi")


def refresh_after(bronze: DataFrame, state_dir: str) -> None:
    """Bring silver and gold in ``state_dir`` up to date with all bronze rows.

    Bronze may only grow: by new daily files or by further rows of known ones.
    """
    spark, record = bronze.sparkSession, f"{state_dir}/absorbed_files"
    known = latest_loads(stored_or_empty(spark, record, ABSORBED))
    counts = bronze.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    grown = materialize(counts.join(known.select("file_name", F.col("n_rows").alias("had"), "number"), "file_name", "left")
                        .where("had is null or had <> n_rows")
                        .select("file_name", "n_rows", F.lit(uuid.uuid4().hex).alias("load"),
                                (F.coalesce("number", F.lit(0)) + 1).cast("int").alias("number")))
    if grown.isEmpty():
        return
    fresh = bronze.join(grown.select("file_name", "load"), "file_name").select(*MEASURED)
    sinks.append_table(sinks.laid_out_for(fresh, ["day"], "source_url", bronze), f"{state_dir}/measures_by_day", ["day", "load"])
    stored = stored_or_empty(spark, f"{state_dir}/measures_by_day", "day int, load string")
    days = [r.day for r in stored.join(grown, "load", "left_semi").select("day").distinct().collect()]  # calendar days
    loads = known.join(grown, "file_name", "left_anti").select("file_name", "load").unionByName(grown.select("file_name", "load"))
    affected = measures_of_days(spark, state_dir, days, loads)
    silver = sinks.stamp(layers.silver(affected, with_counts=False), "transform_timestamp")
    sinks.overwrite_partitions(sinks.laid_out_for(silver, ["day"], "source_url", affected), f"{state_dir}/silver", ["day"])
    _rescore(spark, state_dir, days)
    sinks.append_table(grown, record)
