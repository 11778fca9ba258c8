"""Silver maintained continuously while event rows stream in.

A streaming aggregation without a watermark keeps the running sums and
counts of every (URL, day) group in the checkpointed state store, so rows
of any lateness still update their old group.  Each micro-batch emits the
groups it changed; they are written to a change table under their batch id
(a replayed batch overwrites its own partition), and the current silver is
the latest version of each group.  After every few batches the current silver is
stored as a snapshot, so that a reader needs one snapshot and few batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.layers import SILVER_COLUMNS, SILVER_SCHEMA
from eventide.sources import sinks
from eventide.sources.tables import stored_or_empty


BATCHES_PER_SNAPSHOT = 20
VERSION = SILVER_SCHEMA + ", n_rows bigint, batch_id bigint"


def write_changes(batch: DataFrame, batch_id: int, changes: str) -> None:
    sinks.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), changes, ["batch_id"])


def run_live_silver(spark: SparkSession, events_path: str, schema, state_dir: str,
                    files_per_batch: int | None = None) -> None:
    """Fold every available events file into silver, then stop (``availableNow``)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(events_path)
    counts = stream.groupBy("source_url", "day").agg(
        F.avg("num_sources").alias("avg_num_sources"), F.avg("avg_tone").alias("avg_tone"),
        F.avg("goldstein_scale").alias("avg_goldstein_scale"), F.avg("num_articles").alias("avg_num_articles"),
        F.count(F.lit(1)).alias("n_rows"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: write_changes(df, bid, f"{state_dir}/changes"))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    store_snapshot(spark, state_dir)


def _snapshot(spark: SparkSession, state_dir: str) -> tuple[str | None, int]:
    """The latest complete snapshot and the number of the last batch in it."""
    done = stored_or_empty(spark, f"{state_dir}/snapshots/complete", "path string, batch_id bigint")
    last = done.orderBy(F.desc("batch_id")).first()
    return (last.path, last.batch_id) if last else (None, -1)


def store_snapshot(spark: SparkSession, state_dir: str, batches: int = BATCHES_PER_SNAPSHOT) -> None:
    """Store the current silver if that many batches have come since the last snapshot."""
    changes = stored_or_empty(spark, f"{state_dir}/changes", VERSION)
    newest, (_, last) = changes.agg(F.max("batch_id")).first()[0], _snapshot(spark, state_dir)
    if newest is not None and newest - last >= batches:
        path = f"{state_dir}/snapshots/{uuid.uuid4().hex}"
        current_silver(spark, state_dir).withColumn("batch_id", F.lit(newest)).write.parquet(path)
        sinks.append_table(spark.createDataFrame([(path, newest)], "path string, batch_id bigint"), f"{state_dir}/snapshots/complete")


def current_silver(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest version of every group, from the last snapshot and the batches since."""
    path, last = _snapshot(spark, state_dir)
    changes = stored_or_empty(spark, f"{state_dir}/changes", VERSION).where(F.col("batch_id") > last)
    if path:
        changes = changes.unionByName(spark.read.schema(VERSION).parquet(path))
    latest = changes.groupBy("source_url", "day").agg(
        F.max(F.struct("batch_id", *[c for c in SILVER_COLUMNS[2:]], "n_rows")).alias("_v"))
    return latest.select("source_url", "day", *[F.col("_v." + c).alias(c) for c in SILVER_COLUMNS[2:]],
                         F.col("_v.n_rows").alias("n_rows"))
