"""Stream landed daily event files into bronze, each line exactly once.

Lines are landed in runs.  A run writes the lines that no earlier run landed into a
folder of its own, one sub-folder per daily file, and is recorded once it is
complete; lines of a run that stopped before that never count, and the next run
lands them again.  So a daily file may arrive at any time and in any number of
parts.

A file stream with a checkpoint remembers which landed files it has taken.  Each
micro-batch drops the daily files that bronze held before the stream began (by
exact file name), writes the valid lines to partitions of its own number and
quarantines the rest.  Replaying a batch after a failure rewrites the same
partitions, so restarts never duplicate or lose rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize
from eventide.sources import raw_events, sinks
from eventide.sources.tables import path_exists, stored_or_empty

LINE_SCHEMA = "line_id bigint, line_no int, line string, run string, file_name string"
LANDED = "run string, file_name string, n_lines bigint"


def land_new_lines(lines: DataFrame, state_dir: str) -> None:
    """Land the raw lines that no complete run has landed yet, and record the run.

    Daily files with as many lines as were landed are skipped by their number of
    lines alone; in the others, lines are told apart by ``line_id``.
    """
    spark, landing, record = lines.sparkSession, f"{state_dir}/landed_lines", f"{state_dir}/landed_runs"
    runs = stored_or_empty(spark, record, LANDED)
    landed = runs.groupBy("file_name").agg(F.sum("n_lines").alias("landed"))
    grown = materialize(lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).join(landed, "file_name", "left")
                        .where("landed is null or n > landed").select("file_name", "landed"))
    if grown.isEmpty():
        return
    fresh = lines.join(grown, "file_name", "left_semi")
    begun = grown.where("landed is not null")
    if not begun.isEmpty():
        held = (stored_or_empty(spark, landing, LINE_SCHEMA).join(begun, "file_name", "left_semi")
                .join(runs, ["run", "file_name"], "left_semi"))
        fresh = fresh.join(held.select("line_id"), "line_id", "left_anti")
    run = F.lit(uuid.uuid4().hex).alias("run")
    rows = fresh.select("line_id", "line_no", "line", run, "file_name")
    sinks.append_table(sinks.laid_out_for(rows, ["file_name"], "line_id", lines), landing, ["run", "file_name"])
    complete = stored_or_empty(spark, landing, LINE_SCHEMA).where(F.col("run") == run)
    sinks.append_table(complete.groupBy("run", "file_name").agg(F.count(F.lit(1)).alias("n_lines")).coalesce(1), record)


def ingest_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Load one micro-batch of landed lines of complete runs, without the daily files bronze held before."""
    spark, number = batch.sparkSession, F.lit(batch_id)
    new_lines = (batch.join(stored_or_empty(spark, f"{state_dir}/landed_runs", LANDED), ["run", "file_name"], "left_semi")
                 .join(stored_or_empty(spark, f"{state_dir}/known_files", "file_name string"), "file_name", "left_anti"))
    valid = sinks.stamp(raw_events.parse_valid(new_lines), "ingestion_timestamp").withColumn("batch_id", number)
    sinks.overwrite_partitions(valid, f"{state_dir}/bronze", ["batch_id", "file_date", "file_name"])
    sinks.overwrite_partitions(raw_events.quarantine(new_lines).withColumn("batch_id", number), f"{state_dir}/quarantine",
                               ["batch_id", "file_name"])


def run_ingest(spark: SparkSession, state_dir: str, known_names: DataFrame, files_per_batch: int | None = None) -> None:
    """Process every landed file not yet taken, then stop (``availableNow``).

    ``known_names`` (file_name) lists the daily files bronze held before this
    stream existed; it is stored on the first run and used from then on.
    """
    known = f"{state_dir}/known_files"
    if not path_exists(spark, f"{known}/_SUCCESS"):
        sinks.overwrite_table(known_names.select("file_name").distinct(), known)
    if not path_exists(spark, f"{state_dir}/landed_lines"):
        return
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(f"{state_dir}/landed_lines").writeStream
             .foreachBatch(lambda batch, number: ingest_batch(batch, number, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
