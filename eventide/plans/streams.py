"""Incremental jobs over a data folder: streaming ingest, live silver and layer refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.dates import leading_file_date
from eventide.operators import layers
from eventide.plans.feeds import BRONZE_COLUMNS, read_bronze
from eventide.schema import EVENT_COLUMNS
from eventide.session import run_dir
from eventide.sources import raw_events
from eventide.sources.tables import news_events, read_table, stored_or_empty
from eventide.streaming import ingest, live_silver as live, refresh


def _existing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    events = news_events(spark, data_dir)
    return events.select(*EVENT_COLUMNS, "file_name", leading_file_date(F.col("file_name")).alias("file_date"))


def incremental_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream landed daily event files into bronze, adding only files bronze has not seen.

    The raw lines that have arrived since the last run are landed first; a file
    stream with a checkpoint in ``state_dir`` then takes each landed file once.  The
    result is the loaded events plus all new rows.  Pass the same ``state_dir``
    again to go on, also after a run that was stopped.
    """
    state = state_dir or run_dir(spark, "incremental_ingest")
    ingest.land_new_lines(read_table(spark, data_dir, "event_files"), state)
    existing = _existing_bronze(spark, data_dir)
    ingest.run_ingest(spark, state, existing.select("file_name"), files_per_batch)
    return existing.unionByName(read_bronze(spark, f"{state}/bronze")).select(*BRONZE_COLUMNS)


def live_silver(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                files_per_batch: int | None = None, events_path: str | None = None) -> DataFrame:
    """Silver maintained by a streaming aggregation over arriving event rows (no watermark)."""
    state = state_dir or run_dir(spark, "live_silver")
    # A brace pattern lets the file stream take the single stored file.
    path = events_path or os.path.join(data_dir, "{news_events.parquet}")
    schema = news_events(spark, data_dir).schema
    live.run_live_silver(spark, path, schema, state, files_per_batch)
    return live.current_silver(spark, state)


def new_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the stored event files whose exact name bronze does not hold yet."""
    lines = read_table(spark, data_dir, "event_files")
    known = news_events(spark, data_dir).select("file_name").distinct()
    return raw_events.parse_valid(lines.join(known, "file_name", "left_anti")).select(*BRONZE_COLUMNS)


def refresh_layers(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Silver and gold brought up to date after new event files arrive.

    The state keeps how many rows of each daily file silver has absorbed.  Only the
    event days of files that are new or have grown are aggregated again, wherever
    they came from, and gold is rescored (in full when a maximum moved).  The result
    equals a full rebuild.
    """
    state = state_dir or run_dir(spark, "refresh_layers")
    refresh.refresh_after(_existing_bronze(spark, data_dir).unionByName(new_event_rows(spark, data_dir)), state)
    return stored_or_empty(spark, f"{state}/gold", layers.GOLD_SCHEMA)
