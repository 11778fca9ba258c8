"""Incremental jobs equal their full rebuilds and survive restarts and replays."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventide.operators import layers
from eventide.plans import articles, feeds, streams
from eventide.plans.feeds import BRONZE_COLUMNS
from eventide.streaming import live_silver, refresh
from tests.conftest import data_dir
from tests.helpers import assert_close_frames


def test_ingest_runs_once_per_file(spark, scratch):
    d = data_dir("sf0.01")
    first = streams.incremental_ingest(spark, d, scratch, files_per_batch=2)
    again = streams.incremental_ingest(spark, d, scratch, files_per_batch=2)
    fresh = streams.incremental_ingest(spark, d, os.path.join(scratch, "other"))
    assert first.count() == again.count() == fresh.count()
    assert first.exceptAll(fresh).count() == 0
    loaded = spark.read.parquet(os.path.join(d, "news_events.parquet")).count()
    new_rows = streams.new_event_rows(spark, d).count()
    assert first.count() == loaded + new_rows


def test_live_silver_equals_batch_silver(spark, scratch):
    d = data_dir("odd")
    events = spark.read.parquet(os.path.join(d, "news_events.parquet"))
    parts = os.path.join(scratch, "arrivals")
    events.orderBy(F.rand(3)).repartition(4).write.parquet(parts)
    state = os.path.join(scratch, "state")
    live_silver.run_live_silver(spark, parts, events.schema, state, files_per_batch=1)
    live_silver.run_live_silver(spark, parts, events.schema, state, files_per_batch=1)
    got = live_silver.current_silver(spark, state)
    want = layers.silver(events)
    values = layers.SILVER_COLUMNS[2:] + ["n_rows"]
    assert_close_frames(got, want, ["source_url", "day"], values)


def test_refresh_equals_full_rebuild(spark, scratch):
    d = data_dir("sf0.01")
    incremental = streams.refresh_layers(spark, d, os.path.join(scratch, "inc"))
    existing = streams._existing_bronze(spark, d)
    everything = existing.unionByName(streams.new_event_rows(spark, d))
    refresh.build_layers(everything.select(*BRONZE_COLUMNS), os.path.join(scratch, "full"))
    full = spark.read.parquet(os.path.join(scratch, "full", "gold")).select(*layers.GOLD_COLUMNS)
    assert_close_frames(incremental, full, ["source_url", "day"], layers.GOLD_COLUMNS[2:])
    replay = streams.refresh_layers(spark, d, os.path.join(scratch, "inc"))
    assert replay.count() == full.count()


def _folder_with(spark, scratch, source, **tables):
    """A data folder like ``source`` with some tables replaced by the given rows."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder, exist_ok=True)
    for file in os.listdir(source):
        if file.removesuffix(".parquet") not in tables and not os.path.lexists(os.path.join(folder, file)):
            os.symlink(os.path.join(source, file), os.path.join(folder, file))
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_daily_file_in_many_parts_loads_in_full(spark, scratch):
    d = data_dir("sf0.01")
    whole = streams.incremental_ingest(spark, d, os.path.join(scratch, "whole"))
    state = os.path.join(scratch, "parts")
    lines = spark.read.parquet(os.path.join(d, "event_files.parquet"))
    (lines.select("line_id", "line_no", "line", "file_name").repartition(5)
     .write.partitionBy("file_name").parquet(os.path.join(state, "landing")))
    parts = streams.incremental_ingest(spark, d, state, files_per_batch=7)
    assert parts.count() == whole.count()
    assert parts.exceptAll(whole).count() == 0


def test_refresh_absorbs_files_that_bronze_gained(spark, scratch):
    d = data_dir("sf0.001")
    events = spark.read.parquet(os.path.join(d, "news_events.parquet"))
    names = sorted(r.file_name for r in events.select("file_name").distinct().collect())
    state = os.path.join(scratch, "state")
    early = _folder_with(spark, os.path.join(scratch, "a"), d, news_events=events.where(F.col("file_name") != names[5]))
    before = streams.refresh_layers(spark, early, state).count()
    after = streams.refresh_layers(spark, d, state)
    full = streams.refresh_layers(spark, d, os.path.join(scratch, "full"))
    assert after.count() == full.count() >= before
    assert_close_frames(after, full, ["source_url", "day"], layers.GOLD_COLUMNS[2:])


def test_daily_refresh_loads_content_that_arrives_late(spark, scratch):
    d = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(d, "event_files.parquet"))
    state = os.path.join(scratch, "state")
    full = feeds.daily_refresh(spark, d, os.path.join(scratch, "full"))
    taken = spark.read.parquet(os.path.join(scratch, "full", "landed_files")).first().file_name
    early = _folder_with(spark, os.path.join(scratch, "a"), d, event_files=lines.where(F.col("file_name") != taken))
    feeds.daily_refresh(spark, early, state)
    late = feeds.daily_refresh(spark, d, state)
    assert late.count() == full.count()
    assert_close_frames(late, full, ["source_url", "day"], layers.GOLD_COLUMNS[2:])


def test_fresh_model_results_are_reused(spark, scratch):
    d, calls = data_dir("sf0.01"), os.path.join(scratch, "calls")
    os.makedirs(calls)

    def model(prompt):
        open(os.path.join(calls, uuid.uuid4().hex), "w").close()
        return "Summary: made up for the test.\nCategory: Social"

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    articles.news_digest(spark, d, model=model, as_of=now, store_dir=scratch).collect()
    first = len(os.listdir(calls))
    articles.news_digest(spark, d, model=model, as_of=now + timedelta(minutes=30), store_dir=scratch).collect()
    assert 0 < first == len(os.listdir(calls))
    articles.news_digest(spark, d, model=model, as_of=now + timedelta(minutes=90), store_dir=scratch).collect()
    assert len(os.listdir(calls)) == 2 * first
