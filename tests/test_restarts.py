"""Jobs that go on after a stop, and input that arrives late, in parts or not at all."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators import layers
from eventide.plans import stories, streams
from eventide.sources import raw_events, sinks
from eventide.streaming import ingest, refresh
from tests.helpers import event_line

LINES = "line_id long, file_name string, line_no int, line string"


def made_up_lines():
    """Lines of three daily files made up for the tests: 12 valid ones, one repeated, and a broken one."""
    days = ["20240801", "20240802", "20240801"]
    rows = [(10 * f + i, f"2024080{f + 1}.export.CSV", i,
             event_line(global_event_id=str(100 * f + i), day=days[f] if i else "20230801", source_url=f"http://u.example/{i % 2}",
                        num_sources=str(1 + f + i), avg_tone=str(f - i)))
            for f in range(3) for i in range(4)]
    return rows + [(90, rows[0][1], 90, rows[0][3]), (91, rows[0][1], 91, "cut off")]


@pytest.fixture()
def folder(spark, scratch):
    """A function storing a data folder with the given lines and no events loaded before."""
    def store(rows):
        path = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame(rows, LINES).write.parquet(f"{path}/event_files.parquet")
        raw_events.parse_valid(spark.createDataFrame([], LINES)).drop("file_date").write.parquet(f"{path}/news_events.parquet")
        return path
    return store


def ids(df):
    return sorted(r.global_event_id for r in df.collect())


def test_ingest_loads_what_arrives_late(spark, scratch, folder):
    lines, state = made_up_lines(), f"{scratch}/state"
    first = [r for r in lines if r[1] != "20240803.export.CSV" and r[0] not in (2, 90)]
    assert len(ids(streams.incremental_ingest(spark, folder(first), state))) == 7
    whole = folder(lines)  # a new file, and further lines of a known one
    everything = ids(streams.incremental_ingest(spark, whole, state))
    assert everything == ids(raw_events.parse_valid(spark.createDataFrame(lines, LINES))) and len(everything) == 13
    assert ids(streams.incremental_ingest(spark, whole, state)) == everything


def test_ingest_survives_a_stop_while_landing(spark, scratch, folder):
    lines, state = made_up_lines(), f"{scratch}/state"
    # what a run leaves that stops after it has landed some lines
    (spark.createDataFrame(lines[:5], LINES).withColumn("run", F.lit("stopped"))
     .write.partitionBy("run", "file_name").parquet(f"{state}/landed_lines"))
    data = folder(lines)
    assert len(ids(streams.incremental_ingest(spark, data, state))) == 13
    ingest.land_new_lines(spark.createDataFrame(lines + [(99, "20240804.export.CSV", 1, lines[1][3])], LINES), state)  # stops before the stream
    assert len(ids(streams.incremental_ingest(spark, data, state))) == 14


def gold_rows(df):
    return {(r.source_url, r.day): tuple(round(r[c], 9) for c in layers.GOLD_COLUMNS[2:] if r[c] is not None) for r in df.collect()}


def test_refresh_absorbs_a_file_in_parts(spark, scratch, folder):
    lines, state = made_up_lines(), f"{scratch}/state"
    early = streams.refresh_layers(spark, folder([r for r in lines if r[0] not in (2, 13, 22)]), state)
    assert len(gold_rows(early)) == 4
    late = folder(lines)
    rebuilt = refresh.build_layers(streams.new_event_rows(spark, late), f"{scratch}/full")
    assert gold_rows(streams.refresh_layers(spark, late, state)) == gold_rows(rebuilt) == gold_rows(streams.refresh_layers(spark, late, state))


def test_refresh_reads_only_touched_days(spark, scratch, folder):
    streams.refresh_layers(spark, folder(made_up_lines()), scratch)
    loads = refresh.latest_loads(spark.read.parquet(f"{scratch}/absorbed_files"))
    rows = refresh.measures_of_days(spark, scratch, [20240802], loads)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "20240802" in plan.split("PartitionFilters")[1]
    assert rows.count() == 3


def test_large_partitions_get_several_writers(spark, scratch):
    rows = spark.range(1200).select("id", F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 50).cast("int").alias("day"))
    laid_out = sinks.laid_out_for(rows, ["day"], "id", rows, rows_per_writer=100).withColumn("task", F.spark_partition_id())
    tasks = {r.day: r.n for r in laid_out.groupBy("day").agg(F.count_distinct("task").alias("n")).collect()}
    assert tasks.pop(0) > 3 and set(tasks.values()) == {1} and laid_out.count() == 1200


def test_new_columns_join_an_older_table(spark, scratch):
    sinks.overwrite_table(spark.createDataFrame([(1, "x", 5)], "a int, old string, day int"), f"{scratch}/t", ["day"])
    stored = sinks.overwrite_merging_schema(spark.createDataFrame([(2, 1.5, 6)], "a int, new double, day int"), f"{scratch}/t", ["day"])
    assert [r.asDict() for r in stored.collect()] == [{"a": 2, "new": 1.5, "old": None, "day": 6}]


def test_no_events_at_all(spark, scratch, folder):
    data = folder([])
    assert stories.build_silver(spark, data, scratch).collect() == stories.build_gold(spark, data, scratch).collect() == []
    assert stories.build_silver(spark, data, scratch).columns == layers.SILVER_COLUMNS + ["n_rows"]  # over the empty table
    assert streams.incremental_ingest(spark, data).collect() == streams.refresh_layers(spark, data).collect() == []
    assert stories.yesterday_top_stories(spark, data).collect() == []
