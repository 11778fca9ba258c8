"""One row per article URL: the first row seen, or modal measures.

Both reductions are associative aggregates of few columns (a minimum of a struct,
modes or counts per value), so a URL with millions of rows is folded on the map side
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.dates import leading_file_date
from eventide.schema import EVENT_COLUMNS, EVENT_TYPES, MEASURES

# A key with more rows than this has its values counted by many tasks.
LARGE_KEY_ROWS = 100_000


def first_rows(events: DataFrame, key: str = "source_url", found: DataFrame | None = None) -> DataFrame:
    """The first row of each key in the order file date (from file_name), event id, file name.

    The first row is picked on these columns alone, and only picked rows are then
    fetched whole.  Rows tied on all three are identical copies, of which one stays.
    A null key forms one group.

    ``found`` holds further columns, one row per key.  Key and columns go with the picks
    to the rows, so that whole rows are moved only once, and without their key.
    """
    order = F.struct(F.substring("file_name", 1, 8).alias("day"), F.col("global_event_id").alias("event"), F.col("file_name").alias("file"))
    picked = (events.groupBy(key).agg(F.min(order).alias("_first"))
              .select(key, F.col("_first.event").alias("_event"), F.col("_first.file").alias("_file")))
    rows, kind = events, "left_semi"
    if found is not None:
        picked, rows, kind = picked.join(found, key, "left"), events.drop(key), "inner"
    same = (rows["global_event_id"] == picked["_event"]) & (rows["file_name"] == picked["_file"])
    return rows.join(picked.hint("shuffle_hash"), same, kind).drop("_event", "_file").distinct()


def modal_measures(events: DataFrame, measures: list[str] = MEASURES, key: str = "source_url",
                   large: int = LARGE_KEY_ROWS) -> DataFrame:
    """Per key, each measure's most frequent non-null value; the smallest wins ties.

    One aggregate finds them for keys of up to ``large`` rows, as it holds the
    values of a key in memory.  The values of larger keys are counted by many tasks.
    """
    sizes = events.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # At most one key for every ``large`` rows: a short list.
    large_keys = F.broadcast(sizes.where(F.col("_n") > large).select(key))
    usual = (events.join(large_keys, key, "left_anti").groupBy(key)
             .agg(*[F.mode(F.col(m) + F.lit(0), True).alias(m) for m in measures]))  # -0.0 counts as 0.0
    return usual.unionByName(_counted_modes(events.join(large_keys, key, "left_semi"), measures, key))


def _counted_modes(events: DataFrame, measures: list[str], key: str) -> DataFrame:
    """Modal measures from counts per (key, measure, value), which spread a key over many tasks.

    The pick per (key, measure) is a minimum of (-count, value).
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("_m"), F.col(m).cast("double").alias("_v"))
                      for i, m in enumerate(measures)])
    long = events.select(key, F.inline(pairs)).where(F.col("_v").isNotNull())
    counts = long.groupBy(key, "_m", "_v").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(key, "_m").agg(F.min(F.struct((-F.col("_c")).alias("nc"), F.col("_v").alias("v")))["v"]
                                         .alias("_mode"))
    wide = best.groupBy(key).agg(*[F.max(F.when(F.col("_m") == i, F.col("_mode"))).alias(m)
                                   for i, m in enumerate(measures)])
    return wide.select(key, *[F.col(m).cast(EVENT_TYPES[m]).alias(m) for m in measures])


def master_table_first(events: DataFrame) -> DataFrame:
    """One whole event row per URL (null URL included): its first row."""
    return first_rows(events).select(*events.columns)


def master_table_modes(events: DataFrame) -> DataFrame:
    """One row per non-null URL with modal measures and the other fields of its first row."""
    with_url = events.where(F.col("source_url").isNotNull())
    other = [c for c in EVENT_COLUMNS + ["file_name"] if c not in MEASURES and c != "source_url"]
    firsts = first_rows(with_url.drop(*MEASURES), found=modal_measures(with_url))
    return firsts.select("source_url", *MEASURES, *other)


def repaired_events(events: DataFrame) -> DataFrame:
    """One row per event id, for files that were loaded twice or under two names.

    The row of the latest file date stays (names without a date come before all
    dates), then that of the smallest file name.  Each task first keeps its own
    best row of an event, so an event loaded many times is not gathered in one task.
    """
    order = [leading_file_date(F.col("file_name")).desc_nulls_last(), F.col("file_name")]
    place = F.row_number().over(Window.partitionBy("global_event_id").orderBy(*order))
    return events.withColumn("_place", place).where("_place = 1").drop("_place")


def merged_events(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """One row per event id: its latest version among stored events and those sent in archives.

    The version of the latest file date wins, no date coming last; on equal dates an
    archive's version does.  ``sent`` has file_date, url, volume, member and line_no
    beside the event columns; the largest of these wins among archives, the smallest
    file name among stored events.
    """
    place = ["url", "volume", "member", "line_no"]
    dated = stored.withColumn("file_date", leading_file_date(F.col("file_name")))
    both = sent.unionByName(dated, allowMissingColumns=True)
    order = [F.desc_nulls_last("file_date"), *map(F.desc_nulls_last, place), F.asc("file_name")]  # stored events have no url
    first = F.row_number().over(Window.partitionBy("global_event_id").orderBy(*order))
    return both.withColumn("_place", first).where("_place = 1").select(*stored.columns)
