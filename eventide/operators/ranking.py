"""Ranking stories by importance: over gold, over a range of files, and per file."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.dates import day_int, leading_file_date, to_date, to_day_int
from eventide.operators.layers import importance
from eventide.operators.ordered import rank_in_groups

# Longest day range a reader may ask for (the end may lie 31 days after the start).
MAX_RANGE_DAYS = 32
# Hour (UTC) from which yesterday's stories are released.
RELEASE_HOUR_UTC = 10
# First day that readers may ask for.
FIRST_DAY = "2023-08-13"
# Candidates fetched per digest request.
CANDIDATES = 100


def importance_order(key_cols: list[str]) -> list[Column]:
    """Importance descending with nulls last, then the keys ascending (nulls last)."""
    return [F.col("importance").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in key_cols]


def take_ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` becomes a top-k (TakeOrderedAndProject), so at
    most k rows per task reach the final step; numbering those k rows in one
    task is bounded by k.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def check_day_range(start_day: int, end_day: int, max_days: int = MAX_RANGE_DAYS) -> None:
    start, end = to_date(start_day), to_date(end_day)
    if end < start:
        raise ValueError(f"end day {end_day} lies before start day {start_day}")
    if (end - start).days > max_days - 1:
        raise ValueError(f"a range may cover at most {max_days} days")


def top_stories(gold_df: DataFrame, start_day, end_day, k: int = CANDIDATES,
                max_days: int | None = None) -> DataFrame:
    """The k most important gold rows whose event day lies in [start_day, end_day].

    The filter is on the bare ``day`` column, so it prunes day partitions of a
    stored gold table and is pushed below the silver aggregation otherwise.
    """
    lo, hi = to_day_int(start_day), to_day_int(end_day)
    if max_days:
        check_day_range(lo, hi, max_days)
    in_range = gold_df.where(F.col("day").between(lo, hi))
    ranked = take_ranked(in_range, importance_order(["source_url", "day"]), k)
    return ranked.select("rank", "source_url", "day", "importance")


def served_yesterday_range(as_of: datetime, release_hour: int = RELEASE_HOUR_UTC) -> tuple[int, int] | None:
    """The day range served for 'yesterday' at clock time ``as_of``, or None before release.

    A time without a zone is UTC.
    """
    if as_of.tzinfo:
        as_of = as_of.astimezone(timezone.utc)
    if as_of.hour < release_hour:
        return None
    y = as_of.date() - timedelta(days=1)
    return to_day_int(y), to_day_int(y)


def yesterday_top_stories(gold_df: DataFrame, as_of: datetime, k: int = CANDIDATES,
                          release_hour: int = RELEASE_HOUR_UTC) -> DataFrame:
    """Yesterday's top k, released only from ``release_hour`` UTC of ``as_of``'s day."""
    rng = served_yesterday_range(as_of, release_hour)
    if rng is None:
        return top_stories(gold_df.where(F.lit(False)), 0, 0, k)
    return top_stories(gold_df, rng[0], rng[1], k)


def served_ranges(requests: DataFrame, max_days: int = MAX_RANGE_DAYS, release_hour: int = RELEASE_HOUR_UTC,
                  first_day: str = FIRST_DAY) -> DataFrame:
    """(request_id, first, last): the days that each request may read; refused requests have no row.

    'yesterday' is released from ``release_hour`` UTC.  'dates' needs a whole
    range that begins on ``first_day`` or later, lies in the past and has at
    most ``max_days`` days.
    """
    seconds = F.unix_seconds("requested_at")  # UTC, whatever the session's time zone
    today = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    released = (F.col("choice") == "yesterday") & (F.floor(seconds / 3600) % 24 >= release_hour)
    allowed = ((F.col("choice") == "dates") & (F.col("start_date") >= F.lit(first_day).cast("date"))
               & (F.col("start_date") <= F.col("end_date")) & (F.col("end_date") < today)
               & (F.date_diff("end_date", "start_date") < max_days))
    first = F.when(released, F.date_sub(today, 1)).when(allowed, F.col("start_date"))
    last = F.when(released, F.date_sub(today, 1)).when(allowed, F.col("end_date"))
    return requests.select("request_id", day_int(first).alias("first"), day_int(last).alias("last")).where("first is not null")


def served_stories(gold_df: DataFrame, requests: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """The k most important stories for each request: request_id, rank, source_url, day, importance.

    The best k of a range are among the best k of its days, so gold is cut to
    those first, before anything is shuffled.  Each distinct range is ranked once.
    """
    order = importance_order(["source_url", "day"])
    best = (gold_df.withColumn("_n", F.row_number().over(Window.partitionBy("day").orderBy(*order))).where(F.col("_n") <= k)
            .select("source_url", "day", "importance", F.floor(F.col("day") / 100).cast("int").alias("month")))
    ranges = served_ranges(requests)
    month_start = lambda day: F.to_date(F.floor(F.col(day) / 100).cast("string"), "yyyyMM")
    months = F.transform(F.sequence(month_start("first"), month_start("last"), F.expr("interval 1 month")),
                         lambda d: F.date_format(d, "yyyyMM").cast("int"))
    spans = ranges.select("first", "last").distinct().select("first", "last", F.explode(months).alias("month"))
    place = F.row_number().over(Window.partitionBy("first", "last").orderBy(*order))
    answers = (spans.join(best, "month").where(F.col("day").between(F.col("first"), F.col("last")))
               .withColumn("rank", place).where(F.col("rank") <= k))
    return ranges.join(answers, ["first", "last"]).select("request_id", "rank", "source_url", "day", "importance")


def with_file_date(events: DataFrame) -> DataFrame:
    """Add ``file_date``: the yyyyMMdd that begins ``file_name``; spellings of one day agree."""
    return events.withColumn("file_date", leading_file_date(F.col("file_name")))


def file_range_filter(start: date, end: date) -> Column:
    """Rows whose file date lies in [start, end].

    The range on the raw ``file_name`` string is equivalent for names that
    begin with yyyyMMdd and is pushed to the Parquet scan as a row-group filter.
    """
    lo = start.strftime("%Y%m%d")
    hi_next = (end + timedelta(days=1)).strftime("%Y%m%d")
    return ((F.col("file_name") >= F.lit(lo)) & (F.col("file_name") < F.lit(hi_next))
            & leading_file_date(F.col("file_name")).between(F.lit(start), F.lit(end)))


URL_FILE_MEANS = [
    ("avg_num_sources", "num_sources"),
    ("avg_tone", "avg_tone"),
    ("avg_goldstein_scale", "goldstein_scale"),
    ("avg_num_articles", "num_articles"),
    ("avg_num_mentions", "num_mentions"),
]


def url_means_per_file(events: DataFrame) -> DataFrame:
    """Mean measures of each non-null URL within each daily file (all spellings of a day together)."""
    return (with_file_date(events.where(F.col("source_url").isNotNull()))
            .groupBy("file_date", "source_url")
            .agg(*[F.avg(src).alias(name) for name, src in URL_FILE_MEANS]))


def top_stories_from_files(events: DataFrame, start, end, k: int = CANDIDATES) -> DataFrame:
    """Rank the stories of a range of daily files against maxima of those files only."""
    s, e = to_date(start), to_date(end)
    rows = events.where(file_range_filter(s, e) & F.col("source_url").isNotNull())
    means = (with_file_date(rows).groupBy("file_date", "source_url")
             .agg(F.avg("num_sources").alias("s"), F.avg("avg_tone").alias("t")))
    m = means.agg(F.struct(F.max("s").alias("ms"), F.max(F.abs("t")).alias("mt"))).scalar()
    scored = means.withColumn("importance", importance(F.col("s"), F.col("t"), m["ms"], m["mt"]))
    ranked = take_ranked(scored, importance_order(["source_url", "file_date"]), k)
    return ranked.select("rank", "file_date", "source_url", "importance")


# Share of each daily file's URLs kept as its most important stories.
TOP_FRACTION = 0.15


def score_per_file(means: DataFrame) -> DataFrame:
    """Importance of each (file_date, URL) against the maxima of its own file.

    The per-file maxima are a small grouped aggregate joined back on the file
    date, so no window has to hold a whole file in one task.
    """
    maxima = means.groupBy("file_date").agg(F.max("avg_num_sources").alias("_ms"),
                                            F.max(F.abs("avg_tone")).alias("_mt"))
    return (means.join(maxima, "file_date")
            .withColumn("importance", importance(F.col("avg_num_sources"), F.col("avg_tone"),
                                                 F.col("_ms"), F.col("_mt")))
            .drop("_ms", "_mt"))


def top_fraction_per_file(means: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """The first floor(fraction * n) URLs of each file by importance (none when that is 0).

    Keeps every column of ``means`` and adds ``importance`` and ``rank``.
    """
    scored = score_per_file(means)
    ranked = rank_in_groups(scored, ["file_date"],
                            [F.col("importance").desc_nulls_last(), F.col("source_url").asc_nulls_last()],
                            rank_col="rank", size_col="_n")
    keep = F.floor(F.lit(float(fraction)) * F.col("_n"))
    return ranked.where(F.col("rank") <= keep).withColumn("rank", F.col("rank").cast("int")).drop("_n")
