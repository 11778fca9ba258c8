"""Code dictionary, decoded codes and described stories over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import codes, ranking
from eventide.plans.stories import gold_of
from eventide.schema import ACTOR_CODE_COLUMNS, DESCRIPTION_CODE_COLUMNS
from eventide.session import run_dir
from eventide.sources import sinks
from eventide.sources.tables import news_events, read_table

FILE_KEYS = ["file_date", "source_url"]
# The codes of a URL with more rows than this in one daily file are folded by many tasks.
LARGE_PAIR_ROWS = 100_000


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.code_dictionary(read_table(spark, data_dir, "code_entries"))


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per code from the actor list then the event list; the later entry wins."""
    return _dictionary(spark, data_dir)


def decoded_actor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text for every distinct actor code of the events, three letters at a time."""
    distinct = codes.distinct_codes_of(news_events(spark, data_dir), ACTOR_CODE_COLUMNS)
    return codes.decode_actor_codes(distinct, _dictionary(spark, data_dir))


def decoded_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text for every distinct event code of the events, looked up whole."""
    distinct = codes.distinct_codes_of(news_events(spark, data_dir), ["event_code"])
    return codes.decode_event_codes(distinct, _dictionary(spark, data_dir))


def _file_tokens(events: DataFrame, wanted: DataFrame | None = None, unwanted: DataFrame | None = None) -> DataFrame:
    """Code tokens per daily file and URL; only of the pairs in ``wanted``, if given.

    With ``unwanted``, pairs to leave out, the rows of each other pair are brought together
    first.  Then neither their tokens nor lists made of these are moved.
    """
    rows = ranking.with_file_date(events.where(F.col("source_url").isNotNull()))
    if wanted is not None:
        rows = rows.join(wanted.select(*FILE_KEYS), FILE_KEYS, "left_semi")
    if unwanted is not None:
        # Rows grow when cut into tokens, so small partitions are not put together: their number is given.
        n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.join(unwanted.select(*FILE_KEYS), FILE_KEYS, "left_anti").repartition(n, *FILE_KEYS)
    return codes.code_tokens(rows, FILE_KEYS, [F.col("global_event_id"), F.col("file_name")])


def _empty_if_null(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast("array<string>")).alias(col)


def collect_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file and URL, the distinct codes of seven code columns in first-appearance order."""
    return collected_codes(news_events(spark, data_dir))


def collected_codes(events: DataFrame, large: int = LARGE_PAIR_ROWS) -> DataFrame:
    """The code lists of each daily file and URL.

    A pair of up to ``large`` rows is dealt with by one task; the tokens of larger ones are
    folded by many.
    """
    sizes = (ranking.with_file_date(events.where(F.col("source_url").isNotNull()))
             .groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("_n")))
    usual_pairs, large_pairs = sizes.where(F.col("_n") <= large), sizes.where(F.col("_n") > large)
    few = F.broadcast(large_pairs)  # at most one pair for every ``large`` rows
    usual = codes.code_arrays(_file_tokens(events, unwanted=few), FILE_KEYS)
    others = codes.code_arrays(_file_tokens(events, wanted=few), FILE_KEYS)
    # the pairs are hashed, as they take less room than their lists
    lists = usual_pairs.hint("shuffle_hash").join(usual, FILE_KEYS, "left").unionByName(large_pairs.join(others, FILE_KEYS, "left"))
    return lists.select(*FILE_KEYS, *[_empty_if_null(c) for c in DESCRIPTION_CODE_COLUMNS])


def described_articles_frame(events: DataFrame, dictionary: DataFrame,
                             fraction: float = ranking.TOP_FRACTION) -> DataFrame:
    """The decoded top fraction of every daily file.

    Ranking comes first: events of other stories go before their codes are
    cut into tokens.
    """
    top = ranking.top_fraction_per_file(ranking.url_means_per_file(events), fraction)
    kept = _file_tokens(events, top)
    arrays = codes.code_arrays(kept, FILE_KEYS)
    desc = codes.descriptions(kept, FILE_KEYS, dictionary)
    return (top.join(arrays, FILE_KEYS, "left").join(desc, FILE_KEYS, "left")
            .select(*FILE_KEYS, _empty_if_null("actor1_code"), _empty_if_null("event_code"),
                    "avg_num_sources", "avg_tone", "avg_num_mentions",
                    F.coalesce(F.col("description"), F.lit("")).alias("description"), "importance"))


def described_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decoded top 15 percent of every daily file, exported as CSV with its file date."""
    result = described_articles_frame(news_events(spark, data_dir), _dictionary(spark, data_dir))
    base = out_dir or run_dir(spark, "described_articles")
    table = f"{base}/described_articles"
    sinks.overwrite_table(result, table)
    stored = spark.read.parquet(table)
    sinks.export_csv(stored, f"{base}/described_articles_csv")
    return stored


def top_stories_described(spark: SparkSession, data_dir: str, start_day: int = 20240715,
                          end_day: int = 20240805, k: int = ranking.CANDIDATES, gold_dir: str | None = None) -> DataFrame:
    """The top stories of a day range with a readable description of their actors and events.

    With ``gold_dir`` the stories are read from the gold table stored there.
    """
    events = news_events(spark, data_dir)
    stories = ranking.top_stories(gold_of(spark, data_dir, gold_dir), start_day, end_day, k)
    keys = ["source_url", "day"]
    # At most k stories: a bounded side, broadcast to pick their events.
    picked = F.broadcast(stories.select(F.col("source_url").alias("_u"), F.col("day").alias("_d")))
    rows = events.join(picked, events["source_url"].eqNullSafe(picked["_u"]) & (events["day"] == picked["_d"]),
                       "left_semi")
    tokens = codes.code_tokens(rows, keys, [F.substring("file_name", 1, 8), F.col("global_event_id"),
                                            F.col("file_name")])
    desc = codes.descriptions(tokens, keys, _dictionary(spark, data_dir))
    d = desc.select(F.col("source_url").alias("_u"), F.col("day").alias("_d"), "description")
    out = stories.join(d, stories["source_url"].eqNullSafe(d["_u"]) & (stories["day"] == d["_d"]), "left")
    return out.select("rank", "source_url", "day", "importance",
                      F.coalesce(F.col("description"), F.lit("")).alias("description"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the results above.
CODE_DICTIONARY_SQL = """
SELECT code, description FROM (
  SELECT code, description, row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) AS rn FROM code_entries)
WHERE rn = 1
"""

_DICTIONARY_CTE = "dict AS (" + CODE_DICTIONARY_SQL + ")"

DECODED_EVENT_CODES_SQL = """
WITH """ + _DICTIONARY_CTE + """,
codes AS (SELECT DISTINCT event_code AS code FROM news_events WHERE event_code IS NOT NULL)
SELECT c.code, CASE WHEN regexp_full_match(c.code, '[A-Za-z0-9]+') THEN coalesce(d.description, '') END AS decoded
FROM codes c LEFT JOIN dict d ON d.code = c.code
"""

DECODED_ACTOR_CODES_SQL = """
WITH """ + _DICTIONARY_CTE + """,
codes AS (
  SELECT DISTINCT code FROM (
    SELECT unnest([actor1_code, actor1_known_group_code, actor1_type1_code,
                   actor2_code, actor2_known_group_code, actor2_type1_code]) AS code FROM news_events)
  WHERE code IS NOT NULL),
chunks AS (
  SELECT code, i, substr(code, 3 * i + 1, 3) AS chunk
  FROM codes, range(0, CAST(length(code) / 3 AS BIGINT)) t(i)
  WHERE length(code) % 3 = 0),
looked AS (
  SELECT c.code, c.i, coalesce(d.description, '') AS txt FROM chunks c LEFT JOIN dict d ON d.code = c.chunk)
SELECT codes.code,
       CASE WHEN length(codes.code) % 3 = 0
            THEN coalesce((SELECT string_agg(txt, ' ' ORDER BY i) FROM looked WHERE looked.code = codes.code), '')
       END AS decoded
FROM codes
"""
