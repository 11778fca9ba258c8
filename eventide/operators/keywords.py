"""A stored keyword index of the fetched articles, and ranked searches in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.html import main_text_of, title_of
from eventide.operators import articles
from eventide.session import materialize
from eventide.sources import sinks

SHELVES = 64
POSTINGS = "word string, url string, n int, length int, shelf int"
# How fast further occurrences of a word stop to count, and how much long articles are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def _shelf(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def store_index(pages: DataFrame, path: str) -> None:
    """Index the latest good page of every URL by the words of its title and text.

    Postings are stored by shelf, so a search reads only the shelves of its words.
    The articles are written last and mark the index as complete.
    """
    latest = articles.latest_successful_pages(pages).select("url", title_of(F.col("html")).alias("title"), main_text_of(F.col("html")).alias("text"))
    words = materialize(latest.select("url", "title", words_of(F.concat_ws(" ", "title", "text")).alias("words"))
                        .withColumn("length", F.size("words")).where("length > 0"))
    postings = (words.select("url", "length", F.explode("words").alias("word")).groupBy("word", "url", "length")
                .agg(F.count(F.lit(1)).cast("int").alias("n")).select("word", "url", "n", "length", _shelf("word").alias("shelf")))
    sinks.overwrite_table(sinks.laid_out_for(postings, ["shelf"], "url"), f"{path}/postings", ["shelf"])
    sinks.overwrite_table(words.select("url", "title", "length"), f"{path}/articles")


def best_articles(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """(search, rank, url, title, score): the k articles that match each search best, from the stored index.

    A rare word counts more than a common one, and an article's length is held
    against it.  Case, punctuation and order of a search's words don't matter.
    """
    asked = (spark.createDataFrame([(s,) for s in sorted(set(searches))], "search string")
             .select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")))
    shelves = [r.shelf for r in asked.select(_shelf("word").alias("shelf")).distinct().collect()]
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(F.col("shelf").isin(shelves))
    found = postings.join(asked.select("word").distinct(), "word")
    indexed = spark.read.schema("url string, title string, length int").parquet(f"{path}/articles")
    size = indexed.agg(
        F.struct(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("length"))).scalar()
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (size["articles"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    dampened = F.col("n") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / size["length"]
    scored = (found.join(holders, "word").join(asked, "word").groupBy("search", "url")
              .agg(F.sum(rarity * (1 + SATURATION) * F.col("n") / dampened).alias("score")))
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "url"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= k).join(indexed, "url")
            .select("search", "rank", "url", "title", "score"))
