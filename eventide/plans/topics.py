"""Topic-model jobs over a data folder: term counts, fitting, and labelling stories."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.dates import to_date
from eventide.operators import codes as code_ops
from eventide.operators import topics
from eventide.plans.codes import FILE_KEYS, described_articles_frame
from eventide.session import materialize, run_dir
from eventide.sources import sinks
from eventide.sources.tables import news_events, read_table


def _described_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every described story, stored: vocabulary, model and labels all read them."""
    described = described_articles_frame(news_events(spark, data_dir),
                                         code_ops.code_dictionary(read_table(spark, data_dir, "code_entries")))
    return materialize(topics.tokenized(described, FILE_KEYS))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of every described story's cleaned description over the learned vocabulary."""
    tokens = _described_tokens(spark, data_dir)
    vocab = topics.vocabulary_frame(spark, topics.vocabulary(tokens))
    return topics.term_counts(tokens, FILE_KEYS, vocab)


WORDS_SCHEMA = "topic int, rank int, word string, weight double"


def _fit_and_save(spark: SparkSession, tokens: DataFrame, model_dir: str) -> tuple[PipelineModel | None, DataFrame]:
    """Fit and save the model and its topic words; no model when the documents hold no term."""
    vocab_list = topics.vocabulary(tokens)
    if not vocab_list:
        sinks.overwrite_table(spark.createDataFrame([], WORDS_SCHEMA), f"{model_dir}/topic_words")
        return None, spark.createDataFrame([], WORDS_SCHEMA)
    model = topics.fit(tokens, FILE_KEYS, vocab_list)
    model.write().overwrite().save(f"{model_dir}/pipeline")
    words = topics.top_words(model, topics.vocabulary_frame(spark, vocab_list))
    sinks.overwrite_table(words, f"{model_dir}/topic_words")
    return model, spark.read.parquet(f"{model_dir}/topic_words")


def fit_topics(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit a three-topic model to the cleaned descriptions; each topic's five heaviest words.

    The fitted vocabulary and model are saved under ``model_dir``.
    """
    base = model_dir or run_dir(spark, "topics")
    _, words = _fit_and_save(spark, _described_tokens(spark, data_dir), base)
    return words.select("topic", "rank", "word", "weight")


def topic_assignments(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every described story with its topic mixture, most likely topic and that topic's words."""
    base = model_dir or run_dir(spark, "topics")
    tokens = _described_tokens(spark, data_dir)
    model, words = _fit_and_save(spark, tokens, base)
    return topics.assign(model, tokens, FILE_KEYS, words)


def story_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic mixture and most likely topic of every described story; no topic without words."""
    stories = read_table(spark, data_dir, "story_descriptions")
    tokens = materialize(topics.tokenized(stories.fillna("", ["description"]), ["story_id"]))
    vocab = topics.vocabulary(tokens)
    model = topics.fit_best(tokens.where(F.size("tokens") > 0), ["story_id"], vocab) if vocab else None
    words = spark.createDataFrame([], WORDS_SCHEMA)  # the words of the topics are not asked for
    return topics.assign(model, tokens, ["story_id"], words).select("story_id", "topic_distribution", "most_likely_topic")


def assign_new_documents(spark: SparkSession, data_dir: str, cutoff: date | str = "2024-06-30",
                         model_dir: str | None = None) -> DataFrame:
    """Label stories of files after ``cutoff`` with topics learned on files up to it.

    The vocabulary and model are fitted once, saved, and reloaded from disk to
    score the later stories; unseen terms are ignored.
    """
    base = model_dir or run_dir(spark, "topics")
    cut = F.lit(to_date(cutoff))
    tokens = _described_tokens(spark, data_dir)
    model, _ = _fit_and_save(spark, tokens.where(F.col("file_date") <= cut), base)
    saved = PipelineModel.load(f"{base}/pipeline") if model is not None else None
    words = spark.read.schema(WORDS_SCHEMA).parquet(f"{base}/topic_words")
    labelled = topics.assign(saved, tokens.where(F.col("file_date") > cut), FILE_KEYS, words)
    return labelled.select(*FILE_KEYS, "most_likely_topic", "topic_words")
