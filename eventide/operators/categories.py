"""Summaries and categories of articles without an outside model.

The summary is made of the article's own best sentences.  The category comes
from a naive Bayes classifier over the words of articles whose category is
known: it is fitted by counting articles per word and category, in one pass over the data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import clean_text, whitespace_tokens
from eventide.operators.articles import CATEGORIES
from eventide.operators.summarize import extractive_summary

# Words are hashed to this many cells, which also bounds the size of the classifier.
WORD_CELLS = 1 << 14
ARTICLE_SUMMARY_SENTENCES = 3


def _with_words(texts: DataFrame, text_col: str) -> DataFrame:
    """``texts`` with a vector ``_present`` of the words that each text holds, in lower case without punctuation.

    A word counts once per text, so that a few long articles don't outweigh the others.
    """
    bare = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}\s]+", "")
    hashing = HashingTF(inputCol="_words", outputCol="_present", numFeatures=WORD_CELLS, binary=True)
    return hashing.transform(texts.withColumn("_words", whitespace_tokens(bare))).drop("_words")


def fit_categories(labelled: DataFrame, text_col: str = "text", category_col: str = "category") -> NaiveBayesModel | None:
    """A classifier fitted on all rows with a known category; None if there are none."""
    number = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col(category_col)) - 1
    known = labelled.withColumn("_label", number.cast("double")).where("_label >= 0")
    if known.isEmpty():
        return None
    return NaiveBayes(featuresCol="_present", labelCol="_label").fit(_with_words(known, text_col).select("_label", "_present"))


def with_category(texts: DataFrame, model: NaiveBayesModel | None, text_col: str = "text",
                  category_col: str = "category") -> DataFrame:
    """``texts`` with the most likely category of each; null without a classifier."""
    if model is None:
        return texts.withColumn(category_col, F.lit(None).cast("string"))
    model = model.copy().setPredictionCol("_category").setRawPredictionCol("").setProbabilityCol("")
    return (model.transform(_with_words(texts, text_col)).withColumn(category_col, _named("_category"))
            .drop("_present", "_category"))


def _named(number: str) -> Column:
    return F.get(F.array(*map(F.lit, CATEGORIES)), F.col(number).cast("int"))


def classified_stories(stories: DataFrame, labelled: DataFrame, model_dir: str) -> DataFrame:
    """(story_id, category) of every described story, learned from some with a known category.

    ``stories`` has story_id and description, ``labelled`` also category.  The
    classifier is saved in ``model_dir`` for later stories.  A description without
    a word has no category.
    """
    cleaned = lambda rows: rows.withColumn("text", clean_text(F.col("description")))
    model = fit_categories(cleaned(labelled))
    if model is not None:
        model.write().overwrite().save(f"{model_dir}/categories")
        model = NaiveBayesModel.load(f"{model_dir}/categories")
    worded = F.coalesce(F.length("text") > 0, F.lit(False))
    return with_category(cleaned(stories), model).select("story_id", F.when(worded, F.col("category")).alias("category"))


def summarized_articles(articles: DataFrame, known: DataFrame, sentences: int = ARTICLE_SUMMARY_SENTENCES) -> DataFrame:
    """(page_id, url, summary, category, requested_at) for each article (page_id, url, text).

    ``known`` holds (url, category) of articles judged before; all of them teach
    the classifier.  Repeated rows of a page count once.
    """
    pages = articles.select("page_id", "url", "text").dropDuplicates(["page_id"])
    model = fit_categories(pages.join(known.select("url", "category"), "url"))
    summaries = extractive_summary(pages.select(F.col("page_id").alias("doc_id"), "text"), sentences)
    return (with_category(pages, model).join(summaries.withColumnRenamed("doc_id", "page_id"), "page_id")
            .select("page_id", "url", F.nullif("summary", F.lit("")).alias("summary"), "category",
                    F.current_timestamp().alias("requested_at")))
