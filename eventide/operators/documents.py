"""Document text prepared for topic modelling: cleaned text and its tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import clean_text


def tokens_of_clean(cleaned: Column) -> Column:
    """Non-empty tokens of cleaned text (single spaces only); null stays null."""
    return F.filter(F.split(cleaned, " "), lambda t: t != F.lit(""))


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    return docs.select(key, clean_text(F.col(text)).alias("cleaned"))


def tokenize_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    return docs.select(key, tokens_of_clean(clean_text(F.col(text))).alias("tokens"))
