"""A training corpus from raw documents, in five stages.

Each stage works on all that the one before kept.  ``run`` writes the result of
every stage to the folder the cluster shares and reads it back, so a run that
fails can go on from the last stage written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import boosted_rules, bpe, contamination, passages, simhash
from eventide.session import run_dir
from eventide.sources.tables import complete_attempt, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = boosted_rules.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return boosted_rules.judged_documents(docs, trees).where("rules.kept").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    return simhash.without_near_duplicates(docs.select(*COLUMNS), width=4, radius=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; a document left without words goes."""
    judged = passages.without_repeated_passages(docs, width=35, passed=COLUMNS[1:], as_spaced=True)
    cut = F.col("n_removed") > 0
    length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return (judged.where(~cut | (F.col("kept_text") != ""))
            .select("doc_id", F.when(cut, F.col("kept_text")).otherwise(F.col("text")).alias("text"), "lang", "source",
                    F.when(cut, length).otherwise(F.col("n_chars")).alias("n_chars")))


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.without_benchmark(docs.select(*COLUMNS), read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; the result has the token ids in place of the text."""
    return bpe.encoded_documents(docs).select("doc_id", "lang", "source", "n_chars", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark overlaps", benchmark_overlaps),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Pass the ``folder`` of a run that was stopped to go on after its last complete stage.
    """
    docs, folder = read_table(spark, data_dir, "documents"), folder or run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        if not complete_attempt(spark, path):
            stage(spark, docs, data_dir).write.parquet(f"{path}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(complete_attempt(spark, path))
    return docs
