"""Topic modelling of described stories with Spark ML (CountVectorizer + LDA).

The vocabulary is counted on the cluster and ordered by total count, then
term, so term indices (and with a fixed seed and partitioning, the fitted
model) do not depend on task timing.  The fitted vocabulary and model are
saved together as a PipelineModel and reloaded to label later documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.documents import tokens_of_clean
from eventide.functions.text import clean_text
from eventide.session import materialize

TOPICS = 3
ITERATIONS = 10
WORDS_PER_TOPIC = 5
VOCABULARY_CAP = 262_144
SEED = 7


def tokenized(docs: DataFrame, keys: Sequence[str], text_col: str = "description") -> DataFrame:
    """(keys, tokens) of each document's cleaned text."""
    return docs.select(*keys, tokens_of_clean(clean_text(F.col(text_col))).alias("tokens"))


def vocabulary(tokens: DataFrame, cap: int = VOCABULARY_CAP) -> list[str]:
    """Terms by total count (then term), at most ``cap`` of them (the model holds them)."""
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").count()
    return [r["term"] for r in counts.orderBy(F.col("count").desc(), F.col("term")).limit(cap).collect()]


def term_counts(tokens: DataFrame, keys: Sequence[str], vocab: DataFrame) -> DataFrame:
    """(keys, term, n): occurrences of each vocabulary term in each document."""
    words = tokens.select(*keys, F.explode("tokens").alias("term")).join(vocab.select("term"), "term", "left_semi")
    return words.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_frame(spark, vocab: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(vocab)), "index int, term string")


def fit(tokens: DataFrame, keys: Sequence[str], vocab: list[str], k: int = TOPICS,
        iterations: int = ITERATIONS, seed: int = SEED, partitions: int | None = None,
        subsampling_rate: float = 0.05) -> PipelineModel:
    """Fit vocabulary counts and LDA as one PipelineModel.

    The documents are hash-partitioned by key and sorted inside each
    partition, so the optimiser's sampling sees the same rows in the same
    order on every run; they are checkpointed because every iteration
    rescans them.
    """
    spark = tokens.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    docs = materialize(cv.transform(tokens.repartition(n, *keys).sortWithinPartitions(*keys)))
    lda = LDA(k=k, maxIter=iterations, seed=seed, featuresCol="features", subsamplingRate=subsampling_rate,
              topicDistributionCol="topic_distribution").fit(docs)
    return PipelineModel(stages=[cv, lda])


def fit_best(tokens: DataFrame, keys: Sequence[str], vocab: list[str], k: int = TOPICS, iterations: int = 40,
             seeds: Sequence[int] = (7, 8, 9)) -> PipelineModel:
    """The likeliest of several models that start from different seeds.

    A single start can end with two themes in one topic; which one did is told
    by the likelihood, without any labels.  Each step reads half the documents.
    """
    fitted = [fit(tokens, keys, vocab, k, iterations, seed, subsampling_rate=0.5) for seed in seeds]
    docs = materialize(fitted[0].stages[0].transform(tokens))
    return max(fitted, key=lambda model: model.stages[-1].logLikelihood(docs))


def top_words(model: PipelineModel, vocab: DataFrame, words: int = WORDS_PER_TOPIC) -> DataFrame:
    """(topic, rank, word, weight): each topic's heaviest terms, rank 1 first."""
    described = model.stages[-1].describeTopics(words)
    long = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_r", "_t"))
    return (long.join(vocab, long["_t.termIndices"] == vocab["index"])
            .select(F.col("topic").cast("int").alias("topic"), (F.col("_r") + 1).cast("int").alias("rank"),
                    F.col("term").alias("word"), F.col("_t.termWeights").alias("weight")))


def topic_word_lists(words: DataFrame) -> DataFrame:
    """(topic, topic_words): the words of each topic in rank order, space-separated."""
    return words.groupBy("topic").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda s: s["word"]), " ").alias("topic_words"))


def assign(model: PipelineModel | None, tokens: DataFrame, keys: Sequence[str], words: DataFrame,
           k: int = TOPICS) -> DataFrame:
    """(keys, topic_distribution, most_likely_topic, topic_words) for every document.

    A document with no vocabulary term gets the uniform mixture (the prior's
    mean) and a null topic; without a model (an empty vocabulary) so does
    every document.
    """
    if model is None:
        return tokens.select(*keys, F.array_repeat(F.lit(1.0 / k), k).alias("topic_distribution"),
                             F.lit(None).cast("int").alias("most_likely_topic"),
                             F.lit(None).cast("string").alias("topic_words"))
    scored = model.transform(tokens)
    dist = vector_to_array("topic_distribution")
    known = F.size(F.filter(vector_to_array("features"), lambda v: v > 0)) > 0
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    out = scored.select(*keys, known.alias("_known"), dist.alias("_d"))
    out = out.select(*keys, F.when(F.col("_known"), F.col("_d")).otherwise(uniform).alias("topic_distribution"),
                     F.when(F.col("_known"), F.array_position("_d", F.array_max("_d")) - 1)
                     .cast("int").alias("most_likely_topic"))
    lists = topic_word_lists(words).withColumnRenamed("topic", "most_likely_topic")
    return out.join(lists, "most_likely_topic", "left").select(*keys, "topic_distribution", "most_likely_topic",
                                                              "topic_words")
