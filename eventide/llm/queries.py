"""Jobs over a data folder: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)``; the folder holds one Parquet table per
name: ``documents``, ``labels``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (boosted_rules, bpe, contamination, factor_machine, minhash, passages, runs, search, shard_tree,
                          simhash, url_rules, warc, wavelet)
from eventide.sources.tables import read_table

HOST_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
SHARDS = 40
END_ID = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids, by checksum, is held out of the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = factor_machine.fit_quality_classifier(docs, labels.where(~held_out))
    return (factor_machine.scored_documents(docs.select("doc_id", "text", "n_chars"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, changed in few words at most."""
    return contamination.contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    files = wavelet.write_token_files(read_table(spark, data_dir, "documents"), bpe.tokenizer_file(), END_ID)
    return wavelet.read_token_files(files, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by stated rules or else by rules mined from labelled documents."""
    pages = read_table(spark, data_dir, "pages")
    return url_rules.judged_urls(pages, HOST_RULES, url_rules.labelled_urls(pages, read_table(spark, data_dir, "labels")))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return (bpe.encoded_documents(docs)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    trees = boosted_rules.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return boosted_rules.judged_documents(docs.select("doc_id", "text"), trees).select("doc_id", "rules.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_tree.shard_of("doc_id", shard_tree.even_tree(SHARDS)).alias("shard"),
        shard_tree.shard_of("doc_id", shard_tree.even_tree(SHARDS + 1)).alias("grown_shard"))
    return (shard_tree.numbered_in_shards(sized, "shard", "doc_id")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and the digest of the rest."""
    return (passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives written from all pages hold for each page, read back by byte ranges."""
    pages = read_table(spark, data_dir, "pages")
    id_type = pages.schema["page_id"].dataType
    page = lambda name: F.nullif(F.substring(name, 10, 100), F.lit("")).cast(id_type)
    return (warc.read_archives(warc.write_archives(pages))
            .select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page(F.col("refers_to")).alias("refers_to")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of repeated words in every document, the run with most periods, and digests of all runs and of the rest."""
    more_periods = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    by_periods = F.array_sort("runs", lambda a, b: F.coalesce(F.nullif(F.signum(more_periods(a, b)), F.lit(0.0)),
                                                              F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
                                                              F.signum(a["period"] - b["period"])).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.without_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(by_periods, F.lit(0)).alias("most"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def near_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose shingles of four words are at least 80 percent shared."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)
