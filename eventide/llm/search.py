"""Ranked lexical search with max-sketches: bounds for all documents, exact scores for few.

A term's impact on a document is what it adds to a score each time a query names
it.  Terms are hashed to coordinates, and a document's sketch holds the largest
impact at each.  A query looks its terms up in the sketch, and the sum is at least
the document's score.  Documents are scored exactly in descending order of their
bounds, until no bound left can reach the worst of the best found.

Queries are answered in blocks of a bounded number of terms, each block against
all documents.  A term that no query of the block names cannot add to a score, so
documents are first cut down to the block's terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

COORDINATES = 1024
BLOCK_TERMS = 500_000
BATCH_DOCS = 1024
SCALE = 1_000_000_000
FOUND = "number long, _id long, score long"
#: ASCII letters and digits and all bytes beyond ASCII stay, A-Z in lower case; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Queries:
    """A block of queries: its terms in order, and each query's terms as numbers, repeats included."""

    def __init__(self, texts: list[str | None]):
        split = [terms(t) for t in texts]
        self.number = {t: i for i, t in enumerate(sorted({t for words in split for t in words}))}
        self.terms = [np.array([self.number[t] for t in words], dtype=np.int64) for words in split]
        self.coordinate = np.array([crc32(t) % COORDINATES for t in self.number], dtype=np.int64)

    def lookups(self) -> np.ndarray:
        """How often each query (columns) looks up each coordinate (rows)."""
        return np.stack([np.bincount(self.coordinate[q], minlength=COORDINATES) for q in self.terms], 1).astype(float)


def term_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """Per document its ``length`` in terms, and the block's terms in it with their counts, in order of the terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.number.get
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch["_text"]:
                words = terms(text.as_py())
                found = np.array([i for i in map(number, words) if i is not None], dtype=np.int64)
                own, times = np.unique(found, return_counts=True)
                lengths.append(len(words))
                held.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                ["_id", "length", "terms", "counts"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"_id {kind}, length long, terms array<long>, counts array<long>")


def weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """The weight of terms that so many of all documents hold, in thousandths."""
    return np.array([floor(1000 * log((2.0 * n_docs + 2) / (2.0 * n + 1))) for n in holders.tolist()], dtype=np.int64)


class Sketches:
    """Impacts and max-sketches of a batch of documents."""

    def __init__(self, lengths: np.ndarray, held: pa.ListArray, counts: pa.ListArray, coordinate: np.ndarray,
                 weight: np.ndarray, n_docs: int, n_terms: int):
        sizes = held.value_lengths().to_numpy(zero_copy_only=False)
        doc, term, times = np.repeat(np.arange(len(sizes)), sizes), held.flatten().to_numpy(), counts.flatten().to_numpy()
        norm = 75 + 25 * lengths * n_docs // max(1, n_terms)
        self.impact = weight[term] * (SCALE * times // (1000 * times + 12 * norm[doc]))
        self.key = doc * len(weight) + term  # in order, as terms are
        self.width = len(weight)
        self.sketch = np.zeros((len(sizes), COORDINATES))
        np.maximum.at(self.sketch, (doc, coordinate[term]), self.impact)

    def bounds(self, looked: np.ndarray) -> np.ndarray:
        """At least the score of every document (rows) for every query (columns); exact in doubles below 2**53."""
        return self.sketch @ looked

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for one query."""
        wanted = docs[:, None] * self.width + query[None, :]
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return np.where(self.key[at] == wanted, self.impact[at], 0).sum(1)


def best_of_batch(batch: Sketches, ids: np.ndarray, queries: Queries, looked: np.ndarray, best: list[list[tuple[int, int]]],
                  k: int) -> None:
    """Bring ``best`` up to date: per query the k best (-score, id) so far, in order."""
    if not len(batch.key):
        return
    bounds = batch.bounds(looked)
    for q in np.flatnonzero(bounds.max(0) > 0):
        least = -best[q][-1][0] if len(best[q]) == k else 1
        open_docs = np.flatnonzero(bounds[:, q] >= least)  # an equal score may still win by its id
        open_docs = open_docs[np.argsort(-bounds[open_docs, q], kind="stable")]
        for at in range(0, len(open_docs), k):
            part = open_docs[at:at + k]
            if bounds[part[0], q] < least:
                break
            found = batch.scores(part, queries.terms[q])
            best[q] = sorted(best[q] + [(-int(s), int(ids[d])) for s, d in zip(found, part) if s >= least])[:k]
            least = -best[q][-1][0] if len(best[q]) == k else 1


def _search_block(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The best k documents for each item of a block: item number, id and score, unranked and some to spare."""
    queries = Queries([text for _, text in items])
    counted = materialize(term_counts(docs, queries))
    n_docs, n_terms = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(queries.number), np.int64)  # one number per term of the block
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        holders[term] = n
    weight, numbers = weights(n_docs, holders), [number for number, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looked, best = queries.lookups(), [[] for _ in numbers]
        for whole in batches:
            for at in range(0, len(whole), BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                made = Sketches(batch["length"].to_numpy(), batch["terms"], batch["counts"], queries.coordinate, weight, n_docs, n_terms)
                best_of_batch(made, batch["_id"].to_numpy(), queries, looked, best, k)
        rows = [(n, i, -s) for n, found in zip(numbers, best) for s, i in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["number", "_id", "score"])

    return counted.where((F.size("terms") > 0) & F.col("_id").isNotNull()).mapInArrow(search, FOUND)


def _blocks(asked: DataFrame, block_terms: int) -> Iterator[list[tuple[int, str]]]:
    """Numbers and texts of the items in blocks of about so many terms; the driver holds one block at a time."""
    block, size = [], 0
    for row in asked.select("number", "text").toLocalIterator():
        block.append((row.number, row.text))
        size += len(terms(row.text))
        if size >= block_terms:
            yield block
            block, size = [], 0
    if size:
        yield block


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The first k rows per group by descending score and then id, as ``rank`` from 1."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The k highest-scoring documents for every item: its id, ``rank`` from 1, the document's id and ``score``.

    Only scores above 0 count; equal scores go by ascending id.  Equal items count
    once, and two texts under one item id are searched each on its own.  Null and
    empty texts hold no term: they find nothing and are never found.  Documents
    without an id count in all statistics but cannot be returned.  Ids are whole
    numbers; a repeated one is several documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    asked = materialize(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
                        .withColumn("number", F.monotonically_increasing_id()))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in _blocks(asked, block_terms):
        found = found.unionByName(_search_block(texts, block, k))
    # every task sends k rows an item; a first cut in parts keeps the last one small
    parts = _first(found.withColumn("part", F.spark_partition_id() % 64), ["number", "part"], k)
    return (_first(parts, ["number"], k).join(asked, "number")
            .select(F.col("item").alias(item_col), "rank", F.col("_id").alias(id_col), "score"))
