"""Near-duplicates by one-permutation MinHash, confirmed on whole shingle sets.

Every document is a set of word shingles.  One hash of each shingle serves both
to deal it into one of many bins and to order it there; the least of a bin is one
of the document's minima.  An empty bin borrows the minimum of a filled one,
chosen by an order of bins of its own, so that two documents agree in any bin as
often as their sets overlap.  Minima are joined into bands, and documents with an
equal band lie in one bucket.

Buckets are never turned into pairs.  Each names one centre, the member that
shares most buckets with others, and only edges to the centre are compared.  What
a centre leaves apart is compared in tiles by tasks that hold the sets, and each
tile reports what hangs together as stars.  So all links between documents that
share a bucket count, while rows sent stay in proportion to the documents.

Documents with equal sets are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import smallest_reachable
from eventide.llm.words import MULTIPLIERS, scrambled, span_hashes
from eventide.session import materialize

#: With 60 bands of 6 minima, two sets that overlap by 0.8 share none in one of 80 million cases.
BANDS, ROWS = 60, 6
TILE_SHINGLES = 1 << 20


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words of a whole text as 64-bit hashes, in order.

    A-Z count as lower case.  Fewer words are one shingle; no words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ordered = np.sort(span_hashes(words, min(width, len(words))))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


@cache
def _orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """For every bin, all bins in a random order, and the place of each bin in that order."""
    draws = scrambled(np.arange(1, bins * bins + 1, dtype=np.uint64) * np.uint64(MULTIPLIERS[0])).reshape(bins, bins)
    order = draws.argsort(1)
    return order.astype(np.int16), order.argsort(1).astype(np.int16)


@cache
def _edges(bins: int) -> np.ndarray:
    return np.array([(i << 64) // bins for i in range(bins)], dtype=np.uint64)


def minima(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The least shingle of every bin of a set that is not empty; ``shingles`` are distinct and in order.

    An empty bin borrows from the filled bin that comes first in its own order.
    """
    first = np.searchsorted(shingles, _edges(bins))
    filled = first < np.append(first[1:], len(shingles))
    empty, lent = np.flatnonzero(~filled), np.flatnonzero(filled)
    order, place = _orders(bins)
    if len(lent) * 4 > bins:  # most find a filled bin among the first few
        tried = order[empty, :8]
        full = filled[tried]
        first[empty] = first[tried[np.arange(len(empty)), full.argmax(1)]]
        empty = empty[~full.any(1)]
    if len(empty):
        first[empty] = first[lent[place[np.ix_(empty, lent)].argmin(1)]]
    return shingles[first]


def band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band for each row of minima; equal bands at different places have different keys."""
    rows = least.reshape(len(least), bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows.shape[2]):
        keys = scrambled(keys * np.uint64(MULTIPLIERS[1]) + rows[:, :, i])
    return keys


def _measured(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: a row number, its set's size and 128-bit digest, and its band keys."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.uint64)
            least = np.zeros((len(batch), bands * rows), np.uint64)
            for i, text in enumerate(batch["_text"]):
                found = shingle_set(text.as_py(), width)
                if len(found):
                    sizes[i], digests[i], least[i] = len(found), (found.sum(), scrambled(found).sum()), minima(found, bands * rows)
            keys = pa.array(band_keys(least, bands).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_text1"], batch["_text2"], pa.array(sizes), pa.array(digests[:, 0].view(np.int64)),
                 pa.array(digests[:, 1].view(np.int64)), pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), keys)],
                ["_id", "_text1", "_text2", "n_shingles", "_set1", "_set2", "_bands"])

    kind = docs.schema["_id"].dataType.simpleString()
    return (docs.mapInArrow(measure, f"_id {kind}, _text1 long, _text2 long, n_shingles long, _set1 long, _set2 long, _bands array<long>")
            .withColumn("_row", F.monotonically_increasing_id()))


def _stars(nodes: DataFrame) -> DataFrame:
    """Edges (node, centre) from each member of a bucket to the bucket's centre, each once."""
    dealt = nodes.select("node", F.explode("_bands").alias("key"))
    shared = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    dealt = materialize(dealt.join(shared, "key"))
    weights = dealt.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = (dealt.join(weights, "node").groupBy("key")
               .agg(F.max(F.struct("weight", (-F.col("node")).alias("last"))).alias("most"))
               .select("key", (-F.col("most.last")).alias("centre")))
    return dealt.join(centres, "key").select("node", "centre").distinct()


def _sets_of(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The shingles of every node, made anew from one text that has them."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), width).view(np.int64) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.join(nodes.select("node", "_text1", "_text2"), ["_text1", "_text2"]).select("node", "_text")
    return texts.groupBy("node").agg(F.first("_text").alias("_text")).mapInArrow(shingles, "node long, shingles array<long>")


def tile_links(sets: list[np.ndarray], group: np.ndarray, apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of a tile that join different groups.

    Only sets marked ``apart`` look for partners, among all others.  Two sets
    link if 100 times their intersection is at least ``percent`` times their union.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ordered = sizes[order]
    known, place = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begins = np.cumsum(ordered) - ordered
    ends = begins + ordered
    group, marked, links = group[order], np.zeros(len(known), np.int64), []
    for i in np.flatnonzero(apart[order]):
        low = np.searchsorted(ordered * 100, ordered[i] * percent, side="left")  # others differ too much in size
        high = np.searchsorted(ordered * percent, ordered[i] * 100, side="right")
        if (group[low:high] == group[i]).all():
            continue
        own = place[begins[i]:ends[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[place[begins[low]:ends[high - 1]]], begins[low:high] - begins[low])
        marked[own] = 0
        near = 100 * both >= percent * (ordered[low:high] + ordered[i] - both)
        for j in low + np.flatnonzero(near & (group[low:high] != group[i])):
            if group[j] != group[i]:
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _links_in_tiles(stars: DataFrame, sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Links among the members of each star that its centre left apart, or between these and the others.

    ``stars`` has centre, node, its group so far and ``apart``.  A star's members
    are cut into slices and those apart into blocks; a tile is a slice with a block.
    """
    sized = stars.join(sets.select("node", F.size("shingles").alias("n")), "node")
    cuts = (sized.groupBy("centre")
            .agg(F.ceil(F.sum("n") / tile_shingles).alias("slices"),
                 F.ceil(F.sum(F.when(F.col("apart"), F.col("n"))) / tile_shingles).alias("blocks"))
            .where("blocks > 0"))
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    place = sized.join(cuts, "centre").withColumn("own", F.xxhash64("node"))
    members = place.select("centre", "node", "group", F.lit(False).alias("apart"),
                           F.pmod("own", F.col("slices")).alias("slice"), F.explode(up_to(F.col("blocks"))).alias("block"))
    seekers = place.where("apart").select("centre", "node", "group", "apart", F.explode(up_to(F.col("slices"))).alias("slice"),
                                          F.pmod("own", F.col("blocks")).alias("block"))
    tiles = (members.unionByName(seekers).groupBy("centre", "slice", "block", "node", "group").agg(F.max("apart").alias("apart"))
             .select(F.xxhash64("centre", "slice", "block").alias("tile"), "node", "group", "apart"))

    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        found = tile_links([np.asarray(s.values).view(np.uint64) for s in rows["shingles"]], rows["group"].to_numpy().copy(),
                           rows["apart"].to_numpy(), percent)
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return tiles.join(sets, "node").groupBy("tile").applyInArrow(compare, "a long, b long")


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the smallest node each one reaches, itself if it has no link."""
    return (nodes.join(groups.select(F.col("node").alias("_node"), "component"), F.col("node") == F.col("_node"), "left")
            .withColumn("group", F.coalesce("component", "node")).drop("_node", "component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    bands: int = BANDS, rows: int = ROWS, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents link if the shingles they share are at least ``percent`` of all that
    either has.  ``component_id`` is the smallest id reachable over links, and a
    document is kept if that is its own.  Texts without words, null or empty, have
    no shingles, link with nothing and stay.  Rows are told apart, so a repeated id
    is several documents; a row without an id takes its component from the others,
    has none if all lack one, and is kept only then.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text1"),
                        F.xxhash64(F.lit(1), text_col).alias("_text2"), F.col(text_col).alias("_text"))
    prints = materialize(_measured(texts, width, bands, rows))
    nodes = (prints.where("n_shingles > 0").groupBy("_set1", "_set2", "n_shingles")
             .agg(F.min(F.struct("_row", "_text1", "_text2", "_bands")).alias("one"))
             .select("_set1", "_set2", F.col("one._row").alias("node"), "one._text1", "one._text2", "one._bands"))
    stars = materialize(_stars(nodes))
    met = stars.select("node").union(stars.select("centre")).distinct()
    named = prints.select(F.col("_row").alias("node"), "_text1", "_text2").join(met, "node")
    sets = materialize(_sets_of(named, texts, width))

    ours, theirs = sets.select("node", F.col("shingles").alias("ours")), sets.select(F.col("node").alias("centre"), F.col("shingles").alias("theirs"))
    both, total = F.size(F.array_intersect("ours", "theirs")), F.size("ours") + F.size("theirs")
    links = materialize(stars.where("node <> centre").join(ours, "node").join(theirs, "centre")
                        .where((F.least(F.size("ours"), F.size("theirs")) * 100 >= F.greatest(F.size("ours"), F.size("theirs")) * percent)
                               & (100 * both >= percent * (total - both)))
                        .select(F.col("node").alias("a"), F.col("centre").alias("b")))
    groups = _grouped(stars, smallest_reachable(links))
    middle = groups.where("node = centre").select("centre", F.col("group").alias("middle"))
    left = materialize(groups.join(middle, "centre").withColumn("apart", F.col("group") != F.col("middle")).drop("middle"))
    more = _links_in_tiles(left, sets, percent, tile_shingles)

    reached = _grouped(nodes.select("_set1", "_set2", "node"), smallest_reachable(links.unionByName(more)))
    named = prints.join(reached.drop("node"), ["_set1", "_set2"], "left").withColumn("group", F.coalesce("group", "_row"))
    least = named.groupBy("group").agg(F.min("_id").alias("component_id"))
    return (named.join(least, "group")
            .select(F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept")))
