"""SimHash near-duplicates by exact comparison of fingerprints in tiles.

Two 64-bit fingerprints that differ in at most r bits agree on one of r + 1
stretches of bits, so fingerprints are laid out in tiles by the value of each
stretch; a tile holds all that could link through it.  Within a tile, rows are
in order of their number of ones, and blocks whose numbers of ones differ by
more than r are skipped; the rest are compared by exclusive-or and bit counts.
A crowded stretch value is cut into several tiles, compared two by two.  A tile
reports each group that hangs together as a star, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import smallest_reachable
from eventide.session import materialize

SEED = 42
TILE_ROWS = 4096
BLOCK_ROWS = 256


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit SimHash of a whole text over shingles of ``width`` words, repeats included.

    A-Z count as lower case.  A text of fewer words is one shingle; without
    words the fingerprint is 0.  A bit is set if it is in over half the hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-width] + 1).tolist()]
    digest, hashed = xxhash.xxh64_intdigest, []
    hashed = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[at:at + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def fingerprinted(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (as a signed long) of every document."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in batch["_text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"_id": batch["_id"], "fingerprint": found})

    # ids travel as text: beside a null, pandas would round large numbers
    return (docs.select(F.col(id_col).cast("long").cast("string").alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(measure, "_id string, fingerprint long")
            .select(F.col("_id").cast("long").alias(id_col), "fingerprint"))


def tile_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a tile which hang together, as stars: centre and member numbers."""
    if len(values) <= 16:  # one small block, mostly without any link
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        if near.sum() == len(values):
            return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(np.bitwise_count(values), kind="stable")
    ordered = values[order]
    ones = np.bitwise_count(ordered).astype(np.int64)
    group = np.arange(len(values))
    for a in range(0, len(values), BLOCK_ROWS):
        rows = slice(a, min(a + BLOCK_ROWS, len(values)))
        last = np.searchsorted(ones, ones[rows.stop - 1] + radius, side="right")
        for b in range(a, last, BLOCK_ROWS):  # blocks beyond differ by more ones than the radius
            columns = slice(b, min(b + BLOCK_ROWS, last))
            near = np.bitwise_count(ordered[rows, None] ^ ordered[None, columns]) <= radius
            near &= group[rows, None] != group[None, columns]
            for i in np.flatnonzero(near.any(1)):
                met = np.unique(np.append(group[columns][near[i]], group[a + i]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
    members = np.flatnonzero(group != np.arange(len(values)))
    return order[group[members]], order[members]


def linked_fingerprints(values: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Stars (columns a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    stretches = [F.struct(F.lit(i).alias("stretch"),
                          F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).alias("value"))
                 for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    dealt = values.select("fingerprint", F.inline(F.array(*stretches)))
    sizes = dealt.groupBy("stretch", "value").count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / tile_rows))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiles = (dealt.join(sizes, ["stretch", "value"])
             .withColumn("own", own).withColumn("other", others)
             .select("fingerprint", "stretch", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    # most tiles are small, so a task gets many of them at once
    shares = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-values.count() // tile_rows))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tile", kind="stable")
        found, tile = rows["fingerprint"].to_numpy(), rows["tile"].to_numpy()
        edges = np.flatnonzero(np.diff(tile)) + 1
        stars = []
        for first, last in zip([0, *edges], [*edges, len(tile)]):
            if last - first > 1:
                a, b = tile_links(found[first:last].view(np.uint64), radius)
                if len(a):
                    stars.append((found[first + a], found[first + b]))
        return pd.DataFrame({"a": np.concatenate([a for a, _ in stars]) if stars else np.empty(0, np.int64),
                             "b": np.concatenate([b for _, b in stars]) if stars else np.empty(0, np.int64)})

    tile = F.xxhash64("stretch", "value", "low", "high")  # two tiles under one number are compared as one
    return (tiles.select("fingerprint", tile.alias("tile")).withColumn("share", F.pmod("tile", F.lit(shares)))
            .groupBy("share").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint 0 and link like any other.  A row without an id takes
    its component from the others, and none if all lack an id.
    """
    prints = materialize(fingerprinted(docs, width, id_col, text_col))
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    stars = linked_fingerprints(first.select("fingerprint"), radius)
    groups = smallest_reachable(stars)
    lowest = (first.join(groups, F.col("fingerprint") == F.col("node"))
              .groupBy("component").agg(F.min("first").alias("least")))
    moved = groups.join(lowest, "component").select(F.col("node").alias("_node"), "least")
    named = (first.join(moved, F.col("fingerprint") == F.col("_node"), "left")
             .select(F.col("fingerprint").alias("_print"), F.coalesce("least", "first").alias("component_id")))
    return (prints.join(named, F.col("fingerprint") == F.col("_print"))
            .select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id, null coming last.

    Rows are told apart by id and text, so different texts under one id are
    judged each on its own.
    """
    row = F.xxhash64(id_col, text_col)
    texts = docs.select(row.alias("_row"), F.col(text_col).alias("_text"))
    groups = near_duplicates(texts, width, radius, "_row", "_text").select("_row", "component_id").distinct()
    ids = docs.select(row.alias("_row"), F.col(id_col).alias("_id")).distinct()
    first = F.min(F.struct(F.col("_id").isNull().alias("last"), "_id", "_row"))
    chosen = ids.join(groups, "_row").groupBy("component_id").agg(first["_row"].alias("_row")).select("_row")
    whole = docs.select(F.struct("*").alias("_doc"), row.alias("_row"))
    return whole.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select("_doc.*")
