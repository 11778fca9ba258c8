"""Removal of passages that repeat anywhere in a corpus.

A window is a run of ``width`` words of one document; every word inside a
window that also starts elsewhere goes.  Grouping all windows would move many
times the text, so a count-min sketch comes first:

1. Documents are dealt into chunks.  A chunk hashes its windows and sends each
   slice of the sketch the cells that it hits.
2. The slices add up the cells of all chunks.  A sum can only overestimate a
   window's count, so a window alone in its cell occurs once.  Each chunk
   hears which of its cells were hit twice or more.
3. Only windows in such cells are grouped exactly, by 128 bits of hash, again
   one list per chunk.  Each chunk hears which of them repeat.

Lists are sorted and distinct, so answers are single bits, and a passage that
millions of documents share counts once per chunk.  The sketch is one hash row
of 2**24 counters per slice; slices grow in number with the text, so its error
stays the same at any size, and no part of it is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.words import MULTIPLIERS, WordHashes, covered, scrambled, window_hashes

CELL_BITS = 24
SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
LIST_TYPE = "kind int, slice int, chunk int, items binary, twice binary"
ANSWER_TYPE = "kind int, slice int, chunk int, repeated binary"
SKETCH, EXACT = 0, 1


def words_of(text: pa.StringScalar) -> list[bytes]:
    return (text.as_py() or "").encode("utf-8", "replace").split()


class ChunkWindows:
    """The windows of a chunk of texts that do not cross from one text to the next.

    Words are hashed text by text and not kept.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int):
        hashes = WordHashes()
        found = [hashes.of(words_of(t)) for t in texts]
        self.sizes = np.array([len(own) for own in found], dtype=np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        ids = np.concatenate(found) if found else np.empty(0, np.uint64)
        room = np.repeat(self.firsts + self.sizes, self.sizes) - np.arange(len(ids))  # words left in the text
        self.starts = np.flatnonzero(room >= width)
        self.first = window_hashes(ids, width, MULTIPLIERS[0])[self.starts]
        self.second = window_hashes(scrambled(ids), width, MULTIPLIERS[1])[self.starts]

    def cells(self, slices: int) -> np.ndarray:
        """The (slice, cell) number of each window."""
        return (self.first >> np.uint64(64 - CELL_BITS)) | (self.first % np.uint64(slices) << np.uint64(CELL_BITS))


def _lists(kind: int, chunk: int, slices: np.ndarray, items: np.ndarray, twice: np.ndarray) -> pa.Table:
    """One row per slice with its items (rows of bytes, in order) and their marks as bits."""
    edges = np.flatnonzero(np.diff(slices, prepend=-1, append=-1))
    parts = [(int(slices[a]), items[a:b].tobytes(), np.packbits(twice[a:b]).tobytes())
             for a, b in zip(edges[:-1], edges[1:])] if len(slices) else []
    return pa.table({"kind": pa.array([kind] * len(parts), pa.int32()), "slice": pa.array([p[0] for p in parts], pa.int32()),
                     "chunk": pa.array([chunk] * len(parts), pa.int32()), "items": pa.array([p[1] for p in parts], pa.binary()),
                     "twice": pa.array([p[2] for p in parts], pa.binary())})


def _marks(answers: pa.Table, kind: int, counts: np.ndarray) -> np.ndarray:
    """The answers of one kind as one array; ``counts`` holds the items of each slice asked, in order."""
    rows = sorted((r["slice"], r["repeated"]) for r in answers.to_pylist() if r["kind"] == kind)
    return np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                           for (_, bits), n in zip(rows, counts, strict=True)] or [np.empty(0, bool)])


def _per_slice(slices: np.ndarray) -> np.ndarray:
    return np.unique(slices, return_counts=True)[1]


def _suspects(windows: ChunkWindows, answers: pa.Table, slices: int):
    """Windows in cells hit twice or more: their numbers, distinct keys in order, marks, places and slices."""
    found, place = np.unique(windows.cells(slices), return_inverse=True)
    repeated = _marks(answers, SKETCH, _per_slice(found >> np.uint64(CELL_BITS)))
    chosen = np.flatnonzero(repeated[place]) if len(place) else np.empty(0, np.int64)
    first, second = windows.first[chosen], windows.second[chosen]
    part = first % np.uint64(slices)
    order = np.lexsort((second, first, part))
    first, second, part = first[order], second[order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    group = np.cumsum(new) - 1
    keys = np.stack([first[new], second[new]], 1)
    twice = np.bincount(group, minlength=len(keys)) > 1 if len(keys) else np.empty(0, bool)
    return windows.starts[chosen[order]], keys, twice, group, part[new].astype(np.int64)


def _answer(rows: pa.Table, merged: Callable[[list[bytes], list[np.ndarray]], list[np.ndarray]], width: int) -> pa.Table:
    """Answers of one slice to all chunks that sent it a list."""
    lists = rows["items"].to_pylist()
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(x) // width).astype(bool)
             for t, x in zip(rows["twice"].to_pylist(), lists)]
    repeated = [np.packbits(x).tobytes() for x in merged(lists, twice)]
    return pa.table({"kind": rows["kind"], "slice": rows["slice"], "chunk": rows["chunk"],
                     "repeated": pa.array(repeated, pa.binary())})


def merged_sketch(rows: pa.Table) -> pa.Table:
    """Add up the cells that all chunks hit in one slice of the sketch."""
    def merge(lists: list[bytes], twice: list[np.ndarray]) -> list[np.ndarray]:
        counters = np.zeros(1 << CELL_BITS, dtype=np.uint8)  # stops at 2
        cells = []
        for items, double in zip(lists, twice):
            parts = np.frombuffer(items, np.uint8).reshape(-1, 3).astype(np.uint32)
            own = parts[:, 0] | parts[:, 1] << 8 | parts[:, 2] << 16
            counters[own] = np.minimum(2, counters[own] + 1 + double)
            cells.append(own)
        return [counters[own] > 1 for own in cells]

    return _answer(rows, merge, 3)


def merged_windows(rows: pa.Table) -> pa.Table:
    """Group the suspected windows of one slice by their whole keys."""
    def merge(lists: list[bytes], twice: list[np.ndarray]) -> list[np.ndarray]:
        keys = np.frombuffer(b"".join(lists), np.uint64).reshape(-1, 2)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(1)
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        repeated = np.bincount(group, 1 + np.concatenate(twice)) > 1  # a chunk's mark counts as one more
        return np.split(repeated[group], np.cumsum([len(t) for t in twice])[:-1])

    return _answer(rows, merge, 16)


def without_repeated_passages(docs: DataFrame, width: int = 35, chunk_bytes: int = 24 << 20,
                              id_col: str = "doc_id", text_col: str = "text", passed: Sequence[str] = (),
                              as_spaced: bool = False) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by blanks.

    With ``as_spaced`` the words of a text that loses some keep the white space that
    follows them.  The columns named by ``passed`` follow unchanged; the text may be
    one of them.

    Windows are judged on the texts as given, whole.  Rows are independent, so
    two rows with the same id are two documents.  Null and empty texts have no
    words and an empty ``kept_text``; texts shorter than a window stay whole.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // chunk_bytes))
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // chunk_bytes))
    inner = {c: "text" if c == text_col else f"passed_{i}" for i, c in enumerate(passed)}  # names free of clashes
    nameless = F.when(F.col(id_col).isNull(), F.col(text_col))  # rows without an id are told apart by their text
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, F.octet_length(text_col), nameless), F.lit(chunks)).cast("int").alias("chunk"),
                        *[F.col(c).alias(name) for c, name in inner.items() if c != text_col])
    result = T.StructType([texts.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType()), *[texts.schema[name] for name in inner.values()]])

    def sketch(rows: pa.Table) -> pa.Table:
        found, counts = np.unique(ChunkWindows(rows["text"], width).cells(slices), return_counts=True)
        cells = found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3]
        return _lists(SKETCH, rows["chunk"][0].as_py(), (found >> np.uint64(CELL_BITS)).astype(np.int64), cells, counts > 1)

    def suspect(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows):
            return _lists(EXACT, 0, np.empty(0, np.int64), np.empty((0, 2), np.uint64), np.empty(0, bool))
        _, keys, twice, _, part = _suspects(ChunkWindows(rows["text"], width), answers, slices)
        return _lists(EXACT, rows["chunk"][0].as_py(), part, keys, twice)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        windows = ChunkWindows(rows["text"], width)
        starts, keys, _, group, part = _suspects(windows, answers, slices)
        repeated = _marks(answers, EXACT, _per_slice(part))
        gone = covered(np.unique(starts[repeated[group]]), width, int(windows.sizes.sum()))
        kept, removed = [], []
        for text, first, size in zip(rows["text"], windows.firsts, windows.sizes):
            own = gone[first:first + size]
            removed.append(int(own.sum()))
            if removed[-1] and as_spaced:
                spaced = SPACED_WORD.findall(text.as_py().encode("utf-8", "replace"))
                kept.append(b"".join([w for w, out in zip(spaced, own.tolist()) if not out]).rstrip().decode())
            else:
                words = words_of(text)
                kept.append(b" ".join([w for w, out in zip(words, own.tolist()) if not out] if removed[-1] else words).decode())
        return pa.table({"id": rows["id"], "n_words": windows.sizes, "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.string())} | {name: rows[name] for name in inner.values()})

    by_chunk = texts.groupBy("chunk")
    hit = by_chunk.applyInArrow(sketch, LIST_TYPE).groupBy("slice").applyInArrow(merged_sketch, ANSWER_TYPE)
    grouped = (by_chunk.cogroup(hit.groupBy("chunk")).applyInArrow(suspect, LIST_TYPE)
               .groupBy("slice").applyInArrow(merged_windows, ANSWER_TYPE))
    return (by_chunk.cogroup(hit.unionByName(grouped).groupBy("chunk"))
            .applyInArrow(remove, result)
            .select(F.col("id").alias(id_col), "n_words", "n_removed", "kept_text",
                    *[F.col(name).alias(c) for c, name in inner.items()]))
