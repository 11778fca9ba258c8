"""Token-id files: one wavelet matrix per shard of documents.

A wavelet matrix stores a sequence of ids as bit planes, highest bit first.
After each plane the ids with a 0 there move before those with a 1, in order.
With running counts of ones, one file answers three questions without being
unpacked: which id stands at a position, how often an id occurs before a
position, and where its k-th occurrence is.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.storage import new_file, read_file
from eventide.session import materialize, run_dir

MAGIC = b"WVMX0001"
BLOCK = 512  # bits between two running counts
KEPT_CHUNKS = 1_000_000
GROUP_TEXTS = 64


class WaveletMatrix:
    """A sequence of ids with access, rank and select."""

    def __init__(self, planes: np.ndarray, length: int):
        self.planes, self.length = planes, length  # planes: packed bits, one row for each bit of an id
        ones = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 8).sum(2, dtype=np.int64)
        self.counts = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = length - self.counts[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        padded = -(-max(1, len(ids)) // BLOCK) * (BLOCK // 8)
        planes = np.zeros((bits, padded), dtype=np.uint8)
        ids = ids.astype(np.uint16) if bits <= 16 else ids
        for row in range(bits):
            bit = (ids >> (bits - 1 - row)) & 1 != 0
            planes[row, :-(-len(ids) // 8)] = np.packbits(bit)
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(planes, len(ids))

    def _ones_before(self, row: int, at: int) -> int:
        block, rest = divmod(at, BLOCK)
        start = block * (BLOCK // 8)
        whole = self.planes[row, start:start + rest // 8]
        ones = int(self.counts[row, block]) + int(np.bitwise_count(whole).sum(dtype=np.int64))
        return ones + (int(self.planes[row, start + rest // 8]) >> (8 - rest % 8)).bit_count() if rest % 8 else ones

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for row in range(len(self.planes)):
            bit = int(self.planes[row, at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(row, at)
            at = int(self.zeros[row]) + ones if bit else at - ones
            value = 2 * value + bit
        return value

    def _place(self, token: int, at: int) -> int:
        for row in range(len(self.planes)):
            ones = self._ones_before(row, at)
            at = int(self.zeros[row]) + ones if token >> (len(self.planes) - 1 - row) & 1 else at - ones
        return at

    def rank(self, token: int, stop: int) -> int:
        """How often an id occurs before position ``stop``."""
        if token < 0 or token >> len(self.planes):
            return 0
        return self._place(token, stop) - self._place(token, 0)

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of an id, counted from 0; -1 if there are fewer."""
        if k < 0 or k >= self.rank(token, self.length):
            return -1
        low, high = 0, self.length - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > k else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence, restored plane by plane from the last."""
        ids = np.zeros(self.length, dtype=np.uint32)
        for row in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[row], count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:self.zeros[row]]
            above[bit] = ids[self.zeros[row]:] | np.uint32(1 << (len(self.planes) - 1 - row))
            ids = above
        return ids


def shard_bytes(doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """A shard's file: header, document ids, tokens per document, bit planes."""
    matrix = WaveletMatrix.of(ids)
    names = zlib.compress(json.dumps(doc_ids).encode())
    yield MAGIC + struct.pack("<5q", len(doc_ids), matrix.length, *matrix.planes.shape, len(names))
    yield names
    yield sizes.astype("<i8").tobytes()
    yield matrix.planes.tobytes()


def read_shard(content: bytes) -> tuple[list, np.ndarray, WaveletMatrix]:
    """Document ids, tokens per document and the wavelet matrix of a shard's file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token-id file")
    n_docs, length, rows, width, name_bytes = struct.unpack_from("<5q", content, 8)
    at = 48 + name_bytes
    sizes = np.frombuffer(content, "<i8", n_docs, at)
    planes = np.frombuffer(content, np.uint8, rows * width, at + 8 * n_docs).reshape(rows, width)
    return json.loads(zlib.decompress(content[48:at])), sizes, WaveletMatrix(planes, length)


class ChunkEncoder:
    """Encodes texts with the tokenizers library, each stretch without white space once.

    Ids of stretches are kept in two generations: when the newer is full it
    replaces the older, and what is used again moves to the newer.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self.marks = [token["content"].lower().encode() for token in spec["added_tokens"]]
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _chunks(self, text: str | None) -> list[bytes]:
        """The stretches of a text, A-Z in lower case if the tokenizer lowers letters anyway.

        Special tokens are looked up before that, so texts with one stay as they are.
        """
        raw = (text or "").encode("utf-8", "replace")
        low = raw.lower() if self.lowers else raw
        return (raw if any(mark in low for mark in self.marks) else low).split()

    def _learn(self, chunks: set[bytes]) -> None:
        if len(self.newer) + len(chunks) > KEPT_CHUNKS:
            self.newer, self.older = {}, self.newer
        unknown = []
        for chunk in chunks:
            ids = self.older.get(chunk)
            if ids is None:
                unknown.append(chunk)
            else:
                self.newer[chunk] = ids
        found = self.tokenizer.encode([c.decode("utf-8", "replace") for c in unknown], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        at = 0
        for chunk, n in zip(unknown, np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(unknown)).tolist()):
            self.newer[chunk] = ids[at:at + 4 * n]
            at += 4 * n

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text.  Texts are taken in groups, to call the library seldom."""
        for at in range(0, len(texts), GROUP_TEXTS):
            group = list(map(self._chunks, texts[at:at + GROUP_TEXTS]))
            chunks = set(chain.from_iterable(group))
            new = chunks.difference(self.newer)
            if len(self.newer) + len(new) > KEPT_CHUNKS:
                new = chunks  # the newer generation is about to become the older
            if new:
                self._learn(new)
            for own in group:
                yield np.frombuffer(b"".join(map(self.newer.__getitem__, own)), dtype="<u4")


_encoders: dict[str, ChunkEncoder] = {}


def chunk_encoder(content: str) -> ChunkEncoder:
    """The encoder of a tokenizer file's content, kept for the tasks that follow in this process."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = ChunkEncoder(content)
    return _encoders[content]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      shard_text_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids in ascending order of document id.

    White space separates tokens in the vocabularies this serves, so texts are
    encoded by the stretches between it.  Null and empty texts hold only the end
    id.  Rows with equal ids stand side by side; null ids come first.  Returns
    one row per file: shard, path, n_docs, n_tokens.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())  # one vocabulary file
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_text_bytes))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, names, ids = chunk_encoder(shared.value), [], []
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            names.extend(None if x is None else int(x) for x in batch["_id"])
            ids.extend(np.concatenate([own, end]) for own in encoder.encode(batch["_text"].tolist()))
        if names:
            shard = TaskContext.get().partitionId()
            sizes = np.array([len(x) for x in ids])
            with new_file(folder, f"shard-{shard:06d}", ".wvm") as (path, out):
                for part in shard_bytes(names, sizes, np.concatenate(ids)):
                    out.write(part)
            yield pd.DataFrame({"shard": [shard], "path": [path], "n_docs": [len(names)], "n_tokens": [sizes.sum()]})

    rows = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
            .repartitionByRange(shards, F.col("_id").asc_nulls_first())
            .sortWithinPartitions(F.col("_id").asc_nulls_first())
            .select(F.col("_id").cast("string"), "_text"))  # beside a null, pandas would round large numbers
    return materialize(rows.mapInPandas(write, "shard int, path string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame, columns: str, summary: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and what ``summary`` tells of a document's ids.

    ``start`` counts the ids of all documents before it, over all files.
    ``columns`` names and types the values of ``summary``.
    """
    names = [c.split()[0] for c in columns.split(",")]
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("first", F.coalesce(before, F.lit(0))).select("path", "first")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                doc_ids, sizes, matrix = read_shard(read_file(path))
                ends, tokens = np.cumsum(sizes), matrix.tokens()
                told = [summary(tokens[e - n:e]) for e, n in zip(ends, sizes)]
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": first + ends - sizes,
                                    "n_tokens": sizes} | dict(zip(names, zip(*told))))

    return (placed.repartition(max(1, files.count()), "path")
            .mapInPandas(read, f"doc_id long, start long, n_tokens long, {columns}"))
