"""WARC archives: writing with revisit records, and reading by byte ranges.

Every record is a gzip member of its own.  A reading task gets a byte range of
one archive, looks for the gzip magic in it, checks each place by unpacking the
first bytes of a WARC header there, and owns the records that start inside its
range, also where they end beyond it.  So one large archive is read by many
tasks, and every record by exactly one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import new_file, opened
from eventide.session import materialize, run_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1"
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPE = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary, archive string, offset long")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header, with the full length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    header = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": " ".join((url or "").split()) or None,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": f"<{refers_to}>" if refers_to else None, "WARC-Profile": SAME_PAYLOAD if refers_to else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(VERSION + b"\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page; returns path, records and bytes of each archive.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    smallest id is a response and the others revisit it.  Null payloads are
    empty ones.  Rows that share the smallest id are all responses; a page
    without an id is written as a response if no page with one has its payload.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("string").alias("_id"), F.col(id_col).alias("_key"), F.col(url_col).alias("_url"),
                        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("_payload"))
    digest = F.sha1("_payload")
    first = (rows.where(F.octet_length("_payload") >= least_bytes).groupBy(digest.alias("_digest"))
             .agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    refers = F.when(~F.col("_key").eqNullSafe(F.col("_first")), F.col("_first").cast("string"))
    dated = (rows.withColumn("_own", digest).join(first, F.col("_own") == F.col("_digest"), "left")
             .select("_id", "_url", "_payload", refers.alias("_refers")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, n, size, done = f"part-{TaskContext.get().partitionId():06d}", 0, 0, None
        for batch in batches:
            if not len(batch):
                continue
            if done is None:
                opening = new_file(folder, name, ".warc.gz")
                path, out = opening.__enter__()
                done = opening
            for page, url, payload, first_page in batch.itertuples(index=False):
                record = record_bytes(f"urn:page:{page or ''}", url, payload, first_page and f"urn:page:{first_page}", date)
                out.write(record)
                n, size = n + 1, size + len(record)
        if done is not None:
            done.__exit__(None, None, None)
            yield pd.DataFrame({"path": [path], "records": [n], "bytes": [size]})

    return materialize(dated.mapInPandas(write, "path string, records long, bytes long"))


class _Range:
    """Bytes of an open file from a position on, read as they are needed."""

    def __init__(self, source: BinaryIO, at: int):
        self.source, self.at, self.data = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        part = self.source.read(READ_BYTES)
        self.data += part
        return bool(part)

    def drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(window: _Range) -> tuple[bytes, int] | None:
    """The record that begins at the start of the window and the bytes it takes; None if none does."""
    unpacker, out, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            if used == len(window.data) and not window.more():
                return None
            part = unpacker.decompress(window.data[used:])
            used = len(window.data)
            out.append(part)
            head = b"".join(out[:2]) if len(out) < 3 else VERSION
            if not (head.startswith(VERSION[:5]) or VERSION[:5].startswith(head[:5])):
                return None
    except zlib.error:
        return None
    content = b"".join(out)
    return (content, used - len(unpacker.unused_data)) if content.startswith(VERSION[:5]) else None


def range_records(source: BinaryIO, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record that starts in ``[start, stop)``."""
    window = _Range(source, start)
    while window.at < stop:
        found = window.data.find(GZIP_MAGIC)
        if found < 0:
            window.drop(max(0, len(window.data) - len(GZIP_MAGIC) + 1))
            if not window.more():
                return
            continue
        window.drop(found)
        if window.at >= stop:
            return
        record = _member(window)
        if record:
            yield window.at, record[0]
        window.drop(record[1] if record else 1)


def parsed_record(content: bytes) -> dict:
    """Header fields, payload and full payload length of a record."""
    header, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next((int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("WARC-Record-ID"), "record_type": fields["WARC-Type"], "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": bare("WARC-Refers-To"), "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            "payload_bytes": length if revisit else len(payload), "payload": None if revisit else payload}


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """All records of archives given by ``path`` and ``bytes``, read in ranges of ``split_bytes``."""
    ranges = (archives.where("bytes > 0")
              .select("path", F.col("bytes").alias("length"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                store, where = opened(path)
                held, size = [], 0
                with store.open_input_file(where) as source:
                    for offset, content in range_records(source, start, min(length, start + split_bytes)):
                        held.append(parsed_record(content) | {"archive": path, "offset": offset})
                        size += len(content)
                        if size > 16 * READ_BYTES:
                            yield pd.DataFrame(held)
                            held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    tasks = max(1, ranges.count())
    return ranges.repartition(min(tasks, 100_000), "path", "start").mapInPandas(read, RECORD_TYPE)
