"""Downloaded archives: status of every download, safe landing, and count reports."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from eventide.operators import reports
from eventide.sources import sinks

FETCHES = "archive_id long, url string, volume int, fetched_at timestamp, http_status int, content binary"
URL = "http://h.example/events/20240801.export.CSV.zip"


def zipped(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("folder/", b"")
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


def fetched(spark, *rows):
    """Downloads one hour apart, as (url, volume, status, content)."""
    return spark.createDataFrame([(i, url, volume, datetime(2024, 8, 2, i), status, content)
                                  for i, (url, volume, status, content) in enumerate(rows, 1)], FETCHES)


def test_reports_count_once_per_article(spark):
    text = ["NUMBER\tCOUNTTYPE\tCAMEOEVENTIDS\tX\r", "5\tKILL\t1,2,9\t\r", "7\tKILL\t3\tx", "x\tKILL\t1\tx", "8\tKILL\t1", "2\tWOUND\t1\tx"]
    lines = spark.createDataFrame([("u", 1, "m", i, t) for i, t in enumerate(text, 1)],
                                  "url string, volume int, member string, line_no long, line string")
    events = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, None), (1, "A")], "global_event_id long, source_url string")
    got = {tuple(r) for r in reports.story_reported_counts(lines, events).collect()}
    assert got == {("A", "KILL", 2, 7), ("B", "KILL", 1, 5), ("A", "WOUND", 1, 2)}


@pytest.mark.parametrize("rows_per_file", [2, 1000])
def test_csv_keeps_every_text(spark, scratch, rows_per_file):
    texts = [None, "", " ", " a ", '"', '""', 'a"b', "\\", "\\N", "a,b", "a\nb", "a\r\nb", "\r", "\t", "#x", "null", "é漢", "007", 'x\\"y', "'"]
    rows = spark.createDataFrame([(i, t, i / 7, texts[-i - 1]) for i, t in enumerate(texts)], "i int, t string, d double, u string")
    sinks.export_csv(rows, f"{scratch}/csv", rows_per_file)
    assert sorted(map(tuple, sinks.read_csv(spark, f"{scratch}/csv", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
