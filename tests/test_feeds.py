"""Archive links, landing listing, raw line validation and the TSV round trip."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from eventide.schema import EVENT_COLUMNS
from eventide.sources import landing, raw_events
from tests.conftest import data_dir
from tests.helpers import event_line as _line

INDEX_HTML = """<ul><li><a href="20240811.export.CSV.zip">x</a><li><A HREF='20240812.export.CSV.zip'>y</A>
<li><a class="k" href="20240813.export.CSV.zip">z</a><li><a href="201211.zip">old</a><li><a href="2005.zip">y</a>
<li><a href="md5sums">m</a><a name="anchor">no link</a><a href="../">up</a></ul>"""


def _index(spark, html=INDEX_HTML, feed="events"):
    return spark.createDataFrame(
        [(1, feed, "http://h.example/events/index.html", datetime(2024, 8, 14), html)],
        "snapshot_id long, feed string, page_url string, fetched_at timestamp, html string")


def test_landing_listing(spark):
    keys = ["landing/events/20240801.export.CSV", "landing/events/20240802.csv", "landing/events/v1.2/20240803.export.csv",
            "landing/events/201211.csv", "landing/events/_tmp_20240805.export.CSV", "landing/events/", "landing/gkg/",
            "landing/events/README.txt", "other/20240809.csv", "landing/events/20241332.csv"]
    listing = spark.createDataFrame([(k,) for k in keys], "object_key string")
    dates = {r.object_key: (r.feed, r.file_date) for r in landing.landed_file_dates(listing).collect()}
    assert dates["landing/events/v1.2/20240803.export.csv"] == ("events", date(2024, 8, 3))
    assert dates["landing/events/201211.csv"] == ("events", None)
    assert dates["other/20240809.csv"] == (None, date(2024, 8, 9))
    assert dates["landing/events/20241332.csv"][1] is None
    marks = dict(landing.high_water_mark(listing).collect())
    assert marks == {"events": date(2024, 8, 3), "gkg": date(1970, 1, 1)}
    missing = [r.file_date for r in landing.missing_days(listing, "2024-08-01", "2024-08-05").orderBy("file_date").collect()]
    assert missing == [date(2024, 8, 4), date(2024, 8, 5)]


def test_line_reasons(spark):
    lines = [_line(), _line(num_sources="n/a"), _line(avg_tone="3,5"), _line(source_url=""), "", "\r",
             _line() + "\textra", _line(actor1_name='"Quoted'), _line(global_event_id="99999999999999999999"),
             _line(source_url="http://u.example/a\r")]
    df = spark.createDataFrame([(i, "20240801.export.CSV", i, l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    reasons = dict((r.line_id, r.reason) for r in raw_events.quarantine(df).collect())
    assert reasons == {1: "bad_value", 2: "bad_value", 3: "missing_required", 4: "field_count", 5: "field_count",
                       6: "field_count", 8: "bad_value"}
    parsed = {r.global_event_id: r for r in raw_events.parse_valid(df).collect()}
    assert len(raw_events.parse_valid(df).collect()) == 3
    row = raw_events.parse_valid(df.where("line_id = 7")).collect()[0]
    assert row.actor1_name == '"Quoted' and row.event_code == "010" and row.file_date == date(2024, 8, 1)
    assert parsed[1].avg_tone == -1.5


def test_tsv_round_trip(spark, scratch):
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "news_events.parquet"))
    picked = events.where(F.col("source_url").isNotNull() & ~F.col("source_url").contains("\t"))
    as_text = picked.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EVENT_COLUMNS])
                            .alias("value"), "file_name")
    folder = os.path.join(scratch, "files")
    as_text.write.partitionBy("file_name").text(folder)
    back = raw_events.scan_events_tsv(spark, folder + "/*/*")
    cols = [c for c in EVENT_COLUMNS]
    strings_equal = (picked.select(*cols).exceptAll(back.select(*cols)).count(),
                     back.select(*cols).exceptAll(picked.select(*cols)).count())
    assert strings_equal == (0, 0)
