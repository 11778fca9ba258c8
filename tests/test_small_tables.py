"""Jobs over a small data folder made up for the tests, with results worked out by hand."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventide.operators import dedup
from eventide.plans import articles, codes, feeds, topics
from eventide.plans.codes import described_articles_frame
from eventide.schema import DESCRIPTION_CODE_COLUMNS
from eventide.sources import raw_events
from eventide.sources.tables import news_events
from eventide.streaming import live_silver
from tests.helpers import event_line
from tests.test_archives import URL, fetched, zipped

A, B, BLOCKED = "http://u.example/a", "http://u.example/b", "http://biztoc.example/c"


def page(title: str, body: str) -> str:
    return f"<html><head><title>{title}</title></head><body><article><p>{body}</p></article></body></html>"


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-")
    events = [("20240801.export.CSV", 1, A, "USAGOV", "010", 4, -2), ("20240801.export.CSV", 2, A, "GOV", "010", 2, -2),
              ("20240801.export.CSV", 3, B, "CHN", "020", 1, 1), ("20240801.export.CSV", 4, BLOCKED, "CHN", "010", 6, 4),
              ("20240802.export.CSV", 5, B, "CHNGOV", "010", 3, 0)]
    lines = spark.createDataFrame(
        [(i, name, i, event_line(global_event_id=str(i), day=name[:8], source_url=url, actor1_code=actor, event_code=kind,
                                 num_sources=str(sources), avg_tone=str(tone))) for name, i, url, actor, kind, sources, tone in events],
        "line_id long, file_name string, line_no int, line string")
    tables = {
        "event_files": lines,
        "news_events": raw_events.parse_valid(lines).drop("file_date"),
        "code_entries": spark.createDataFrame(
            [(1, "actors", "USA", "United States"), (2, "actors", "GOV", "Government"), (3, "actors", "CHN", "China"),
             (4, "events", "010", "Make statement"), (5, "events", "020", "Appeal")], "entry_no int, list_name string, code string, description string"),
        "article_pages": spark.createDataFrame(
            [(1, A, datetime(2024, 8, 2), 200, page("Old", "x.")), (2, A, datetime(2024, 8, 3), 200, page("Talks", "They met. 100% agreed.")),
             (3, A, datetime(2024, 8, 4), 500, "busy"), (4, B, datetime(2024, 8, 3), None, None), (5, BLOCKED, datetime(2024, 8, 3), 200, page("Deal", "A deal."))],
            "page_id long, url string, fetched_at timestamp, http_status int, html string"),
        "model_replies": spark.createDataFrame(
            [(1, A, datetime(2024, 8, 3), "Summary: Met.\nCategory: Political"), (2, BLOCKED, datetime(2024, 8, 3), "Summary: Deal.\nCategory: Economical"),
             (3, B, datetime(2024, 8, 3), "Summary: None\nCategory: None")], "reply_id long, url string, requested_at timestamp, reply string"),
        "index_pages": spark.createDataFrame(
            [(1, "events", "http://h.example/events/index.html", datetime(2024, 8, 9), '<a href="20240801.export.CSV.zip">x</a><a href="20240901.export.CSV.zip">y</a>')],
            "snapshot_id long, feed string, page_url string, fetched_at timestamp, html string"),
        "archive_files": fetched(spark, (URL, 1, 200, zipped(m=b"one\ntwo"))),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def test_described_articles(spark, folder):
    rows = described_articles_frame(news_events(spark, folder), codes.code_dictionary(spark, folder), fraction=1.0).collect()
    told = {(r.file_date, r.source_url): (r.actor1_code, r.event_code, r.avg_num_sources, r.description) for r in rows}
    assert told == {(date(2024, 8, 1), A): (["USAGOV", "GOV"], ["010"], 3.0, "United States Government Make statement"),
                    (date(2024, 8, 1), B): (["CHN"], ["020"], 1.0, "China Appeal"),
                    (date(2024, 8, 1), BLOCKED): (["CHN"], ["010"], 6.0, "China Make statement"),
                    (date(2024, 8, 2), B): (["CHNGOV"], ["010"], 3.0, "China Government Make statement")}


def test_top_stories_described_with_and_without_stored_gold(spark, folder, scratch):
    from eventide.plans import stories
    stories.build_gold(spark, folder, scratch)
    for gold in (None, f"{scratch}/gold"):
        rows = codes.top_stories_described(spark, folder, 20240801, 20240801, gold_dir=gold).orderBy("rank").collect()
        assert [(r.source_url, r.importance, r.description) for r in rows] == [
            (BLOCKED, 3.0, "China Make statement"), (A, 1.5, "United States Government Make statement"), (B, 2 / 6 + 0.25, "China Appeal")]
        digest = articles.news_digest(spark, folder, 20240801, 20240802, gold_dir=gold).collect()
        assert [(r.rank, r.source_url, r.title, r.category) for r in digest] == [(2, A, "Talks", "Political")]  # blocked URLs never show


def test_titles_prompts_and_valid_articles(spark, folder):
    titles = {r.source_url: (r.n_events, r.title) for r in articles.events_with_titles(spark, folder).collect()}
    assert titles == {A: (2, "Talks"), B: (2, None), BLOCKED: (1, "Deal")}
    prompts = {r.page_id: r.prompt for r in articles.build_prompts(spark, folder).collect()}
    assert set(prompts) == {1, 2} and prompts[2].endswith("Text:\nThey met. 100% agreed.")
    assert [tuple(r) for r in articles.valid_articles(spark, folder).collect()] == [(A, "Talks", "Met.", "Political")]
    stored = {r.url: (r.status, r.http_status) for r in articles.fetch_article_pages(spark, folder).collect()}
    assert stored == {A: ("http_error", 500), B: ("request_failed", None), BLOCKED: ("ok", 200)}


def test_archives_of_a_range_are_landed(spark, folder, scratch):
    assert [r.url for r in feeds.backfill_archives(spark, folder, out_dir=f"{scratch}/a").collect()] == [URL]
    fetcher = lambda url: (200, zipped(m=b"downloaded"))
    assert feeds.backfill_archives(spark, folder, fetcher=fetcher, out_dir=f"{scratch}/b").count() == 1
    landed = [[r.line for r in spark.read.parquet(f"{scratch}/{run}/landing/lines").orderBy("line_no").collect()] for run in "ab"]
    assert landed == [["one", "two"], ["downloaded"]]


def test_term_counts_and_labels_of_later_stories(spark, folder, scratch):
    # seven stories a day, of which the first is told by most sources: it is the only one described
    lines = [(i, f"2024080{d}.export.CSV", i, event_line(global_event_id=str(10 * d + i), day=f"2024080{d}", source_url=f"http://u.example/{i}",
                                                         actor1_code="CHNGOV" if i == 0 else "USA", num_sources=str(9 - i), avg_tone="1"))
             for d in (1, 2) for i in range(7)]
    events = raw_events.parse_valid(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    events.drop("file_date").write.parquet(f"{scratch}/news_events.parquet")
    os.symlink(f"{folder}/code_entries.parquet", f"{scratch}/code_entries.parquet")
    first, second = date(2024, 8, 1), date(2024, 8, 2)
    terms = {(r.file_date, r.source_url, r.term): r.n for r in topics.count_vectors(spark, scratch).collect()}
    assert terms == {(d, "http://u.example/0", t): 1 for d in (first, second) for t in ("china", "government", "make", "statement")}
    labelled = topics.assign_new_documents(spark, scratch, "2024-08-01").collect()
    assert [(r.file_date, r.source_url) for r in labelled] == [(second, "http://u.example/0")]
    assert labelled[0].most_likely_topic in (0, 1, 2) and "china" in labelled[0].topic_words


def test_snapshots_of_live_silver(spark, folder, scratch):
    silver = lambda: sorted(map(tuple, live_silver.current_silver(spark, scratch).collect()))
    rows = spark.createDataFrame([("a", 1, 2.0, 1.0, 0.0, 1.0, 1), ("b", 1, 5.0, 1.0, 0.0, 1.0, 1)],
                                 "source_url string, day int, avg_num_sources double, avg_tone double, avg_goldstein_scale double, avg_num_articles double, n_rows long")
    live_silver.write_changes(rows, 0, f"{scratch}/changes")
    live_silver.write_changes(rows.where("source_url = 'a'").replace(2.0, 3.0), 1, f"{scratch}/changes")
    before = silver()
    live_silver.store_snapshot(spark, scratch, batches=2)
    live_silver.store_snapshot(spark, scratch, batches=2)  # no batch has come since
    assert spark.read.parquet(f"{scratch}/snapshots/complete").count() == 1 and silver() == before and before[0][2] == 3.0
    live_silver.write_changes(rows.where("source_url = 'b'").replace(5.0, 6.0), 2, f"{scratch}/changes")
    assert [r[2] for r in silver()] == [3.0, 6.0]


def test_modal_measures(spark):
    """Ties, nulls, a null key and both zeros, whether or not a key counts as large."""
    rows = [("a", 1.5, 3), ("a", 1.5, 2), ("a", 0.0, 2), ("a", None, 3), ("b", -0.0, None), ("b", 0.0, None), ("b", 2.0, None), ("b", 2.0, None),
            ("c", None, None), ("d", float("nan"), 7), (None, 4.0, 1)]
    events = spark.createDataFrame(rows, "source_url string, avg_tone double, num_sources int")
    for large in (0, 3, 100):
        found = {r[0]: (str(r[1]), r[2]) for r in dedup.modal_measures(events, ["avg_tone", "num_sources"], large=large).collect()}
        if found.get("c"):  # a key without values may be missing
            assert found.pop("c") == ("None", None)
        assert found == {"a": ("1.5", 2), "b": ("0.0", None), "d": ("nan", 7), None: ("4.0", 1)}


def moved_columns(query) -> list[str]:
    """The columns of each shuffle of a plan; of the final one, if the query has run."""
    formatted = query._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = query._jdf.queryExecution().explainString(formatted)
    numbers = re.findall(r"\bExchange \((\d+)\)", text.split("== Initial Plan ==")[0])
    return [re.search(rf"\n\({n}\) Exchange.*\nInput \[\d+\]: \[(.*)", text)[1] for n in numbers]


def test_master_table_modes_moves_whole_rows_once(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        moved = moved_columns(dedup.master_table_modes(news_events(spark, folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("actor1_name" in columns for columns in moved) == 1
    assert not any("actor1_name" in columns and "source_url" in columns for columns in moved)


def test_code_lists_of_large_and_small_pairs(spark):
    """Codes are split at blanks and kept once, whether or not a URL has many rows in a file."""
    day, other = "20240801.export.CSV", "none.CSV"
    rows = [(day, 2, A, "GOV USA", "010"), (day, 1, A, "USA", None), (day, 1, A, "USA", None), (day, 3, A, " CHN  GOV ", "020"),
            (day, 4, B, None, None), (other, 5, A, "USA", "010"), (day, 6, None, "USA", "010")]
    empty = [F.lit(None).cast("string").alias(c) for c in DESCRIPTION_CODE_COLUMNS if c not in ("actor1_code", "event_code")]
    events = spark.createDataFrame(rows, "file_name string, global_event_id long, source_url string, actor1_code string, event_code string").select("*", *empty)
    for large in (0, 1, 100):
        found = {(str(r.file_date), r.source_url): (r.actor1_code, r.event_code, r.actor2_code) for r in codes.collected_codes(events, large).collect()}
        assert found == {("2024-08-01", A): (["USA", "GOV", "CHN"], ["010", "020"], []), ("2024-08-01", B): ([], [], []), ("None", A): ([], [], [])}


def test_collect_codes_moves_rows_and_not_tokens(spark, folder):
    found = codes.collect_codes(spark, folder)
    assert len(found.collect()) == 4
    moved = moved_columns(found)
    assert sum("actor1_code" in columns for columns in moved) == 1
    assert not any("token" in columns or "buf" in columns for columns in moved)
