"""Text cleaning, sentence scoring, reply parsing and the digest on hand-made rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from eventide.functions.replies import reply_category, reply_summary
from eventide.functions.text import clean_text


def test_clean_text(spark):
    rows = [(1, "It’s 2024: see https://x.example/a?b=1 NOW!"), (2, "3.14 co-op a_b"), (3, "!!!"), (4, None),
            (5, "tab\there nbsp — dash ٣٤ end")]
    got = dict(spark.createDataFrame(rows, "id int, t string").select("id", clean_text(F.col("t"))).collect())
    assert got[1] == "it's 0 see now"
    assert got[2] == "0 0 co op a_b"
    assert got[3] == ""
    assert got[4] is None
    assert got[5] == "tab here nbsp dash 0 end"


def forty_megabytes(spark):
    """Texts that fill ten partitions, where the session has eight for a shuffle."""
    return spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("rain "), 80_000).alias("text"))


def test_reply_parsing(spark):
    rows = ["Summary: Rates rose.\nCategory: Economical", "Summary: None\nCategory: None",
            "Summary: Vote held. Category: Political. Done", "Category: Social", "Summary: Text only",
            "Summary:\r\n  Two parts. Summary: second\r\nCategory:", "Intro.\nSummary:  x \nCategory:\tSocial extra"]
    df = spark.createDataFrame([(r,) for r in rows], "reply string")
    got = [(r[0], r[1]) for r in df.select(reply_summary(F.col("reply")), reply_category(F.col("reply"))).collect()]
    assert got == [("Rates rose.", "Economical"), (None, None), ("Vote held.", "Political."), (None, "Social"),
                   ("Text only", None), ("Two parts.", None), ("x", "Social")]
