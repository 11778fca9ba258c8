"""Reading the summary and category out of a summarising model's free-text reply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORIES = ["Political", "Economical", "Social"]

_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def reply_summary(reply: Column) -> Column:
    """Text after the first 'Summary:' up to the next 'Summary:' or 'Category:' or the end,
    stripped; null when there is no 'Summary:' or the text is exactly 'None'."""
    body = F.regexp_extract(reply, r"(?s)Summary:(.*?)(?:Summary:|Category:|\z)", 1)
    stripped = F.regexp_replace(body, _EDGE_BLANKS, "")
    return F.when(reply.contains("Summary:") & (stripped != F.lit("None")), stripped)


def reply_category(reply: Column) -> Column:
    """First run of non-blank characters after the first 'Category:'; null when absent,
    empty or exactly 'None'."""
    token = F.regexp_extract(reply, r"(?s)Category:[ \t\r\n\f\x0B]*([^ \t\r\n\f\x0B]+)", 1)
    return F.when(reply.contains("Category:") & (token != F.lit("")) & (token != F.lit("None")), token)
