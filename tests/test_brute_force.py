"""Queries without reference SQL against plain-Python versions over the stored tables."""

from __future__ import annotations

import collections
import html
import os
import re

import pandas as pd
import pytest

from eventide.plans import articles, codes
from tests.conftest import data_dir

WS = r"[\s\x1c-\x1f]"


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


def py_sentences(t):
    if t is None:
        return []
    return re.findall(r"(?s)(\S.*?(?:[.!?](?=[\s\x1c-\x1f]|\Z)|(?=[\s\x1c-\x1f]*\Z)))", t)


SYMBOLS = set('!"#$%&()*+,-./:;=?@[]|~\n') | {chr(int(h, 16)) for h in (
    "00A0 00A1 00AE 00BF 0336 200A 200B 2013 2014 2018 201C 201D 2022 2026 2192 2705 2713 2714 274C 2764 2B07 FE0F "
    "1F1F8 1F1FA 1F308 1F355 1F393 1F3A4 1F3A7 1F3E1 1F3FB 1F3FC 1F3FD 1F3FE 1F3FF 1F423 1F440 1F447 1F448 1F449 "
    "1F44D 1F44E 1F44F 1F478 1F47F 1F481 1F4A8 1F4AA 1F4DA 1F5FD 1F682 1F914 1F916").split()}


def py_clean(t):
    if t is None:
        return None
    t = t.lower()
    t = re.sub(r"https?://[^\s\x1c-\x1f]+", "", t)
    t = re.sub(r"\d+", "0", t)
    t = t.replace("’", "'")
    t = "".join(" " if c in SYMBOLS else c for c in t)
    return re.sub(WS + "+", " ", t).strip()


def py_summary(r):
    if "Summary:" not in r:
        return None
    body = re.split(r"Summary:|Category:", r.split("Summary:", 1)[1], maxsplit=1)[0].strip(" \t\r\n")
    return None if body == "None" else body


def py_category(r):
    if "Category:" not in r:
        return None
    rest = r.split("Category:", 1)[1].split()
    return None if not rest or rest[0] == "None" else rest[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_replies(spark, folder):
    replies = _table(folder, "model_replies")
    want = {i: (py_summary(r), py_category(r)) for i, r in zip(replies["reply_id"], replies["reply"])}
    got = {r.reply_id: (r.summary, r.category) for r in articles.parse_replies(spark, data_dir(folder)).collect()}
    assert got == want


def py_title(h):
    if h is None:
        return ""
    for tag in ("title", "h1"):
        m = re.search(rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>", h)
        if m:
            t = re.sub(WS + "+", " ", html.unescape(re.sub(r"</?[A-Za-z!?][^>]*>", " ", m.group(1)))).strip()
            if t:
                return t
    return ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_titles(spark, folder):
    pages = _table(folder, "article_pages")
    want = {i: py_title(h) for i, h in zip(pages["page_id"], pages["html"])}
    assert {r.page_id: r.title for r in articles.extract_titles(spark, data_dir(folder)).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collect_codes(spark, folder):
    ev = _table(folder, "news_events")
    ev = ev[ev["source_url"].notna()].sort_values(["global_event_id", "file_name"], kind="stable")
    cols = ["actor1_code", "actor1_known_group_code", "actor1_type1_code", "actor2_code", "actor2_known_group_code",
            "actor2_type1_code", "event_code"]
    want = {}
    for (day, url), g in ev.groupby([ev["file_name"].str[:8], ev["source_url"]], sort=False):
        lists = []
        for c in cols:
            seen = []
            for v in g[c]:
                if v is not None and v == v:
                    for tok in v.split():
                        if tok not in seen:
                            seen.append(tok)
            lists.append(tuple(seen))
        want[(f"{day[:4]}-{day[4:6]}-{day[6:]}", url)] = tuple(lists)
    got = {(str(r.file_date), r.source_url): tuple(tuple(r[c]) for c in cols)
           for r in codes.collect_codes(spark, data_dir(folder)).collect()}
    assert got == want
