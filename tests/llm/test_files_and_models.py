"""Token files, archives, encoding, URL rules and the classifier.  All rows are made up but for the stored tables."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import bpe, factor_machine, queries, url_rules, warc, wavelet
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    letters = "aaeehiilloottssnnrr bcdfgmpuwy'<|>endoftext0123ÄöüßéΣσİıﬁ你好\u0301\u00a0\u2009\u200b\x00\x1c\x85\n\t🙂!!..-"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return [None, "", " ", "a" * 3000, "<|endoftext|>x <|startoftext|><|endoftext|>", "THE <|ENDOFTEXT|>", *made, "word " * 20_000]


def test_encoding_equals_the_library(spark, odd_texts):
    library = Tokenizer.from_file(bpe.tokenizer_file())
    df = spark.createDataFrame(list(enumerate(odd_texts)), "decoded long, text string")
    df = df.withColumn("doc_id", F.col("decoded"))
    for row in bpe.encoded_documents(df).collect():
        ids = library.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(4)
    for size in (0, 1, 7, 512, 3000):
        ids = rng.choice(np.array([0, 1, 5, 700, 49407], dtype=np.uint32), size)
        content = b"".join(wavelet.shard_bytes([3, None], np.array([size, 0]), ids))
        names, sizes, matrix = wavelet.read_shard(content)
        assert (names, sizes.tolist()) == ([3, None], [size, 0])
        assert matrix.tokens().tolist() == ids.tolist()
        for at in range(0, size, 97):
            assert matrix.access(at) == ids[at]
        for token in (0, 700, 49407, 6, 1 << 20):
            where = np.flatnonzero(ids == token)
            assert matrix.rank(token, size) == len(where)
            assert matrix.rank(token, size // 2) == (where < size // 2).sum()
            assert [matrix.select(token, k) for k in range(min(3, len(where)))] == where[:3].tolist()
            assert matrix.select(token, len(where)) == -1


def test_token_files_round_trip(spark, odd_texts, scratch):
    library = Tokenizer.from_file(bpe.tokenizer_file())
    rows = [(i * 3, t) for i, t in enumerate(odd_texts[:300])] + [(None, "no id")]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string")
    files = wavelet.write_token_files(df, bpe.tokenizer_file(), 2, scratch)
    found = sorted(wavelet.read_token_files(files, "crc long", lambda x: (zlib.crc32(x.tobytes()),)).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(found, [rows[-1], *rows[:-1]], strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert wavelet.read_token_files(wavelet.write_token_files(df.limit(0), bpe.tokenizer_file(), 2, scratch), "n long", lambda x: (0,)).count() == 0


def test_archives_round_trip(spark, scratch):
    rng = random.Random(8)
    noise = lambda n: "".join(chr(rng.randrange(32, 0x2FF)) for _ in range(n))
    payloads = [None, "", "same", "same", noise(50_000), noise(10), noise(3_000)] * 3 + [noise(200) for _ in range(50)]
    df = spark.createDataFrame([(i, f"http://x.example/{i}\r\nWARC-Type: y", p, 1) for i, p in enumerate(payloads)],
                               "page_id long, url string, html string, bytes int")
    archives = warc.write_archives(df, scratch)
    for split in (700, 1 << 20):
        found = {int(r.record_id[9:]): r for r in warc.read_archives(archives, split).collect()}
        assert sorted(found) == list(range(len(payloads)))
        for i, text in enumerate(payloads):
            first, payload = next(j for j, p in enumerate(payloads) if (p or "") == (text or "")), (text or "").encode()
            row = found[i]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
            assert (row.record_type, row.refers_to) == (("response", None) if i == first else ("revisit", f"urn:page:{first}"))
            assert row.payload == (payload if i == first else None)
    assert warc.read_archives(warc.write_archives(df.limit(0), scratch)).count() == 0


def test_ranges_own_the_records_that_start_in_them():
    records = [warc.record_bytes(f"r{i}", None, bytes([i]) * i * 37 + warc.GZIP_MAGIC, None, "now") for i in range(40)]
    data, starts = b"junk" + b"".join(records), np.cumsum([4, *map(len, records)])[:-1].tolist()
    for size in (1, 50, 333, len(data)):
        found = [at for a in range(0, len(data), size) for at, _ in warc.range_records(io.BytesIO(data), a, min(len(data), a + size))]
        assert found == starts


def test_url_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1#t": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://b.net/es/?http://c.com/": ("b.net", "/es/", "net/es/", "block"),
        "http://q.com?a/b": ("q.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    more = [f"http://s{i % 7}.spam.example.net/es/{i}" for i in range(60)] + [f"http://s.good.example.com/de/{i}" for i in range(60)]
    urls = [*cases, *more, "http://s1.spam.example.org/xx/5"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("tokens", F.lit(1))
    labelled = spark.createDataFrame([(u, "block" if "spam" in u else "allow") for u in more], "url string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judged_urls(df, queries.HOST_RULES, labelled, 0.05, 0.9).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(cases):
        assert found[i] == cases[url]
    assert found[len(urls) - 1][2:] == (None, "block")  # judged by the mined rule on "spam"
    assert url_rules.judged_urls(df.limit(0), queries.HOST_RULES, labelled.limit(0)).count() == 0


def test_url_rules_come_from_labelled_documents(spark, scratch):
    urls = ([f"http://a.example.net/es/{i}" for i in range(40)] + [f"http://b.example.net/en/{i}.html" for i in range(40, 80)]
            + [f"http://pills.example.org/de/{i}/?x=1" for i in range(80, 120)] + [f"http://once.example.edu/fr/{i}" for i in (120, 121)])
    labels = [(i, int(i < 80), 0) for i in range(0, 120, 2)] + [(120, 1, 1), (41, None, 0), (43, 1, None), (None, 0, 1)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.page_id: r.verdict for r in queries.url_verdicts(spark, scratch).collect()}
    assert {found[i] for i in range(40)} == {"block"}  # by a stated rule, which says nothing of other pages on .net
    assert {found[i] for i in range(40, 80)} == {"allow"}
    assert {found[i] for i in range(80, 120)} == {"block"}
    assert found[121] == "allow"  # one labelled page makes no rule for its host


def test_long_paths_do_not_multiply_rules(spark):
    path = "/".join(f"word{'abcdefghijklmnopqrstuvwxyz'[i]}" for i in range(24))
    urls = [f"http://a.example.net/{path}/{i}" for i in range(40)] + [f"http://b.example.org/other/{i}" for i in range(40)]
    labelled = spark.createDataFrame([(u, "block" if "worda" in u else "allow") for u in urls], "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://c.example.edu/wordx/9"), (2, "http://c.example.edu/9")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judged_urls(pages, [], labelled).collect()} == {1: "block", 2: "allow"}


def test_classifier_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 400
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.99 and (bad.predicted == 0).mean() > 0.9


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = factor_machine.FactorMachine(0.1, rng.normal(size=20), rng.normal(size=(20, 3)))
    at, x = np.array([1, 4, 7, 9]), rng.normal(size=4)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert model.score(at, x) == pytest.approx(1 / (1 + np.exp(-(0.1 + model.weights[at] @ x + pairs))))
