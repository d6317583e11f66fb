"""Archives against the pages they were written from."""

from __future__ import annotations

import hashlib

import pytest

from macroseries.llm import warc

#: Made-up pages: equal payloads, long ones, odd rows.
PAGES = [
    (1, "http://a.example/x y\r\n", "<p>é" * 300), (2, None, "<p>é" * 300), (3, "http://b.example/", "<p>é" * 300), (4, "u", "short"), (5, "u", "short"),
    (6, "u", "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000), (7, "u", None), (8, "u", ""), (9, "u", "é中" * 40_000), (10, "u", "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000), (11, "u", "x" * 999), (12, "u", "x" * 999),
]


def expected(rows):
    out = {}
    for page, _, html in rows:
        data = (html or "").encode()
        holder = max(p for p, _, h in rows if h == html)
        revisit = len(data) >= 1000 and holder != page
        out[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", holder if revisit else None)
    return out


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 3)
    spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2).write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()} == expected(PAGES)
    warc.write_archives(spark.read.parquet(f"{tmp_path}/pages.parquet"), f"{tmp_path}/w")
    payloads = {r.page_id: r.payload for r in warc.read_archives(spark, f"{tmp_path}/w").collect() if r.record_type == "response"}
    assert payloads == {p: (h or "").encode() for p, _, h in PAGES if expected(PAGES)[p][2] == "response"}


def test_odd_rows(spark, tmp_path):
    long_page = "z" * 70_000
    df = spark.createDataFrame([(1, "u", long_page), (1, "u", long_page), (None, "u", long_page), (None, None, "b" * 2000)], "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_path}/a")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, f"{tmp_path}/a").collect())
    assert got == [(0, "response", None, 2000), (0, "revisit", 1, 70_000), (1, "response", None, 70_000), (1, "response", None, 70_000)]
    warc.write_archives(df.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").collect() == []


def test_damaged_records_are_refused():
    good = b"".join(r + warc.END for r in warc.page_records(1, "u", b"x" * 99, "d", None, "now"))
    assert len(list(warc.parse(good))) == 1
    with pytest.raises(ValueError):
        list(warc.parse(good[:-2] + b"zz"))
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabcdefg\r\n0\r\n\r\n")
