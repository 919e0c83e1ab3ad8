"""Archived pages against what was put in."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from brandtrace.llm import web_archive


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, missing values, an address with a line break, and a payload that looks like records."""
    html = ["<p>one</p>", "<p>two</p>", None, "", "é東\U0001F600", "WARC/1.1\r\n\r\n\r\nx", "long " * 50_000]
    rows = [(i, f"http://a.example/{i}\r\nX: y" if i % 5 else None, html[i % len(html)], "x") for i in range(40)]
    return spark.createDataFrame([*rows, rows[1], (None, "http://b.example/", html[0], None)],
                                 "page_id long, url string, html string, payload string").repartition(3)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("min_bytes", [0, 8])
def test_report_equals_brute_force(spark, pages, scratch, min_bytes):
    pages.write.parquet(f"{scratch}/pages.parquet")
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    last = {}
    for page_id, payload in rows:
        last[payload] = max(last.get(payload, -1), -1 if page_id is None else page_id)
    wanted = []
    for page_id, payload in rows:
        fresh = len(payload) < min_bytes or last[payload] == page_id
        wanted.append((page_id, len(payload), digest(payload), "response" if fresh else "revisit",
                       None if fresh else last[payload]))
    found = map(tuple, web_archive.report_records(spark, scratch, min_bytes).collect())
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_records_are_whole_and_stored_once(spark, pages, scratch):
    path = web_archive.write(pages, f"{scratch}/archive", date="2024-05-06T07:08:09Z")
    assert spark.read.parquet(f"{path}/payloads").count() == 6
    for r in web_archive.read(spark, path).collect():
        warc, http, rest = r.head.split("\r\n\r\n")
        assert rest == "" and "X:" not in re.findall(r"^[\w-]+:", warc, re.M)
        body = b"" if "WARC-Type: revisit" in warc else bytes(r.payload)
        assert f"Content-Length: {len(http) + 4 + len(body)}" in warc
        assert f"Content-Length: {len(r.payload)}" in http and f"sha1:{digest(bytes(r.payload))}\r" in warc
    files = b"".join(r[0].encode() for r in spark.read.text(web_archive.export(spark, path, f"{scratch}/warc"),
                                                           wholetext=True).collect())
    responses = [r for r in web_archive.read(spark, path).collect() if "WARC-Type: response" in r.head]
    assert all(r.head.encode() + bytes(r.payload) + b"\r\n\r\n" in files for r in responses)


def test_damage_is_noticed_and_no_pages_give_none(spark, pages, scratch):
    path = web_archive.write(pages.limit(0), f"{scratch}/none")
    assert web_archive.read(spark, path).count() == 0
    path = web_archive.write(pages, f"{scratch}/damaged")
    spark.createDataFrame([("0" * 64, b"other")], "sha256 string, payload binary").write.mode("append").parquet(f"{path}/payloads")
    spark.createDataFrame([(99, "", "0" * 64)], "page_id long, head string, sha256 string").write.mode("append").parquet(f"{path}/records")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read(spark, path).collect()
