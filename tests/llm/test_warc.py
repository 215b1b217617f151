"""Round trips of pages through archives that are split at every few bytes."""

from __future__ import annotations

import hashlib

import pytest

from lineforge.llm.warc import read_warc, write_warc

INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
# Payloads made up for the test; some hold whole records or lone version lines.
PAGES = [
    (1, "http://a/1", "é" * 600),
    (2, "http://a/2", "é" * 600),
    (3, None, "short"),
    (4, "http://a/4", "short"),
    (5, "http://a/\r\n5", None),
    (6, "http://a/6", "x" + INNER + INNER),
    (7, "http://a/7", INNER),
    (8, "http://a/8", "WARC/1.1\r\n" * 40 + "y" * 3000 + "WARC/1.1\r\n"),
    (9, "http://a/9", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, None, "no id"),
    (10, "http://a/10", "é" * 600),
    (11, "http://a/11", INNER * 50),
]


@pytest.mark.parametrize("split_bytes", [997, 1 << 27])
def test_pages_come_back_whole(spark, scratch, split_bytes):
    path = str(scratch / "archive")
    write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        rows = {r["page_id"]: r for r in read_warc(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = rows[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        copies = page_id in (1, 2)
        assert (row["type"], row["refers_to"]) == (("revisit", 10) if copies else ("response", None))


def test_no_pages(spark, scratch):
    path = str(scratch / "archive")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).count() == 0
