import tempfile

import pytest

from rosterhouse.llm import warc
from rosterhouse.llm.warc import parse_records, read_archives, with_originals, write_archives
from tests.llm import brute
from tests.llm.rows import expected, tuples, with_clashing_columns

LONG = "<p>é" + "x" * 120 + "</p>"
PAGES = [(5, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (3, "http://a/2", LONG), (None, "http://a/3", LONG),
         (7, "http://a/\r\nWARC-Type: revisit", "short"), (8, "http://a/4", "short"), (1, "u", None), (2, "u", ""),
         (4, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9), (6, "u", "\x00\n\r\n\r\n" * 40)]


def test_archives_give_every_page_back(spark):
    pages = with_clashing_columns(spark.createDataFrame(PAGES, "page_id long, url string, html string"), "digest", "payload", "original_id")
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    write_archives(pages, path)
    records = with_originals(read_archives(spark, path))
    want = []
    for i, _, html in PAGES:
        revisit = html == LONG and i != 3
        size = len((html or "").encode())
        want.append((i, size, brute.sha(html or ""), "revisit" if revisit else "response", 3 if revisit else None))
    assert tuples(records, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected(want)
    payloads = {r.page_id: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
    assert payloads == {i: (html or "").encode() for i, _, html in PAGES if html != LONG or i == 3}


def test_no_pages_and_broken_archives(spark):
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
    with pytest.raises(ValueError):
        list(parse_records(b"HTTP/1.1 200 OK\r\n\r\n"))


def test_archives_are_limited_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_FILE", 300_000)
    pages = [(i, "u", f"{i}" + "long page " * 10_000) for i in range(9)]
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) == 5 and max(sizes) <= 300_000
    assert {r.page_id: r.payload_bytes for r in read_archives(spark, path).collect()} == {i: len(html) for i, _, html in pages}
