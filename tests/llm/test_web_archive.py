"""Archived pages match plain Python, also where a payload holds whole records."""

import base64
import hashlib
import random

from notetopics.llm import warc
from notetopics.session import fresh_dir

SCHEMA = "page_id long, url string, html string"
# A made-up record inside a payload, with a right length of its own.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def plain(pages):
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html in pages:
        data, of = (html or "").encode(), first[html or ""]
        yield (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               *(("response", None) if of == i else ("revisit", of)))


def test_all_columns_match_plain_python(spark):
    rng = random.Random(2)
    bodies = ["", None, "plain", "é\r\n\r\n", INNER, "x" + INNER * 3, INNER + "end WARC/1.1\r\n", "WARC/1.1\r\n" * 4]
    pages = [(i, f"http://a.example/{i}", rng.choice(bodies) if i % 3 else f"page {i} " + "<p>" * i)
             for i in range(200)]
    path = fresh_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3), path)
    got = warc.page_records(warc.read_archive(spark, path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain(pages)))
    headers = [r.header for r in warc.read_archive(spark, path).collect()]
    assert all("WARC-Date: 2" in h for h in headers)
    assert all(("\r\nWARC-Profile: " in h) == ("WARC-Type: revisit" in h) for h in headers)


def test_an_empty_table_gives_an_empty_archive(spark):
    path = fresh_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.page_records(warc.read_archive(spark, path)).collect() == []
