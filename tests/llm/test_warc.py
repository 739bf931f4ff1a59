"""WARC archives: exact round trips, with records quoted inside payloads and files read in many splits."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from radtrack.llm import warc
from radtrack.session import fresh_path


def made_up_pages() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(9)
    quote = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {}\r\n\r\nabc\r\n\r\n"
    pages = [None, "", "<p>é</p>", "WARC/1.0\r\n", "x WARC/1.0\r\ny", quote.format(3), quote.format(3) * 4, quote.format(999999),
             "a" + quote.format(3) + quote.format(20), "\r\n\r\n", "WARC/1.0", "same", "same", "same", ""]
    pages += [rng.choice(["<p>", "é", quote.format(rng.randrange(40))]) * rng.randrange(1, 9) + str(k) for k in range(80)]
    return [(k, f"http://example.com/{k}\n", page) for k, page in enumerate(pages)] + [(None, None, "no id")]


@pytest.mark.parametrize("least", [0, 1])
def test_round_trip(spark, least):
    rows = made_up_pages()
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    path = fresh_path(spark, "archives")
    warc.write_archives(spark, table, path, least)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(rows)
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    for page_id, url, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = page_id is None or largest[html or ""] == page_id or len(data) < least
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", largest[html or ""]))
        assert r.payload == ((html or "") if first else "")
        assert r.url == (url or "").strip()


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(4, "u", "x", "z"), (4, "u", "x", "z"), (3, "u", "x", "z")],
                                  "page_id long, url string, html string, digest string")
    path = fresh_path(spark, "archives")
    warc.write_archives(spark, table, path)
    assert sorted((r.page_id, r.record_type, r.payload_bytes) for r in warc.read_archives(spark, path).collect()) == [
        (3, "revisit", 1), (4, "response", 1), (4, "response", 1)]
    path = fresh_path(spark, "archives")
    warc.write_archives(spark, table.where(F.lit(False)), path)
    assert warc.read_archives(spark, path).count() == 0
