import base64
import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from udara.llm import warc
from udara.session import materialize, scratch_dir


def test_merge_of_sorted_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted((rng.randrange(50), n) for _ in range(rng.randrange(12))) for n in range(count)]
        assert list(warc.merged(runs)) == sorted(row for run in runs for row in run)


def test_record_round_trip():
    payload = b"<p>\r\n\r\nWARC/1.1\r\n\r\n\x00</p>"
    fields, found = warc.parse(warc.record(7, "http://a.example/\r\nX: y", dt.datetime(2024, 1, 2), payload, None))
    assert found == payload and fields["WARC-Type"] == "response" and "X" not in fields


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://b.example/x", "same"), (2, "https://www.a.example/", "same"), (3, None, None), (4, "http://[", ""),
            (5, "http://a.example/?q=ü#top", "ünï"), (6, "http://b.example/x", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn(
        "captured", F.timestamp_seconds(F.lit(2_000_000_000) - F.col("page_id")))
    pages = pages.selectExpr("*", "1 AS kept", "2 AS copies", "3 AS refers_to", "4 AS payload_key")
    folder = scratch_dir(spark, "archives")
    index = warc.merge_index(spark.read.parquet(warc.write(pages, folder)))
    order = [(r["url_key"], r["captured"], r["page_id"]) for r in index.collect()]
    assert order == sorted(order) and len(order) == 6
    found = {r["page_id"]: r for r in warc.resolved(materialize(warc.read(index, folder))).collect()}
    last = {"same": 6, "": 4, "ünï": 5}
    for page, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(payload), digest)
        assert found[page]["refers_to"] == (None if last[html or ""] == page else last[html or ""])
        assert found[page]["record_type"] == ("response" if last[html or ""] == page else "revisit")
