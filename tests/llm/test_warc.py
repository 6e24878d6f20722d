"""Archives hold what was written, and histories are in order."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from starflow.llm import warc
from starflow.session import run_dir


def test_archives_round_trip(spark):
    big = "<p>line\r\n\r\nWARC/1.1 in a text</p>" * 50
    pages = [(1, "http://b.org/x", big), (2, "http://a.org/y z", big), (3, None, None), (4, "http://a.org/y", "small"), (5, "no scheme", "small")]
    pages += [(6, "http://a.org/\r\nWARC-Type: fake", big + "é\r\n"), (None, "http://a.org/", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("at", F.timestamp_seconds("page_id"))
    folder = run_dir(spark, "archives")
    warc.write_archives(table, folder, "page_id", "url", "html", "at")
    rows = {r.page_id: r for r in warc.capture_history(warc.read_captures(spark, folder)).collect()}
    assert len(rows) == len(pages)
    for key, _, html in pages:
        body = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items() if r.record_type == "revisit"} == {1: ("revisit", 2)}
    assert rows[2].captured_at == "1970-01-01T00:00:02Z"


def test_history_is_sorted(spark, tmp_path):
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 7, F.lit(".org/")).alias("url"), F.lit("x").alias("html")
    )
    folder = run_dir(spark, "archives")
    warc.write_archives(pages.withColumn("at", F.timestamp_seconds(-F.col("page_id"))), folder, "page_id", "url", "html", "at")
    rows = [warc.order_of(r) for r in warc.capture_history(warc.read_captures(spark, folder)).collect()]
    assert rows == sorted(rows) and len(rows) == 500


def test_loser_tree_merges_any_runs():
    draw = random.Random(5)
    row = lambda k: (k, 0, "", "", None, str(draw.randrange(40)), "t", "")
    for count in range(9):
        runs = [sorted((row(draw.randrange(99)) for _ in range(draw.randrange(12))), key=warc.order_of) for _ in range(count)]
        merged = list(warc.merge_runs(runs))
        assert [warc.order_of(r) for r in merged] == sorted(warc.order_of(r) for run in runs for r in run)
