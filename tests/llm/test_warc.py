"""Exact round trip of archives and the choice of stored copies."""

import hashlib

from strata.llm import warc

BIG = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 40 + "\r\n\r\n"
ROWS = [(1, "http://a/", BIG, 1), (2, None, BIG, 1), (3, "http://b/ x\r\ny", BIG, 1), (3, "http://b/", BIG, 1), (4, "u", "small", 1),
        (5, "u", "small", 1), (6, "u", None, 1), (7, "u", "", 1), (None, "u", "x" * 1000, 1), (8, "u", "y" * 100_000, 1)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, row int").repartition(3, "page_id")
    path = str(tmp_path / "pages")
    pages.write.parquet(path)
    archive = warc.write_archive(spark.read.parquet(path), str(tmp_path / "warc"))
    rows = warc.read_archive(spark, str(tmp_path / "warc"), archive).collect()
    assert len(rows) == len(ROWS)
    payload = {r[0]: r[2] or "" for r in ROWS}
    for r in rows:
        body = payload[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert r.payload == (payload[r.page_id] if r.record_type == "response" else None)
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in rows if (r.page_id or 0) <= 3)
    assert kinds == [(0, "response", None), (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "revisit", 3)]
    assert all(r.record_type == "response" for r in rows if (r.page_id or 0) > 3)


def test_every_page_is_archived(spark, sf001):
    rows = warc.archive_report(spark, sf001).collect()
    html = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert {r.page_id: r.payload_digest for r in rows} == {k: hashlib.sha1(v).hexdigest() for k, v in html.items()}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archive = warc.write_archive(pages, str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none"), archive).count() == 0
