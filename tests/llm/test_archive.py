"""Archived pages against the records that they were made from."""

import base64
import hashlib

from newsatlas.llm.warc import export_warc, read_archive, record_bytes, write_archive


def test_round_trip(spark, scratch):
    pages = [(1, "http://a.example/ x", "<p>é</p>"), (7, "http://b.example", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "u", "own\r\n\r\nWARC/1.1"),
             (None, "u", "lost"), (None, "u", "lost"), (8, "u", "lost")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as header", "2 as payload")
    write_archive(df, f"{scratch}/archive", "2026-06-01T00:00:00Z")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 4
    records = record_bytes(read_archive(spark, f"{scratch}/archive")).collect()
    assert len(records) == len(pages)
    bodies = {k: (html or "").encode() for k, _, html in pages}
    refers = {1: 7, 3: 7, 4: 5}
    for r in records:
        body = bodies[r.page_id]
        assert r.intact and bytes(r.payload) == body and r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.refers_to == refers.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in refers else "response")
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert block == body * (r.record_type == "response") + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(block) - 4
        assert ("WARC-Refers-To" in fields) == (r.page_id in refers)


def test_small_payloads_are_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/archive", "2026-06-01T00:00:00Z", least_bytes=3)
    found = {r.page_id: r.record_type for r in read_archive(spark, f"{scratch}/archive").collect()}
    assert found == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_exported_files_hold_whole_records(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a\nb"), (2, "u", "ü")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/archive", "2026-06-01T00:00:00Z")
    records = read_archive(spark, f"{scratch}/archive").coalesce(1)
    export_warc(records, f"{scratch}/warc")
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").collect())
    assert sorted(bytes(r.record) for r in record_bytes(records).collect()) == sorted(
        b"WARC/1.1" + part for part in data.split(b"WARC/1.1")[1:]
    )
