"""WARC files: exact round trips, selective reads, and files written by other tools."""

from __future__ import annotations

import gzip
import hashlib

from starshelf.llm.warc import archive_round_trip, page_records, register


def made_up():
    long = "<p>" + "é" * 700
    rows = [(1, "http://a", long), (2, "http://b", long), (3, "http://a", "short"), (4, None, "short"), (5, "http://a\r\nX: 1", None)]
    rows += [(6, "", ""), (7, "http://c", long), (8, "http://d", "WARC/1.1\r\n\r\n" * 200), (9, "http://e", "x" * 3_000_000)]
    return rows


def pages(spark, rows):
    return spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")


def test_round_trip(spark):
    rows = made_up()
    got = {r.page_id: r for r in archive_round_trip(pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if page in (1, 2) else ("response", None))


def test_conditions_are_checked_on_headers(spark, workdir):
    register(spark)
    page_records(pages(spark, made_up())).write.format("warc").mode("append").save(workdir)
    read = spark.read.format("warc").load(workdir)
    assert {r.record_id for r in read.where("record_type = 'revisit'").collect()} == {"<urn:page:1>", "<urn:page:2>"}
    found = read.where("target_uri IN ('http://a', 'http://c') AND record_type = 'response' AND payload_bytes > 1000").collect()
    assert [bytes(r.payload).decode() for r in found] == ["<p>" + "é" * 700]
    assert read.where("record_type = 'response' AND record_type = 'revisit'").count() == 0
    bare = spark.read.format("warc").option("payload", "false").load(workdir).collect()
    assert len(bare) == 9 and all(r.payload is None for r in bare)


def test_members_without_a_length_are_read_through(spark, tmp_path):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: {}\r\n\r\n"
    records = [("warcinfo", b"software: made up"), ("response", b"a" * 200_000), ("response", b"\r\n\r\nb")]
    parts = [gzip.compress(head.format(t, i, len(p)).encode() + p + b"\r\n\r\n") for i, (t, p) in enumerate(records)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(parts))
    register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'response'").collect()
    assert [(r.record_id, bytes(r.payload)) for r in rows] == [(f"<urn:x:{i}>", records[i][1]) for i in (1, 2)]


def test_empty_table(spark):
    assert archive_round_trip(pages(spark, [])).collect() == []
