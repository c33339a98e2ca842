import hashlib
import io
import tempfile

import pytest

from cartwheel.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, stored int"


def test_archives_give_back_every_page(spark):
    long, other = "<p>é</p>\r\n\r\n" * 300, "x" * 1000
    html = [None, "", "short", "short", long, other, long, other, long, "y" * 3_000_000]
    pages = spark.createDataFrame([(n, None if n == 2 else f"http://a/{n} \n", text, "d", 1) for n, text in enumerate(html)], SCHEMA)
    files = warc.write_archives(pages.repartition(3), tempfile.mkdtemp(prefix="run-"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, files).withColumn("page_id", warc.page_number("record_id")).withColumn("refers_to", warc.page_number("refers_to"))
    rows = sorted(records.collect(), key=lambda row: row.page_id)
    assert [row.page_id for row in rows] == list(range(len(html)))
    for row, text in zip(rows, html):
        payload = (text or "").encode()
        last = max(n for n, same in enumerate(html) if same == text)
        revisit = len(payload) >= 1000 and last != row.page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_no_pages_and_no_archives(spark):
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), tempfile.mkdtemp(prefix="run-"), "2026-01-01T00:00:00Z") == []
    assert warc.read_archives(spark, []).count() == 0


def test_damaged_archives_are_errors():
    record = warc.record_bytes(1, "http://a/", b"payload" * 100, None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record * 2 + record[:-20])))
    forged = warc.record_bytes(1, "http://a/", b"payload", None, "2026-01-01T00:00:00Z")
    unpacked = warc.zlib.decompress(forged, 31).replace(b"\r\n\r\npayload", b"\r\n\r\nPAYLOAD")
    packer = warc.zlib.compressobj(6, warc.zlib.DEFLATED, 31)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(packer.compress(unpacked) + packer.flush())))


def test_archives_of_other_origin():
    """A made-up crawl file: other kinds of record, ids of other forms, and headers left out."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    records = [
        ("WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields", b"software: x\r\n"),
        ("WARC-Type: request\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI: <http://a/>\r\nContent-Type: application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
        ("WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:3>\r\nwarc-target-uri: http://a/\r\nContent-Type: application/http; msgtype=response\r\nWARC-Block-Digest: md5:00", page),
        ("WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:4>\r\nContent-Type: application/http", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
    ]
    packed = io.BytesIO()
    for head, block in records:
        packer = warc.zlib.compressobj(6, warc.zlib.DEFLATED, 31)
        packed.write(packer.compress(f"WARC/1.0\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush())
    packed.seek(0)
    found = list(warc.read_records(packed))
    assert [row["record_id"] for row in found] == [f"urn:uuid:{n}" for n in (1, 2, 3, 4)]
    assert [row["record_type"] for row in found] == ["warcinfo", "request", "response", "revisit"]
    assert [row["url"] for row in found] == [None, "http://a/", "http://a/", None]
    assert [row["payload"] for row in found] == [b"software: x\r\n", b"", b"<p>hi</p>", None]
    assert [row["payload_bytes"] for row in found] == [13, 0, 9, None] and found[3]["payload_digest"] is None
