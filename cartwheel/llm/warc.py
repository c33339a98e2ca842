"""Web archives: WARC files with one gzip member per record, written and read in parallel.

Pages with the same content are stored once; the others are ``revisit`` records
that refer to it. The reader goes through a file from front to end,
decompresses piece by piece and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.files import located, new_file

#: Smaller payloads are always stored in full: a reference would save nothing.
SMALLEST_SHARED = 1000
#: A task begins a new file after so many bytes.
FILE_BYTES = 1 << 30
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    """The form that archives use: algorithm and Base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _IDENTICAL,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str) -> list[str]:
    """Write a record for every row of ``pages`` (page_id, url, html); returns the files.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at
    least ``SMALLEST_SHARED`` bytes, the page with the largest id is stored and
    the others refer to it. Rows with the same page_id are records of their own.
    ``date`` is the WARC-Date of all records.
    """
    known = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        known.where(F.octet_length("payload") >= SMALLEST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("size"))
        .where("size > 1")
    )
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    records = known.join(shared.select("digest", "stored"), "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, stream, size = None, None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if stream is None:
                    uri, stream = new_file(folder, "pages", "warc.gz")
                    size = 0
                record = record_bytes(*(batch[name][row].as_py() for name in ("page_id", "url", "payload", "refers_to")), date)
                stream.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pylist([{"file": uri}])
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pylist([{"file": uri}])

    return [row["file"] for row in records.mapInArrow(write, "file string").collect()]


class MemberReader:
    """The decompressed bytes of a file of gzip members, read piece by piece."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.packed = b""
        self.unpacker = None
        self.ready = bytearray()

    def _more(self) -> bool:
        """Decompress another piece; False at the end of the file."""
        if not self.packed:
            self.packed = self.stream.read(_READ_BYTES)
            if not self.packed:
                if self.unpacker is not None:
                    raise ValueError("the archive ends inside a record")
                return False
        if self.unpacker is None:
            self.unpacker = zlib.decompressobj(31)
        self.ready += self.unpacker.decompress(self.packed)
        self.packed = self.unpacker.unused_data
        if self.unpacker.eof:
            self.unpacker = None
        return True

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("the archive ends inside a record")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def head(self) -> bytes | None:
        """Everything up to the next empty line; None at the end of the file."""
        looked = 0
        while (end := self.ready.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(self.ready) - 3)
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends inside a record")
                return None
        return self.take(end + 4)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _sha1(digest: str | None) -> str | None:
    """A header's SHA-1 as hexadecimal text, whether it is written so or in Base32; None for other digests."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """All records of an archive, in order; a SHA-1 that doesn't match is an error.

    The payload of an HTTP message is what follows its headers, that of any
    other record the whole block. Headers that a record lacks are null.
    """
    reader = MemberReader(stream)
    while (head := reader.head()) is not None:
        fields = _fields(head)
        block = reader.take(int(fields["content-length"]))
        if reader.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than it says")
        kind, http, payload = fields.get("warc-type"), b"", block
        if fields.get("content-type", "").lower().startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        revisit = kind == "revisit"
        declared, size = _sha1(fields.get("warc-payload-digest")), _fields(http).get("content-length", "")
        digest = declared if revisit else hashlib.sha1(payload).hexdigest()
        if _sha1(fields.get("warc-block-digest")) not in (None, hashlib.sha1(block).hexdigest()) or declared not in (None, digest):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield {
            "record_id": _bare(fields.get("warc-record-id")),
            "url": _bare(fields.get("warc-target-uri")),
            "record_type": kind,
            "refers_to": _bare(fields.get("warc-refers-to")),
            "payload_bytes": len(payload) if not revisit else int(size) if size.isdigit() else None,
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def _bare(uri: str | None) -> str | None:
    return None if uri is None else uri.removeprefix("<").removesuffix(">")


def page_number(record_id: str) -> Column:
    """The page_id in a record id that ``write_archives`` gave; null for ids of other origin."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of archives, one task per file; revisits have no payload of their own."""
    types = dict.fromkeys(("record_id", "url", "record_type", "refers_to"), "string") | {"payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    if not files:
        return spark.createDataFrame([], schema)
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, arrow[kind]) for name, kind in types.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                system, path = located(file)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, fields)

    listed = spark.createDataFrame(spark.sparkContext.parallelize([(file,) for file in files], len(files)), "file string")
    return listed.mapInArrow(read, schema)
