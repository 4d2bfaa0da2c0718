"""WARC archives: written record by record, read back sequentially.

Every record is a gzip member of its own.  The reader inflates a stream in
small pieces, frames each record by its ``Content-Length`` and checks payload
digests, so its memory does not depend on the size of an archive or a record.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import storage
from registrum.session import job_dir

CHUNK = 1 << 16
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive that breaks the format or whose payload does not match its digest."""


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without it."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or "about:blank").splitlines())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


@dataclass
class Record:
    """Headers of a record, with the size and digest of the payload found in its block."""

    headers: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload_bytes: int = 0
    payload_digest: str = ""


class _Member:
    """The inflated bytes of one gzip member, a piece at a time."""

    def __init__(self, source: BinaryIO, ahead: bytes):
        self._source, self._inflate = source, zlib.decompressobj(31)
        self._raw, self._ready = ahead, b""

    def more(self) -> bool:
        while not self._inflate.eof:
            if not self._raw:
                self._raw = self._source.read(CHUNK)
                if not self._raw:
                    raise WarcError("archive ends within a record")
            piece = self._inflate.decompress(self._raw, CHUNK)
            self._raw = self._inflate.unconsumed_tail
            if piece:
                self._ready += piece
                return True
        return False

    def headers(self) -> list[str]:
        while (end := self._ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise WarcError("record ends within its headers")
        lines, self._ready = self._ready[:end], self._ready[end + 4:]
        return lines.decode("utf-8").split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._ready and not self.more():
                raise WarcError("record is shorter than its Content-Length")
            piece, self._ready = self._ready[:size], self._ready[size:]
            size -= len(piece)
            yield piece

    def close(self) -> bytes:
        """Check the end of the record; returns the bytes read of the next one."""
        while self.more():
            pass
        if self._ready != b"\r\n\r\n":
            raise WarcError("record does not end after its Content-Length")
        return self._inflate.unused_data


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; raises :class:`WarcError` on damage."""
    ahead = source.read(CHUNK)
    while ahead:
        member = _Member(source, ahead)
        lines = member.headers()
        if not lines[0].startswith("WARC/"):
            raise WarcError("not a WARC record")
        found = Record(_fields(lines))
        http = member.headers()
        found.http = _fields(http)
        left = int(found.headers["content-length"]) - sum(len(x.encode()) + 2 for x in http) - 2
        sha = hashlib.sha1()
        for piece in member.take(left):
            sha.update(piece)
        found.payload_bytes, found.payload_digest = left, base64.b32encode(sha.digest()).decode()
        stated = found.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if found.headers["warc-type"] == "response" and stated != found.payload_digest:
            raise WarcError(f"payload of {found.headers['warc-record-id']} does not match its digest")
        ahead = member.close() or source.read(CHUNK)
        yield found


def write_archives(pages: DataFrame, folder: str, minimum: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives below ``folder``; returns the list of files.

    A missing html is an empty payload, a missing url ``about:blank``.  Of
    pages with equal payloads of at least ``minimum`` bytes, the largest
    ``page_id`` holds the payload and the others refer to it; a repeated row
    with that same id is written in full again.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.sha1(payload).alias("sha"))
    shared = (rows.filter(F.octet_length("payload") >= minimum).groupBy("sha")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    joined = rows.join(shared, "sha", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, count, size = None, "", 0, 0
        for batch in batches:
            for start in range(0, len(batch), 200):
                for row in batch.slice(start, 200).to_pylist():
                    if out is None:
                        name = storage.new_file(f"{folder}/archives", ".warc.gz")
                        out, count, size = storage.writer(name), 0, 0
                    data = record(row["page_id"], row["url"], row["payload"], row["refers_to"])
                    out.write(data)
                    count, size = count + 1, size + len(data)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pylist([{"path": name, "records": count}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": name, "records": count}])

    joined.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the listed archives."""

    def number(urn: str | None) -> int | None:
        text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows: list[dict] = []
                with storage.reader(path) as source:
                    for x in read_records(source):
                        rows.append({
                            "page_id": number(x.headers["warc-record-id"]),
                            "payload_bytes": int(x.http["content-length"]),
                            "payload_digest": x.headers["warc-payload-digest"].removeprefix("sha1:"),
                            "record_type": x.headers["warc-type"],
                            "refers_to": number(x.headers.get("warc-refers-to"))})
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # With a stated count, adaptive execution leaves the few small rows apart: each stands for a whole file.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list every record as read back from the archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, job_dir(spark, "warc")))
