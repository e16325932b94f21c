"""Write pages to WARC archives and read archives back as a table of payload chunks.

Archives are gzipped WARC 1.1 files. Spark's text source writes and reads them, so they can
live in any store that Spark reaches and writes are committed like any other table. A row of
text stands for the bytes up to the next line feed, which keeps every payload byte for byte.

The reader streams: a record becomes rows of a record id, a chunk number and up to ``CHUNK``
bytes, each with the length and SHA-1 digest of the payload so far. A task holds a chunk and the
bytes up to the next line feed, so payloads may be larger than a task, but a stretch without line
feeds, such as a minified page, must fit in its memory.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

CHUNK = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
                    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def sha1_base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def record_lines(record_id: str, uri: str | None, payload: bytes, original: str | None, date: str,
                 chunk: int = CHUNK) -> Iterator[bytes]:
    """A record as rows of text: its bytes, cut after line feeds, which are left out."""
    head = [f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(hashlib.sha1(payload))}",
            "Content-Type: application/http;msgtype=response"]
    if uri is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in uri))
    if original:
        head += [f"WARC-Refers-To: <{original}>", f"WARC-Profile: {REVISIT}"]
        payload = b""
    head.append(f"Content-Length: {len(HTTP_HEAD) + len(payload)}")
    yield "\r\n".join(["WARC/1.1", *head, "\r"]).encode()
    yield HTTP_HEAD[:-1]
    at = 0
    while len(payload) - at > chunk:
        end = payload.rfind(b"\n", at, at + chunk)
        if end < 0:
            end = payload.find(b"\n", at + chunk)
        if end < 0:
            break
        yield payload[at:end]
        at = end + 1
    yield payload[at:] + b"\r\n\r"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row to gzipped archives under ``path``, a file for each partition.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the greatest id
    is a response and the others are revisits of it, without a payload of their own; rows that
    repeat that id are responses too. Null payloads are empty, null URIs are left out, and a
    null id is written as an empty one. Other columns are ignored.
    """
    rows = pages.select(pages[id_col].cast("string").alias("id"), pages[id_col].alias("order"), pages[uri_col].alias("uri"),
                        F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.unhex(F.sha1("payload"))
    groups = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest"))
              .agg(F.max("order").cast("string").alias("original"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "original"))
    rows = rows.join(groups, digest == groups["digest"], "left").select("id", "uri", "payload", "original")

    def run(batches):
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                own, uri, payload, original = (batch.column(c)[i].as_py() for c in range(4))
                again = original is not None and original != own
                for line in record_lines(record_urn(own), uri, payload, record_urn(original) if again else None, date):
                    held.append(line)
                    size += len(line)
                if size > CHUNK:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    (rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def record_urn(own: str | None) -> str:
    return f"urn:record:{own or ''}"


def record_number(urn) -> Column:
    """Column: the id that ``write_archives`` put into a record id, as a long; null if it had none."""
    return F.expr("try_cast(substr(`{0}`, 12) as bigint)".format(urn))


class RecordReader:
    """Turns the lines of an archive into chunk rows, holding one line and one chunk at a time."""

    def __init__(self, chunk: int, with_data: bool):
        self.chunk, self.with_data = chunk, with_data
        self.left = None  # bytes of the block still to come; None between records
        self.fields: dict[str, str] | None = None

    def feed(self, line: bytes) -> Iterator[dict]:
        """Take one line, without its line feed."""
        if self.left is None:
            if line.startswith(b"WARC/"):
                self.fields = {}
            elif self.fields is not None and line.strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self.fields[name.lower()] = value.strip()
            elif self.fields is not None:
                self.left = int(self.fields.get("content-length", 0))
                self.in_http = self.fields.get("content-type", "").startswith("application/http")
                self.digest, self.size, self.number, self.held = hashlib.sha1(), 0, 0, bytearray()
                if not self.left:
                    yield self._row(True)
            return
        part = (line + b"\n")[:self.left]
        self.left -= len(part)
        if self.in_http:
            self.in_http = bool(part.strip())
            part = b""
        for at in range(0, len(part), self.chunk):
            if len(self.held) >= self.chunk:
                yield self._row(False)
            self.held += part[at:at + self.chunk]
        if not self.left:
            yield self._row(True)

    def _row(self, last: bool) -> dict:
        self.digest.update(self.held)
        self.size += len(self.held)
        f, clean = self.fields, lambda x: x and x.strip("<>")
        row = {"record_id": clean(f.get("warc-record-id")), "type": f.get("warc-type"), "uri": f.get("warc-target-uri"),
               "refers_to": clean(f.get("warc-refers-to")),
               "payload_digest": (f.get("warc-payload-digest") or "").removeprefix("sha1:") or None, "chunk": self.number,
               "data": bytes(self.held) if self.with_data else None, "bytes_so_far": self.size,
               "digest_so_far": sha1_base32(self.digest), "last": last}
        self.number += 1
        self.held = bytearray()
        if last:
            self.left = self.fields = None
        return row


def read_chunks(spark: SparkSession, path: str, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The records of all archives under ``path`` as rows of up to ``2 * chunk`` payload bytes.

    ``record_id`` and ``chunk`` (from 0) name a row and ``last`` marks a record's last one, whose
    ``bytes_so_far`` and ``digest_so_far`` are those of the whole payload. HTTP headers are not
    part of a payload; an empty payload has one empty chunk. ``payload_digest`` is what the
    record itself states. ``with_data=False`` leaves out the bytes. Each gzipped file is read by
    one task; a record cut off by the end of its file has no last row.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")))

    def run(batches):
        reader, last = RecordReader(chunk, with_data), None
        for batch in batches:
            rows, size = [], 0
            for file, line in zip(batch.column("file").to_pylist(), batch.column("line")):
                if file != last:
                    reader, last = RecordReader(chunk, with_data), file
                for row in reader.feed(line.as_py()):
                    rows.append(row)
                    size += len(row["data"] or b"")
                if size >= 4 * chunk:
                    yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    return lines.mapInArrow(run, "record_id string, type string, uri string, refers_to string, payload_digest string, "
                                 "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record_id``, ``type``, ``uri``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.

    Length and digest are those of the full payload: a revisit has them from the record that it
    refers to, or nulls if the archives lack it. Digests are computed, not taken from headers.
    """
    records = ScratchTables(spark).keep(read_chunks(spark, path, with_data=False).where("last").select(
        "record_id", "type", "uri", "refers_to", F.col("bytes_so_far").alias("bytes"), F.col("digest_so_far").alias("digest")))
    originals = (records.where("type = 'response'").groupBy(F.col("record_id").alias("original"))
                 .agg(F.max("bytes").alias("full_bytes"), F.max("digest").alias("full_digest")))
    own = records.where("type <> 'revisit'").select("record_id", "type", "uri", "refers_to", F.col("bytes").alias("payload_bytes"),
                                                    F.col("digest").alias("payload_digest"))
    again = records.where("type = 'revisit'").join(originals, F.col("refers_to") == F.col("original"), "left")
    return own.union(again.select("record_id", "type", "uri", "refers_to", "full_bytes", "full_digest"))
