"""WARC archives as a Spark data source, ``format("warc")``.

Each record is a gzip member of its own, and says in its gzip header how long
it is. A reader inflates a record's headers, holds them against the pushed
filters, and inflates the payload only if the record is wanted; otherwise it
goes on at the next member. Archives without that note are inflated throughout.
Register the source with :func:`register` before use.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage

from ..workspace import fresh_path
from .files import listed, opened

SUFFIX = ".warc.gz"
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
# Columns that a filter can test on headers alone, with the WARC header of each.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
BATCH_BYTES = 8 << 20
# A gzip header with an extra field "sl": the lengths of the member and of its content.
MEMBER = struct.Struct("<3sB6sH2sHII")


def member(content: bytes) -> bytes:
    packer = zlib.compressobj(wbits=-15)
    body = packer.compress(content) + packer.flush()
    head = MEMBER.pack(b"\x1f\x8b\x08", 4, b"\0\0\0\0\0\xff", 12, b"sl", 8, MEMBER.size + len(body) + 8, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """A response with its payload, or a revisit with the response's headers only."""
    size = row["payload_bytes"] if row["payload"] is None else len(row["payload"])
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {size or 0}\r\n\r\n".encode() + (row["payload"] or b"")
    values = {c: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row[c]) for c in HEADERS if row[c] is not None}
    values |= {c: f"<{values[c]}>" for c in ("record_id", "refers_to") if c in values}
    if "payload_digest" in values:
        values["payload_digest"] = "sha1:" + values["payload_digest"]
    lines = ["WARC/1.1", *(f"{HEADERS[c]}: {v}" for c, v in values.items()), "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


class Member:
    """One gzip member at the current place of an open archive."""

    def __init__(self, source: BinaryIO):
        self.source, self.start = source, source.tell()
        self.inflate, self.data = zlib.decompressobj(31), b""
        self.more()
        known = len(self.raw) >= MEMBER.size and MEMBER.unpack_from(self.raw)
        self.length = known[6] if known and known[1] == 4 and known[4] == b"sl" else None

    def more(self) -> bool:
        """Read on; false at the member's end."""
        self.raw = b"" if self.inflate.eof else self.inflate.unconsumed_tail or self.source.read(1 << 16)
        self.data += self.inflate.decompress(self.raw, 1 << 16)
        return bool(self.raw)

    def part(self, end: bytes, at: int) -> int:
        """Where the first ``end`` after ``at`` stops, reading no further than needed."""
        while (found := self.data.find(end, at)) < 0 and self.more():
            pass
        return found + len(end) if found >= 0 else len(self.data)

    def rest(self) -> bytes:
        parts = [self.data]
        while not self.inflate.eof:
            raw = self.inflate.unconsumed_tail or self.source.read(1 << 18)
            if not raw:
                break
            parts.append(self.inflate.decompress(raw))
        self.data = b"".join(parts)
        return self.data

    def skip(self) -> None:
        """Go to the next member."""
        if self.length is None:
            while self.more():
                self.data = b""
            self.length = self.source.tell() - len(self.inflate.unused_data) - self.start
        self.source.seek(self.start + self.length)


def matches(row: dict, filters: list[Filter]) -> bool:
    def one(f: Filter) -> bool:
        value = row[f.attribute[0]]
        if value is None:
            return False
        return value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In) else value.startswith(f.value)

    return all(map(one, filters))


def read_records(source: BinaryIO, size: int, filters: list[Filter]) -> Iterator[dict]:
    while source.tell() < size:
        item = Member(source)
        end = item.part(b"\r\n\r\n", 0)
        head = headers(item.data[:end])
        row = {c: head.get(h.lower()) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if matches(row, filters):
            http = "application/http" in head.get("content-type", "")
            start = item.part(b"\r\n\r\n", end) if http else end
            row["payload_bytes"] = int(headers(item.data[end:start]).get("content-length", 0) if http else head.get("content-length", 0))
            row["payload"] = None
            if row["record_type"] != "revisit":
                row["payload"] = item.rest()[start : end + int(head.get("content-length", 0))]
            yield row
        item.skip()


@dataclass
class Archive(InputPartition):
    path: str
    size: int


class WarcReader(DataSourceReader):
    """One partition per archive; filters on header columns are tested on headers."""

    def __init__(self, path: str):
        self.path, self.filters = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Archive]:
        return [Archive(*f) for f in listed(self.path, SUFFIX)] or [Archive("", 0)]

    def read(self, archive: Archive) -> Iterator[pa.RecordBatch]:
        if not archive.size:
            return
        kinds = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with opened(self.path)[0].open_input_file(archive.path) as source:
            for row in read_records(source, archive.size, self.filters):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, under a name of its own until the job commits."""

    def __init__(self, path: str):
        self.path = path
        system, folder = opened(path)
        system.create_dir(folder, recursive=True)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = opened(self.path)
        path = f"{folder}/part-{uuid.uuid4().hex}"
        with system.open_output_stream(path) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(record(batch.slice(i, 1).to_pylist()[0]))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        system = opened(self.path)[0]
        for m in messages:
            system.move(m.path, m.path + SUFFIX)

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed job never get the suffix, so that no reader sees them."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filter pushdown on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def revisits(payloads: DataFrame, least: int = 1000) -> DataFrame:
    """``record, response`` for every record whose payload another one holds.

    ``payloads`` has ``record, digest, size``. Of equal payloads of at least
    ``least`` bytes, the largest record is the response. Copies are counted
    before they meet, so that a payload with many copies stays spread out.
    """
    large = payloads.filter(F.col("size") >= least)
    shared = large.groupBy("digest", "size").agg(F.max("record").alias("response"), F.min("record").alias("other")).filter("response > other")
    return large.join(shared.select("digest", "size", "response"), ["digest", "size"]).filter("record < response").select("record", "response").distinct()


def archive(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as WARC records below ``path``.

    A null ``html`` is an empty payload. Repeated rows of the last page with a
    payload are all responses. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("record"), F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    rows = rows.join(revisits(rows.select("record", "digest", "size")), "record", "left")
    again = F.col("response").isNotNull()
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows.select(
        urn("record").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        urn("response").alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and list the records as read back from the archives."""
    register(spark)
    path = fresh_path(spark, "warc")
    archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("bigint")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
