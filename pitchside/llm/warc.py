"""WARC archives as a Spark data source, with record filters that are checked on headers alone.

Each record is a gzip member of its own whose extra field holds its compressed length, so a reader that
has seen the headers and doesn't want the payload goes on to the next record without inflating it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from pitchside.llm.common import table
from pitchside.session import new_work_dir

#: Columns of the source and the header each one is read from.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
_MEMBER = struct.Struct("<4sIBBH2sHII")  # gzip header with one extra field: lengths compressed and not


def to_member(data: bytes) -> bytes:
    """A gzip member that tells its own length."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, _MEMBER.size + len(body) + 8, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def one_line(value: str) -> str:
    """A header value cannot hold line ends or other control characters; they are percent-encoded."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in value)


def record(fields: dict) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, which tell the length of the payload it leaves out."""
    payload = fields["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {fields['payload_bytes']}\r\n\r\n"
    block = http.encode() + payload
    lines = ["WARC/1.1"]
    lines += [f"{header}: {one_line(fields[name])}" for name, header in HEADERS.items() if fields.get(name) is not None]
    if fields["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per partition.  Files get their final names when the whole write has succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}.open", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 64):
                    for fields in batch.slice(start, 64).to_pylist():
                        out.write(to_member(record(fields)))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                store.move(f"{message.path}.open", message.path)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                store.delete_file(f"{message.path}.open")


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per archive.  Equality filters on header columns are checked before anything else is read."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path, schema.names, []

    def pushFilters(self, filters: list[Filter]):
        for one in filters:
            if isinstance(one, EqualTo | In) and len(one.attribute) == 1 and one.attribute[0] in HEADERS:
                self.wanted.append((one.attribute[0], {one.value} if isinstance(one, EqualTo) else set(one.value)))
            else:
                yield one

    def partitions(self) -> list[Archive]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [Archive(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as file:
            at, end = 0, file.size()
            while at < end:
                file.seek(at)
                _, _, _, _, _, _, _, length, size = _MEMBER.unpack(file.read(_MEMBER.size))
                yield from self._record(file, length - _MEMBER.size - 8, size)
                at += length

    def _record(self, file: pa.NativeFile, length: int, size: int) -> Iterator[tuple]:
        inflate, left, data = zlib.decompressobj(-15), length, b""
        while data.count(b"\r\n\r\n") < 2 and left:  # the record's headers and the HTTP headers
            part = file.read(min(left, 2048))
            left -= len(part)
            data += inflate.decompress(part)
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name: headers.get(header) for name, header in HEADERS.items()}
        if any(fields[name] not in values for name, values in self.wanted):
            return
        http, _, payload = rest.partition(b"\r\n\r\n")
        fields["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
        if "payload" in self.columns and fields["record_type"] == "response":
            payload += inflate.decompress(file.read(left)) + inflate.flush()
            fields["payload"] = payload[:-4]
        yield tuple(fields.get(name) for name in self.columns)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; give a schema without ``payload`` to leave payloads alone."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, and let Spark hand it filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_urn(page_id: Column) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of_urn(name: str) -> Column:
    """The page id in a column of record ids."""
    return F.expr(f"try_cast(substring({name}, 11, length({name}) - 11) AS bigint)")


def archive_records(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Pages (page_id, url, html) as rows of the source: equal payloads are kept once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is a
    response with the payload; the others are revisits that refer to it.  Null html counts as
    empty.  A row that repeats the first page's id and payload is a response too; a row without an id
    is a revisit if a page with an id has its payload.
    """
    rows = pages.select(
        "page_id", F.col("url").alias("target_uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
    firsts = firsts.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(firsts, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        page_urn(F.col("page_id")).alias("record_id"),
        "target_uri",
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(again, page_urn(F.col("first"))).alias("refers_to"),
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read them back: one row per page."""
    register(spark)
    folder = new_work_dir(spark, "warc")
    archive_records(table(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    whole = spark.read.format("warc").load(folder)
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.substring("payload_digest", 8, 64))
    return whole.select(
        page_of_urn("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        page_of_urn("refers_to").alias("refers_to"),
    )
