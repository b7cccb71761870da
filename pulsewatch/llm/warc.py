"""WARC archives as a Spark data source, and an archive of web pages.

``spark.read.format("warc").load(folder)`` plans one partition per archive
file.  A record's headers are parsed first; filters on record type, record id
and target address are pushed down to them, and the payload of a record that
is not wanted is skipped without being read (in ``.warc``) or decoded into a
row (in ``.warc.gz``).  Writing gives one ``.warc`` file per task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from pulsewatch.session import job_folder

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_length long, "
    "refers_to string, payload binary"
)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 1000
BATCH_BYTES = 8 << 20
_HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = job_folder(spark, "warc", uuid.uuid4().hex)
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    archive_pages(pages, f"{folder}/archives", f"{folder}/revisits")
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    read = spark.read.format("warc")
    responses = read.load(f"{folder}/archives").where("record_type = 'response'")
    revisits = read.option("payloads", "false").load(f"{folder}/archives").where("record_type = 'revisit'")
    page = {name: F.regexp_extract(name, r"^<urn:page:(-?\d+)", 1).try_cast("long") for name in ("record_id", "refers_to")}
    return responses.select(
        page["record_id"].alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.select(
            page["record_id"], "payload_length", F.substring_index("payload_digest", ":", -1), "record_type", page["refers_to"]
        )
    )


def archive_pages(pages: DataFrame, archives: str, revisits: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``archives``.

    Of pages with equal payloads of 1000 bytes or more, the one with the
    largest page_id is stored in full and the others refer to it.  Null html
    is an empty payload.  A page without id refers to the stored one too;
    rows with the same page_id and payload are all stored.  ``revisits`` is a
    folder for the narrow table of references.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), payload.alias("payload"))
    large = pages.where(F.octet_length("payload") >= SMALLEST_REVISIT).select("page_id", F.sha1("payload").alias("digest"))
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    # Written out, so that its size is known: a small table is sent to the pages and these need no shuffle.
    stored.select("digest", "refers_to").write.parquet(revisits)
    stored = spark.read.parquet(revisits)
    records = (
        pages.withColumn("digest", F.sha1("payload"))
        .join(stored, "digest", "left")
        .withColumn("revisit", F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to")))
    )
    spark.dataSource.register(WarcDataSource)
    records.select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.when(F.col("revisit"), "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">"))).alias("refers_to"),
        F.when(~F.col("revisit"), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(archives)


class WarcDataSource(DataSource):
    """Reads ``.warc`` and ``.warc.gz`` files of a folder; writes ``.warc`` files.

    Option ``payloads``: false leaves all payloads null and unread.  Records
    that are neither response nor revisit have their whole block as payload.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], str(self.options.get("payloads", "true")).lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use mode append and a new folder")
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted.append((f.attribute[0], values))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, folder = pafs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pafs.FileSelector(folder, recursive=True))
        paths = sorted(f.path for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz")))
        return [ArchiveFile(path) for path in paths] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, _ = pafs.FileSystem.from_uri(self.path)
        packed = partition.path.endswith(".gz")
        rows, held = [], 0
        with files.open_input_stream(partition.path) if packed else files.open_input_file(partition.path) as file:
            for record in read_records(file, self.wanted, self.payloads):
                rows.append(record)
                held += 200 + len(record["payload"] or b"")
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)


_ARROW = pa.schema(
    [(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (c.split() for c in SCHEMA.split(", "))]
)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def read_records(file: pa.NativeFile, wanted: list[tuple[str, set[str]]], payloads: bool) -> Iterator[dict]:
    """Records whose headers have the wanted values."""
    lines = _Lines(file)
    while (version := lines.next()) is not None:
        if not version.startswith(b"WARC/"):
            if version:
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            continue
        headers = _headers(lines)
        length = int(headers.get("content-length", 0))
        record = {name: headers.get(header) for name, header in _HEADERS.items()}
        if any(record[name] not in values for name, values in wanted):
            lines.skip(length)
            continue
        end = lines.place + length
        http = {}
        if record["record_type"] in ("response", "revisit") and headers.get("content-type", "").startswith("application/http"):
            lines.next()
            http = _headers(lines)
        record["payload_length"] = int(http.get("content-length", end - lines.place))
        record["payload"] = None
        if payloads and record["record_type"] != "revisit":
            record["payload"] = lines.take(end - lines.place)
        lines.skip(end - lines.place)
        yield record


def _headers(lines: _Lines) -> dict[str, str]:
    headers: dict[str, str] = {}
    while line := lines.next():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class _Lines:
    """Lines and byte runs of a file, read in blocks; long runs are skipped by seeking where the file allows it."""

    def __init__(self, file: pa.NativeFile, block: int = 1 << 16):
        self.file, self.block = file, block
        self.buffer, self.at, self.place = b"", 0, 0

    def _fill(self) -> bool:
        more = self.file.read(self.block)
        self.buffer, self.at = self.buffer[self.at :] + more, 0
        return bool(more)

    def next(self) -> bytes | None:
        """The next line without its end; None at the end of the file."""
        while (end := self.buffer.find(b"\n", self.at)) < 0:
            if not self._fill():
                if self.at == len(self.buffer):
                    return None
                end = len(self.buffer)
                break
        line = self.buffer[self.at : end]
        self.place += min(end + 1, len(self.buffer)) - self.at
        self.at = min(end + 1, len(self.buffer))
        return line.rstrip(b"\r")

    def take(self, size: int) -> bytes:
        data = self.buffer[self.at : self.at + size]
        self.at += len(data)
        if len(data) < size:
            # Compressed files may give less than asked for.
            parts, missing = [data], size - len(data)
            while missing and (more := self.file.read(missing)):
                parts.append(more)
                missing -= len(more)
            data = b"".join(parts)
        self.place += len(data)
        return data

    def skip(self, size: int) -> None:
        ready = min(size, len(self.buffer) - self.at)
        self.at += ready
        self.place += size
        size -= ready
        if size and self.file.seekable():
            self.file.seek(self.file.tell() + size)
        while size and not self.file.seekable() and (gone := self.file.read(min(size, self.block))):
            size -= len(gone)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Write one archive.  It gets its name when complete, so a task that is lost leaves no archive behind."""
        files, folder = pafs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        name = f"{folder}/{uuid.uuid4().hex}"
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{name}.open") as out:
            for batch in iterator:
                for record in batch.to_pylist():
                    for part in record_bytes(record, now):
                        out.write(part)
        message = ArchiveWritten(f"{name}.open", f"{name}.warc")
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None:
                files.move(message.written, message.final)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            if message is not None:
                files.delete_file(message.written)


@dataclass
class ArchiveWritten(WriterCommitMessage):
    written: str
    final: str


def record_bytes(record: dict, date: str) -> tuple[bytes, bytes, bytes]:
    """A response or revisit record: headers, payload, end."""
    payload = record["payload"] or b""
    length = record["payload_length"] if record["payload_length"] is not None else len(payload)
    digest = record["payload_digest"] or f"sha1:{hashlib.sha1(payload).hexdigest()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        # Line breaks and other control characters would end the header.
        "WARC-Target-URI": record["target_uri"] and quote(record["target_uri"], safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": SAME_PAYLOAD if record["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http, payload, b"\r\n\r\n"
