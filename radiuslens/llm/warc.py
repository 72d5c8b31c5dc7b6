"""WARC archives as a Spark data source, and a crawl archive with revisit records.

``spark.read.format("warc")`` and ``df.write.format("warc")`` after ``register(spark)``. Columns:
see ``SCHEMA``. Archives are compressed record by record; each gzip member names its own length in
the ``sl`` extra field, so a reader inflates a record's headers, decides, and seeks past a payload
that the query does not want. Archives from elsewhere, with or without that field or compression,
are read too.

A write is published by one manifest that lists its files. Files of failed or repeated tasks are in
no manifest, so they are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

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

from radiuslens.llm.tables import corpus_table
from radiuslens.session import new_work_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
# Record headers behind the columns that a filter can be pushed to.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_manifest-"
HEAD_BYTES = 4096
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``: a URI of any scheme that pyarrow knows, or a plain path."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _member(record: bytes) -> bytes:
    """One gzip member whose ``sl`` field holds its compressed and uncompressed length."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    header = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8)
    total = len(header) + 8 + len(body) + 8
    size = len(record) & 0xFFFFFFFF
    return b"".join([header, struct.pack("<II", total & 0xFFFFFFFF, size), body, struct.pack("<II", zlib.crc32(record), size)])


def _clean(value: object) -> str:
    """A header value stays on its line."""
    return " ".join(str(value).split())


def encode_record(row: dict) -> bytes:
    """A record as it stands in the archive. A revisit keeps the payload's length but not its bytes."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    length = row["payload_length"] if revisit and row["payload_length"] is not None else len(payload)
    digest = row["payload_digest"] or base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{_clean(row['record_id'])}>",
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": row["refers_to"] and f"<{_clean(row['refers_to'])}>",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {_clean(v)}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


class _Window:
    """Bytes of a file from a moving position on, inflated or plain, read only as far as asked."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def record(self, at: int) -> "_Record":
        return _Record(self, at)


class _Record:
    """One record at a file position: its headers are read first, the rest only on demand."""

    def __init__(self, window: _Window, at: int):
        self.window, self.at, self.data = window, at, b""
        start = window.file.read_at(min(HEAD_BYTES, window.size - at), at)
        self.skip = None
        self.inflate = None
        if start[:2] == b"\x1f\x8b":
            self.inflate = zlib.decompressobj(31)
            if start[3] & 4 and start[12:14] == b"sl":
                self.skip = struct.unpack("<I", start[16:20])[0]
        self.read_to = at
        self._take(start)
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        head, _, _ = self.data.partition(b"\r\n\r\n")
        self.headers = _headers(head)
        self.body_at = len(head) + 4
        self.length = int(self.headers.get("content-length", 0))

    def _take(self, chunk: bytes) -> None:
        self.read_to += len(chunk)
        self.data += self.inflate.decompress(chunk) if self.inflate else chunk

    def _more(self) -> bool:
        if self.read_to >= self.window.size or (self.inflate and self.inflate.eof):
            return False
        self._take(self.window.file.read_at(min(READ_BYTES, self.window.size - self.read_to), self.read_to))
        return True

    def body(self, limit: int | None = None) -> bytes:
        want = self.body_at + (self.length if limit is None else min(limit, self.length))
        parts = [self.data]
        have = len(self.data)
        while have < want:
            self.data = b""
            if not self._more():
                break
            parts.append(self.data)
            have += len(self.data)
        self.data = b"".join(parts)
        return self.data[self.body_at : want]

    def next_at(self) -> int:
        """Where the next record starts."""
        if self.skip:
            return self.at + self.skip
        if not self.inflate:
            return self.at + self.body_at + self.length + 4
        while not self.inflate.eof:
            self.data = b""
            if not self._more():
                return self.window.size
        return self.read_to - len(self.inflate.unused_data)


def read_records(file, size: int, columns: list[str], wanted: dict[str, set]) -> Iterator[dict]:
    """Records whose headers match ``wanted``; payloads are inflated only if ``columns`` has them."""
    window, at = _Window(file, size), 0
    while at < size:
        record = window.record(at)
        row = {c: record.headers.get(h) for c, h in HEADERS.items()}
        row = {c: v.strip("<>") if v and c in ("record_id", "refers_to") else v for c, v in row.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if all(row[c] in values for c, values in wanted.items()):
            http = record.headers.get("content-type", "").startswith("application/http")
            if "payload" in columns or (http and "payload_length" in columns):
                block = record.body(None if "payload" in columns else HEAD_BYTES)
                head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                stated = _headers(head).get("content-length", "")
                row["payload_length"] = int(stated) if stated.isdigit() else record.length - (len(head) + 4 if http else 0)
                row["payload"] = None if row["record_type"] == "revisit" else payload
            else:
                row["payload_length"] = record.length
            yield {c: row[c] for c in columns}
        at = record.next_at()


@dataclass
class WarcFile(InputPartition):
    path: str
    size: int


@dataclass
class Written(WriterCommitMessage):
    files: list = field(default_factory=list)


class WarcReader(DataSourceReader):
    """A task per archive file. Equality filters on header columns are decided from the headers."""

    def __init__(self, path: str, schema):
        self.path, self.columns, self.wanted = path, schema.names, {}
        self.arrow = pa.schema([(n, {"binary": pa.binary(), "bigint": pa.int64()}.get(schema[n].dataType.simpleString(), pa.string())) for n in schema.names])

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        store, path = file_system(self.path)
        info = store.get_file_info(path)
        if info.type == fs.FileType.File:
            return [WarcFile(self.path, info.size)]
        files = store.get_file_info(fs.FileSelector(path))
        manifests = [f for f in files if f.base_name.startswith(MANIFEST)]
        listed = {n for m in manifests for n in json.loads(store.open_input_stream(m.path).read())}
        archives = [f for f in files if f.base_name in listed or not manifests and f.base_name.endswith((".warc", ".warc.gz"))]
        return [WarcFile(f"{self.path.rstrip('/')}/{f.base_name}", f.size) for f in archives]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, path = file_system(partition.path)
        rows, held = [], 0
        with store.open_input_file(path) as file:
            for row in read_records(file, partition.size, self.columns, self.wanted):
                rows.append(row)
                held += 500 + len(row.get("payload") or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=self.arrow)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=self.arrow)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a name of its own; the commit lists those that count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        out, name = None, f"{uuid.uuid4().hex}.warc.gz"
        for batch in iterator:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(_member(encode_record(row)))
        if out:
            out.close()
        return Written([name] if out else [])

    def commit(self, messages: list[Written]) -> None:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.files]).encode())

    def abort(self, messages: list[Written]) -> None:
        """Unlisted files are never read, so nothing needs to be undone."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32(hex_digest: Column) -> Column:
    """A SHA-1 given in hexadecimal, in the base-32 alphabet of RFC 4648: five digits make four."""
    digits = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, key: str, uri: str, payload: str, min_revisit_bytes: int = 0) -> DataFrame:
    """The records of a crawl: each distinct payload once, later pages with it as revisits.

    Of pages with equal payloads of at least ``min_revisit_bytes``, those with the smallest key are
    responses and the others revisit them. A NULL payload is an empty one. Rows with a NULL key get
    the record id of an unknown page and revisit a keyed page if there is one.
    """
    rows = pages.select(
        F.col(key).alias("k"), F.col(uri).cast("string").alias("target_uri"), F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha", F.sha1("payload"))
    first = rows.groupBy("sha").agg(F.min("k").alias("first"))
    revisits = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("k").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")))
    return rows.join(first, "sha").select(
        urn("k").alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit("1970-01-01T00:00:00Z").alias("warc_date"),
        F.when(revisits, urn("first")).alias("refers_to"),
        base32(F.col("sha")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, then list what the archives hold from headers alone."""
    register(spark)
    path = f"{new_work_dir(spark, 'crawl-archive')}/warc"
    pages = corpus_table(spark, tables_dir, "pages")
    archive_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(path)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS bigint)")
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    return spark.read.format("warc").schema(headers).load(path).select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
