"""WARC archives as a Spark data source, and archiving of web pages without storing a payload twice.

``spark.read.format("warc")`` plans one partition per archive file and evaluates
predicates on header columns while reading: a record's headers are parsed first,
and the payload of a record that does not match is skipped without decoding it.
To that end each compressed record carries its compressed length (the ``sl`` field
of the format's annex on compression); records without it are still read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringContains, StringEndsWith, StringStartsWith,
                                    WriterCommitMessage)

from tailcat.llm._groups import with_first_of_equals
from tailcat.session import table_path
from tailcat.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length bigint, payload binary")
# The WARC header behind each text column.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_ARROW = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
_HEAD_BYTES = 4096
_BATCH_BYTES = 16_000_000

_TESTS: dict[type, Callable[[str | None, object], bool]] = {
    EqualTo: lambda have, want: have == want,
    In: lambda have, want: have in want,
    IsNotNull: lambda have, want: have is not None,
    StringStartsWith: lambda have, want: have is not None and have.startswith(want),
    StringEndsWith: lambda have, want: have is not None and have.endswith(want),
    StringContains: lambda have, want: have is not None and want in have,
}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _base32(digest: str) -> str:
    """A SHA-1 digest in base 32, whether it comes in base 16 or in base 32."""
    return base64.b32encode(bytes.fromhex(digest)).decode() if len(digest) == 40 else digest


def format_record(row: dict, date: str) -> bytes:
    """One WARC record; a response wraps its payload in an HTTP message, a revisit has none."""
    payload = row["payload"] or b""
    block = b""
    if row["record_type"] == "response":
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
                 "\r\n\r\n").encode() + payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{_base32(row['payload_digest'])}", f"Payload-Length: {row['payload_length']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {' '.join(row['target_uri'].split())}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes) -> bytes:
    """A gzip member of its own with the compressed and the plain length in its header."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\x04\xff" + struct.pack("<H2sHII", 12, b"sl", 8, total, len(record) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _compressed_records(file, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    """(headers, block) of wanted records; others are skipped by their compressed length."""
    rest = b""
    while True:
        if len(rest) < _HEAD_BYTES:
            rest += file.read(_HEAD_BYTES)
        if not rest:
            return
        unpack, size = zlib.decompressobj(31), 0
        if rest[3] & 4 and rest[12:14] == b"sl":
            size = struct.unpack("<I", rest[16:20])[0]
        text = unpack.decompress(rest)
        while b"\r\n\r\n" not in text and not unpack.eof:
            more = file.read(_HEAD_BYTES)
            if not more:
                raise ValueError("a record ends within its headers")
            rest += more
            text += unpack.decompress(more)
        head, _, block = text.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        if size and not wanted(headers):
            if size > len(rest):
                file.seek(size - len(rest), 1)
            rest = rest[size:]
            continue
        parts = [block]
        while not unpack.eof:
            more = file.read(min(max(size - len(rest), 1 << 16), 1 << 24))
            if not more:
                raise ValueError("a record ends within its block")
            rest = more
            parts.append(unpack.decompress(more))
        rest = unpack.unused_data
        if wanted(headers):
            yield headers, b"".join(parts)[:int(headers.get("content-length", 0))]


def _plain_records(file, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    """The same for uncompressed archives."""
    rest = b""
    while True:
        while b"\r\n\r\n" not in rest.lstrip(b"\r\n"):
            more = file.read(_HEAD_BYTES)
            if not more:
                return
            rest += more
        head, _, rest = rest.lstrip(b"\r\n").partition(b"\r\n\r\n")
        headers = parse_headers(head)
        length = int(headers.get("content-length", 0))
        if not wanted(headers):
            if length > len(rest):
                file.seek(length - len(rest), 1)
            rest = rest[length:]
            continue
        if length > len(rest):
            rest += file.read(length - len(rest))
        yield headers, rest[:length]
        rest = rest[length:]


def _row(headers: dict[str, str], block: bytes, with_payload: bool, verify: bool) -> dict:
    row = {column: headers.get(name) for column, name in HEADERS.items()}
    row["record_id"], row["refers_to"] = ((row[c] or "").strip("<>") or None for c in ("record_id", "refers_to"))
    row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
    payload = None
    if row["record_type"] != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        if verify and row["payload_digest"] not in (None, sha1_base32(payload)):
            raise ValueError(f"the payload of record {row['record_id']} does not match its digest")
    length = len(payload) if payload is not None else headers.get("payload-length")
    return row | {"payload_length": int(length) if length is not None else None, "payload": payload if with_payload else None}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcReader(DataSourceReader):
    """Options: path, payload (false: leave the payload column null), verify (true: check payloads against digests)."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.verify = options.get("verify", "false").lower() == "true"
        self.tests: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in _TESTS and len(f.attribute) == 1 and f.attribute[0] in ("record_type", "target_uri"):
                self.tests.append((HEADERS[f.attribute[0]], type(f), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = open_store(self.path)
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path))
        return [InputPartition(x.path) for x in sorted(found, key=lambda x: x.path)
                if x.is_file and x.path.endswith((".warc", ".warc.gz"))] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, _ = open_store(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.value) as file:
            records = _compressed_records if partition.value.endswith(".gz") else _plain_records
            for headers, block in records(file, self._wanted):
                rows.append(_row(headers, block, self.with_payload, self.verify))
                size += len(rows[-1]["payload"] or b"") + 200
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(_TESTS[kind](headers.get(name), value) for name, kind, value in self.tests)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes one file per task; files get their final names when the whole job has succeeded."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.path)
        first = next(iterator, None)
        if first is None:
            return Written(None)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}.part", compression=None) as out:
            while first is not None:
                for row in first.to_pylist():
                    out.write(compress_record(format_record(row, self.date)))
                first = next(iterator, None)
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.path)
        for message in messages:
            if message and message.path:
                store.move(f"{message.path}.part", message.path)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.path)
        for message in messages:
            if message and message.path:
                store.delete_file(f"{message.path}.part")


class WarcDataSource(DataSource):
    """Short name ``warc``; see ``SCHEMA`` for the columns read and written."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The records of the archives at ``path``; registers the source and turns its predicate push-down on."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").options(path=path, **options).load()


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Archive pages at ``path``: one record per row, each different payload stored once.

    Of rows with equal payloads the one with the smallest id becomes a response,
    the others revisits that refer to it. A null page has an empty payload, a null
    url no target. Rows without an id, and rows that repeat the smallest id, are
    responses. An empty table writes no file.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("target_uri"),
                         payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    revisits = (with_first_of_equals(keyed.select("id", "digest").where("id IS NOT NULL"), ["digest"], "id")
                .where("id > first_id").distinct())
    urn = "urn:x-page:"
    records = keyed.join(revisits, ["id", "digest"], "left").select(
        F.concat(F.lit(urn), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.concat(F.lit(urn), F.col("first_id").cast("string")).alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_length"),
        F.when(F.col("first_id").isNull(), F.col("payload")).alias("payload"),
        F.hex("digest").alias("payload_digest"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.select(*[c.split()[0] for c in SCHEMA.split(", ")]).write.format("warc").mode("append").option("path", path).save()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list what the archives hold, payloads checked against their digests."""
    path = table_path(spark, "warc", run_scoped=True)
    write_pages(read_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path, payload="false", verify="true")
    number = "urn:x-page:([0-9-]+)"
    return records.select(
        F.regexp_extract("record_id", number, 1).try_cast("bigint").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("bigint").alias("refers_to"))
